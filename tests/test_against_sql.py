"""Each job against its DuckDB statement, on the sf0.01 tables and on the odd copy."""

import os

import pytest

from postfold.plans import capture_jobs, directory_jobs, feed_jobs, history_jobs, load_jobs, report_jobs

from .sqlcheck import assert_same

CASES = [
    (report_jobs.area_financial_summary, report_jobs.AREA_FINANCIAL_SUMMARY_SQL),
    (report_jobs.top_companies_by_net_assets, report_jobs.TOP_COMPANIES_BY_NET_ASSETS_SQL),
    (report_jobs.incorporation_cohorts, report_jobs.INCORPORATION_COHORTS_SQL),
    (report_jobs.accounts_overdue, report_jobs.ACCOUNTS_OVERDUE_SQL),
    (report_jobs.sic_code_counts, report_jobs.SIC_CODE_COUNTS_SQL),
    (report_jobs.registered_office_hotspots, report_jobs.REGISTERED_OFFICE_HOTSPOTS_SQL),
    (report_jobs.stored_postcode_mismatch, report_jobs.STORED_POSTCODE_MISMATCH_SQL),
    (report_jobs.outward_company_summary, report_jobs.OUTWARD_COMPANY_SUMMARY_SQL),
    (report_jobs.expected_vs_stored, report_jobs.EXPECTED_VS_STORED_SQL),
    (directory_jobs.read_directory_json, directory_jobs.READ_DIRECTORY_JSON_SQL),
    (directory_jobs.flatten_directory, directory_jobs.FLATTEN_DIRECTORY_SQL),
    (directory_jobs.build_request_keys, directory_jobs.BUILD_REQUEST_KEYS_SQL),
    (directory_jobs.outward_codes, directory_jobs.OUTWARD_CODES_SQL),
    (directory_jobs.resume_from_code, directory_jobs.RESUME_FROM_CODE_SQL),
    (directory_jobs.order_outward_codes, directory_jobs.ORDER_OUTWARD_CODES_SQL),
    (directory_jobs.loaded_postcodes, directory_jobs.LOADED_POSTCODES_SQL),
    (directory_jobs.pending_postcodes, directory_jobs.PENDING_POSTCODES_SQL),
    (feed_jobs.trim_edge_columns, feed_jobs.TRIM_EDGE_COLUMNS_SQL),
    (feed_jobs.rename_headers, feed_jobs.RENAME_HEADERS_SQL),
    (feed_jobs.skip_empty_listings, feed_jobs.SKIP_EMPTY_LISTINGS_SQL),
    (feed_jobs.dedup_first_seen, feed_jobs.DEDUP_FIRST_SEEN_SQL),
    (feed_jobs.snapshot_cutoff, feed_jobs.SNAPSHOT_CUTOFF_SQL),
    (feed_jobs.coverage_report, feed_jobs.COVERAGE_REPORT_SQL),
    (feed_jobs.sort_column_yield, feed_jobs.SORT_COLUMN_YIELD_SQL),
    (feed_jobs.listing_size_estimate, feed_jobs.LISTING_SIZE_ESTIMATE_SQL),
    (feed_jobs.departed_companies, feed_jobs.DEPARTED_COMPANIES_SQL),
    (capture_jobs.capture_status_summary, capture_jobs.CAPTURE_STATUS_SUMMARY_SQL),
    (capture_jobs.scan_captures, capture_jobs.SCAN_CAPTURES_SQL),
    (feed_jobs.null_placeholders, feed_jobs.NULL_PLACEHOLDERS_SQL),
    (feed_jobs.normalize_money, feed_jobs.NORMALIZE_MONEY_SQL),
    (feed_jobs.normalize_dates, feed_jobs.NORMALIZE_DATES_SQL),
    (feed_jobs.normalize_percentages, feed_jobs.NORMALIZE_PERCENTAGES_SQL),
    (feed_jobs.derive_postcode, feed_jobs.DERIVE_POSTCODE_SQL),
    (feed_jobs.split_company_address, feed_jobs.SPLIT_COMPANY_ADDRESS_SQL),
    (feed_jobs.union_snapshots, feed_jobs.UNION_SNAPSHOTS_SQL),
    (feed_jobs.clean_listing, feed_jobs.CLEAN_LISTING_SQL),
    (feed_jobs.reconcile_snapshots, feed_jobs.RECONCILE_SNAPSHOTS_SQL),
    (feed_jobs.stamp_requested_postcode, feed_jobs.STAMP_REQUESTED_POSTCODE_SQL),
    (feed_jobs.sorted_listing_page, feed_jobs.SORTED_LISTING_PAGE_SQL),
    (feed_jobs.recapture_worklist, feed_jobs.RECAPTURE_WORKLIST_SQL),
    (feed_jobs.reject_summary, feed_jobs.REJECT_SUMMARY_SQL),
    (feed_jobs.header_layout_report, feed_jobs.HEADER_LAYOUT_REPORT_SQL),
    (report_jobs.batch_novelty, report_jobs.BATCH_NOVELTY_SQL),
    (report_jobs.namesake_conflicts, report_jobs.NAMESAKE_CONFLICTS_SQL),
    (report_jobs.company_field_changes, report_jobs.COMPANY_FIELD_CHANGES_SQL),
    (report_jobs.directory_completion, report_jobs.DIRECTORY_COMPLETION_SQL),
    (load_jobs.ingest_companies, report_jobs.INGEST_COMPANIES_SQL),
    (load_jobs.conform_company_table, load_jobs.CONFORM_COMPANY_TABLE_SQL),
    (history_jobs.company_history, history_jobs.COMPANY_HISTORY_SQL),
    (history_jobs.accounts_deadlines, history_jobs.ACCOUNTS_DEADLINES_SQL),
    (history_jobs.companies_by_number, history_jobs.COMPANIES_BY_NUMBER_SQL),
    (history_jobs.renamed_companies, history_jobs.RENAMED_COMPANIES_SQL),
    (history_jobs.refresh_company_table, history_jobs.REFRESH_COMPANY_TABLE_SQL),
    (history_jobs.refetch_plan, history_jobs.REFETCH_PLAN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert_same(job(spark, base), base, sql)
