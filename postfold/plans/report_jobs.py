"""Reports over the stored company table, and over the feed's listings against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postfold.operators import directory as D
from postfold.operators import feed, reports
from postfold.plans.directory_jobs import build_directory
from postfold.plans.common import feed as read_feed
from postfold.plans import directory_jobs, feed_jobs
from postfold.plans.feed_jobs import staged_rows
from postfold.schema import KEY_COLUMNS
from postfold.sources import directory_json as J
from postfold.sources.tables import read_table


def _companies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stored_companies")


def area_financial_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies, reporting companies and totals per postcode area and status."""
    return reports.area_financial_summary(_companies(spark, base_dir))


def top_companies_by_net_assets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten companies with the largest net assets in each outward code."""
    return reports.top_companies_by_net_assets(_companies(spark, base_dir))


def incorporation_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies per incorporation year and status."""
    return reports.incorporation_cohorts(_companies(spark, base_dir))


def accounts_overdue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active companies with accounts overdue on 2026-10-01."""
    return reports.accounts_overdue(_companies(spark, base_dir))


def sic_code_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies per industry code."""
    return reports.sic_code_counts(_companies(spark, base_dir))


def registered_office_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty postcodes hosting the most companies."""
    return reports.registered_office_hotspots(_companies(spark, base_dir))


def stored_postcode_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored companies whose postcode disagrees with their address."""
    return reports.stored_postcode_mismatch(_companies(spark, base_dir))


def outward_company_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Companies, total net assets and earliest incorporation per outward code."""
    return reports.outward_company_summary(_companies(spark, base_dir))


def batch_novelty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per captured listing: reconciled rows already stored and new companies."""
    return reports.batch_novelty(staged_rows(spark, base_dir, "request_key", "company"), _companies(spark, base_dir))


def expected_vs_stored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Advertised count of each postcode listing against the companies stored for it."""
    _, pages = read_feed(spark, base_dir)
    listings = feed.skip_empty_listings(feed.expected_counts(pages))
    return reports.expected_vs_stored(listings, _companies(spark, base_dir))


def directory_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per outward code of the directory: postcodes loaded and pending."""
    pairs = J.read_directory_json(read_table(spark, base_dir, "directory_exports"))
    return reports.directory_completion(D.flatten_directory(pairs), _companies(spark, base_dir))


def sector_completion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per postcode sector of the folder walk: postcodes loaded and pending, to plan the next captures."""
    return reports.sector_completion(build_directory(spark, base_dir), _companies(spark, base_dir))


def namesake_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company names standing for more than one address."""
    return reports.namesake_conflicts(staged_rows(spark, base_dir, "request_key", "company", "address"), _companies(spark, base_dir))


def company_field_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fields of stored companies that differ in their new capture."""
    listed = staged_rows(spark, base_dir, *KEY_COLUMNS, "company", *reports.COMPARED_FIELDS)
    return reports.company_field_changes(listed, _companies(spark, base_dir))


# DuckDB statements of the reports above, over views named after the input tables.

AREA_FINANCIAL_SUMMARY_SQL = """
SELECT regexp_extract(postcode, '^([A-Z]+)', 1) AS area, status,
       count(*) AS companies, count(net_assets) AS reporting,
       CAST(sum(net_assets) AS BIGINT) AS total_net_assets,
       CAST(sum(turnover) AS BIGINT) AS total_turnover,
       count(*) FILTER (WHERE net_assets < 0) AS negative
FROM stored_companies
WHERE regexp_extract(postcode, '^([A-Z]+)', 1) <> ''
GROUP BY ALL
"""

TOP_COMPANIES_BY_NET_ASSETS_SQL = """
SELECT outward, CAST(rank AS INTEGER) AS rank, company, net_assets FROM (
  SELECT split_part(postcode, '-', 1) AS outward, company, net_assets,
         row_number() OVER (PARTITION BY split_part(postcode, '-', 1) ORDER BY net_assets DESC, company) AS rank
  FROM stored_companies WHERE postcode IS NOT NULL AND net_assets IS NOT NULL)
WHERE rank <= 10
"""

INCORPORATION_COHORTS_SQL = """
SELECT CAST(year(incorporation) AS INTEGER) AS year, status, count(*) AS companies,
       count(accounts_last_made) AS filed, CAST(avg(net_assets) AS DOUBLE) AS avg_net_assets
FROM stored_companies WHERE incorporation IS NOT NULL GROUP BY ALL
"""

ACCOUNTS_OVERDUE_SQL = """
SELECT company, postcode, accounts_due_by, CAST(DATE '2026-10-01' - accounts_due_by AS INTEGER) AS days_overdue
FROM stored_companies
WHERE status = 'Active' AND accounts_due_by IS NOT NULL AND accounts_due_by < DATE '2026-10-01'
"""

SIC_CODE_COUNTS_SQL = """
WITH listed AS (
  SELECT list_filter(list_transform(string_split(sic_code, ','), lambda x: trim(x)), lambda x: x <> '') AS codes
  FROM stored_companies WHERE sic_code IS NOT NULL),
codes AS (SELECT unnest(list_distinct(codes)) AS sic_code, codes[1] AS first_code FROM listed)
SELECT sic_code, count(*) AS companies, count(*) FILTER (WHERE sic_code = first_code) AS listed_first
FROM codes GROUP BY sic_code
"""

REGISTERED_OFFICE_HOTSPOTS_SQL = """
WITH per AS (SELECT postcode, count(*) AS companies FROM stored_companies WHERE postcode IS NOT NULL GROUP BY postcode),
total AS (SELECT count(*) AS n FROM stored_companies WHERE postcode IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY companies DESC, postcode) AS INTEGER) AS rank, postcode, companies,
       CAST(companies AS DOUBLE) / total.n AS share
FROM per, total
QUALIFY rank <= 20
"""

STORED_POSTCODE_MISMATCH_SQL = """
WITH t AS (SELECT company, postcode, string_split_regex(trim(address), ' +') AS w FROM stored_companies),
d AS (SELECT company, postcode, CASE WHEN len(w) >= 2 THEN upper(w[len(w) - 1] || '-' || w[len(w)]) END AS address_postcode FROM t)
SELECT company, postcode, address_postcode FROM d WHERE postcode IS DISTINCT FROM address_postcode
"""

OUTWARD_COMPANY_SUMMARY_SQL = """
SELECT split_part(postcode, '-', 1) AS outward, count(*) AS companies,
       CAST(sum(net_assets) AS BIGINT) AS total_net_assets, min(incorporation) AS earliest_incorporation
FROM stored_companies WHERE postcode IS NOT NULL GROUP BY 1
"""

EXPECTED_VS_STORED_SQL = """
WITH p AS (SELECT DISTINCT ON (request_key, cycle) * FROM snapshot_pages WHERE cycle = 1),
c AS (SELECT request_key,
             TRY_CAST(NULLIF(regexp_replace(split_part(trim(header_text), ' ', 1), '[^0-9]', '', 'g'), '') AS BIGINT) AS expected_count
      FROM p),
s AS (SELECT postcode, count(*) AS stored FROM stored_companies GROUP BY postcode)
SELECT request_key, expected_count, coalesce(stored, 0) AS stored, expected_count - coalesce(stored, 0) AS gap
FROM c LEFT JOIN s ON s.postcode = c.request_key
WHERE expected_count > 0 AND contains(request_key, '-')
"""

_RECONCILED_SQL = feed_jobs.RECONCILE_SNAPSHOTS_SQL

BATCH_NOVELTY_SQL = f"""
WITH r AS ({_RECONCILED_SQL}),
t AS (SELECT r.request_key, r.company, s.company IS NOT NULL AS stored
      FROM r LEFT JOIN (SELECT DISTINCT company FROM stored_companies) s ON s.company = r.company)
SELECT request_key, count(*) AS batch_rows, count(*) FILTER (WHERE stored) AS already_stored,
       count(DISTINCT company) FILTER (WHERE NOT stored) AS new_companies
FROM t GROUP BY request_key
"""

NAMESAKE_CONFLICTS_SQL = f"""
WITH r AS ({_RECONCILED_SQL}),
u AS (SELECT company, address, request_key, false AS stored FROM r
      UNION ALL SELECT company, address, NULL AS request_key, true AS stored FROM stored_companies)
SELECT company, count(DISTINCT address) AS addresses, count(DISTINCT request_key) AS listings, bool_or(stored) AS stored
FROM u WHERE company IS NOT NULL GROUP BY company HAVING count(DISTINCT address) > 1
"""

COMPANY_FIELD_CHANGES_SQL = f"""
WITH r AS ({_RECONCILED_SQL}),
b AS (SELECT * FROM r WHERE company IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY company ORDER BY request_key, cycle, row_pos) = 1),
j AS (SELECT b.company,
             [s.status, CAST(s.net_assets AS VARCHAR), CAST(s.turnover AS VARCHAR), CAST(s.total_assets AS VARCHAR),
              CAST(s.total_liabilities AS VARCHAR), strftime(s.accounts_last_made, '%Y-%m-%d'), s.address, s.postcode] AS sv,
             [b.status, CAST(b.net_assets AS VARCHAR), CAST(b.turnover AS VARCHAR), CAST(b.total_assets AS VARCHAR),
              CAST(b.total_liabilities AS VARCHAR), strftime(b.accounts_last_made, '%Y-%m-%d'), b.address, b.postcode] AS bv
      FROM b JOIN stored_companies s USING (company)),
f AS (SELECT company, unnest(['status', 'net_assets', 'turnover', 'total_assets', 'total_liabilities',
                             'accounts_last_made', 'address', 'postcode']) AS field,
             unnest(sv) AS stored_value, unnest(bv) AS batch_value FROM j)
SELECT company, field, stored_value, batch_value FROM f WHERE stored_value IS DISTINCT FROM batch_value
"""

DIRECTORY_COMPLETION_SQL = f"""
WITH d AS (SELECT DISTINCT upper(outward) AS outward, upper(postcode) AS postcode
           FROM ({directory_jobs.FLATTEN_DIRECTORY_SQL})),
s AS (SELECT DISTINCT postcode FROM stored_companies WHERE postcode IS NOT NULL),
j AS (SELECT d.outward, d.postcode, s.postcode IS NOT NULL AS loaded FROM d LEFT JOIN s USING (postcode))
SELECT outward, count(*) AS postcodes, count(*) FILTER (WHERE loaded) AS loaded,
       count(*) FILTER (WHERE NOT loaded) AS pending,
       CAST(round_even(CAST(count(*) FILTER (WHERE loaded) AS DECIMAL(18,0)) * 100 / count(*), 2) AS DOUBLE) AS pct_loaded
FROM j GROUP BY outward
"""

INGEST_COMPANIES_SQL = f"""
WITH r AS ({_RECONCILED_SQL}),
n AS (SELECT * EXCLUDE (request_key, cycle, row_pos) FROM r
      WHERE company IS NOT NULL AND company NOT IN (SELECT company FROM stored_companies)
      QUALIFY row_number() OVER (PARTITION BY company ORDER BY request_key, cycle, row_pos) = 1)
SELECT * FROM stored_companies UNION ALL SELECT * FROM n
"""
