"""Jobs over repeated loads and over all captures of a page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfold import rejects
from postfold.operators import history
from postfold.operators.history import FIELDS
from postfold.plans.common import write_rejects
from postfold.sources import pages as P
from postfold.sources.tables import read_table
from postfold.workspace import Workspace


def company_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every company's field values over time, as periods without a change."""
    return history.company_history(read_table(spark, base_dir, "company_loads"))


def renamed_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firms that loads or the company table know under several names."""
    return history.renamed_companies(read_table(spark, base_dir, "company_loads"), read_table(spark, base_dir, "stored_companies"))


def accounts_deadlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every accounts deadline that loaded companies have shown, and whether it was met."""
    return history.accounts_deadlines(read_table(spark, base_dir, "company_loads"))


def companies_by_number(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Write a company table keyed on the registration number; rows without a company or number are rejected.

    ``table_path`` must not exist yet.
    """
    ws = Workspace.new(spark, "companies_by_number", companies=table_path)
    loads, companies = read_table(spark, base_dir, "company_loads"), read_table(spark, base_dir, "stored_companies")
    for table, source, copies in ((loads, F.col("request_key"), ["row_id"]), (companies, F.lit("stored_companies"), None)):
        lacking = F.when(F.col("company").isNull(), "company").when(F.col("reg_no").isNull(), "reg_no")
        bad = table.where(lacking.isNotNull()).dropDuplicates(copies)
        write_rejects(ws, rejects.from_rows(bad, source, None, None, lacking, F.coalesce("company", "reg_no"), "no company name or number"))
    return ws.stage(history.companies_by_number(loads, companies), "companies")


def refresh_company_table(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Write the company table anew with the newest loaded values; loaded rows without a company are rejected.

    ``table_path`` must not exist yet, so the table that is read stays whole if the job stops.
    """
    ws = Workspace.new(spark, "refresh_company_table")
    loads = read_table(spark, base_dir, "company_loads")
    nameless = loads.where(F.col("company").isNull()).dropDuplicates(["row_id"])
    write_rejects(ws, rejects.from_rows(nameless, F.col("request_key"), None, None, "company", F.col("reg_no"), F.lit("no company name")))
    table_path = table_path or ws.table("companies")
    table = history.refreshed_companies(loads, read_table(spark, base_dir, "stored_companies"))
    table.write.mode("errorifexists").parquet(table_path)
    return spark.read.schema(table.schema).parquet(table_path)


def refetch_plan(spark: SparkSession, base_dir: str, as_of: str = "2026-10-16") -> DataFrame:
    """Listing and folder pages that still lack a usable capture after their last failure."""
    known = P.captures(read_table(spark, base_dir, "listing_pages"), read_table(spark, base_dir, "folder_pages"))
    return history.refetch_plan(known.unionByName(read_table(spark, base_dir, "run_captures")), as_of)


# DuckDB statements of the jobs above, over views named after the input tables.

_NEWEST = "QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY captured_at DESC, row_id DESC) = 1"
_DAY = "CAST({} AT TIME ZONE 'UTC' AS DATE)"
_VALUES = ", ".join(FIELDS)

COMPANY_HISTORY_SQL = f"""
WITH daily AS (SELECT *, {_DAY.format('captured_at')} AS day FROM company_loads WHERE company IS NOT NULL
               {_NEWEST.format(key="company, " + _DAY.format('captured_at'))}),
compared AS (SELECT *, row_number() OVER w = 1 AS opens, lag(day) OVER w AS day_before, max(day) OVER (PARTITION BY company) AS last_day,
             list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in FIELDS)}], lambda x: x IS NOT NULL) AS differing
             FROM daily WINDOW w AS (PARTITION BY company ORDER BY day))
SELECT company, day AS valid_from, coalesce(lead(day_before) OVER w, last_day) AS last_seen, lead(day) OVER w AS valid_to,
       CASE WHEN opens THEN [] ELSE differing END AS changed, {_VALUES}
FROM compared WHERE opens OR len(differing) > 0 WINDOW w AS (PARTITION BY company ORDER BY day)
"""

RENAMED_COMPANIES_SQL = f"""
WITH seen AS (SELECT reg_no, company, false AS stored, captured_at, row_id FROM company_loads
              UNION ALL SELECT reg_no, company, true, NULL, NULL FROM stored_companies),
filled AS (SELECT * REPLACE (CASE WHEN regexp_full_match(reg_no, '[0-9]{{1,7}}') THEN lpad(reg_no, 8, '0') ELSE reg_no END AS reg_no)
           FROM seen WHERE reg_no IS NOT NULL AND company IS NOT NULL),
newest AS (SELECT reg_no, company AS newest_name FROM filled WHERE captured_at IS NOT NULL {_NEWEST.format(key="reg_no")})
SELECT reg_no, company, bool_or(stored) AS stored, {_DAY.format('min(captured_at)')} AS first_seen, {_DAY.format('max(captured_at)')} AS last_seen,
       company = any_value(newest_name) AS latest
FROM filled LEFT JOIN newest USING (reg_no) GROUP BY reg_no, company
QUALIFY count(*) OVER (PARTITION BY reg_no) > 1
"""

ACCOUNTS_DEADLINES_SQL = f"""
WITH daily AS (SELECT company, accounts_due_by AS due, status, {_DAY.format('captured_at')} AS day FROM company_loads WHERE company IS NOT NULL
               {_NEWEST.format(key="company, " + _DAY.format('captured_at'))}),
shown AS (SELECT company, due, min(day) AS first_shown, max(day) AS last_shown FROM daily WHERE due IS NOT NULL GROUP BY company, due)
SELECT s.company, s.due AS accounts_due_by, first_shown, last_shown,
       (SELECT arg_max_null(d.status, d.day) FROM daily d WHERE d.company = s.company AND d.day <= s.due) AS status_on_day,
       CASE WHEN last_shown > s.due THEN 'missed'
            WHEN EXISTS (SELECT 1 FROM daily d WHERE d.company = s.company AND d.day > first_shown AND d.day <= s.due AND d.due > s.due) THEN 'met'
            ELSE 'unknown' END AS outcome
FROM shown s
"""

_FULL_NUMBER = "CASE WHEN regexp_full_match(reg_no, '[0-9]{1,7}') THEN lpad(reg_no, 8, '0') ELSE reg_no END"

COMPANIES_BY_NUMBER_SQL = f"""
WITH seen AS (SELECT company, {_VALUES}, captured_at, row_id FROM company_loads
              UNION ALL SELECT company, {_VALUES}, NULL, NULL FROM stored_companies),
filled AS (SELECT * REPLACE ({_FULL_NUMBER} AS reg_no) FROM seen WHERE reg_no IS NOT NULL AND company IS NOT NULL),
names AS (SELECT reg_no, list_sort(list(DISTINCT company)) AS names FROM filled GROUP BY reg_no),
best AS (SELECT * FROM filled QUALIFY row_number() OVER (PARTITION BY reg_no ORDER BY captured_at DESC NULLS LAST, row_id DESC NULLS LAST, company) = 1)
SELECT company, {_VALUES}, list_filter(names, lambda n: n <> company) AS other_names FROM best JOIN names USING (reg_no)
"""

REFRESH_COMPANY_TABLE_SQL = f"""
WITH newest AS (SELECT company, {_VALUES} FROM company_loads WHERE company IS NOT NULL {_NEWEST.format(key="company")})
SELECT * FROM newest UNION ALL SELECT company, {_VALUES} FROM stored_companies WHERE company NOT IN (SELECT company FROM newest)
"""

REFETCH_PLAN_SQL = """
WITH c AS (SELECT 'listing' AS source, url, cycle, capture_id, status, fetched_at, html FROM listing_pages
           UNION SELECT 'folder', url, NULL, capture_id, status, fetched_at, html FROM folder_pages
           UNION SELECT source, url, cycle, capture_id, status, fetched_at, html FROM run_captures),
judged AS (SELECT *, CASE WHEN status <> 200 THEN 'http' WHEN html IS NULL THEN 'no_body'
                          WHEN source = 'listing' AND NOT contains(html, '<table') AND NOT contains(html, 'explorer-header') THEN 'challenge' END AS kind,
           row_number() OVER (PARTITION BY source, url, cycle ORDER BY fetched_at, capture_id) AS nth FROM c),
marked AS (SELECT *, max(CASE WHEN kind IS NULL THEN nth END) OVER (PARTITION BY source, url, cycle) AS usable,
           max(CASE WHEN kind IS NULL THEN fetched_at END) OVER (PARTITION BY source, url, cycle) AS last_usable_at FROM judged)
SELECT source, url, cycle, arg_max(kind, nth) AS kind, arg_max(status, nth) AS status, count(*) AS failures, min(fetched_at) AS failed_since,
       date_diff('day', CAST(min(fetched_at) AT TIME ZONE 'UTC' AS DATE), DATE '2026-10-16') AS age_days, any_value(last_usable_at) AS last_usable_at
FROM marked WHERE nth > coalesce(usable, 0) GROUP BY source, url, cycle
"""
