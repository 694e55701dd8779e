"""Jobs over the listing feed (snapshot pages and rows): trimming, cleaning, reconciling.

Each job takes the session and the folder holding the input tables and returns its result
as a DataFrame. Jobs that can reject input write those rejects below the run's workspace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfold import rejects
from postfold.operators import clean, feed, reconcile, views
from postfold.plans.common import feed as read_feed
from postfold.plans.common import finish, write_rejects
from postfold.schema import KEY_COLUMNS, REJECT_SCHEMA
from postfold.sources.tables import read_table
from postfold.workspace import Workspace


def _trimmed(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    rows, pages = read_feed(spark, base_dir)
    return feed.trim_edge_columns(rows, pages), rows, pages


def trim_edge_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows paired with their page's headers, edge columns dropped; orphans rejected."""
    ws = Workspace.new(spark, "trim_edge_columns")
    rows, pages = read_feed(spark, base_dir)
    write_rejects(ws, feed.rows_without_page(rows, pages))
    return feed.trimmed_output(feed.trim_edge_columns(rows, pages))


def rename_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display headers of the feed and the stored column each maps to."""
    _, pages = read_feed(spark, base_dir)
    return feed.rename_headers(pages)


def header_layout_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each header layout of the feed, its use, and its missing and unknown headers."""
    _, pages = read_feed(spark, base_dir)
    return feed.header_layout_report(pages)


def null_placeholders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trimmed feed rows with empty and en-dash cells nulled."""
    trimmed, _, _ = _trimmed(spark, base_dir)
    return clean.null_placeholders(trimmed)


def _converted(spark: SparkSession, base_dir: str, job: str, op) -> DataFrame:
    ws = Workspace.new(spark, job)
    trimmed, _, _ = _trimmed(spark, base_dir)
    return finish(ws, op(trimmed))


def normalize_money(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six money columns in whole pounds."""
    return _converted(spark, base_dir, "normalize_money", clean.normalize_money)


def normalize_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four date columns as dates."""
    return _converted(spark, base_dir, "normalize_dates", clean.normalize_dates)


def normalize_percentages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight percentage columns as fractions."""
    return _converted(spark, base_dir, "normalize_percentages", clean.normalize_percentages)


def derive_postcode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The postcode written at the end of each row's Address cell."""
    return _converted(spark, base_dir, "derive_postcode", clean.derive_postcode)


def split_company_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Company name and address split out of the Company cell."""
    trimmed, _, _ = _trimmed(spark, base_dir)
    return clean.split_company_address(trimmed)


def union_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row aligned by header name into the 32 listing columns, raw text."""
    trimmed, _, _ = _trimmed(spark, base_dir)
    return feed.union_snapshots(trimmed)


def clean_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trimmed feed row as a typed company record; failed conversions rejected."""
    ws = Workspace.new(spark, "clean_listing")
    trimmed, _, _ = _trimmed(spark, base_dir)
    return finish(ws, clean.clean_listing(trimmed))


def quarantine_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rejects table of cleaning: every cell that was present but could not be read."""
    ws = Workspace.new(spark, "quarantine_failures")
    trimmed, _, _ = _trimmed(spark, base_dir)
    staged = ws.stage(clean.clean_listing(trimmed).select(rejects.REJECTS), "annotated")
    path = write_rejects(ws, rejects.explode(staged))
    return spark.read.schema(REJECT_SCHEMA).parquet(path)


def reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected cells per field: how many, how many distinct texts, how many listings."""
    rejected = quarantine_failures(spark, base_dir)
    return rejected.groupBy("field").agg(
        F.count("*").alias("rejects"),
        F.count_distinct("raw_value").alias("distinct_values"),
        F.count_distinct("source").alias("listings"),
    )


def skip_empty_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings whose advertised count is positive."""
    _, pages = read_feed(spark, base_dir)
    return feed.skip_empty_listings(feed.expected_counts(pages))


def dedup_first_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing, the first row of every raw Company cell."""
    trimmed, _, _ = _trimmed(spark, base_dir)
    return reconcile.dedup_first_seen(trimmed)


def snapshot_cutoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing and cycle: new companies, companies seen before, whether the cycle is read."""
    trimmed, _, pages = _trimmed(spark, base_dir)
    return reconcile.snapshot_cutoff(pages, reconcile.dedup_first_seen(trimmed), feed.expected_counts(pages))


def reconciled(spark: SparkSession, base_dir: str, ws: Workspace, cap: int = reconcile.DEFAULT_CAP) -> DataFrame:
    """Reconciled, cleaned rows staged in ``ws``; cell and count rejects written there."""
    rows, pages = read_feed(spark, base_dir)
    counts = feed.expected_counts(pages)
    annotated = reconcile.reconcile_snapshots(feed.trim_edge_columns(rows, pages, cap), counts, cap)
    return finish(ws, annotated, "reconciled", extra_rejects=(feed.count_rejects(counts),))


def reconciled_rows(spark: SparkSession, base_dir: str, cap: int = reconcile.DEFAULT_CAP) -> DataFrame:
    """Reconciled, cleaned rows as a lazy plan, for reports that only read them."""
    rows, pages = read_feed(spark, base_dir)
    return rejects.strip(reconcile.reconcile_snapshots(feed.trim_edge_columns(rows, pages, cap), feed.expected_counts(pages), cap))


def staged_rows(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """These columns of the reconciled rows, written once for reports that read them several times."""
    return Workspace.new(spark, "reconciled").stage(reconciled_rows(spark, base_dir).select(*columns), "rows")


def reconcile_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """One cleaned row per distinct company of each listing, up to the count or the cap.

    Writes the rejects and, as a second output, the coverage report of the same rows.
    """
    ws = Workspace.new(spark, "reconcile_snapshots")
    kept = reconciled(spark, base_dir, ws)
    rows, pages = read_feed(spark, base_dir)
    reconcile.coverage_report(pages, rows, feed.expected_counts(pages), kept).write.parquet(ws.table("coverage"))
    return kept


def coverage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing: cycles used, companies kept, advertised count, coverage percentage."""
    ws = Workspace.new(spark, "coverage_report")
    rows, pages = read_feed(spark, base_dir)
    kept = reconciled(spark, base_dir, ws)
    return reconcile.coverage_report(pages, rows, feed.expected_counts(pages), kept)


def recapture_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings to capture again: short of their count, or with no readable count."""
    report = coverage_report(spark, base_dir)
    reason = F.when(F.col("expected_count").isNull(), F.lit("no_count")).when(
        F.col("coverage_pct") < 100, F.lit("short")
    )
    return report.select(
        "request_key",
        reason.alias("reason"),
        F.when(reason == "short", F.col("expected_count") - F.col("extracted")).cast("bigint").alias("missing"),
    ).where(F.col("reason").isNotNull())


def sorted_listing_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 25 rows of each reconciled listing sorted by net assets, largest first."""
    return reconcile.sorted_listing_page(reconciled_rows(spark, base_dir))


def sort_column_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """New companies revealed per sorted view, by sort header and direction."""
    trimmed, _, pages = _trimmed(spark, base_dir)
    return reconcile.sort_column_yield(pages, reconcile.dedup_first_seen(trimmed))


def sorted_view_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Few sorted views per listing that together show all its companies, to capture next time."""
    trimmed, _, pages = _trimmed(spark, base_dir)
    return views.sorted_view_plan(pages, trimmed)


def listing_size_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many companies each listing holds, estimated from the overlap of its views."""
    trimmed, _, pages = _trimmed(spark, base_dir)
    return views.listing_size_estimate(pages, trimmed, feed.expected_counts(pages))


def departed_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored companies that the complete listing of their postcode no longer shows."""
    trimmed, _, _ = _trimmed(spark, base_dir)
    cleaned = rejects.strip(clean.clean_listing(trimmed)).select("request_key", "company")
    return views.departed_companies(read_table(spark, base_dir, "stored_companies"), coverage_report(spark, base_dir), cleaned)


def stamp_requested_postcode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-postcode listing rows with the requested postcode, and whether the address agrees."""
    rows = reconciled_rows(spark, base_dir).where(F.col("request_key").contains("-"))
    return rows.select(
        *KEY_COLUMNS,
        "company",
        F.col("request_key").alias("postcode"),
        F.col("postcode").alias("address_postcode"),
        F.coalesce(F.col("postcode") == F.col("request_key"), F.lit(False)).alias("agrees"),
    )


# DuckDB statements of the feed jobs above, over views named after the input tables.

_PAGES_SQL = "SELECT DISTINCT ON (request_key, cycle) * FROM snapshot_pages"

_COUNT_SQL = "TRY_CAST(NULLIF(regexp_replace(split_part(trim(header_text), ' ', 1), '[^0-9]', '', 'g'), '') AS BIGINT)"

_COUNTS_SQL = f"SELECT request_key, {_COUNT_SQL} AS expected_count FROM ({_PAGES_SQL}) WHERE cycle = 1"

TRIM_EDGE_COLUMNS_SQL = f"""
WITH p AS ({_PAGES_SQL}),
r AS (SELECT DISTINCT ON (request_key, cycle, row_pos) * FROM snapshot_rows)
SELECT r.request_key, r.cycle, r.row_pos, p.headers[2:len(p.headers) - 1] AS headers,
       list_transform(range(2, len(p.headers)), lambda i: r.cells[i]) AS cells
FROM r JOIN p USING (request_key, cycle)
"""

_HEADER_COLUMN_SQL = """CASE WHEN m IN ('company', 'status', 'net_assets', 'turnover', 'name', 'reg_no', 'type', 'size',
  'employees', 'adversity', 'accounts', 'directors', 'incorporation', 'accounts_year_end', 'accounts_due_by',
  'accounts_last_made', 'website', 'address', 'county', 'sic_code', 'current_assets', 'total_assets',
  'current_liabilities', 'total_liabilities', 'current_assets_perc', 'fixed_assets_perc', 'total_assets_perc',
  'net_assets_perc', 'current_liabilities_perc', 'long_term_liabilities_perc', 'total_liabilities_perc',
  'turnover_perc') THEN m END"""

RENAME_HEADERS_SQL = f"""
WITH h AS (SELECT DISTINCT request_key, cycle, unnest(headers[2:len(headers) - 1]) AS header FROM ({_PAGES_SQL})),
c AS (SELECT header, count(*) AS pages FROM h GROUP BY header),
m AS (SELECT header, pages, replace(trim(regexp_replace(replace(replace(replace(replace(lower(header), 'acc.', 'accounts'),
        'liab.', 'liabilities'), '%', 'perc'), '.', ''), '\\s+', ' ', 'g')), ' ', '_') AS m FROM c)
SELECT header, {_HEADER_COLUMN_SQL} AS column_name, pages FROM m
"""

SKIP_EMPTY_LISTINGS_SQL = f"""
SELECT request_key, expected_count FROM ({_COUNTS_SQL}) WHERE expected_count > 0
"""

_COMPANY_CELLS_SQL = f"""
SELECT request_key, cycle, row_pos, cells[list_position(headers, 'Company')] AS company_raw FROM ({TRIM_EDGE_COLUMNS_SQL})
"""

DEDUP_FIRST_SEEN_SQL = f"""
SELECT request_key, company_raw, cycle, row_pos FROM ({_COMPANY_CELLS_SQL})
WHERE company_raw IS NOT NULL AND company_raw NOT IN ('', '–')
QUALIFY row_number() OVER (PARTITION BY request_key, company_raw ORDER BY cycle, row_pos) = 1
"""

SNAPSHOT_CUTOFF_SQL = f"""
WITH l AS ({SKIP_EMPTY_LISTINGS_SQL}),
cyc AS (SELECT DISTINCT request_key, cycle FROM snapshot_pages WHERE cycle <= 50 AND request_key IN (SELECT request_key FROM l)),
n AS (SELECT request_key, cycle, count(*) AS new_companies FROM ({DEDUP_FIRST_SEEN_SQL}) GROUP BY ALL),
j AS (SELECT cyc.request_key, cyc.cycle, coalesce(n.new_companies, 0) AS new_companies FROM cyc LEFT JOIN n USING (request_key, cycle)),
w AS (SELECT *, coalesce(sum(new_companies) OVER (PARTITION BY request_key ORDER BY cycle
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seen_before FROM j)
SELECT w.request_key, w.cycle, CAST(new_companies AS BIGINT) AS new_companies, CAST(seen_before AS BIGINT) AS seen_before,
       seen_before < l.expected_count AS kept
FROM w JOIN l USING (request_key)
"""

_KEPT_SQL = f"""
WITH l AS ({SKIP_EMPTY_LISTINGS_SQL}),
f AS (SELECT request_key, company_raw, cycle, row_pos FROM ({_COMPANY_CELLS_SQL})
      WHERE cycle <= 50 AND company_raw IS NOT NULL AND company_raw NOT IN ('', '–')
        AND request_key IN (SELECT request_key FROM l)
      QUALIFY row_number() OVER (PARTITION BY request_key, company_raw ORDER BY cycle, row_pos) = 1),
pc AS (SELECT request_key, cycle, count(*) AS n FROM f GROUP BY ALL),
sb AS (SELECT pc.*, coalesce(sum(n) OVER (PARTITION BY request_key ORDER BY cycle
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seen_before, l.expected_count
       FROM pc JOIN l USING (request_key))
SELECT request_key, cycle, n FROM sb WHERE seen_before < expected_count
"""

COVERAGE_REPORT_SQL = f"""
WITH k AS ({_KEPT_SQL}),
rd AS (SELECT request_key, count(*) AS cycles FROM ({SNAPSHOT_CUTOFF_SQL}) WHERE kept GROUP BY request_key),
rec AS (SELECT request_key, sum(n) AS extracted FROM k GROUP BY request_key),
keys AS (SELECT request_key FROM snapshot_pages UNION SELECT request_key FROM snapshot_rows),
c AS ({_COUNTS_SQL})
SELECT keys.request_key, CAST(coalesce(cycles, 0) AS INTEGER) AS cycles, CAST(coalesce(extracted, 0) AS BIGINT) AS extracted,
       c.expected_count,
       CASE WHEN c.expected_count > 0 THEN round_even(100.0 * coalesce(extracted, 0) / c.expected_count, 2) END AS coverage_pct
FROM keys LEFT JOIN c USING (request_key) LEFT JOIN rd USING (request_key) LEFT JOIN rec USING (request_key)
"""

SORT_COLUMN_YIELD_SQL = f"""
WITH v AS (SELECT request_key, cycle, sort_header, sort_desc FROM ({_PAGES_SQL}) WHERE cycle BETWEEN 2 AND 50),
n AS (SELECT request_key, cycle, count(*) AS new_companies FROM ({DEDUP_FIRST_SEEN_SQL}) GROUP BY ALL)
SELECT sort_header, sort_desc, count(*) AS pages, CAST(coalesce(sum(new_companies), 0) AS BIGINT) AS new_companies,
       CAST(coalesce(sum(new_companies), 0) AS DOUBLE) / count(*) AS avg_new
FROM v LEFT JOIN n USING (request_key, cycle) GROUP BY sort_header, sort_desc
"""

_NULLED_SQL = f"""
SELECT request_key, cycle, row_pos, headers,
       list_transform(cells, lambda c: CASE WHEN c = '' OR c = '–' THEN NULL ELSE c END) AS cells
FROM ({TRIM_EDGE_COLUMNS_SQL})
"""

NULL_PLACEHOLDERS_SQL = _NULLED_SQL


def _named_cell(name: str) -> str:
    return f"cells[list_position(headers, '{name}')]"


def _money_sql(cell: str) -> str:
    number = f"TRY_CAST(regexp_replace({cell}, '[^0-9.\\-]', '', 'g') AS DECIMAL(24,6))"
    suffix = f"lower(regexp_replace({cell}, '[^A-Za-z]', '', 'g'))"
    factor = f"CASE {suffix} WHEN '' THEN 1 WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 END"
    return f"TRY_CAST(trunc({number} * CAST({factor} AS DECIMAL(7,0))) AS BIGINT)"


def _date_sql(cell: str) -> str:
    t = f"trim(regexp_replace({cell}, ' +', ' ', 'g'))"
    month = f"split_part({t}, ' ', 2)"
    normal = f"split_part({t}, ' ', 1) || ' ' || upper({month}[1]) || lower({month}[2:]) || ' ' || split_part({t}, ' ', 3)"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}') "
            f"THEN CAST(try_strptime({normal}, '%d %b %Y') AS DATE) END")


def _percent_sql(cell: str) -> str:
    number = f"TRY_CAST(regexp_replace({cell}, '[^0-9.\\-]', '', 'g') AS DECIMAL(24,8))"
    return f"CAST(round_even({number} * 0.01, 4) AS DOUBLE)"


_MONEY = [("net_assets", "Net Assets"), ("turnover", "Turnover"), ("current_assets", "Current Assets"),
          ("total_assets", "Total Assets"), ("current_liabilities", "Current Liab."), ("total_liabilities", "Total Liab.")]
_DATES = [("incorporation", "Incorporation"), ("accounts_year_end", "Acc. Year End"),
          ("accounts_due_by", "Acc. Due By"), ("accounts_last_made", "Acc. Last Made")]
_PERCENTS = [("current_assets_perc", "Current Assets %"), ("fixed_assets_perc", "Fixed Assets %"),
             ("total_assets_perc", "Total Assets %"), ("net_assets_perc", "Net Assets %"),
             ("current_liabilities_perc", "Current Liab. %"), ("long_term_liabilities_perc", "Long Term Liab. %"),
             ("total_liabilities_perc", "Total Liab. %"), ("turnover_perc", "Turnover %")]

NORMALIZE_MONEY_SQL = "SELECT request_key, cycle, row_pos, " + ", ".join(
    f"{_money_sql(_named_cell(h))} AS {c}" for c, h in _MONEY) + f" FROM ({_NULLED_SQL})"

NORMALIZE_DATES_SQL = "SELECT request_key, cycle, row_pos, " + ", ".join(
    f"{_date_sql(_named_cell(h))} AS {c}" for c, h in _DATES) + f" FROM ({_NULLED_SQL})"

NORMALIZE_PERCENTAGES_SQL = "SELECT request_key, cycle, row_pos, " + ", ".join(
    f"{_percent_sql(_named_cell(h))} AS {c}" for c, h in _PERCENTS) + f" FROM ({_NULLED_SQL})"

_ADDRESS_WORDS = f"string_split_regex(trim({_named_cell('Address')}), ' +')"

DERIVE_POSTCODE_SQL = f"""
SELECT request_key, cycle, row_pos,
       CASE WHEN len(w) >= 2 THEN upper(w[len(w) - 1] || '-' || w[len(w)]) END AS postcode
FROM (SELECT request_key, cycle, row_pos, {_ADDRESS_WORDS} AS w FROM ({_NULLED_SQL}))
"""

SPLIT_COMPANY_ADDRESS_SQL = f"""
SELECT request_key, cycle, row_pos,
       CASE WHEN strpos(c, '  ') > 0 THEN c[1:strpos(c, '  ') - 1] ELSE c END AS company,
       CASE WHEN strpos(c, '  ') > 0 THEN c[strpos(c, '  ') + 2:] ELSE a END AS address
FROM (SELECT request_key, cycle, row_pos, {_named_cell('Company')} AS c, {_named_cell('Address')} AS a FROM ({_NULLED_SQL}))
"""

RECAPTURE_WORKLIST_SQL = f"""
SELECT request_key,
       CASE WHEN expected_count IS NULL THEN 'no_count' ELSE 'short' END AS reason,
       CASE WHEN expected_count IS NULL THEN NULL ELSE expected_count - extracted END AS missing
FROM ({COVERAGE_REPORT_SQL})
WHERE expected_count IS NULL OR coverage_pct < 100
"""

_STORED_LISTING_COLUMNS = (
    "'company', 'status', 'net_assets', 'turnover', 'name', 'reg_no', 'type', 'size', 'employees', 'adversity', "
    "'accounts', 'directors', 'incorporation', 'accounts_year_end', 'accounts_due_by', 'accounts_last_made', "
    "'website', 'address', 'county', 'sic_code', 'current_assets', 'total_assets', 'current_liabilities', "
    "'total_liabilities', 'current_assets_perc', 'fixed_assets_perc', 'total_assets_perc', 'net_assets_perc', "
    "'current_liabilities_perc', 'long_term_liabilities_perc', 'total_liabilities_perc', 'turnover_perc'"
)


def _mapped_sql(h: str) -> str:
    m = (f"replace(trim(regexp_replace(replace(replace(replace(replace(lower({h}), 'acc.', 'accounts'), "
         f"'liab.', 'liabilities'), '%', 'perc'), '.', ''), '\\s+', ' ', 'g')), ' ', '_')")
    return f"CASE WHEN {m} IN ({_STORED_LISTING_COLUMNS}) THEN {m} END"


_TEXT = ["status", "name", "reg_no", "type", "size", "employees", "adversity", "accounts", "directors",
         "website", "county", "sic_code"]


def _mapped_cell(column: str) -> str:
    return f"cells[list_position(cols, '{column}')]"


def _with_columns_sql(source: str) -> str:
    return f"SELECT *, list_transform(headers, lambda h: {_mapped_sql('h')}) AS cols FROM ({source})"


UNION_SNAPSHOTS_SQL = "SELECT request_key, cycle, row_pos, " + ", ".join(
    f"{_mapped_cell(c)} AS {c}" for c in [x.strip(" '") for x in _STORED_LISTING_COLUMNS.split(",")]
) + f" FROM ({_with_columns_sql(TRIM_EDGE_COLUMNS_SQL)})"


def _clean_sql(source: str) -> str:
    """Company records from trimmed rows (request_key, cycle, row_pos, headers, cells)."""
    values = {c: _mapped_cell(c) for c in _TEXT}
    values.update({c: _money_sql(_mapped_cell(c)) for c, _ in _MONEY})
    values.update({c: _date_sql(_mapped_cell(c)) for c, _ in _DATES})
    values.update({c: _percent_sql(_mapped_cell(c)) for c, _ in _PERCENTS})
    comp, addr = _mapped_cell("company"), _mapped_cell("address")
    values["company"] = f"CASE WHEN strpos({comp}, '  ') > 0 THEN {comp}[1:strpos({comp}, '  ') - 1] ELSE {comp} END"
    values["address"] = f"CASE WHEN strpos({comp}, '  ') > 0 THEN {comp}[strpos({comp}, '  ') + 2:] ELSE {addr} END"
    words = f"string_split_regex(trim({addr}), ' +')"
    values["postcode"] = f"CASE WHEN len({words}) >= 2 THEN upper({words}[len({words}) - 1] || '-' || {words}[len({words})]) END"
    order = ["company", "status", "net_assets", "turnover", "name", "reg_no", "type", "size", "employees",
             "adversity", "accounts", "directors", "incorporation", "accounts_year_end", "accounts_due_by",
             "accounts_last_made", "website", "address", "county", "sic_code", "current_assets", "total_assets",
             "current_liabilities", "total_liabilities", "current_assets_perc", "fixed_assets_perc",
             "total_assets_perc", "net_assets_perc", "current_liabilities_perc", "long_term_liabilities_perc",
             "total_liabilities_perc", "turnover_perc", "postcode"]
    nulled = f"""SELECT request_key, cycle, row_pos, headers,
        list_transform(cells, lambda c: CASE WHEN c = '' OR c = '–' THEN NULL ELSE c END) AS cells FROM ({source})"""
    return "SELECT request_key, cycle, row_pos, " + ", ".join(f"{values[c]} AS {c}" for c in order) + (
        f" FROM ({_with_columns_sql(nulled)})"
    )


CLEAN_LISTING_SQL = _clean_sql(TRIM_EDGE_COLUMNS_SQL)

_KEPT_ROWS_SQL = f"""
WITH l AS ({SKIP_EMPTY_LISTINGS_SQL}),
t AS (SELECT *, cells[list_position(headers, 'Company')] AS company_raw FROM ({TRIM_EDGE_COLUMNS_SQL})),
f AS (SELECT t.*, l.expected_count FROM t JOIN l USING (request_key)
      WHERE cycle <= 50 AND company_raw IS NOT NULL AND company_raw NOT IN ('', '–')
      QUALIFY row_number() OVER (PARTITION BY request_key, company_raw ORDER BY cycle, row_pos) = 1),
s AS (SELECT f.*, count(*) OVER (PARTITION BY request_key ORDER BY cycle
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before FROM f)
SELECT request_key, cycle, row_pos, headers, cells FROM s WHERE coalesce(seen_before, 0) < expected_count
"""

RECONCILE_SNAPSHOTS_SQL = _clean_sql(_KEPT_ROWS_SQL)

STAMP_REQUESTED_POSTCODE_SQL = f"""
SELECT request_key, cycle, row_pos, company, request_key AS postcode, postcode AS address_postcode,
       coalesce(postcode = request_key, false) AS agrees
FROM ({RECONCILE_SNAPSHOTS_SQL}) WHERE contains(request_key, '-')
"""

SORTED_LISTING_PAGE_SQL = f"""
SELECT request_key, CAST(rank AS INTEGER) AS rank, company, net_assets, cycle, row_pos FROM (
  SELECT *, row_number() OVER (PARTITION BY request_key ORDER BY net_assets DESC NULLS LAST, company, cycle, row_pos) AS rank
  FROM ({RECONCILE_SNAPSHOTS_SQL}))
WHERE rank <= 25
"""


def _reject_cases_sql() -> str:
    """One row per (row, field) whose cell was present but could not be converted."""
    parts = []
    for column, _ in _MONEY:
        parts.append((column, _mapped_cell(column), _money_sql(_mapped_cell(column))))
    for column, _ in _DATES:
        parts.append((column, _mapped_cell(column), _date_sql(_mapped_cell(column))))
    for column, _ in _PERCENTS:
        parts.append((column, _mapped_cell(column), _percent_sql(_mapped_cell(column))))
    addr = _mapped_cell("address")
    parts.append(("postcode", addr, f"CASE WHEN len(string_split_regex(trim({addr}), ' +')) >= 2 THEN 1 END"))
    nulled = f"""SELECT request_key, cycle, row_pos, headers,
        list_transform(cells, lambda c: CASE WHEN c = '' OR c = '–' THEN NULL ELSE c END) AS cells
        FROM ({TRIM_EDGE_COLUMNS_SQL})"""
    source = _with_columns_sql(nulled)
    selects = [
        f"SELECT request_key AS source, '{field}' AS field, {raw} AS raw_value FROM ({source}) "
        f"WHERE {raw} IS NOT NULL AND ({value}) IS NULL"
        for field, raw, value in parts
    ]
    return " UNION ALL ".join(selects)


REJECT_SUMMARY_SQL = f"""
SELECT field, count(*) AS rejects, count(DISTINCT raw_value) AS distinct_values, count(DISTINCT source) AS listings
FROM ({_reject_cases_sql()}) GROUP BY field
"""

HEADER_LAYOUT_REPORT_SQL = f"""
WITH p AS ({_PAGES_SQL}),
l AS (SELECT headers, count(*) AS pages, count(DISTINCT request_key) AS listings FROM p GROUP BY headers),
m AS (SELECT coalesce(list(header), []) AS mapped FROM ({RENAME_HEADERS_SQL}) WHERE column_name IS NOT NULL)
SELECT headers, pages, listings,
       list_sort(list_filter(mapped, lambda h: NOT list_contains(headers, h))) AS missing,
       list_sort(list_filter(headers[2:len(headers) - 1], lambda h: ({_mapped_sql('h')}) IS NULL)) AS unmapped
FROM l, m
"""

LISTING_SIZE_ESTIMATE_SQL = f"""
WITH s AS (SELECT request_key, company_raw, count(DISTINCT cycle) AS times FROM ({_COMPANY_CELLS_SQL})
           WHERE company_raw IS NOT NULL AND company_raw NOT IN ('', '–') GROUP BY ALL),
t AS (SELECT request_key, count(*) AS seen, count(*) FILTER (times = 1) AS once, count(*) FILTER (times = 2) AS twice FROM s GROUP BY ALL),
v AS (SELECT request_key, count(DISTINCT cycle) AS views FROM snapshot_pages GROUP BY ALL),
j AS (SELECT request_key, c.expected_count, views, coalesce(seen, 0) AS seen, coalesce(once, 0) AS once, coalesce(twice, 0) AS twice
      FROM v LEFT JOIN t USING (request_key) LEFT JOIN ({_COUNTS_SQL}) c USING (request_key))
SELECT *, seen + (views - 1) / views * (once * (once - 1)) / (2 * (twice + 1)) AS estimate FROM j
"""

DEPARTED_COMPANIES_SQL = f"""
WITH shown AS (SELECT DISTINCT request_key, company FROM ({CLEAN_LISTING_SQL}) WHERE company IS NOT NULL AND contains(request_key, '-')),
complete AS (SELECT request_key FROM ({COVERAGE_REPORT_SQL}) WHERE contains(request_key, '-') AND extracted >= expected_count)
SELECT company, postcode, coalesce((SELECT list(request_key ORDER BY request_key) FROM shown s WHERE s.company = c.company), []) AS moved_to
FROM stored_companies c WHERE postcode IN (SELECT request_key FROM complete)
AND NOT EXISTS (SELECT 1 FROM shown s WHERE s.company = c.company AND s.request_key = c.postcode)
"""
