"""Schemas of the input tables, the company record and the rejects table."""

from __future__ import annotations

from pyspark.sql import types as T

# The 33 columns of the company record, in stored order, with their Spark types.
COMPANY_FIELDS: list[tuple[str, T.DataType]] = [
    ("company", T.StringType()),
    ("status", T.StringType()),
    ("net_assets", T.LongType()),
    ("turnover", T.LongType()),
    ("name", T.StringType()),
    ("reg_no", T.StringType()),
    ("type", T.StringType()),
    ("size", T.StringType()),
    ("employees", T.StringType()),
    ("adversity", T.StringType()),
    ("accounts", T.StringType()),
    ("directors", T.StringType()),
    ("incorporation", T.DateType()),
    ("accounts_year_end", T.DateType()),
    ("accounts_due_by", T.DateType()),
    ("accounts_last_made", T.DateType()),
    ("website", T.StringType()),
    ("address", T.StringType()),
    ("county", T.StringType()),
    ("sic_code", T.StringType()),
    ("current_assets", T.LongType()),
    ("total_assets", T.LongType()),
    ("current_liabilities", T.LongType()),
    ("total_liabilities", T.LongType()),
    ("current_assets_perc", T.DoubleType()),
    ("fixed_assets_perc", T.DoubleType()),
    ("total_assets_perc", T.DoubleType()),
    ("net_assets_perc", T.DoubleType()),
    ("current_liabilities_perc", T.DoubleType()),
    ("long_term_liabilities_perc", T.DoubleType()),
    ("total_liabilities_perc", T.DoubleType()),
    ("turnover_perc", T.DoubleType()),
    ("postcode", T.StringType()),
]

COMPANY_COLUMNS: list[str] = [name for name, _ in COMPANY_FIELDS]
COMPANY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in COMPANY_FIELDS])

# Columns a listing header can map to: every company column except the derived postcode.
LISTING_COLUMNS: list[str] = COMPANY_COLUMNS[:-1]

# Column groups by the conversion they need.
MONEY_COLUMNS = [
    "net_assets", "turnover", "current_assets", "total_assets",
    "current_liabilities", "total_liabilities",
]
DATE_COLUMNS = ["incorporation", "accounts_year_end", "accounts_due_by", "accounts_last_made"]
PERCENT_COLUMNS = [
    "current_assets_perc", "fixed_assets_perc", "total_assets_perc", "net_assets_perc",
    "current_liabilities_perc", "long_term_liabilities_perc", "total_liabilities_perc",
    "turnover_perc",
]
CONVERTED_COLUMNS = set(MONEY_COLUMNS) | set(DATE_COLUMNS) | set(PERCENT_COLUMNS)
TEXT_COLUMNS = [c for c in LISTING_COLUMNS if c not in CONVERTED_COLUMNS and c not in ("company", "address")]

KEY_COLUMNS = ["request_key", "cycle", "row_pos"]

# Display header of each converted column, as the listing shows it.
DISPLAY_HEADERS = {
    "net_assets": "Net Assets",
    "turnover": "Turnover",
    "current_assets": "Current Assets",
    "total_assets": "Total Assets",
    "current_liabilities": "Current Liab.",
    "total_liabilities": "Total Liab.",
    "incorporation": "Incorporation",
    "accounts_year_end": "Acc. Year End",
    "accounts_due_by": "Acc. Due By",
    "accounts_last_made": "Acc. Last Made",
    "current_assets_perc": "Current Assets %",
    "fixed_assets_perc": "Fixed Assets %",
    "total_assets_perc": "Total Assets %",
    "net_assets_perc": "Net Assets %",
    "current_liabilities_perc": "Current Liab. %",
    "long_term_liabilities_perc": "Long Term Liab. %",
    "total_liabilities_perc": "Total Liab. %",
    "turnover_perc": "Turnover %",
}

REJECT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("cycle", T.IntegerType()),
    T.StructField("row_pos", T.IntegerType()),
    T.StructField("field", T.StringType()),
    T.StructField("raw_value", T.StringType()),
    T.StructField("reason", T.StringType()),
])

_TS = T.TimestampType()

_LISTING_CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("cycle", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", _TS),
    T.StructField("html", T.StringType()),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "folder_pages": T.StructType([
        T.StructField("capture_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", _TS),
        T.StructField("html", T.StringType()),
    ]),
    "listing_pages": _LISTING_CAPTURES,
    "feed_captures": _LISTING_CAPTURES,
    "directory_exports": T.StructType([
        T.StructField("export_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", _TS),
        T.StructField("body", T.StringType()),
    ]),
    "snapshot_pages": T.StructType([
        T.StructField("request_key", T.StringType()),
        T.StructField("cycle", T.IntegerType()),
        T.StructField("fetched_at", _TS),
        T.StructField("header_text", T.StringType()),
        T.StructField("sort_header", T.StringType()),
        T.StructField("sort_desc", T.BooleanType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
    ]),
    "snapshot_rows": T.StructType([
        T.StructField("request_key", T.StringType()),
        T.StructField("cycle", T.IntegerType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("cells", T.ArrayType(T.StringType())),
    ]),
    "stored_companies": COMPANY_SCHEMA,
    "company_loads": T.StructType([
        T.StructField("row_id", T.LongType()),
        T.StructField("request_key", T.StringType()),
        T.StructField("captured_at", _TS),
        *COMPANY_SCHEMA,
    ]),
    "run_captures": T.StructType([
        T.StructField("capture_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("cycle", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", _TS),
        T.StructField("html", T.StringType()),
    ]),
}
