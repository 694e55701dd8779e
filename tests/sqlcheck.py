"""Compare a Spark job with a DuckDB statement of the same result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["folder_pages", "directory_exports", "listing_pages", "snapshot_pages", "snapshot_rows", "stored_companies", "company_loads", "run_captures"]


def duck(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int | float):
        return round(float(v), 6)
    return v


def rows_of(records, cols) -> Counter:
    return Counter(tuple(_norm(r[c] if isinstance(r, dict) else r[i]) for i, c in enumerate(cols)) for r in records)


def assert_same(spark_df, base_dir: str, sql: str) -> None:
    cols, expected = duck(base_dir, sql)
    got = spark_df.select(*cols).collect()
    got_rows = Counter(tuple(_norm(r[c]) for c in cols) for r in got)
    want_rows = Counter(tuple(_norm(v) for v in row) for row in expected)
    missing = want_rows - got_rows
    extra = got_rows - want_rows
    assert not missing and not extra, (
        f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )
