"""Jobs over captured pages: admission, extraction of tables, counts and folder links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfold.operators import crosscheck, feed
from postfold.plans.common import feed as read_feed
from postfold.plans.common import write_rejects
from postfold.sources import pages as P
from postfold.sources.tables import read_table
from postfold.workspace import Workspace


def listing_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.captures(listing_pages=read_table(spark, base_dir, "listing_pages"))


def folder_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.captures(folder_pages=read_table(spark, base_dir, "folder_pages"))


def scan_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """The usable capture of every listing and folder page, latest fetch winning; failures rejected."""
    ws = Workspace.new(spark, "scan_captures")
    caps = P.captures(read_table(spark, base_dir, "listing_pages"), read_table(spark, base_dir, "folder_pages"))
    write_rejects(ws, P.failed_fetches(caps))
    return P.scan_captures(caps)


def listing_rows_from(caps: DataFrame, ws: Workspace | None = None) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of the first table of each page's winning capture.

    With a workspace, the parsed output is staged there once, so rows and rejects are read
    from one parse of the pages.
    """
    winners = P.winning_captures(caps)
    parsed = P.keep_winners(P.parse_tables(P.usable(caps)), winners, ["capture_id", "row_pos"])
    if ws is not None:
        parsed = ws.stage(parsed, "parsed_tables")
    return P.listing_rows(parsed), P.table_rejects(parsed)


def counts_from(caps: DataFrame, ws: Workspace | None = None) -> tuple[DataFrame, DataFrame]:
    """(counts, rejects) read from the winning cycle-1 capture of each listing."""
    first = caps.where(F.col("cycle") == 1)
    winners = P.winning_captures(first)
    headings = P.keep_winners(P.parse_headings(P.usable(first)), winners, ["capture_id"])
    if ws is not None:
        headings = ws.stage(headings, "parsed_headings")
    counts = P.expected_counts(headings)
    return counts.select("request_key", "expected_count"), P.count_rejects(counts)


def feed_vs_captures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages of the listing feed against the captures they were cut from: rows and counts lost or altered."""
    ws = Workspace.new(spark, "feed_vs_captures")
    rows, pages = read_feed(spark, base_dir)
    caps = P.captures(listing_pages=read_table(spark, base_dir, "feed_captures"))
    captured, bad = listing_rows_from(caps, ws)
    write_rejects(ws, P.failed_fetches(caps), bad)
    headings = P.keep_winners(P.parse_headings(P.usable(caps)), P.winning_captures(caps), ["capture_id"])
    captured_pages = headings.select(P.request_key_of(F.col("url")).alias("request_key"), "cycle", F.col("heading").alias("header_text"))
    return crosscheck.feed_vs_captures(pages, feed.trim_edge_columns(rows, pages), captured_pages, feed.trim_captured(captured))


def extract_listing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Header and cell rows of every usable listing capture; pages without a table rejected."""
    ws = Workspace.new(spark, "extract_listing_rows")
    rows, bad = listing_rows_from(listing_captures(spark, base_dir), ws)
    write_rejects(ws, bad)
    return rows


def extract_expected_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing's advertised company count, from its cycle-1 capture; unreadable counts rejected."""
    ws = Workspace.new(spark, "extract_expected_counts")
    counts, bad = counts_from(listing_captures(spark, base_dir), ws)
    write_rejects(ws, bad)
    return counts


def folder_links_from(caps: DataFrame, ws: Workspace | None = None) -> DataFrame:
    """Anchors of the first 'folders' block of each folder page's winning capture.

    With a workspace, the pages are parsed once and the unreadable ones are rejected there.
    """
    winners = P.winning_captures(caps)
    parsed = P.keep_winners(P.parse_folder_links(P.usable(caps)), winners, ["capture_id", "link_pos"])
    if ws is not None:
        parsed = ws.stage(parsed, "parsed_folders")
        write_rejects(ws, P.folder_rejects(parsed))
    return parsed.where(F.col("link_pos").isNotNull()).select("src", "link_pos", "href", "text")


def extract_folder_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every anchor in the first folders block of each usable folder page, in document order."""
    return folder_links_from(folder_captures(spark, base_dir), Workspace.new(spark, "extract_folder_links"))


def capture_status_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Captures per source, UTC day and HTTP status, with the number of replayed rows."""
    caps = P.captures(read_table(spark, base_dir, "listing_pages"), read_table(spark, base_dir, "folder_pages"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / F.lit(86_400_000_000)).cast("int"))
    per_capture = caps.groupBy("source", day.alias("day"), "status", "capture_id").agg(F.count("*").alias("_rows"))
    return per_capture.groupBy("source", "day", "status").agg(
        F.count("*").alias("captures"), (F.sum("_rows") - F.count("*")).cast("bigint").alias("replayed_rows")
    )


# DuckDB statement of the capture summary above, over views named after the input tables.

CAPTURE_STATUS_SUMMARY_SQL = """
WITH c AS (SELECT 'listing' AS source, capture_id, status, fetched_at FROM listing_pages
           UNION ALL SELECT 'folder' AS source, capture_id, status, fetched_at FROM folder_pages)
SELECT source, CAST(to_timestamp(epoch_us(fetched_at) // 86400000000 * 86400) AT TIME ZONE 'UTC' AS DATE) AS day, status,
       count(DISTINCT capture_id) AS captures, count(*) - count(DISTINCT capture_id) AS replayed_rows
FROM c GROUP BY ALL
"""

SCAN_CAPTURES_SQL = """
WITH c AS (SELECT 'listing' AS source, url, cycle, capture_id, status, fetched_at, html FROM listing_pages
           UNION ALL SELECT 'folder' AS source, url, CAST(NULL AS INTEGER) AS cycle, capture_id, status, fetched_at, html
           FROM folder_pages)
SELECT source, url, cycle, capture_id, fetched_at, html FROM c
WHERE status = 200 AND html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source, url, cycle ORDER BY fetched_at DESC, capture_id DESC) = 1
"""
