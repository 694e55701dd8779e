"""Streaming jobs: the feed and the captures read as streams, results kept across restarts.

Each job takes the session, the folder holding the input tables, and optionally a state
folder. Given the same state folder a second time, a job resumes from its checkpoints
instead of starting over; without one, it uses a fresh folder in the run's workspace. The
result covers everything that was available.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfold.operators import feed, reconcile, store
from postfold.schema import REJECT_SCHEMA
from postfold.sources import pages as P
from postfold.sources.tables import read_table, stream_table
from postfold.streaming.landed_feed import refresh_listings
from postfold.streaming.runner import append_available, batch_writer, read_log, run_available
from postfold.workspace import Workspace, finished_versions, new_version

_WINNER_SCHEMA = "source string, url string, cycle int, fetched_at timestamp, capture_id bigint"


def _state_dir(spark: SparkSession, job: str, state_dir: str | None) -> str:
    return state_dir.rstrip("/") if state_dir else Workspace.new(spark, job).path


def stream_snapshot_dedup(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """First sighting per listing and raw Company cell, maintained from the streamed feed."""

    def first_seen(rows: DataFrame, pages: DataFrame) -> DataFrame:
        return reconcile.dedup_first_seen(feed.trim_edge_columns(rows, pages))

    return refresh_listings(spark, base_dir, _state_dir(spark, "stream_snapshot_dedup", state_dir), first_seen)[0]


def stream_coverage(spark: SparkSession, base_dir: str, state_dir: str | None = None, cap: int = reconcile.DEFAULT_CAP) -> DataFrame:
    """The per-listing coverage report, maintained from the streamed feed."""

    def coverage(rows: DataFrame, pages: DataFrame) -> DataFrame:
        counts = feed.expected_counts(pages)
        kept = reconcile.first_seen_rows(feed.trim_edge_columns(rows, pages, cap), counts, cap)
        return reconcile.coverage_report(pages, rows, counts, kept)

    return refresh_listings(spark, base_dir, _state_dir(spark, "stream_coverage", state_dir), coverage)[0]


def stream_capture_admission(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The usable capture of every page, latest fetch winning, kept by a streaming aggregate.

    The aggregate's state holds only the winner's id and fetch time per page; each trigger
    logs the pages whose winner changed, and the bodies are read from the captures at the end.
    Failed fetches are deduplicated on capture_id by a second query whose state remembers every
    capture already rejected, so each is rejected once, across restarts too.
    """
    root = _state_dir(spark, "stream_capture_admission", state_dir)
    streamed = P.captures(stream_table(spark, base_dir, "listing_pages"), stream_table(spark, base_dir, "folder_pages"))
    winners = P.usable(streamed).groupBy(*P.PAGE_KEY).agg(F.max(F.struct("fetched_at", "capture_id")).alias("w")).select(*P.PAGE_KEY, "w.*")
    run_available(winners, batch_writer(f"{root}/log"), f"{root}/checkpoint")
    append_available(P.failed_fetches(streamed), f"{root}/rejects", f"{root}/rejects_checkpoint")

    log = read_log(spark, f"{root}/log", _WINNER_SCHEMA)
    latest = log.groupBy(*P.PAGE_KEY).agg(F.max(F.struct("fetched_at", "capture_id")).alias("w")).select("source", "w.capture_id")
    stored = P.captures(read_table(spark, base_dir, "listing_pages"), read_table(spark, base_dir, "folder_pages"))
    return P.scan_captures(stored.join(latest, ["source", "capture_id"], "left_semi"))


def stream_rejects(spark: SparkSession, state_dir: str) -> DataFrame:
    """The rejects a capture-admission stream has written so far."""
    return read_log(spark, f"{state_dir.rstrip('/')}/rejects", REJECT_SCHEMA)


def stream_company_load(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The company table kept up to date from the streamed feed, stored rows winning conflicts.

    The table holds the stored rows plus, per new company, its reconciled row with the lowest
    (request_key, cycle, row_pos). A late row can replace a company added earlier, so each run
    that received something writes the table anew, below ``companies`` in the state folder.
    """
    root = _state_dir(spark, "stream_company_load", state_dir)

    def companies(rows: DataFrame, pages: DataFrame) -> DataFrame:
        return reconcile.reconcile_snapshots(feed.trim_edge_columns(rows, pages, reconcile.DEFAULT_CAP), feed.expected_counts(pages)).drop("_rejects")

    listed, batches = refresh_listings(spark, base_dir, root, companies)
    tables = finished_versions(spark, f"{root}/companies")
    if batches not in tables:
        tables[batches] = new_version(f"{root}/companies", batches)
        stored = store.conform_company_table(read_table(spark, base_dir, "stored_companies"))
        added = store.conform_company_table(store.new_companies(listed, stored))
        stored.unionByName(added).write.parquet(tables[batches])
    return store.read_company_table(spark, tables[batches])
