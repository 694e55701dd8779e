"""Loading listings into the keyed company table: by full postcode (resumable) or by outward code.

Both loads turn a work list of listing URLs into cleaned company rows in one plan:

1. admit the usable captures of the work list's URLs (a join that adaptive execution turns
   into a broadcast only when the work list is small at run time);
2. read each listing's advertised count from its cycle-1 capture, and keep only listings
   with a positive count *before* any table is parsed;
3. parse the tables of the winning captures in Arrow batches, so page bodies never cross a
   shuffle;
4. reconcile and clean exactly as for the snapshot feed;
5. stage the batch, write its rejects, and append the new companies.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postfold import rejects
from postfold.operators import directory as D
from postfold.operators import buckets, feed, history, reconcile, store
from postfold.plans.capture_jobs import counts_from, listing_rows_from
from postfold.plans.common import write_rejects
from postfold.plans.directory_jobs import postcode_directory
from postfold.plans.feed_jobs import reconciled
from postfold.schema import COMPANY_COLUMNS, KEY_COLUMNS
from postfold.sources import directory_json as J
from postfold.sources import pages as P
from postfold.sources import saved_pages
from postfold.sources.tables import read_table
from postfold.workspace import Workspace, path_exists, publish_table, publish_text

log = logging.getLogger(__name__)


def work_captures(spark: SparkSession, base_dir: str, work: DataFrame) -> DataFrame:
    """Listing captures whose URL is on the work list (``listing_url``)."""
    caps = P.captures(listing_pages=read_table(spark, base_dir, "listing_pages"))
    urls = work.select(F.col("listing_url").alias("url")).distinct()
    return caps.join(urls, "url", "left_semi")


def listing_batch(caps: DataFrame, ws: Workspace, cap: int = reconcile.DEFAULT_CAP) -> tuple[DataFrame, DataFrame]:
    """(rows, counts): cleaned, reconciled company rows of the captured listings, staged in ``ws``
    with their rejects, and the advertised count of each listing captured."""
    counts, count_bad = counts_from(caps, ws)
    positive = feed.skip_empty_listings(counts)
    wanted = caps.join(
        positive.select(F.col("request_key").alias("_rk")),
        P.request_key_of(F.col("url")) == F.col("_rk"),
        "left_semi",
    )
    rows, table_bad = listing_rows_from(wanted, ws)
    staged = ws.stage(reconcile.reconcile_snapshots(feed.trim_captured(rows, cap), counts, cap), "batch")
    write_rejects(ws, P.failed_fetches(caps), count_bad, table_bad, rejects.explode(staged))
    return staged, counts


def seed_company_table(spark: SparkSession, base_dir: str, table_path: str) -> None:
    """Make the company table ready for a load, whatever an earlier run left undone.

    A table that was never written in full has no success marker: the stored companies it
    lacks are added. Then batches that were staged but not fully appended are finished.
    """
    if not path_exists(spark, f"{table_path.rstrip('/')}/_SUCCESS"):
        companies = store.conform_company_table(read_table(spark, base_dir, "stored_companies"))
        if path_exists(spark, table_path):
            companies = companies.join(store.read_company_table(spark, table_path).select("company"), "company", "left_anti").select(*companies.columns)
        store.append_companies(companies, table_path)
    store.finish_batches(spark, table_path)


@dataclass
class PostcodeLoad:
    """What a load of pending postcodes did: its work list, the counts and rows read, and the rows added."""

    work: DataFrame
    counts: DataFrame
    rows: DataFrame
    added: DataFrame


def load_pending(
    spark: SparkSession, base_dir: str, exports: DataFrame, table_path: str, ws: Workspace, cap: int = reconcile.DEFAULT_CAP
) -> PostcodeLoad:
    """Load the postcodes of the directory files ``exports`` that the table doesn't hold yet."""
    seed_company_table(spark, base_dir, table_path)
    write_rejects(ws, J.directory_rejects(exports))
    pending = store.pending_postcodes(J.read_directory_json(exports), store.read_company_table(spark, table_path))
    work = pending.select(
        F.upper("postcode").alias("request_key"), F.lower(F.concat(F.lit(D.LISTING_BASE), "postcode")).alias("listing_url")
    )
    work = ws.stage(work.distinct(), "work")  # what is pending changes with the load
    rows, counts = listing_batch(work_captures(spark, base_dir, work), ws, cap)
    batch = rows.withColumn("postcode", F.col("request_key"))
    write_rejects(ws, store.null_key_rejects(batch))
    added = ws.stage(store.new_companies(rejects.strip(batch), store.read_company_table(spark, table_path)), "added")
    store.add_companies(spark, added, table_path)
    return PostcodeLoad(work, counts, rows, added)


def load_by_postcode(
    spark: SparkSession, base_dir: str, table_path: str | None = None, cap: int = reconcile.DEFAULT_CAP
) -> DataFrame:
    """Resumable load of the directory's postcodes that the table does not hold yet.

    Re-running adds nothing: a postcode with any stored row is no longer pending, and the
    rows of one still pending lose every key conflict to the stored rows.
    """
    ws = Workspace.new(spark, "load_by_postcode", companies=table_path)
    load_pending(spark, base_dir, read_table(spark, base_dir, "directory_exports"), ws.table("companies"), ws, cap)
    return store.read_company_table(spark, ws.table("companies"))


def load_run_report(
    spark: SparkSession, base_dir: str, table_path: str | None = None, rejects_path: str | None = None, cap: int = reconcile.DEFAULT_CAP
) -> DataFrame:
    """Load as :func:`load_by_postcode` does, and tell for every postcode fetched how it ended.

    Every failure of the run is written to ``rejects_path``; a message names that folder.
    """
    ws = Workspace.new(spark, "load_run_report", companies=table_path, rejects=rejects_path)
    load = load_pending(spark, base_dir, read_table(spark, base_dir, "directory_exports"), ws.table("companies"), ws, cap)
    log.warning("failures of this load are listed in %s", ws.table("rejects"))
    read = load.rows.groupBy("request_key").agg(F.count("*").alias("extracted"), F.sum(F.size(rejects.REJECTS)).alias("rejected_cells"))
    added = load.added.groupBy("request_key").agg(F.count("*").alias("added"))
    counts = load.counts.withColumn("captured", F.lit(True))
    report = load.work.select("request_key").distinct().join(counts, "request_key", "left").join(read, "request_key", "left").join(added, "request_key", "left")
    outcome = (
        F.when(F.col("captured").isNull(), "not_captured").when(F.col("expected_count").isNull(), "no_count").when(F.col("expected_count") == 0, "empty")
        .when(F.col("extracted") == 0, "no_rows").when(F.col("extracted") < F.col("expected_count"), "short").otherwise("complete")
    )
    return report.fillna(0, ["extracted", "added", "rejected_cells"]).select("request_key", outcome.alias("outcome"), "expected_count", "extracted", "added", "rejected_cells")


def crawl_to_company_table(
    spark: SparkSession, base_dir: str, table_path: str | None = None, directory_path: str | None = None, rejects_path: str | None = None,
    cap: int = reconcile.DEFAULT_CAP,
) -> DataFrame:
    """From captured pages to the company table: build the directory, write it as JSON, and load from that file.

    The directory file appears whole or not at all, and a run that finds it goes on from there. To
    read the folder pages anew, name another file. A company table at its path is continued;
    otherwise the stored companies are its first rows.
    """
    ws = Workspace.new(spark, "crawl_to_company_table", companies=table_path, rejects=rejects_path)
    path = directory_path or ws.table("postcodes.json")
    if not path_exists(spark, path):
        publish_text(J.directory_json(postcode_directory(spark, base_dir, ws)), path)
    load_pending(spark, base_dir, J.read_directory_file(spark, path), ws.table("companies"), ws, cap)
    return store.read_company_table(spark, ws.table("companies"))


def load_by_outward(
    spark: SparkSession,
    base_dir: str,
    table_path: str | None = None,
    start: str | None = "SE14",
    cap: int = reconcile.DEFAULT_CAP,
) -> DataFrame:
    """Load whole outward-code listings from ``start`` down, whatever is stored already."""
    ws = Workspace.new(spark, "load_by_outward")
    table_path = table_path or ws.table("companies")
    seed_company_table(spark, base_dir, table_path)
    exports = read_table(spark, base_dir, "directory_exports")
    write_rejects(ws, J.directory_rejects(exports))
    codes = D.resume_from_code(D.outward_codes(J.read_directory_json(exports)), start)
    work = codes.select(
        F.col("outward").alias("request_key"), F.lower(F.concat(F.lit(D.LISTING_BASE), "outward")).alias("listing_url")
    )
    batch = rejects.strip(listing_batch(work_captures(spark, base_dir, work), ws, cap)[0])
    write_rejects(ws, store.null_key_rejects(batch))
    store.ingest_companies(spark, batch, table_path)
    return store.read_company_table(spark, table_path)


def stamp_full_postcodes(rows: DataFrame) -> DataFrame:
    """Rows of a full postcode's listing get that postcode; others keep the one of their address."""
    return rows.withColumn("postcode", F.when(F.col("request_key").contains("-"), F.col("request_key")).otherwise(F.col("postcode")))


def load_saved_pages(
    spark: SparkSession, base_dir: str, pages_path: str, table_path: str | None = None, rejects_path: str | None = None, cap: int = reconcile.DEFAULT_CAP
) -> DataFrame:
    """Load listing pages saved as HTML files below ``pages_path``, whatever their character set.

    The files are laid out as :func:`postfold.sources.saved_pages.read_saved_pages` says. Stored
    companies keep their rows, so loading the same files again adds nothing.
    """
    ws = Workspace.new(spark, "load_saved_pages", companies=table_path, rejects=rejects_path)
    seed_company_table(spark, base_dir, ws.table("companies"))
    files = ws.stage(saved_pages.read_saved_pages(spark, pages_path), "pages")  # small files are read once
    write_rejects(ws, saved_pages.file_rejects(files))
    rows, _ = listing_batch(saved_pages.captures(files), ws, cap)
    batch = stamp_full_postcodes(rejects.strip(rows))
    write_rejects(ws, store.null_key_rejects(batch))
    store.ingest_companies(spark, batch, ws.table("companies"))
    return store.read_company_table(spark, ws.table("companies"))


def update_from_capture_run(
    spark: SparkSession, base_dir: str, table_path: str | None = None, previous_path: str | None = None, rejects_path: str | None = None,
    cap: int = reconcile.DEFAULT_CAP,
) -> DataFrame:
    """Write the company table anew with the values that a capture run shows; companies it lacks stay as they were.

    The table updated is the one at ``previous_path``, else the stored companies. The new table
    appears at ``table_path`` whole or not at all, and a run that finds it there returns it, so a
    stopped run is simply repeated. For the next update, name another path.
    """
    ws = Workspace.new(spark, "update_from_capture_run", companies=table_path, rejects=rejects_path)
    path = ws.table("companies")
    if not path_exists(spark, path):
        newest = captured_companies(spark, base_dir, ws, cap)
        known = store.read_company_table(spark, previous_path) if previous_path else read_table(spark, base_dir, "stored_companies")
        publish_table(history.updated_companies(newest, known), path)
    return store.read_company_table(spark, path)


def update_bucketed_table(
    spark: SparkSession, base_dir: str, table_path: str | None = None, rejects_path: str | None = None, cap: int = reconcile.DEFAULT_CAP
) -> DataFrame:
    """Update as :func:`update_from_capture_run` does, in place, a company table kept in hash buckets.

    Only buckets that hold a changed or new company are written. A table absent at ``table_path``
    starts with the stored companies. A stopped run changes nothing and is simply repeated.
    """
    ws = Workspace.new(spark, "update_bucketed_table", companies=table_path, rejects=rejects_path)
    path = ws.table("companies")
    buckets.create_buckets(store.conform_company_table(read_table(spark, base_dir, "stored_companies")), path)
    buckets.update_buckets(ws.stage(captured_companies(spark, base_dir, ws, cap), "newest"), path)
    return buckets.read_buckets(spark, path)


def captured_companies(spark: SparkSession, base_dir: str, ws: Workspace, cap: int) -> DataFrame:
    """The newest values of every company on the listing pages of the capture run; failures go to the rejects."""
    caps = read_table(spark, base_dir, "run_captures").where(F.col("source") == "listing")
    rows, _ = listing_batch(caps, ws, cap)
    batch = stamp_full_postcodes(rejects.strip(rows))
    write_rejects(ws, store.null_key_rejects(batch))
    return newest_captured(batch, caps)


def newest_captured(batch: DataFrame, caps: DataFrame) -> DataFrame:
    """Per company, the row on the page captured last, then with the lowest (request_key, cycle, row_pos)."""
    page = [P.request_key_of(F.col("url")).alias("request_key"), "cycle"]
    age = P.usable(caps).groupBy(*page).agg((-F.unix_micros(F.max("fetched_at"))).alias("age"))
    named = batch.where(F.col("company").isNotNull()).join(age, ["request_key", "cycle"])
    newest = F.min_by(F.struct(*COMPANY_COLUMNS), F.struct("age", *KEY_COLUMNS))
    return named.groupBy("company").agg(newest.alias("newest")).select("newest.*")


def ingest_companies(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """Add the reconciled feed to the company table, stored rows winning every conflict."""
    ws = Workspace.new(spark, "ingest_companies")
    table_path = table_path or ws.table("companies")
    seed_company_table(spark, base_dir, table_path)
    batch = reconciled(spark, base_dir, ws)
    write_rejects(ws, store.null_key_rejects(batch))
    store.ingest_companies(spark, batch, table_path)
    return store.read_company_table(spark, table_path)


def conform_company_table(spark: SparkSession, base_dir: str, table_path: str | None = None) -> DataFrame:
    """The stored companies held to the 33-column schema; the table is created from them when absent."""
    ws = Workspace.new(spark, "conform_company_table", companies=table_path)
    seed_company_table(spark, base_dir, ws.table("companies"))
    return store.conform_company_table(read_table(spark, base_dir, "stored_companies"))


CONFORM_COMPANY_TABLE_SQL = """
SELECT * FROM stored_companies
"""
