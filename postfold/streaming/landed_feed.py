"""The listing feed landed by a stream, and per-listing results kept up to date from it.

Pages and rows arrive as streams, in any order, late or replayed. Every micro-batch is only
landed. Once all that was available is in, each listing that received something is worked out
anew from everything landed for it, by the same operators as the batch jobs, and written as
its newest version. A listing depends on its own pages and rows alone, so the others stay.

The feed is landed by postcode area, so a run reads only the areas that received something.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postfold.schema import TABLE_SCHEMAS
from postfold.sources.tables import stream_table
from postfold.streaming.runner import batch_writer, read_log, run_available
from postfold.workspace import finished_versions, folders_in, new_version

PAGES, ROWS = TABLE_SCHEMAS["snapshot_pages"], TABLE_SCHEMAS["snapshot_rows"]
_FIELDS = {f.name: f for f in [*PAGES.fields, *ROWS.fields]}
_LANDED = T.StructType([
    T.StructField("is_page", T.BooleanType()), *_FIELDS.values(), T.StructField("batch_id", T.LongType()), T.StructField("area", T.StringType()),
])
#: A batch of one area is landed in at most so many files.
FILES_PER_AREA = 64


def by_area(events: DataFrame) -> DataFrame:
    """``events`` with the one or two letters that a listing's postcode starts with, else ``other``, gathered by it."""
    letters = F.regexp_extract("request_key", "^([A-Z]{1,2})[0-9]", 1)
    area = F.when(letters != "", letters).otherwise("other")
    return events.withColumn("area", area).repartition("area", F.pmod(F.xxhash64("request_key", "cycle"), F.lit(FILES_PER_AREA)))


def feed_events(spark: SparkSession, base_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Pages and rows of the feed as one stream."""
    pages = stream_table(spark, base_dir, "snapshot_pages", files_per_trigger).withColumn("is_page", F.lit(True))
    rows = stream_table(spark, base_dir, "snapshot_rows", files_per_trigger).withColumn("is_page", F.lit(False))

    def widened(events: DataFrame) -> DataFrame:
        return events.select("is_page", *[F.col(n) if n in events.columns else F.lit(None).cast(f.dataType).alias(n) for n, f in _FIELDS.items()])

    return widened(pages).unionByName(widened(rows))


def refresh_listings(
    spark: SparkSession,
    base_dir: str,
    root: str,
    derive: Callable[[DataFrame, DataFrame], DataFrame],
    files_per_trigger: int | None = None,
) -> tuple[DataFrame, int]:
    """What ``derive(rows, pages)`` gives for every listing, and how many micro-batches it covers.

    A micro-batch replayed after a stop may be landed twice; the feed's readers absorb copies.
    Versions that a stopped run left unfinished are ignored and their listings done again.
    """
    events = by_area(feed_events(spark, base_dir, files_per_trigger))
    run_available(events, batch_writer(f"{root}/landed", "area"), f"{root}/checkpoint", mode="append")
    batches = len(folders_in(spark, f"{root}/landed"))
    versions = finished_versions(spark, f"{root}/listings")
    done = max(versions, default=0)

    landed = read_log(spark, f"{root}/landed", _LANDED)
    recent = landed.where(F.col("batch_id") >= done)
    touched = recent.select("request_key").distinct()
    if done:
        areas = [r["area"] for r in recent.select("area").distinct().collect()]  # some hundred at most
        landed = landed.where(F.col("area").isin(areas))
        landed = landed.join(touched, landed["request_key"].eqNullSafe(touched["request_key"]), "left_semi")
    derived = derive(landed.where(~F.col("is_page")).select(*ROWS.names), landed.where("is_page").select(*PAGES.names))
    if not batches:
        return derived, 0
    # a listing that gives no rows any more still gets a version, which replaces its old rows
    found = derived.select(F.col("request_key").alias("_key"), F.struct(*derived.columns).alias("found"))
    version = touched.join(found, F.col("request_key").eqNullSafe(F.col("_key")), "left").select("request_key", "found", F.lit(batches).alias("version"))
    if batches > done:
        versions[batches] = new_version(f"{root}/listings", batches)
        version.write.parquet(versions[batches])
    written = spark.read.schema(version.schema).parquet(*versions.values())
    if len(versions) > 1:
        latest = written.groupBy(F.col("request_key").alias("_key")).agg(F.max("version").alias("_version"))
        newest = F.col("request_key").eqNullSafe(F.col("_key")) & (F.col("version") == F.col("_version"))
        written = written.join(latest, newest, "left_semi")
    return written.where(F.col("found").isNotNull()).select("found.*"), batches
