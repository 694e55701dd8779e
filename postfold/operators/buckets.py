"""A company table kept in hash buckets, so that an update reads and writes only those it changes.

The table is a folder of versions. The first holds every bucket, each later one the buckets that
an update changed, in full; a bucket's content is the one in its newest finished version. Nothing
is overwritten: an update that stops leaves an unfinished version, which readers ignore.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postfold.operators.history import updated_companies
from postfold.schema import COMPANY_COLUMNS, COMPANY_SCHEMA
from postfold.workspace import finished_versions, folders_in, new_version

#: Buckets of a new table. An update's plan names a folder for each that it reads, so keep them to some thousands.
BUCKETS = 256


def bucket_of(company: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(company), F.lit(buckets)).cast("int")


def bucket_count(spark: SparkSession, path: str) -> int | None:
    """How many buckets the table at ``path`` has; None when no table was finished there."""
    counts = [int(folder.rsplit("-", 1)[1]) for folder in folders_in(spark, path) if finished_versions(spark, folder)]
    return counts[0] if counts else None


def _versions(path: str, buckets: int) -> str:
    return f"{path.rstrip('/')}/buckets-{buckets}"


def bucket_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder that holds the present content of each bucket with companies."""
    buckets, found = bucket_count(spark, path), {}
    for _, version in sorted(finished_versions(spark, _versions(path, buckets)).items() if buckets else ()):
        found |= {int(folder.rsplit("=", 1)[1]): folder for folder in folders_in(spark, version)}
    return found


def read_buckets(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame:
    """The companies of the table, or those of the buckets ``only``."""
    folders = [folder for bucket, folder in bucket_folders(spark, path).items() if only is None or bucket in only]
    return spark.read.schema(COMPANY_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], COMPANY_SCHEMA)


def _write(companies: DataFrame, path: str, buckets: int, number: int) -> None:
    """Write whole buckets as a version. Adaptive execution splits large buckets over tasks and files."""
    dealt = companies.withColumn("bucket", bucket_of(F.col("company"), buckets)).hint("rebalance", F.col("bucket"))
    dealt.write.partitionBy("bucket").parquet(new_version(_versions(path, buckets), number))


def create_buckets(companies: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Start a table with ``companies``, one row per company, unless one was finished at ``path``."""
    if bucket_count(companies.sparkSession, path) is None:
        _write(companies.select(*COMPANY_COLUMNS), path, buckets, 1)


def update_buckets(newest: DataFrame, path: str) -> list[int]:
    """Put the rows of ``newest``, one per company, in place of the stored ones; returns the buckets written.

    A company whose stored row is equal changes nothing, so repeating an update writes nothing.
    ``newest`` is read several times and should be staged. One update runs at a time.
    """
    spark, buckets = newest.sparkSession, bucket_count(newest.sparkSession, path)
    bucket, row = bucket_of(F.col("company"), buckets).alias("bucket"), F.struct(*COMPANY_COLUMNS)
    touched = [r["bucket"] for r in newest.select(bucket).distinct().collect()]  # at most ``buckets`` numbers
    stored = read_buckets(spark, path, touched).select("company", row.alias("stored"))
    differs = newest.select("company", row.alias("new")).join(stored, "company", "left").where(~F.col("new").eqNullSafe(F.col("stored")))
    changed = sorted(r["bucket"] for r in differs.select(bucket).distinct().collect())
    if changed:
        rows = updated_companies(newest.where(bucket_of(F.col("company"), buckets).isin(changed)), read_buckets(spark, path, changed))
        _write(rows, path, buckets, max(finished_versions(spark, _versions(path, buckets))) + 1)
    return changed
