"""The keyed company table: conforming rows to it, what it holds, and adding batches to it.

Parquet has no primary key, so the key is kept by construction: a batch is deduplicated on
the key, anti-joined to what is stored, and appended. The stored row always wins, so
loading the same batch again adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postfold import rejects
from postfold.schema import COMPANY_FIELDS, COMPANY_SCHEMA, KEY_COLUMNS
from postfold.workspace import folders_in, path_exists, remove_own_folder, touch


def conform_company_table(df: DataFrame) -> DataFrame:
    """Exactly the 33 company columns in stored order and types; unreadable values null."""
    present = set(df.columns)
    cols = []
    for name, dtype in COMPANY_FIELDS:
        if name in present:
            cols.append(F.col(name).try_cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def create_company_table(spark: SparkSession, path: str) -> bool:
    """Create an empty company table at ``path`` unless one is there; True when created."""
    if path_exists(spark, path):
        return False
    spark.createDataFrame([], COMPANY_SCHEMA).write.parquet(path)
    return True


def read_company_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMPANY_SCHEMA).parquet(path)


def loaded_postcodes(companies: DataFrame) -> DataFrame:
    """Distinct postcodes present in the table (a null postcode as one null row)."""
    return companies.select("postcode").distinct()


def pending_postcodes(pairs: DataFrame, companies: DataFrame) -> DataFrame:
    """Directory postcodes whose upper-case form is not stored; duplicates kept."""
    listed = pairs.select("export_id", "outward", "pos", F.concat("outward", F.lit("-"), "inward").alias("postcode"))
    stored = loaded_postcodes(companies).where(F.col("postcode").isNotNull()).select(F.col("postcode").alias("_stored"))
    return listed.join(stored, F.upper(listed["postcode"]) == stored["_stored"], "left_anti")


def first_per_company(batch: DataFrame, key: list[str]) -> DataFrame:
    """Per key, the batch row with the lowest (request_key, cycle, row_pos).

    The row_number filter is planned as a window group limit, with a partial limit before
    the shuffle, so a key repeated across many listings sends one row per map task.
    """
    order = Window.partitionBy(*key).orderBy(*KEY_COLUMNS)
    return batch.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1).drop("_rn")


def stored_keys_in(batch_keys: DataFrame, companies: DataFrame, key: list[str]) -> DataFrame:
    """The stored keys that also occur in ``batch_keys``.

    The stored table is probed by the batch's keys (a semi-join whose build side is the
    batch), so when the batch is small adaptive execution broadcasts it and the stored
    keys are scanned in place instead of being shuffled for every load.
    """
    return companies.select(*key).join(batch_keys.select(*key).distinct(), key, "left_semi")


def new_companies(batch: DataFrame, companies: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Batch rows to add: non-null key, first per key, and not already stored."""
    key = key or ["company"]
    valid = batch
    for k in key:
        valid = valid.where(F.col(k).isNotNull())
    firsts = first_per_company(valid, key)
    return firsts.join(stored_keys_in(firsts, companies, key), key, "left_anti")


def null_key_rejects(batch: DataFrame, key: list[str] | None = None) -> DataFrame:
    key = key or ["company"]
    cond = None
    for k in key:
        cond = F.col(k).isNull() if cond is None else cond | F.col(k).isNull()
    bad = batch.where(cond)
    return rejects.from_rows(bad, F.col("request_key"), F.col("cycle"), F.col("row_pos"), key[0], None, "null company key")


def ingest_companies(spark: SparkSession, batch: DataFrame, table_path: str, key: list[str] | None = None) -> int:
    """Append the batch's new companies to the table at ``table_path``; returns rows added.

    The batch is staged next to the table first, so the anti-join reads a fixed set of
    stored files and the append is a plain copy of finished rows. A run that stops during the
    append leaves the staged batch for :func:`finish_batches`.
    """
    create_company_table(spark, table_path)
    return add_companies(spark, new_companies(batch, read_company_table(spark, table_path), key), table_path, key)


def add_companies(spark: SparkSession, additions: DataFrame, table_path: str, key: list[str] | None = None) -> int:
    """Append rows that :func:`new_companies` found; returns how many.

    The staged folder carries the names of the key columns, so that another run can finish it.
    """
    staging = f"{_staging(table_path)}/{'+'.join(key or ['company'])}-{_unique()}"
    conform_company_table(additions).write.parquet(staging)
    staged = spark.read.schema(COMPANY_SCHEMA).parquet(staging)
    added = staged.count()
    if added:
        append_companies(staged, table_path)
    remove_own_folder(spark, staging)
    return added


def append_companies(rows: DataFrame, table_path: str) -> None:
    rows.write.mode("append").parquet(table_path)


def finish_batches(spark: SparkSession, table_path: str) -> None:
    """Add what earlier runs staged in full but were stopped from appending in full.

    Companies that did reach the table are skipped, so this can itself be stopped and rerun.
    """
    for staging in folders_in(spark, _staging(table_path)):
        if path_exists(spark, f"{staging}/_SUCCESS") and not path_exists(spark, f"{staging}/{APPENDED}"):
            key = staging.rsplit("/", 1)[1].rsplit("-", 1)[0].split("+")
            staged = read_company_table(spark, staging)
            stored = stored_keys_in(staged, read_company_table(spark, table_path), key)
            append_companies(staged.join(stored, key, "left_anti").select(*staged.columns), table_path)
            touch(spark, f"{staging}/{APPENDED}")


#: Marks a staged batch whose rows are all in the table; readers skip names that start with '_'.
APPENDED = "_APPENDED"


def _staging(table_path: str) -> str:
    return f"{table_path.rstrip('/')}_staging"


def _unique() -> str:
    return uuid.uuid4().hex
