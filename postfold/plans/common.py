"""Helpers shared by the jobs: reading the feed, staging annotated output, writing rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postfold import rejects
from postfold.sources.tables import read_table
from postfold.workspace import Workspace


def feed(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The listing feed: (snapshot_rows, snapshot_pages)."""
    return read_table(spark, base_dir, "snapshot_rows"), read_table(spark, base_dir, "snapshot_pages")


def write_rejects(ws: Workspace, *tables: DataFrame, name: str = "rejects") -> str:
    """Append reject tables to the run's rejects folder; returns its path."""
    path = ws.table(name)
    for table in tables:
        table.write.mode("append").parquet(path)
    return path


def finish(ws: Workspace, annotated: DataFrame, name: str = "rows", extra_rejects: tuple[DataFrame, ...] = ()) -> DataFrame:
    """Stage annotated rows once, write their rejects (and any others), return the clean rows."""
    staged = ws.stage(annotated, name)
    write_rejects(ws, rejects.explode(staged), *extra_rejects)
    return rejects.strip(staged)
