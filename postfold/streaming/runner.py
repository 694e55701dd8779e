"""Running a streaming query into an append-only log.

A restarted query may replay the micro-batch it was stopped in, so a log can hold copies of
that batch's rows; whoever reads a log folds them. Nothing written is ever removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from postfold.workspace import path_exists


def batch_writer(log_path: str, *folders: str) -> Callable[[DataFrame, int], None]:
    """A sink that adds each micro-batch to the log at ``log_path``, split by the columns ``folders``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").partitionBy(*folders).parquet(f"{log_path}/batch_id={batch_id}")

    return write


def run_available(updates: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "update") -> None:
    """Process everything available now through ``sink``, then stop."""
    query = (
        updates.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def append_available(rows: DataFrame, path: str, checkpoint: str) -> None:
    """Add everything available now to the Parquet table at ``path``, each row once across restarts."""
    query = rows.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_log(spark: SparkSession, log_path: str, schema: str | StructType) -> DataFrame:
    """All batches of a log (empty when nothing was written yet)."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(log_path)
