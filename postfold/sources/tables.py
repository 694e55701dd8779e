"""Reading the input tables with declared schemas.

Every table is read with its schema given up front, so no file is sampled for inference and
the Parquet scan can prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postfold.schema import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the known tables below ``base_dir`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read one of the known tables as a stream of Parquet files.

    A table stored as a folder is streamed file by file as files land in it; a table stored
    as one file is picked out of ``base_dir`` by name. A micro-batch takes all files there are,
    or ``files_per_trigger`` at most.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
