"""Where jobs keep their staged and written tables.

A job writes its intermediate tables (parsed pages, cleaned batches, rejects) below the
shared folder the cluster names in ``spark.checkpoint.dir``. That folder must be visible to
every executor, so the library never invents one on a cluster. In local mode, when the
setting is absent, a fresh temporary folder is used and recorded on the session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local runs when absent."""
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="postfold-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


class Workspace:
    """A folder of one job run: ``<checkpoint root>/runs/<job>-<unique id>``."""

    def __init__(self, spark: SparkSession, path: str, places: dict[str, str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.places = places or {}

    @classmethod
    def new(cls, spark: SparkSession, job: str, **places: str | None) -> Workspace:
        """A new folder for a run of ``job``. Tables named in ``places`` are kept at the paths given there."""
        root = checkpoint_root(spark)
        return cls(spark, f"{root}/runs/{job}-{uuid.uuid4().hex[:12]}", {name: path for name, path in places.items() if path})

    def table(self, name: str) -> str:
        return self.places.get(name) or f"{self.path}/{name}"

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once as Parquet and read it back, cutting the lineage there."""
        path = self.table(name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """The folders directly below ``path``, on any Hadoop file system; none when it is absent."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory()) if fs.exists(hpath) else []


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself in the same run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def publish_text(rows: DataFrame, path: str) -> None:
    """Write ``rows`` of text as the one file ``path``, which appears whole or not at all.

    An existing file stays as it is.
    """
    spark, folder = rows.sparkSession, f"{path}.{uuid.uuid4().hex}"
    rows.coalesce(1).write.text(folder)
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    [part] = [s.getPath() for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder)) if s.getPath().getName().startswith("part-")]
    if not fs.exists(target):
        fs.rename(part, target)
    remove_own_folder(spark, folder)


def publish_table(rows: DataFrame, path: str) -> None:
    """Write ``rows`` as the Parquet folder ``path``, which appears whole or not at all.

    An existing folder stays as it is.
    """
    spark, folder = rows.sparkSession, f"{path.rstrip('/')}.{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hpath(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath(path)) or not fs.rename(hpath(folder), hpath(path)):
        remove_own_folder(spark, folder)
        if not fs.exists(hpath(path)):
            raise OSError(f"can't move the finished table to {path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True).close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def new_version(path: str, number: int) -> str:
    """A fresh folder below ``path`` for version ``number`` of a table."""
    return f"{path}/{number}-{uuid.uuid4().hex}"


def finished_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The versions below ``path`` that were written in full, by number."""
    finished = [folder for folder in folders_in(spark, path) if path_exists(spark, f"{folder}/_SUCCESS")]
    return {int(folder.rsplit("/", 1)[1].split("-")[0]): folder for folder in finished}
