"""Session settings and shared storage locations.

All event times in this library are UTC.  ``hour``, ``date_format`` and
casts between timestamp kinds follow the session time zone, so every entry
point pins it with :func:`use_utc` before building a plan.

Streaming checkpoints and job outputs that are not given explicitly live
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never in a machine-local temporary folder: on a cluster, executors on other
machines must see the same files, and they must outlive a lost executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder
    when one was set programmatically).  When neither is set, a session in
    local mode, where driver and executors share one machine, gets a fresh
    local folder; any other session raises, since a machine-local folder
    would not be shared by the executors of a cluster.
    """
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="blotter-")
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder that every executor shares"
    )


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any storage that Spark reads."""
    storage, folder = _file_system(spark, path)
    return storage.exists(folder)


def move_folder(spark: SparkSession, path: str, target: str) -> None:
    """Move a folder in one step, so that readers see all of its files or none."""
    storage, folder = _file_system(spark, path)
    moved = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    storage.mkdirs(moved.getParent())
    if not storage.rename(folder, moved):
        raise OSError(f"cannot move {path} to {target}")


def stored_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A stored table, or no rows if nothing has been written to ``path`` yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
