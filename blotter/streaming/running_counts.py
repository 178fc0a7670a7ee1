"""Running counts kept up to date from the ingested topic.

A streaming aggregation in ``complete`` mode keeps one count per key (hour
of day, or school type) in Spark's state store; the checkpoint commits the
state together with the source progress, so a restart neither loses nor
double-counts a message.  Each batch writes the whole (tiny) result as a
snapshot under its batch id, replacing that batch's files on a retry;
readers take the newest snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.functions import hour_of_day
from blotter.plans.batch import is_school, school_type


def hour_key() -> tuple[Column, Column | None]:
    """Key and filter for hour-of-day counts."""
    return hour_of_day(F.col("occurred_at")).alias("hour"), None


def school_key() -> tuple[Column, Column | None]:
    """Key and filter for school-type counts."""
    location = F.col("location_description")
    return school_type(location).alias("school_type"), is_school(location)


def running_counts(incidents: DataFrame, key: Column, keep: Column | None = None) -> DataFrame:
    """Streaming count of ``incidents`` per ``key`` (optionally only rows matching ``keep``)."""
    if keep is not None:
        incidents = incidents.where(keep)
    return incidents.groupBy(key).agg(F.count(F.lit(1)).alias("total"))


def _snapshot_writer(path: str):
    def write(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def start_running_counts(
    counts: DataFrame, path: str, checkpoint: str, trigger: dict, name: str | None = None
) -> StreamingQuery:
    """Keep ``counts`` current, one snapshot per micro-batch under ``path``."""
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(path))
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def newest_snapshot(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest snapshot, found from folder names alone; none before the first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    ids = [
        int(status.getPath().getName().split("=", 1)[1])
        for status in fs.listStatus(root)
        if status.isDirectory() and status.getPath().getName().startswith("batch_id=")
    ]
    return f"{path}/batch_id={max(ids)}" if ids else None


def latest_counts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest snapshot of a running count; no rows before the first one."""
    newest = newest_snapshot(spark, path)
    return spark.read.parquet(newest) if newest else spark.createDataFrame([], schema)
