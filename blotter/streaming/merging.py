"""Merge the many small files that continuous ingest leaves, while other jobs go on reading the table.

Each run reads the ingest table as a stream and writes what came since the
run before into few large files, with a record of the files that these
replace.  The record comes last, and :func:`read_merged` goes by it: rows
come from the merged files that have a record and from the small files that
none names.  So a reader gets every row once, before, during and after a
merge, and after one that stopped half-way.

The ingest table itself stays as it is.  Streams that read it know no merged
files and go on from their checkpoints, and no file is removed that a
running job may still need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.session import path_exists, stored_table
from blotter.streaming.ingest import AVAILABLE_NOW, table_schema

#: Bytes of small files that one merged file replaces.
FILE_BYTES = 64 << 20


class MergeWriter:
    """``foreachBatch`` handler that stores a batch's rows under ``folder`` and then the names of their files."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        replaced = f"{self.folder}/replaced/batch_id={batch_id}"
        if path_exists(rows.sparkSession, f"{replaced}/_SUCCESS"):
            return  # stopped after the record, before Spark noted it
        files = rows.select("file", "size").distinct()
        tasks = -(-(files.agg(F.sum("size")).first()[0] or 1) // FILE_BYTES)
        merged = rows.drop("file", "size").coalesce(tasks)  # each task writes one file for each outcome
        merged.write.mode("overwrite").partitionBy("outcome").parquet(f"{self.folder}/rows/batch_id={batch_id}")
        self.record(files.select("file"), replaced)

    def record(self, files: DataFrame, path: str) -> None:
        files.coalesce(1).write.mode("overwrite").parquet(path)


def start_merge(
    spark: SparkSession, table: str, writer: MergeWriter, checkpoint: str, arrival: str, trigger: dict = AVAILABLE_NOW
) -> StreamingQuery:
    """Merge what the ingest into ``table`` has committed since the last merge with this checkpoint."""
    # A file's name is unique within the folder of its outcome.
    file = F.substring_index("_metadata.file_path", "/", -2)
    rows = spark.readStream.schema(table_schema(spark, arrival)).parquet(table)
    rows = rows.select("*", file.alias("file"), F.col("_metadata.file_size").alias("size"))
    return rows.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_merged(spark: SparkSession, table: str, folder: str, arrival: str) -> DataFrame:
    """The committed rows of an ingest table, from merged files as far as there are any."""
    schema = table_schema(spark, arrival)
    records = stored_table(spark, f"{folder}/replaced", "file string, batch_id bigint").collect()
    replaced = {row["file"] for row in records}
    files = ("/".join(path.split("/")[-2:]) for path in spark.read.schema(schema).parquet(table).inputFiles())
    small = [f"{table}/{file}" for file in files if file not in replaced]
    merged = stored_table(spark, f"{folder}/rows", f"{schema.toDDL()}, batch_id bigint")
    rows = merged.where(F.col("batch_id") <= max((row["batch_id"] for row in records), default=-1)).select(*schema.names)
    if not small:
        return rows
    return rows.union(spark.read.schema(schema).option("basePath", table).parquet(*small).select(*schema.names))
