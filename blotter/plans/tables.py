"""Reading the raw tables from a folder of stored tables.

A tables folder holds ``incident_lines.parquet``, ``incident_messages.parquet``
and ``offense_code_lines.parquet``: the CSV export lines, the topic's records
and the lookup file's lines, as they were received.  Every reader applies an
explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.schemas import INCIDENT_LINES, INCIDENT_MESSAGES, OFFENSE_CODE_LINES

SCHEMAS = {
    "incident_lines": INCIDENT_LINES,
    "incident_messages": INCIDENT_MESSAGES,
    "offense_code_lines": OFFENSE_CODE_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a stored table in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """Spread a scan over the session's cores when it has too few splits.

    Parsing and decoding are CPU-bound and run where the rows are read.
    Parquet splits at row groups, so a file written as one large row group
    is read by one task however big it is.  When a scan yields at most a
    quarter of the default parallelism in partitions, rows are dealt
    round-robin over that many partitions before parsing.  Large inputs already have
    more splits than cores, and are left as they are.
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without access to the underlying RDD (Spark Connect)
        # keep the scan as it is.
        return df
    if splits * 4 <= parallelism:
        return df.repartition(parallelism)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table, with its declared schema, spread for parsing."""
    return spread_for_parsing(spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name)))


def incident_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored export lines."""
    return read_table(spark, tables_dir, "incident_lines")


def incident_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored topic records."""
    return read_table(spark, tables_dir, "incident_messages")


def offense_code_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored lines of the offense-code lookup file."""
    return read_table(spark, tables_dir, "offense_code_lines")
