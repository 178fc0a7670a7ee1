"""Incident CSV export lines to typed incident rows, with a reason for every reject.

A line is kept when it splits into at least 15 fields and field 2 is a
12-hour date (see :func:`blotter.functions.parse_12h`).  Everything else,
header lines included, is rejected with reason ``too_few_fields`` or
``bad_date``.  Fields are taken as written: quotes stay, nothing is trimmed,
empty fields stay empty strings, fields past the 15th are ignored.  Only
``arrest`` and ``domestic`` are converted (true only for ``true`` in any
case).

The split and the date parse each run once per line: both are produced by
one-row generators, which the optimizer cannot inline into filters placed
above them.  Without that barrier, pushing ``reason IS NULL`` below the
projection copies the whole split expression into the filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import field, split_fields, text_is_true
from blotter.functions.timestamps import (
    either_form_as_24h,
    timestamp_from_12h_parts,
    timestamp_from_24h_parts,
    twelve_hour_parts,
    twenty_four_hour_parts,
    wall_time_in_zone,
)
from blotter.schemas import CSV_INCIDENT_COLUMNS, INCIDENT_LINES

MIN_FIELDS = 15
DATE_FIELD = 2

REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_DATE = "bad_date"


# Position of each text column in an export line.
TEXT_FIELD_INDEX = {
    "id": 0,
    "case_number": 1,
    "block": 3,
    "iucr": 4,
    "primary_type": 5,
    "description": 6,
    "location_description": 7,
    "beat": 10,
    "district": 11,
    "ward": 12,
    "community_area": 13,
    "fbi_code": 14,
}
ARREST_FIELD = 8
DOMESTIC_FIELD = 9


def _typed_column(name: str, fields: Column) -> Column:
    if name == "occurred_at":
        return F.col("occurred_at")
    if name == "arrest":
        return text_is_true(field(fields, ARREST_FIELD)).alias(name)
    if name == "domestic":
        return text_is_true(field(fields, DOMESTIC_FIELD)).alias(name)
    return field(fields, TEXT_FIELD_INDEX[name]).alias(name)


def parse_incident_lines(lines: DataFrame, zone: str = "UTC", any_date_form: bool = False) -> DataFrame:
    """Parse every line; rejected lines get a ``reason``, kept lines a null one.

    ``lines`` has the columns ``source_file``, ``file_modified`` and
    ``line``.  ``zone`` is the time zone the written wall times are read in;
    a wall time that does not exist there (skipped by a daylight-saving
    jump) rejects the line as ``bad_date``.  With ``any_date_form``, dates may
    also be in the topic's 24-hour form and have spaces or quotes around them.
    The result has ``source_file``, ``file_modified``, ``line``, ``reason``
    and the typed incident columns, which are only meaningful for kept
    lines.
    """
    split = lines.select(
        "source_file",
        "file_modified",
        "line",
        F.explode(F.array(split_fields(F.col("line")))).alias("fields"),
    )
    date_text = field(F.col("fields"), DATE_FIELD)
    if any_date_form:
        parts, timestamp = twenty_four_hour_parts(either_form_as_24h(date_text)), timestamp_from_24h_parts
    else:
        parts, timestamp = twelve_hour_parts(date_text), timestamp_from_12h_parts
    parted = split.select("*", F.explode(F.array(parts)).alias("_date_parts"))
    read_as_utc = parted.select(
        "source_file",
        "file_modified",
        "line",
        "fields",
        F.explode(F.array(timestamp(F.col("_date_parts")))).alias("occurred_at"),
    )
    dated = read_as_utc
    if zone.upper() not in ("UTC", "Z", "ETC/UTC", "GMT"):
        dated = read_as_utc.select(
            "source_file",
            "file_modified",
            "line",
            "fields",
            F.explode(F.array(wall_time_in_zone(F.col("occurred_at"), zone))).alias("occurred_at"),
        )
    fields = F.col("fields")
    reason = (
        F.when(F.coalesce(F.size(fields), F.lit(0)) < MIN_FIELDS, F.lit(REASON_TOO_FEW_FIELDS))
        .when(F.col("occurred_at").isNull(), F.lit(REASON_BAD_DATE))
    )
    return dated.select(
        "source_file",
        "file_modified",
        "line",
        reason.alias("reason"),
        *[_typed_column(name, fields) for name in CSV_INCIDENT_COLUMNS[1:]],
    )


def kept_incidents(parsed: DataFrame) -> DataFrame:
    """Typed rows of the kept lines, one per line, repeats included."""
    return parsed.where(F.col("reason").isNull()).select(*CSV_INCIDENT_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """``source_file``, ``line`` and ``reason`` of every rejected line."""
    return parsed.where(F.col("reason").isNotNull()).select("source_file", "line", "reason")


def text_lines(spark, path: str) -> DataFrame:
    """Read CSV export files as raw lines with an all-text schema.

    Each row is one physical line, split at line feeds only, so a carriage
    return of a CRLF file stays at the end of its line as it does in the
    stored line tables.  ``source_file`` is the file's path and
    ``file_modified`` its modification time, both from the file metadata.
    """
    raw = spark.read.format("text").option("lineSep", "\n").load(path)
    return raw.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
        F.col("value").alias("line"),
    )


def line_table(spark, path: str) -> DataFrame:
    """Read a table of export lines already stored as rows."""
    return spark.read.schema(INCIDENT_LINES).parquet(path)
