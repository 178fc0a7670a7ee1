"""The offense-code lookup: code to index code, validated before any join.

Every line of the lookup file is an entry; no header is skipped, so the
header line becomes the harmless entry ``IUCR -> INDEX CODE``.  Lines are
split like export lines and fields 0 and 3 are taken exactly as written.

The lookup is a map, so it must not hold a code twice: a join against a
table with a repeated key would silently multiply incidents.  Loading fails
when a line has fewer than four fields or a code occurs on two lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import field, split_fields
from blotter.schemas import OFFENSE_CODE_LINES

MIN_FIELDS = 4


class InvalidLookup(ValueError):
    """The offense-code lookup file cannot be used as a map."""


@dataclass(frozen=True)
class OffenseCodes:
    """A validated lookup and its size, which decides how it is joined."""

    table: DataFrame
    rows: int
    kept: DataFrame | None = None

    def release(self) -> None:
        """Drop the stored map, so that the next load reads the lookup anew."""
        if self.kept is not None:
            self.kept.unpersist()


def parse_offense_code_lines(lines: DataFrame) -> DataFrame:
    """``iucr``, ``index_code`` and the field count of every lookup line."""
    split = lines.select(F.explode(F.array(split_fields(F.col("line")))).alias("fields"))
    return split.select(
        field(F.col("fields"), 0).alias("iucr"),
        field(F.col("fields"), 3).alias("index_code"),
        F.size("fields").alias("n_fields"),
    )


def load_offense_codes(lines: DataFrame, materialize: bool = False) -> OffenseCodes:
    """Validate the lookup lines and return the code map.

    Raises :class:`InvalidLookup` when a line has fewer than four fields or
    a code occurs on more than one line.  With ``materialize`` the validated
    map is kept in executor storage, so that a long-running job reads the
    file once rather than once per micro-batch.
    """
    parsed = parse_offense_code_lines(lines)
    if materialize:
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
    check = parsed.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("n_fields") < MIN_FIELDS).alias("short_lines"),
        F.count_distinct("iucr").alias("codes"),
    ).first()
    short_lines = check["short_lines"]
    repeated = check["lines"] - check["codes"]
    if short_lines or repeated:
        if materialize:
            parsed.unpersist()
        problems = []
        if short_lines:
            problems.append(f"{short_lines} line(s) with fewer than {MIN_FIELDS} fields")
        if repeated:
            problems.append(f"{repeated} repeated code line(s)")
        raise InvalidLookup("offense-code lookup rejected: " + "; ".join(problems))
    return OffenseCodes(parsed.select("iucr", "index_code"), int(check["lines"]), parsed if materialize else None)


def lookup_line_table(spark, path: str) -> DataFrame:
    """Read a stored table of lookup lines."""
    return spark.read.schema(OFFENSE_CODE_LINES).parquet(path)


def lookup_text_lines(spark, path: str) -> DataFrame:
    """Read the lookup CSV file itself, one row per line."""
    raw = spark.read.format("text").option("lineSep", "\n").load(path)
    return raw.select(
        F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("line")
    )
