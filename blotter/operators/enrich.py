"""Attach each incident's index code from the validated offense-code map."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.offense_codes import OffenseCodes

# Code for incidents whose offense code has no lookup entry.
DEFAULT_INDEX_CODE = "N"

# The lookup is shipped whole to every task only while it is at most this
# many rows (a few tens of megabytes); a larger one is joined by a shuffle.
MAX_BROADCAST_ROWS = 1_000_000

STATS_COLUMNS = ["district", "primary_type", "arrest", "domestic", "index_code", "occurred_at"]


def lookup_side(codes: OffenseCodes, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """The lookup as a join side: broadcast when its checked size allows it."""
    if codes.rows <= max_broadcast_rows:
        return F.broadcast(codes.table)
    return codes.table


def attach_index_code(
    incidents: DataFrame, codes: OffenseCodes, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add ``index_code``: the exact-match lookup entry, else ``N``.

    Codes are compared as written, so ``110`` does not match ``0110`` and
    ``0110 `` does not match ``0110``; a null code never matches.  The
    lookup was validated to hold each code once, so every incident keeps
    exactly one row.
    """
    side = lookup_side(codes, max_broadcast_rows).withColumnRenamed("index_code", "_index_code")
    joined = incidents.join(side, on="iucr", how="left")
    return joined.withColumn(
        "index_code", F.coalesce(F.col("_index_code"), F.lit(DEFAULT_INDEX_CODE))
    ).drop("_index_code")


def unmatched_codes(
    incidents: DataFrame, codes: OffenseCodes, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Incidents whose code has no lookup entry (null codes included)."""
    side = lookup_side(codes, max_broadcast_rows).select("iucr")
    return incidents.join(side, on="iucr", how="left_anti")
