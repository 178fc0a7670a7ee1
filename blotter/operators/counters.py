"""The five incident counters and the four rounded rates built from them.

The counters are plain ``count_if`` aggregates, so Spark computes them in
one pass with a partial aggregate on the map side: a hot district costs one
partial row per task, not one row per incident, before the shuffle.  They
are additive, which is what lets daily counters roll up into windows and
streaming state merge batch by batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import percentage
from blotter.schemas import COUNTER_COLUMNS

# Index offences are marked with exactly this code (no trimming, no case folding).
INDEX_OFFENCE_CODE = "I"
# Narcotics cases: the primary type, upper-cased, equals exactly this.
NARCOTICS_TYPE = "NARCOTICS"


def counter_predicates() -> dict[str, Column]:
    """Each conditional counter and the row predicate it counts."""
    return {
        "arrests": F.col("arrest"),
        "domestics": F.col("domestic"),
        "index_offences": F.col("index_code") == INDEX_OFFENCE_CODE,
        "narcotics": F.upper(F.col("primary_type")) == NARCOTICS_TYPE,
    }


def counter_aggregates(only_when: Column | None = None) -> list[Column]:
    """``total`` and the four conditional counters as aggregate columns.

    With ``only_when``, only rows satisfying it are counted.
    """
    def gate(predicate: Column) -> Column:
        return predicate if only_when is None else (only_when & predicate)

    total = F.count(F.lit(1)) if only_when is None else F.count_if(only_when)
    return [total.alias("total")] + [
        F.count_if(gate(predicate)).alias(name) for name, predicate in counter_predicates().items()
    ]


def summed_counters() -> list[Column]:
    """Aggregates that merge partial counters by addition."""
    return [F.sum(name).cast("bigint").alias(name) for name in COUNTER_COLUMNS]


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """The five counters per group of ``keys``; empty groups have no row."""
    return df.groupBy(*keys).agg(*counter_aggregates())


def rates(counters: DataFrame, *keys: str) -> DataFrame:
    """``keys``, ``total`` and the four rounded percentages.

    The raw conditional counts are not carried over.
    """
    total = F.col("total")
    return counters.select(
        *keys,
        total,
        percentage(F.col("arrests"), total).alias("pct_arrests"),
        percentage(F.col("domestics"), total).alias("pct_domestic"),
        percentage(F.col("index_offences"), total).alias("pct_index"),
        percentage(F.col("narcotics"), total).alias("pct_narcotics"),
    )
