"""Small value rules shared by the jobs: flags, percentages, report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_is_true(text: Column) -> Column:
    """True only for the text ``true`` in any letter case; never null.

    ``Y``, ``1``, ``t``, `` true`` and a quoted ``"true"`` are all false.
    """
    return F.coalesce(F.lower(text) == "true", F.lit(False))


def percentage(part: Column, total: Column) -> Column:
    """Share of ``part`` in ``total`` as a percentage with two decimals.

    Computed as floor(part / total * 10000 + 0.5) / 100 in double precision,
    in exactly that order, so 2/3 gives 66.67, 57/800 gives 7.12 and 23/160
    gives 14.38.  Other orders of the same operations round some ratios the
    other way.
    """
    q = part.cast("double") / total.cast("double")
    return F.floor(q * F.lit(10000.0) + F.lit(0.5)).cast("double") / F.lit(100.0)


def double_text(value: Column) -> Column:
    """Shortest decimal text that reads back as the same double.

    Always has a digit after the point (``50.0``, ``66.67``, ``0.0``).
    Percentages lie between 0 and 100 with two decimals, where Spark's
    cast to string already gives that form.
    """
    return value.cast("string")


def contains_text(text: Column, needle: str) -> Column:
    """Case-sensitive substring test; null text never matches."""
    return F.coalesce(F.instr(text, needle) > 0, F.lit(False))
