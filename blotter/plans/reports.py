"""Report lines and the writers that put them into text files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import double_text, iso_utc_millis

# Text of one district window line, after the window bounds and district:
# the statistics as the original report printed its result record.
WINDOW_LINE_PREFIX = "CrimeCombine.CrimeFinal(totalCrimes="
WINDOW_LINE_FIELDS = [
    ("pct_arrests", ", percentageArrests="),
    ("pct_domestic", ", percentageDomestic="),
    ("pct_index", ", percentageFBI="),
    ("pct_narcotics", ", percentageNarcotics="),
]


def hourly_line(hour: Column, total: Column) -> Column:
    """``Hour:<hour> Count:<total>``, plain integers."""
    return F.concat(F.lit("Hour:"), hour.cast("string"), F.lit(" Count:"), total.cast("string"))


def school_line(school_type: Column, total: Column) -> Column:
    """``<school type>: <total>``."""
    return F.concat(school_type, F.lit(": "), total.cast("string"))


def window_line(stats_row_prefix: str = "") -> Column:
    """The report line of a window statistics row.

    ``[<start> : <end>] <district> : CrimeCombine.CrimeFinal(totalCrimes=<n>,
    percentageArrests=<a>, percentageDomestic=<d>, percentageFBI=<i>,
    percentageNarcotics=<n>)`` with ISO-8601 UTC bounds to the millisecond.
    A null district prints as ``null``.
    """
    p = stats_row_prefix
    parts: list[Column] = [
        F.lit("["),
        iso_utc_millis(F.col(f"{p}window_start")),
        F.lit(" : "),
        iso_utc_millis(F.col(f"{p}window_end")),
        F.lit("] "),
        F.coalesce(F.col(f"{p}district"), F.lit("null")),
        F.lit(" : "),
        F.lit(WINDOW_LINE_PREFIX),
        F.col(f"{p}total").cast("string"),
    ]
    for column, label in WINDOW_LINE_FIELDS:
        parts += [F.lit(label), double_text(F.col(f"{p}{column}"))]
    parts.append(F.lit(")"))
    return F.concat(*parts)


def window_folder(window_start: Column) -> Column:
    """Output folder of a window's lines: its start date, ``yyyy-MM-dd``."""
    return F.date_format(window_start, "yyyy-MM-dd")


def write_single_text_file(lines: DataFrame, path: str, *order: Column | str) -> None:
    """Write a small, already aggregated report as one text file, in order.

    Only for results whose size is bounded by construction (24 hours, two
    school types): everything passes through a single task.  An existing
    ``path`` is an error, never overwritten.
    """
    single = lines.repartition(1)
    if order:
        single = single.sortWithinPartitions(*order)
    single.select("line").write.text(path)
