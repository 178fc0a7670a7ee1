"""Sliding event-time windows, daily roll-ups and the lateness rule.

Windows are half-open, ``[window_start, window_end)``, start at whole
multiples of the slide after the epoch (UTC midnights for a one-day slide)
and last ``size``; with the defaults every incident lies in seven windows.

Window statistics are never computed by copying every incident seven
times.  Incidents are first counted per UTC day and district (a partial
aggregate on the map side, so a hot district costs one row per task), and
only those day rows are spread over the seven windows that contain their
day.  Day rows grow with the calendar, not with the data.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import day_start, utc_day
from blotter.operators.counters import counter_aggregates, summed_counters
from blotter.schemas import COUNTER_COLUMNS

WINDOW_SIZE = timedelta(days=7)
WINDOW_SLIDE = timedelta(days=1)
ALLOWED_LATENESS = timedelta(days=365)

SECONDS_PER_DAY = 86400


def micros(span: timedelta) -> int:
    """Length of ``span`` in microseconds."""
    return (span.days * SECONDS_PER_DAY + span.seconds) * 1_000_000 + span.microseconds


def whole_days(span: timedelta) -> int | None:
    """``span`` in days when it is a whole number of days, else None."""
    if span.seconds == 0 and span.microseconds == 0:
        return span.days
    return None


def assign_windows(
    df: DataFrame,
    ts: str = "occurred_at",
    size: timedelta = WINDOW_SIZE,
    slide: timedelta = WINDOW_SLIDE,
) -> DataFrame:
    """One row per input row and window containing ``ts``, using Spark's sliding ``window``.

    Adds ``window_start`` and ``window_end``.  Rows with a null ``ts`` get
    no window.
    """
    size_us, slide_us = micros(size), micros(slide)
    if size_us <= 0 or slide_us <= 0:
        raise ValueError("window size and slide must be positive")
    window = F.window(F.col(ts), f"{size_us} microseconds", f"{slide_us} microseconds")
    spread = df.select("*", window.alias("_window"))
    return spread.select(
        *df.columns,
        F.col("_window.start").alias("window_start"),
        F.col("_window.end").alias("window_end"),
    )


def daily_counters(enriched: DataFrame, *extra_keys: str | Column) -> DataFrame:
    """The five counters per UTC day of ``occurred_at`` and district."""
    return enriched.groupBy(
        utc_day(F.col("occurred_at")).alias("day"), "district", *extra_keys
    ).agg(*counter_aggregates())


def spread_days_over_windows(days: DataFrame, size_days: int) -> DataFrame:
    """Give each day row the ``size_days`` windows (sliding daily) holding it.

    Adds ``window_start`` and ``window_end``; other columns are kept.
    """
    spread = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(size_days - 1))).alias("_k"))
    start = day_start(F.date_sub(F.col("day"), F.col("_k")))
    return spread.select(
        *days.columns,
        start.alias("window_start"),
        (start + F.expr(f"INTERVAL {size_days} DAYS")).alias("window_end"),
    )


def roll_up_windows(
    days: DataFrame, size: timedelta = WINDOW_SIZE, where: Column | None = None
) -> DataFrame:
    """Sum day rows of counters into windows sliding by one day.

    ``days`` has ``day``, ``district`` and the five counters (as from
    :func:`daily_counters`).  ``where`` optionally filters the (day row,
    window) pairs before they are summed.  Only windows with at least one
    counted incident appear.
    """
    size_days = whole_days(size)
    if not size_days:
        raise ValueError("daily roll-ups need windows of whole days")
    pairs = spread_days_over_windows(days, size_days)
    if where is not None:
        pairs = pairs.where(where)
    summed = pairs.groupBy("window_start", "window_end", "district").agg(*summed_counters())
    return summed.where(F.col("total") > 0).select(
        "window_start", "window_end", "district", *COUNTER_COLUMNS
    )


def window_counters(enriched: DataFrame, size: timedelta = WINDOW_SIZE) -> DataFrame:
    """Counters per sliding window and district, every incident on time."""
    return roll_up_windows(daily_counters(enriched), size)


def counted_in_window(arrival: Column, window_end: Column, lateness: timedelta) -> Column:
    """The lateness rule: an incident counts in a window it reaches before
    ``window_end + lateness``."""
    return F.unix_micros(arrival) < F.unix_micros(window_end) + F.lit(micros(lateness))


def window_counters_with_lateness(
    enriched: DataFrame,
    arrival: str = "broker_ts",
    size: timedelta = WINDOW_SIZE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Counters per window and district, counting only timely arrivals.

    An incident counts in window ``w`` when it arrived before
    ``w.window_end + lateness``; it may be too late for some of its windows
    and still count in the others.  Window ends are UTC midnights, so with
    whole-day lateness only the arrival day matters, and incidents are
    first counted per (event day, arrival day, district).
    """
    lateness_days = whole_days(lateness)
    if lateness_days is None or whole_days(size) is None:
        assigned = assign_windows(enriched, "occurred_at", size)
        timely = assigned.where(counted_in_window(F.col(arrival), F.col("window_end"), lateness))
        return timely.groupBy("window_start", "window_end", "district").agg(*counter_aggregates())
    days = daily_counters(enriched, utc_day(F.col(arrival)).alias("arrival_day"))
    cutoff = F.date_add(F.to_date(F.col("window_end")), lateness_days)
    return roll_up_windows(days, size, where=F.col("arrival_day") < cutoff)
