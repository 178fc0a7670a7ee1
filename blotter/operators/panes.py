"""Accumulating panes: what a window emits when it closes and on late data.

A window's first pane, ``ON_TIME``, fires when the arrival clock reaches
``window_end`` and totals the incidents that arrived before it.  Every later
arrival within the allowed lateness fires a ``LATE`` pane at its arrival
time holding the running total so far.  Panes only grow; nothing is
retracted.

Running totals are prefix sums per (window, district) in arrival order.
A single window function over each (window, district) would put all of a
window's panes in one task; a replay burst or a hot district makes that
group unbounded.  Panes are therefore summed in two levels: per
(window, district, arrival minute) first, whose running totals across
minutes are cheap (at most one row per minute of the lateness horizon),
then within each minute, where a group holds at most one pane per distinct
arrival instant of that minute.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import utc_day
from blotter.operators.counters import counter_aggregates, summed_counters
from blotter.operators.windows import (
    ALLOWED_LATENESS,
    WINDOW_SIZE,
    assign_windows,
    counted_in_window,
    spread_days_over_windows,
    whole_days,
)
from blotter.schemas import COUNTER_COLUMNS

ON_TIME = "ON_TIME"
LATE = "LATE"

PANE_KEY = ["window_start", "window_end", "district"]


def pane_increments(
    enriched: DataFrame,
    arrival: str = "broker_ts",
    size: timedelta = WINDOW_SIZE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Counters added by each pane, before accumulation.

    One row per window, district and pane: ``is_late`` and ``pane_time``
    (``window_end`` for the on-time pane, the arrival instant for a late
    one).  Incidents arriving after ``window_end + lateness`` are dropped
    from that window only.

    Every window ends at a UTC midnight after the incident's own day, so an
    incident that arrives by the end of its own day is on time in all of its
    windows.  Such incidents are first counted per day and district; only
    later arrivals keep their exact arrival time.  The spread over windows
    then works on those counts, not on every incident.
    """
    size_days = whole_days(size)
    if not size_days:
        return _pane_increments_per_incident(enriched, arrival, size, lateness)
    day = utc_day(F.col("occurred_at"))
    arrived = F.col(arrival)
    late_arrival = F.when(utc_day(arrived) > day, arrived)
    days = enriched.groupBy(day.alias("day"), "district", late_arrival.alias("_arrival")).agg(
        *counter_aggregates()
    )
    spread = spread_days_over_windows(days, size_days)
    late_time = F.col("_arrival")
    on_time = late_time.isNull() | (late_time < F.col("window_end"))
    timely = spread.where(
        late_time.isNull() | counted_in_window(late_time, F.col("window_end"), lateness)
    )
    keyed = timely.select(
        *PANE_KEY,
        (~on_time).alias("is_late"),
        F.when(on_time, F.col("window_end")).otherwise(late_time).alias("pane_time"),
        *COUNTER_COLUMNS,
    )
    return keyed.groupBy(*PANE_KEY, "is_late", "pane_time").agg(*summed_counters())


def _pane_increments_per_incident(
    enriched: DataFrame, arrival: str, size: timedelta, lateness: timedelta
) -> DataFrame:
    """Pane increments for windows that are not whole days: each incident in each window."""
    assigned = assign_windows(
        enriched.select("occurred_at", "district", arrival, *_counter_inputs()), "occurred_at", size
    )
    arrived = F.col(arrival)
    timely = assigned.where(counted_in_window(arrived, F.col("window_end"), lateness))
    is_late = arrived >= F.col("window_end")
    keyed = timely.select(
        *PANE_KEY,
        is_late.alias("is_late"),
        F.when(is_late, arrived).otherwise(F.col("window_end")).alias("pane_time"),
        *_counter_inputs(),
    )
    return keyed.groupBy(*PANE_KEY, "is_late", "pane_time").agg(*counter_aggregates())


def accumulate_panes(increments: DataFrame, bucket: str = "minute") -> DataFrame:
    """Running totals of pane increments per (window, district), in pane order.

    Adds ``pane_index`` (0 for a pair's first pane) and replaces each
    counter by its running total.  Panes are ordered by ``pane_time`` and,
    at equal times, the on-time pane first.
    """
    keyed = increments.withColumn("_bucket", F.date_trunc(bucket, F.col("pane_time")))
    per_bucket = keyed.groupBy(*PANE_KEY, "_bucket").agg(
        F.count(F.lit(1)).alias("_panes"), *[F.sum(c).alias(c) for c in COUNTER_COLUMNS]
    )
    earlier_buckets = (
        Window.partitionBy(*PANE_KEY).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_bucket.select(
        *PANE_KEY,
        "_bucket",
        F.coalesce(F.sum("_panes").over(earlier_buckets), F.lit(0)).alias("_panes_before"),
        *[
            F.coalesce(F.sum(c).over(earlier_buckets), F.lit(0)).alias(f"_before_{c}")
            for c in COUNTER_COLUMNS
        ],
    )
    within = Window.partitionBy(*PANE_KEY, "_bucket").orderBy("pane_time", "is_late")
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = keyed.join(offsets, on=[*PANE_KEY, "_bucket"], how="inner")
    return joined.select(
        *PANE_KEY,
        (F.col("_panes_before") + F.row_number().over(within) - 1).cast("int").alias("pane_index"),
        "pane_time",
        F.when(F.col("is_late"), F.lit(LATE)).otherwise(F.lit(ON_TIME)).alias("timing"),
        *[
            (F.col(f"_before_{c}") + F.sum(c).over(running)).cast("bigint").alias(c)
            for c in COUNTER_COLUMNS
        ],
    )


def closed_window_panes(
    enriched: DataFrame,
    clock: Column,
    arrival: str = "broker_ts",
    size: timedelta = WINDOW_SIZE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Every pane that has fired by the time of the arrival ``clock``.

    ``clock`` is the latest arrival time seen (of any message, decodable or
    not); panes after it have not fired yet.
    """
    increments = pane_increments(enriched, arrival, size, lateness)
    fired = increments.where(F.col("pane_time") <= clock)
    return accumulate_panes(fired)
