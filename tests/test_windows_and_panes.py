"""Sliding windows, daily roll-ups, lateness and accumulating panes."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from blotter.operators import counters, enrich, panes, windows
from blotter.plans import reports
from blotter.sources.incident_csv import kept_incidents, parse_incident_lines
from blotter.sources.offense_codes import load_offense_codes
from tests.conftest import code_lines_frame, lines_frame
from tests.test_csv_ingest import GOLDEN_LINES
from tests.test_lookup_and_counters import LOOKUP

EPOCH = datetime(1970, 1, 1)
DAY = timedelta(days=1)
ENRICHED = (
    "district string, primary_type string, arrest boolean, domestic boolean, index_code string, "
    "occurred_at timestamp, broker_ts timestamp"
)


def pct(part: int, total: int) -> float:
    return math.floor(part / total * 10000.0 + 0.5) / 100.0


def brute_windows(ts: datetime, size: timedelta, slide: timedelta) -> list[datetime]:
    us = (ts - EPOCH) // timedelta(microseconds=1)
    slide_us = slide // timedelta(microseconds=1)
    size_us = size // timedelta(microseconds=1)
    start = us - us % slide_us
    out = []
    while start + size_us > us:
        out.append(EPOCH + timedelta(microseconds=start))
        start -= slide_us
    return sorted(out)


def random_incidents(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        occurred = datetime(2022, 1, 1) + timedelta(seconds=rng.randrange(0, 60 * 86400))
        kind = rng.random()
        if kind < 0.6:
            arrival = occurred + timedelta(minutes=rng.randrange(0, 120))
        elif kind < 0.75:
            arrival = occurred + timedelta(days=rng.randrange(1, 40), seconds=rng.randrange(86400))
        elif kind < 0.85:
            arrival = occurred + timedelta(days=rng.randrange(360, 380), seconds=rng.randrange(86400))
        elif kind < 0.92:
            end = datetime.combine(occurred.date(), datetime.min.time()) + timedelta(days=rng.randrange(1, 8))
            arrival = end  # exactly at a window end
        else:
            arrival = occurred - timedelta(minutes=rng.randrange(1, 30))  # clock skew
        rows.append(
            (
                rng.choice(["001", "002", "011"]),
                rng.choice(["NARCOTICS", "Narcotics", "THEFT", " NARCOTICS"]),
                rng.random() < 0.3,
                rng.random() < 0.2,
                rng.choice(["I", "N", "i"]),
                occurred,
                arrival,
            )
        )
    return rows


def stats(rows: list[tuple]) -> tuple:
    total = len(rows)
    arrests = sum(r[2] for r in rows)
    domestic = sum(r[3] for r in rows)
    index = sum(r[4] == "I" for r in rows)
    narcotics = sum(r[1].upper() == "NARCOTICS" for r in rows)
    return (total, pct(arrests, total), pct(domestic, total), pct(index, total), pct(narcotics, total))


def test_golden_window_statistics(spark):
    kept = kept_incidents(parse_incident_lines(lines_frame(spark, GOLDEN_LINES)))
    codes = load_offense_codes(code_lines_frame(spark, LOOKUP))
    counted = windows.window_counters(enrich.attach_index_code(kept, codes))
    got = {
        (r["district"], r["window_start"].date().isoformat()): (
            r["total"], r["pct_arrests"], r["pct_domestic"], r["pct_index"], r["pct_narcotics"]
        )
        for r in counters.rates(counted, "window_start", "window_end", "district").collect()
    }
    expected = {("001", "2022-01-04"): (2, 100.0, 50.0, 50.0, 50.0), ("001", "2022-01-11"): (1, 0.0, 0.0, 0.0, 100.0)}
    for day in range(5, 11):
        expected[("001", f"2022-01-{day:02d}")] = (3, 66.67, 33.33, 33.33, 66.67)
    for day in range(5, 12):
        expected[("002", f"2022-01-{day:02d}")] = (3, 0.0, 33.33, 66.67, 0.0)
    assert got == expected
    ends = {(r["window_end"] - r["window_start"]) for r in counted.collect()}
    assert ends == {timedelta(days=7)}


def test_window_assignment_matches_definition(spark):
    stamps = [datetime(2022, 1, 10, 0, 0), datetime(2022, 1, 10, 23, 59, 59), datetime(22, 3, 4, 5, 6, 7)]
    stamps += [datetime(1969, 12, 31, 23, 0), datetime(2024, 2, 29, 12, 0)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(stamps)], "i int, occurred_at timestamp")
    for size, slide in [(timedelta(days=7), DAY), (timedelta(hours=5), timedelta(hours=2)), (DAY, DAY)]:
        got = defaultdict(list)
        for r in windows.assign_windows(df, "occurred_at", size, slide).collect():
            got[r["i"]].append(r["window_start"])
            assert r["window_end"] - r["window_start"] == size
        for i, t in enumerate(stamps):
            assert sorted(got[i]) == brute_windows(t, size, slide), (t, size, slide)


def test_daily_roll_up_equals_counting_each_window(spark):
    rows = random_incidents(7, 400)
    df = spark.createDataFrame(rows, ENRICHED)
    rolled = {
        (r["window_start"], r["district"]): r["total"] for r in windows.window_counters(df).collect()
    }
    direct = defaultdict(int)
    for r in rows:
        for start in brute_windows(r[5], timedelta(days=7), DAY):
            direct[(start, r[0])] += 1
    assert rolled == dict(direct)
    assert sum(rolled.values()) == 7 * len(rows)


def test_lateness_counts_each_window_separately(spark):
    rows = random_incidents(11, 400)
    df = spark.createDataFrame(rows, ENRICHED)
    lateness = timedelta(days=365)
    got = {
        (r["window_start"], r["district"]): r["total"]
        for r in windows.window_counters_with_lateness(df, "broker_ts", lateness=lateness).collect()
    }
    expected = defaultdict(int)
    for r in rows:
        for start in brute_windows(r[5], timedelta(days=7), DAY):
            if r[6] < start + timedelta(days=7) + lateness:
                expected[(start, r[0])] += 1
    assert got == dict(expected)


def brute_panes(rows: list[tuple], clock: datetime, lateness: timedelta) -> dict:
    by_window = defaultdict(list)
    for r in rows:
        for start in brute_windows(r[5], timedelta(days=7), DAY):
            end = start + timedelta(days=7)
            if r[6] < end + lateness:
                by_window[(start, r[0])].append(r)
    out = {}
    for (start, district), members in by_window.items():
        end = start + timedelta(days=7)
        emitted = []
        on_time = [m for m in members if m[6] < end]
        if on_time:
            emitted.append((end, "ON_TIME", stats(on_time)))
        for t in sorted({m[6] for m in members if m[6] >= end}):
            emitted.append((t, "LATE", stats([m for m in members if m[6] <= t])))
        for index, (t, timing, s) in enumerate(e for e in emitted if e[0] <= clock):
            out[(start, district, index)] = (t, timing) + s
    return out


def test_closed_window_panes_match_definition(spark):
    rows = random_incidents(3, 500)
    clock = max(r[6] for r in rows) - timedelta(days=200)
    df = spark.createDataFrame(rows, ENRICHED)
    fired = panes.closed_window_panes(df, F.lit(clock).cast("timestamp"))
    got = {
        (r["window_start"], r["district"], r["pane_index"]): (
            r["pane_time"], r["timing"], r["total"], r["pct_arrests"], r["pct_domestic"], r["pct_index"], r["pct_narcotics"]
        )
        for r in counters.rates(fired, "window_start", "window_end", "district", "pane_index", "pane_time", "timing").collect()
    }
    assert got == brute_panes(rows, clock, timedelta(days=365))


def test_panes_split_across_minute_buckets(spark):
    base = datetime(2022, 1, 3, 12)
    end = datetime(2022, 1, 10)
    arrivals = [end + timedelta(minutes=m, seconds=s) for m in range(3) for s in (0, 30)] + [end - timedelta(hours=1)]
    rows = [("001", "THEFT", False, False, "N", base, a) for a in arrivals]
    df = spark.createDataFrame(rows, ENRICHED)
    fired = panes.closed_window_panes(df, F.lit(max(arrivals)).cast("timestamp")).where(F.col("window_end") == end)
    got = [(r["pane_index"], r["timing"], r["total"]) for r in fired.orderBy("pane_index").collect()]
    assert got == [(0, "ON_TIME", 1)] + [(i, "LATE", i + 1) for i in range(1, 7)]


def test_stream_window_slots_match_spark_windows(spark):
    stamps = [datetime(2022, 1, 10, 0, 0), datetime(2022, 1, 10, 23, 59, 59), datetime(22, 3, 4, 5, 6, 7), datetime(1969, 12, 31, 23, 0)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(stamps)], "i int, occurred_at timestamp")
    for size, slide, text in [(timedelta(days=7), DAY, ("7 days", "1 day")), (timedelta(hours=5), timedelta(hours=2), ("5 hours", "2 hours"))]:
        if slide == DAY:
            days = df.select("i", windows.utc_day(F.col("occurred_at")).alias("day"))
            slots = windows.spread_days_over_windows(days, size.days)
        else:
            slots = windows.assign_windows(df, size=size, slide=slide)
        ours = sorted((r["i"], r["window_start"], r["window_end"]) for r in slots.collect())
        assert ours == sorted((i, start, start + size) for i, t in enumerate(stamps) for start in brute_windows(t, size, slide))
        spark_windows = df.select("i", F.window("occurred_at", *text).alias("w"))
        theirs = sorted((r["i"], r["w"]["start"], r["w"]["end"]) for r in spark_windows.collect())
        assert ours == theirs


def test_golden_report_line(spark):
    kept = kept_incidents(parse_incident_lines(lines_frame(spark, GOLDEN_LINES)))
    codes = load_offense_codes(code_lines_frame(spark, LOOKUP))
    stats = counters.rates(
        windows.window_counters(enrich.attach_index_code(kept, codes)), "window_start", "window_end", "district"
    )
    first = stats.where((F.col("district") == "001") & (F.col("window_start") == datetime(2022, 1, 4)))
    line = first.select(reports.window_line().alias("line")).first()["line"]
    assert line == (
        "[2022-01-04T00:00:00.000Z : 2022-01-11T00:00:00.000Z] 001 : CrimeCombine.CrimeFinal(totalCrimes=2, "
        "percentageArrests=100.0, percentageDomestic=50.0, percentageFBI=50.0, percentageNarcotics=50.0)"
    )
    assert first.select(reports.window_folder(F.col("window_start"))).first()[0] == "2022-01-04"
