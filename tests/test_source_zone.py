"""Daylight-saving rules against Python's time-zone database, on made-up lines and on stored tables."""

from __future__ import annotations

import random
import re
from collections import Counter
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from blotter.functions import in_dst_gap
from blotter.plans import batch
from blotter.plans.batch import count_hours
from blotter.sources.incident_csv import kept_incidents, parse_incident_lines
from tests.conftest import fields_of, lines_frame

ZONE = "America/Chicago"


def wall_times(seed: int) -> list[datetime]:
    rng = random.Random(seed)
    around_changes = [datetime(2022, 3, 13, 1), datetime(2022, 11, 6, 0), datetime(2023, 3, 12, 1), datetime(2023, 11, 5, 0)]
    times = [start + timedelta(minutes=rng.randrange(0, 180), seconds=rng.randrange(60)) for start in around_changes for _ in range(40)]
    times += [datetime(2022, 1, 1) + timedelta(seconds=rng.randrange(0, 3 * 365 * 86400)) for _ in range(200)]
    return times


def line(i: int, wall: datetime) -> str:
    hour = wall.hour % 12 or 12
    text = f"{wall.month:02d}/{wall.day:02d}/{wall.year} {hour:02d}:{wall.minute:02d}:{wall.second:02d} {'PM' if wall.hour >= 12 else 'AM'}"
    return f"{i},C,{text},B,0110,THEFT,D,STREET,true,false,0111,001,1,1,06"


def exists_in_zone(wall: datetime, zone: ZoneInfo) -> bool:
    there = wall.replace(tzinfo=zone)
    return there.astimezone(timezone.utc).astimezone(zone).replace(tzinfo=None) == wall


def earlier_instant(wall: datetime, zone: ZoneInfo) -> datetime:
    return wall.replace(tzinfo=zone, fold=0).astimezone(timezone.utc).replace(tzinfo=None)


def test_gap_detection_matches_time_zone_database(spark):
    zone = ZoneInfo(ZONE)
    walls = wall_times(5)
    kept = kept_incidents(parse_incident_lines(lines_frame(spark, [line(i, w) for i, w in enumerate(walls)])))
    got = {r["id"] for r in kept.where(in_dst_gap(F.col("occurred_at"), ZONE)).collect()}
    expected = {str(i) for i, w in enumerate(walls) if not exists_in_zone(w, zone)}
    assert expected and got == expected


def test_source_zone_hours_match_time_zone_database(spark):
    zone = ZoneInfo(ZONE)
    walls = wall_times(9)
    frame = lines_frame(spark, [line(i, w) for i, w in enumerate(walls)])
    got = {r["hour"]: r["total"] for r in count_hours(kept_incidents(parse_incident_lines(frame, ZONE))).collect()}
    expected = Counter(earlier_instant(w, zone).hour for w in walls if exists_in_zone(w, zone))
    assert got == dict(expected)


def _brute_kept_wall_times(path: str) -> list[tuple[str, str, datetime]]:
    """Kept lines of a stored line table, parsed in plain Python: (source_file, id, wall time)."""
    shape = re.compile(r"(\d{1,2})/(\d{1,2})/(\d{1,4}) (\d{1,2}):(\d{1,2}):(\d{1,2}) ([AaPp][Mm])")
    kept = []
    for row in pq.read_table(path, columns=["source_file", "line"]).to_pylist():
        fields = fields_of(row["line"])
        if len(fields) < 15:
            continue
        m = shape.fullmatch(fields[2])
        if not m:
            continue
        month, day, year, hour, minute, second = (int(x) for x in m.groups()[:6])
        if not 1 <= hour <= 12 or minute > 59 or second > 59 or year < 1:
            continue
        try:
            wall = datetime(year, month, day, hour % 12 + (12 if m.group(7).upper() == "PM" else 0), minute, second)
        except ValueError:
            continue
        kept.append((row["source_file"], fields[0], wall))
    return kept


def test_source_zone_queries_match_brute_force_on_tables(spark, data_dir):
    small = f"{data_dir}/sf0.001"
    zone = ZoneInfo(ZONE)
    kept = _brute_kept_wall_times(f"{small}/incident_lines.parquet")
    hours = Counter(earlier_instant(w, zone).hour for _, _, w in kept if exists_in_zone(w, zone))
    got_hours = {r["hour"]: r["total"] for r in batch.hourly_counts_source_zone(spark, small).collect()}
    assert got_hours == dict(hours)
    gaps = Counter((s, i, w) for s, i, w in kept if not exists_in_zone(w, zone))
    got_gaps = Counter((r["source_file"], r["id"], r["local_time"]) for r in batch.dst_gap_dates(spark, small).collect())
    assert got_gaps == gaps
