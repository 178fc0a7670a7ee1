"""Planning reports on made-up incidents whose figures are worked out by hand or by a plain computation."""

from __future__ import annotations

import json
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from math import sqrt

import pytest
from pyspark.sql import functions as F

from blotter.plans import analysis
from blotter.plans.batch import topic_backfill
from blotter.schemas import INCIDENT_COLUMNS, INCIDENT_LINES, INCIDENT_MESSAGES, OFFENSE_CODE_LINES
from blotter.sources.incident_messages import decode_messages
from tests.test_lookup_and_counters import LOOKUP
from tests.test_streaming import message

LANDED = datetime(2024, 3, 5)


def line(number, occurred: datetime, district="001", kind="THEFT", x="", y="", arrest="false") -> str:
    """A made-up export line."""
    return f'{number},C,{occurred:%m/%d/%Y %I:%M:%S %p},B,0110,{kind},D,"A, B",{arrest},false,0111,{district},1,1,06,{x},{y},2024'


@pytest.fixture()
def store(spark, scratch):
    """Stores made-up tables in a folder: lines as (file time, line), messages as (arrival, value[, key])."""

    def stored(lines=(), messages=()) -> str:
        utc = lambda moment: moment.replace(tzinfo=timezone.utc)
        rows = [(f"exports/{landed:%Y%m%d}.csv", utc(landed), text) for landed, text in lines]
        spark.createDataFrame(rows, INCIDENT_LINES).write.parquet(f"{scratch}/incident_lines.parquet")
        records = [("crimes", 0, i, utc(row[0]), (row[2:] or (b"k",))[0], row[1]) for i, row in enumerate(messages)]
        spark.createDataFrame(records, INCIDENT_MESSAGES).write.parquet(f"{scratch}/incident_messages.parquet")
        codes = [("codes.csv", text) for text in LOOKUP]
        spark.createDataFrame(codes, OFFENSE_CODE_LINES).write.parquet(f"{scratch}/offense_code_lines.parquet")
        return scratch

    return stored


def test_year_over_year_on_a_leap_day(spark, store, scratch):
    leap = datetime(2024, 2, 29, 23, 59)
    lines = [
        (LANDED, line(1, leap)),
        (LANDED, line(1, leap)),  # repeated
        (LANDED, line(2, datetime(2024, 2, 10), kind="Theft")),
        (LANDED, line(2, datetime(2024, 2, 23), kind="Theft")),  # of two versions in one file the greater line counts
        (LANDED - timedelta(days=30), line(3, datetime(2024, 2, 28), district="009")),
        (LANDED, line(3, datetime(2024, 2, 28))),  # re-issued with another district
        (LANDED, line(4, datetime(2023, 2, 28, 23))),  # counterpart of 29 February
        (LANDED, line(5, datetime(2023, 2, 22))),
        (LANDED, line(6, datetime(2023, 2, 21, 23))),  # a day too early for the last 7 days
        (LANDED, line(7, datetime(2023, 3, 1))),  # after the period, a year earlier
        (LANDED, line(8, datetime(2023, 1, 1), district="002", kind="ARSON")),
    ]
    found = {tuple(row)[:3]: tuple(row)[3:] for row in analysis.year_over_year_report(spark, store(lines)).collect()}
    assert found == {
        ("001", "THEFT", "7 days"): (3, 2, 50.0),
        ("001", "THEFT", "28 days"): (3, 3, 0.0),
        ("001", "THEFT", "year to date"): (3, 3, 0.0),
        ("002", "ARSON", "year to date"): (0, 1, -100.0),
    }
    other = analysis.year_over_year_report(spark, scratch, report_day=date(2023, 3, 1)).collect()
    assert {(r["period"], r["incidents"], r["year_earlier"], r["pct_change"]) for r in other if r["district"] == "001"} == {
        ("7 days", 2, 0, None),
        ("28 days", 4, 0, None),
        ("year to date", 4, 0, None),
    }


def test_hotspots_match_a_plain_computation(spark, store):
    rng = random.Random(4)
    spots = [(rng.randint(0, 30_000), rng.randint(0, 30_000)) for _ in range(150)]
    spots += [(rng.randint(9_000, 11_999), rng.randint(9_000, 11_999)) for _ in range(120)]
    lines = [(LANDED, line(i, LANDED, x=x, y=y)) for i, (x, y) in enumerate(spots)]
    # Not places: too long, signed, empty, with a fraction.
    lines += [(LANDED, line(1000 + i, LANDED, x=x, y=5)) for i, x in enumerate(["1234567890", "-5", "", "7.5", " 5"])]
    lines += [(LANDED - timedelta(days=9), line(0, LANDED, x=1, y=1))]  # an older version
    cells = Counter((x // 1000, y // 1000) for x, y in spots)
    n, m = len(cells), len(spots) / len(cells)
    s = sqrt(sum((count - m) ** 2 for count in cells.values()) / n)
    expected = {}
    for (x, y), count in cells.items():
        near = [cells[x + dx, y + dy] for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (x + dx, y + dy) in cells]
        w = len(near)
        score = (sum(near) - m * w) / (s * sqrt((n * w - w * w) / (n - 1)))
        if score >= 2:
            expected[x, y] = (count, pytest.approx(score))
    found = analysis.incident_hotspots(spark, store(lines), limit=2).collect()
    assert len(expected) >= 9
    assert {(r["cell_x"], r["cell_y"]): (r["incidents"], r["score"]) for r in found} == expected


@pytest.mark.parametrize("spots", [[], [(5, 5)], [(5, 5), (5000, 5)]])
def test_even_maps_have_no_hotspots(spark, store, spots):
    lines = [(LANDED, line(i, LANDED, x=x, y=y)) for i, (x, y) in enumerate(spots)]
    assert analysis.incident_hotspots(spark, store(lines), limit=-10).count() == 0


def test_outliers_among_districts(spark, store, scratch):
    day = datetime(2022, 1, 10, 12)
    # District 002 has 10 of 10 arrests against 1 of 100 in 001; nobody has a domestic case; a month later stands a district alone.
    values = [message(day, "001", arrest=i == 0) for i in range(100)] + [message(day, "002", arrest=True) for _ in range(10)]
    values += [message(day + timedelta(days=30), "001", arrest=i % 2 == 0) for i in range(10)]
    found = analysis.district_rate_outliers(spark, store(messages=[(day, value) for value in values])).collect()
    share = 11 / 110
    expected = [
        (datetime(2022, 1, 4) + timedelta(days=i), "002", "arrests", 10, 100.0, 10.0, pytest.approx((1 - share) / sqrt(share * (1 - share) / 10)))
        for i in range(7)
    ]
    rows = sorted((r["window_start"], r["district"], r["measure"], r["total"], r["pct"], r["city_pct"], r["score"]) for r in found)
    assert rows == expected
    assert analysis.district_rate_outliers(spark, scratch, limit=2.9).count() == 14  # 001 lies 3 below


def test_arrests_by_day(spark, store):
    start = datetime(2022, 1, 1)

    def sent(number: int, days: float, arrest: bool, kind: str = "THEFT"):
        doc = json.loads(message(start, arrest=arrest)) | {"ID": str(number), "Primary_Type": kind}
        return start + timedelta(days=days), json.dumps(doc).encode()

    messages = [
        sent(1, 0, True),  # cleared at once
        sent(1, 0, True),  # sent again
        sent(2, 0, False), sent(2, 2.9, True), sent(2, 5, True),  # cleared after 2 days
        sent(3, 1, False, "theft"),  # open for 9 days
        sent(4, 9, False),  # open for 1 day, so not at risk on day 2
        sent(5, 0, False, "ARSON"),  # never cleared: no row
        (start + timedelta(days=10), b"{made-up broken message"),  # still moves the clock
    ]
    found = {(r["primary_type"], r["day"]): (r["at_risk"], r["arrests"], r["cleared"]) for r in analysis.arrest_clearance_curve(spark, store(messages=messages)).collect()}
    assert found == {("THEFT", 0): (4, 1, pytest.approx(0.25)), ("THEFT", 2): (2, 1, pytest.approx(1 - 0.75 * 0.5))}


def test_late_reports_follow_older_months(spark, store):
    lines = []
    for months_ago in range(24):
        at = 2024 * 12 + 5 - months_ago
        occurred = datetime(at // 12, at % 12 + 1, 10)
        for delay, count in ((0, 4), (1, 2), (3, 2), (13, 5)):  # after 13 months it no longer counts
            landed = datetime((at + delay) // 12, (at + delay) % 12 + 1, 20)
            if landed < datetime(2024, 7, 1):
                lines += [(landed, line(f"{months_ago}-{delay}-{i}", occurred)) for i in range(count)]
    lines += [(LANDED + timedelta(days=60), text) for _, text in lines[-4:]]  # issued again, so the first line counts
    found = {r["month"]: (r["reported"], r["expected"]) for r in analysis.late_report_forecast(spark, store(lines)).collect()}
    assert len(found) == 12
    assert found[date(2024, 6, 1)] == (4, pytest.approx(8)) and found[date(2024, 5, 1)] == (6, pytest.approx(8))
    assert found[date(2024, 3, 1)] == (8, pytest.approx(8)) and found[date(2023, 7, 1)] == (8, pytest.approx(8))


def test_forecasts_follow_the_week(spark, store):
    """Made-up districts with three times as many incidents on Friday evenings."""
    rng, start = random.Random(8), datetime(2024, 1, 8)
    lines, actual = [], Counter()
    for hour in range(-53 * 168, 168):
        at = start + timedelta(hours=hour)
        busy = at.weekday() == 4 and at.hour >= 18
        for district, rate in (("001", 0.5), ("002", 0.1)):
            for _ in range(sum(rng.random() < rate * (3 if busy else 1) / 5 for _ in range(5))):
                lines.append((LANDED, line(len(lines), at, district)))
                actual[district, at] += hour >= 0
    rows = analysis.weekly_demand_forecast(spark, store(lines), start).collect()
    assert sorted((r["district"], r["hour"]) for r in rows) == sorted((d, start + timedelta(hours=h)) for d in ("001", "002") for h in range(168))
    flat = defaultdict(float)
    for _, text in lines:
        when = datetime.strptime(text.split(",")[2], "%m/%d/%Y %I:%M:%S %p")
        flat[text.split(",")[12]] += (start - timedelta(days=364) <= when < start) / 8736
    error = sum((r["expected"] - actual[r["district"], r["hour"]]) ** 2 for r in rows)
    assert error < sum((flat[r["district"]] - actual[r["district"], r["hour"]]) ** 2 for r in rows)
    assert sum(r["expected"] for r in rows) == pytest.approx(168 * sum(flat.values()), rel=0.05)


def test_the_master_table_takes_the_latest_version(spark, store):
    def sent(number, when: datetime, **fields):
        return when, json.dumps(json.loads(message(when)) | {"ID": number} | fields).encode()

    t = [datetime(2024, 1, day) for day in range(1, 9)]
    quoted = line('" 7 "', t[0]).replace(",B,", ',"5 ""A"" ST ",')
    lines = [(t[1], quoted), (t[2], line("1", t[0], district="11", kind=" narcotics")), (t[4], line("2", t[0])), (t[2], line('""', t[0]))]
    messages = [
        sent("1", t[2], District=" 7", Ward=""),  # beats the line of the same time
        sent("2", t[3]),
        (t[5], None, b" 3 "), sent("3", t[4]),  # deleted after its last message
        (t[5], None, b"4"), sent("4", t[6]),  # comes back
        sent(None, t[6]),
    ]
    rows = {r["id"]: r for r in analysis.incident_master(spark, store(lines, messages)).collect()}
    assert sorted(rows) == ["1", "2", "4", "7"]
    assert (rows["1"]["source"], rows["1"]["district"], rows["1"]["ward"]) == ("incident_messages", "007", None)
    assert rows["2"]["source"] == "incident_lines" and rows["2"]["updated_at"] == t[4]
    assert rows["7"]["block"] == '5 "A" ST' and rows["7"]["location_description"] == "A, B"


def test_backfilled_messages_decode_to_the_same_incidents(spark, store):
    odd = 'a "quoted, text" \\ back\\slash \t tab \x01 é 中 /'
    lines = [(LANDED, line(1, LANDED)), (LANDED, line(1, LANDED)), (LANDED, line("", LANDED).replace(",B,", f",{odd},")), (LANDED, "too,short")]
    folder = store(lines)
    rows = topic_backfill(spark, folder).collect()
    assert len(rows) == 3 and {r["topic"] for r in rows} == {"crimes"}
    assert any('a \\"quoted, text\\" \\\\ back\\\\slash \\t tab \\u0001 é 中 /' in r["msg_value"] for r in rows)
    messages = topic_backfill(spark, folder).select(
        "topic", F.lit(0).alias("kafka_partition"), F.lit(0).alias("kafka_offset"), F.current_timestamp().alias("broker_ts"),
        F.col("msg_key").cast("binary"), F.col("msg_value").cast("binary"),
    )
    decoded = decode_messages(messages)
    assert decoded.where("reason is not null").count() == 0
    ingested = analysis.parsed_lines(spark, folder).where("reason is null").select(*INCIDENT_COLUMNS)
    assert Counter(decoded.select(*INCIDENT_COLUMNS).collect()) == Counter(ingested.collect())
