"""Export-line parsing: field splitting, date rules, flags, reject reasons."""

from __future__ import annotations

from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.functions import split_fields
from blotter.plans.batch import both_report_counts, count_hours, count_school_types, rank_hours
from blotter.sources.incident_csv import kept_incidents, parse_incident_lines, rejected_lines
from tests.conftest import fields_of, lines_frame

HEADER = (
    "ID,Case Number,Date,Block,IUCR,Primary Type,Description,Location Description,"
    "Arrest,Domestic,Beat,District,Ward,Community Area,FBI Code"
)

# Made-up export lines: six that parse and four that must be rejected.
GOLDEN_LINES = [
    HEADER,
    "1,C1,01/10/2022 12:00:00 AM,B1,0110,THEFT,D,SCHOOL - PUBLIC BUILDING,true,false,0111,001,1,1,06",
    '2,C2,01/10/2022 12:30:00 PM,B2,0220,Narcotics,D,"SCHOOL, PRIVATE, GROUNDS",TRUE,true,0111,001,1,1,18,extra',
    "3,C3,1/11/2022 12:05:00 pm,B3,110,NARCOTICS,D,SCHOOL YARD,Y,1,0111,001,,,18",
    "4,C4,01/11/2022 11:59:59 PM,B4,9999,OTHER NARCOTIC VIOLATION,D,school yard,false,false,0222,002,2,2,26",
    "5,C5,01/11/2022 11:00:00 PM,B5,0110,THEFT,D,,false,true,0222,002,2,2,06",
    "6,C6,01/11/2022 12:10:00 PM,B6,0110,THEFT,D,PRIVATE DRIVEWAY,false,false,0222,002,2,2,06",
    "7,C7,02/30/2022 01:00:00 AM,B7,0110,THEFT,D,SCHOOL YARD,true,true,0111,001,1,1,06",
    "8,C8,01/10/2022 13:00:00 PM,B8,0110,THEFT,D,SCHOOL YARD,true,true,0111,001,1,1,06",
    '9,C9,"01/10/2022 01:00:00 AM",B9,0110,THEFT,D,SCHOOL YARD,true,true,0111,001,1,1,06',
    "10,C10,01/10/2022 01:00:00 AM,B10,0110,THEFT,D,SCHOOL YARD,true,true,0111,001,1,1",
]


def lookahead_split(line: str) -> list[str]:
    return fields_of(line)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet='ab," \r', max_size=24), min_size=1, max_size=40))
def test_split_matches_lookahead_definition(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", split_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == lookahead_split(line), line


def test_split_odd_lines(spark):
    # Made-up lines with unbalanced and doubled quotes.
    odd = ['a,"b,c', '"', ",,", "", 'x,"y,z",w,', '"a,b"",c",d', 'a"b,c"d,e', '""",",']
    df = spark.createDataFrame([(s,) for s in odd], "line string")
    got = [r["f"] for r in df.select(split_fields(F.col("line")).alias("f")).collect()]
    assert got == [lookahead_split(s) for s in odd]


def test_golden_lines_kept_and_rejected(spark):
    parsed = parse_incident_lines(lines_frame(spark, GOLDEN_LINES))
    kept = {r["id"]: r for r in kept_incidents(parsed).collect()}
    assert sorted(kept, key=int) == ["1", "2", "3", "4", "5", "6"]
    assert kept["2"]["location_description"] == '"SCHOOL, PRIVATE, GROUNDS"'
    assert kept["3"]["arrest"] is False and kept["3"]["domestic"] is False
    assert kept["3"]["ward"] == "" and kept["3"]["community_area"] == ""
    assert kept["2"]["arrest"] is True
    assert kept["1"]["occurred_at"] == datetime(2022, 1, 10, 0, 0)
    assert kept["3"]["occurred_at"] == datetime(2022, 1, 11, 12, 5)
    rejected = sorted((r["line"].split(",")[0], r["reason"]) for r in rejected_lines(parsed).collect())
    assert rejected == [
        ("10", "too_few_fields"),
        ("7", "bad_date"),
        ("8", "bad_date"),
        ("9", "bad_date"),
        ("ID", "bad_date"),
    ]


def test_kept_plus_rejected_equals_input(spark):
    parsed = parse_incident_lines(lines_frame(spark, GOLDEN_LINES + GOLDEN_LINES[:3]))
    assert kept_incidents(parsed).count() + rejected_lines(parsed).count() == len(GOLDEN_LINES) + 3


def test_date_forms(spark):
    cases = [
        ("1/2/2022 1:02:03 pm", datetime(2022, 1, 2, 13, 2, 3)),
        ("12/31/2024 12:00:00 AM", datetime(2024, 12, 31, 0, 0)),
        ("12/31/2024 12:00:00 PM", datetime(2024, 12, 31, 12, 0)),
        ("01/10/22 01:00:00 AM", datetime(22, 1, 10, 1, 0)),
        ("02/29/2024 11:59:59 pM", datetime(2024, 2, 29, 23, 59, 59)),
        ("02/29/2023 11:59:59 PM", None),
        ("01/10/2022 00:30:00 AM", None),
        (" 01/10/2022 01:00:00 AM", None),
        ("01/10/2022  01:00:00 AM", None),
        ("2022-01-10 01:00:00", None),
        ("01/10/2022 01:60:00 AM", None),
        ("01/10/2022 01:00:60 AM", None),
        ("01/10/12022 01:00:00 AM", None),
        ("", None),
    ]
    lines = [f"{i},C,{date},B,0110,THEFT,D,STREET,true,false,0111,001,1,1,06" for i, (date, _) in enumerate(cases)]
    parsed = {r["id"]: r for r in parse_incident_lines(lines_frame(spark, lines)).collect()}
    for i, (text, expected) in enumerate(cases):
        row = parsed[str(i)]
        assert row["occurred_at"] == expected, text
        assert (row["reason"] is None) == (expected is not None), text


def test_flags_true_only_for_true(spark):
    flags = ["true", "TRUE", "True", "Y", "1", "t", " true", '"true"', "", "false"]
    lines = [f"{i},C,01/10/2022 01:00:00 AM,B,0110,T,D,S,{f},{f},0111,001,1,1,06" for i, f in enumerate(flags)]
    rows = sorted(kept_incidents(parse_incident_lines(lines_frame(spark, lines))).collect(), key=lambda r: int(r["id"]))
    assert [r["arrest"] for r in rows] == [True, True, True] + [False] * 7


def test_hour_and_school_reports(spark):
    kept = kept_incidents(parse_incident_lines(lines_frame(spark, GOLDEN_LINES)))
    ranked = [(r["hour"], r["total"], r["rank"]) for r in rank_hours(count_hours(kept)).orderBy("rank").collect()]
    assert ranked == [(12, 3, 1), (23, 2, 2), (0, 1, 3)]
    schools = {r["school_type"]: r["total"] for r in count_school_types(kept).collect()}
    assert schools == {"PRIVATE": 1, "PUBLIC": 2}
    both = sorted(
        (r["report"], r["hour"], r["school_type"], r["total"]) for r in both_report_counts(kept).collect()
    )
    assert both == [
        ("hours", 0, None, 1),
        ("hours", 12, None, 3),
        ("hours", 23, None, 2),
        ("schools", None, "PRIVATE", 1),
        ("schools", None, "PUBLIC", 2),
    ]


def test_source_zone_rejects_gap_and_takes_earlier_overlap(spark):
    def line(i: int, date: str) -> str:
        return f"{i},C,{date},B,0110,THEFT,D,STREET,true,false,0111,001,1,1,06"

    lines = [
        line(1, "03/13/2022 02:30:00 AM"),  # skipped in Chicago: clocks jump 2:00 -> 3:00
        line(2, "11/06/2022 01:30:00 AM"),  # occurs twice in Chicago; earlier is CDT (UTC-5)
        line(3, "01/10/2022 01:00:00 AM"),  # CST (UTC-6)
    ]
    parsed = parse_incident_lines(lines_frame(spark, lines), "America/Chicago")
    got = {r["id"]: (r["occurred_at"], r["reason"]) for r in parsed.collect()}
    assert got["1"] == (None, "bad_date")
    assert got["2"] == (datetime(2022, 11, 6, 6, 30), None)
    assert got["3"] == (datetime(2022, 1, 10, 7, 0), None)
