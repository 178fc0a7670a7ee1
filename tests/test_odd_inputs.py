"""Inputs that must neither stop a job nor slip through."""

from __future__ import annotations

import json
from datetime import datetime

from blotter.schemas import OFFENSE_CODE_LINES
from blotter.sources.incident_csv import parse_incident_lines
from blotter.sources.incident_messages import decode_messages
from blotter.sources.offense_codes import load_offense_codes
from tests.conftest import code_lines_frame, lines_frame, messages_frame


def test_dates_beyond_the_calendar_are_set_aside(spark):
    # Made-up messages; only the date matters.
    rest = {"District": "001", "Primary_Type": "THEFT", "Arrest": True, "Domestic": False, "ID": "1"}
    dates = [9223372036854775807, 9223372036854775, -62135596800001, 253402300800000, 1641776400000]
    values = [json.dumps({**rest, "Date": date}) for date in dates]
    rows = decode_messages(messages_frame(spark, values)).orderBy("kafka_offset").collect()
    assert [row["reason"] for row in rows] == ["bad_timestamp"] * 4 + [None]
    assert rows[4]["occurred_at"] == datetime(2022, 1, 10, 1)


def test_a_line_break_after_a_date_is_not_part_of_it(spark):
    line = "1,C1,01/10/2022 01:00:00 PM{},B1,0110,THEFT,D,STREET,true,false,0111,001,1,1,06"
    rows = parse_incident_lines(lines_frame(spark, [line.format("\r"), line.format("")])).collect()
    assert sorted((row["reason"] is None) for row in rows) == [False, True]


def test_a_released_lookup_is_read_anew(spark, scratch):
    # A made-up lookup that changes between two runs.
    path = f"{scratch}/codes"
    header = "IUCR,PRIMARY DESCRIPTION,SECONDARY DESCRIPTION,INDEX CODE,ACTIVE"
    found = []
    for code in ("I", "N"):
        code_lines_frame(spark, [header, f"0110,A,B,{code},true"]).write.mode("overwrite").parquet(path)
        codes = load_offense_codes(spark.read.schema(OFFENSE_CODE_LINES).parquet(path), materialize=True)
        found.append({row["iucr"]: row["index_code"] for row in codes.table.collect()}["0110"])
        codes.release()
    assert found == ["I", "N"]
