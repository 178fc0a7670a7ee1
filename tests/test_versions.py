"""Incident versions: newest export line per ID, and flag corrections in the topic."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from blotter.plans import batch
from tests.test_streaming import TOPIC_SCHEMA

SCHEMA_LINES = pa.schema([("source_file", pa.string()), ("file_modified", pa.timestamp("us", tz="UTC")), ("line", pa.string())])


def export_line(i: str, arrest: str, day: int) -> str:
    """A made-up export line."""
    return f"{i},C{i},01/{day:02d}/2022 01:00:00 AM,B,0110,THEFT,D,STREET,{arrest},false,0111,001,1,1,06"


def write_tables(folder: str, lines: list[tuple[str, datetime, str]], messages: list[tuple[int, datetime, bytes]]) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(
        pa.table(
            {
                "source_file": [s for s, _, _ in lines],
                "file_modified": [m.replace(tzinfo=None) for _, m, _ in lines],
                "line": [line for _, _, line in lines],
            },
            schema=pa.schema([("source_file", pa.string()), ("file_modified", pa.timestamp("us")), ("line", pa.string())]),
        ).cast(SCHEMA_LINES),
        f"{folder}/incident_lines.parquet",
    )
    pq.write_table(
        pa.table(
            {
                "topic": ["crimes"] * len(messages),
                "kafka_partition": [0] * len(messages),
                "kafka_offset": [o for o, _, _ in messages],
                "broker_ts": [t for _, t, _ in messages],
                "msg_key": [b"k"] * len(messages),
                "msg_value": [v for _, _, v in messages],
            },
            schema=pa.schema([(f.name, f.type if f.name != "broker_ts" else pa.timestamp("us")) for f in TOPIC_SCHEMA]),
        ).cast(TOPIC_SCHEMA),
        f"{folder}/incident_messages.parquet",
    )


def message(i: str, arrest: bool, domestic: bool) -> bytes:
    """A made-up incident message."""
    return json.dumps(
        {"ID": i, "Date": "2022-01-10 00:00:00", "Primary_Type": "THEFT", "District": "001", "Arrest": arrest, "Domestic": domestic}
    ).encode()


def test_newest_version_and_corrections(spark, scratch):
    jan, feb, mar = datetime(2022, 2, 1), datetime(2022, 3, 1), datetime(2022, 4, 1)
    lines = [
        ("a.csv", jan, export_line("1", "false", 5)),
        ("a.csv", jan, export_line("1", "false", 5)),
        ("b.csv", feb, export_line("1", "true", 5)),
        ("a.csv", jan, export_line("2", "false", 6)),
        ("c.csv", mar, "cut,line"),
        ("c.csv", mar, export_line("", "true", 7)),
    ]
    messages = [
        (0, datetime(2022, 1, 10, 1), message("7", False, False)),
        (1, datetime(2022, 1, 10, 1), message("7", False, False)),
        (2, datetime(2022, 2, 10), message("7", True, False)),
        (3, datetime(2022, 1, 11), message("8", False, False)),
        (4, datetime(2022, 1, 12), message("8", False, False)),
        (5, datetime(2022, 1, 13), message("9", False, True)),
        (6, datetime(2022, 1, 12), message("9", False, False)),
    ]
    write_tables(scratch, lines, messages)

    latest = {r["id"]: r for r in batch.latest_incident_versions(spark, scratch).collect()}
    assert sorted(latest) == ["1", "2"]
    assert latest["1"]["arrest"] is True and latest["1"]["source_file"] == "b.csv" and latest["1"]["versions"] == 3
    assert latest["2"]["versions"] == 1 and latest["2"]["file_modified"] == jan

    got = {r["id"]: tuple(r)[1:] for r in batch.incident_corrections(spark, scratch).collect()}
    assert got == {
        "7": (3, datetime(2022, 1, 10, 1), datetime(2022, 2, 10), False, True, False, False),
        "9": (2, datetime(2022, 1, 12), datetime(2022, 1, 13), False, False, False, True),
    }

    newest = {r["id"]: r for r in batch.latest_message_versions(spark, scratch).collect()}
    assert sorted(newest) == ["7", "8", "9"]
    assert newest["7"]["messages"] == 3 and newest["7"]["arrest"] is True and newest["7"]["kafka_offset"] == 2
    assert newest["9"]["kafka_offset"] == 5 and newest["9"]["domestic"] is True


def test_late_arrival_bands_have_exclusive_upper_bounds(spark, scratch):
    event = datetime(2022, 1, 10)
    delays = [
        timedelta(seconds=-1), timedelta(0), timedelta(minutes=59, seconds=59), timedelta(hours=1),
        timedelta(days=1), timedelta(days=7), timedelta(days=365), timedelta(days=400),
    ]
    messages = [(i, event + d, message_at(event)) for i, d in enumerate(delays)]
    write_tables(scratch, [("a.csv", event, export_line("1", "true", 5))], messages)
    got = {r["delay_band"]: r["incidents"] for r in batch.late_arrival_profile(spark, scratch).collect()}
    assert got == {
        "before_event": 1, "within_hour": 2, "within_day": 1, "within_week": 1, "within_year": 1, "later": 2,
    }


def message_at(occurred: datetime) -> bytes:
    """A made-up incident message at the given event time."""
    return json.dumps(
        {"ID": "1", "Date": occurred.strftime("%Y-%m-%d %H:%M:%S"), "Primary_Type": "THEFT", "District": "001",
         "Arrest": False, "Domestic": False}
    ).encode()
