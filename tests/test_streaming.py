"""Streaming jobs over files landing in turn, with a stop and restart after each."""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from blotter.schemas import INCIDENT_MESSAGES
from blotter.sources.incident_messages import decode_messages, decoded_incidents
from blotter.sources.offense_codes import load_offense_codes
from blotter.streaming import  running_counts
from blotter.streaming.replay import Replay, step_start

TOPIC_SCHEMA = pa.schema(
    [
        ("topic", pa.string()),
        ("kafka_partition", pa.int32()),
        ("kafka_offset", pa.int64()),
        ("broker_ts", pa.timestamp("us", tz="UTC")),
        ("msg_key", pa.binary()),
        ("msg_value", pa.binary()),
    ]
)


def message(occurred: datetime, district: str = "001", arrest: bool = False, iucr: str = "0110") -> bytes:
    """A made-up incident message."""
    doc = {
        "ID": "1",
        "Case_Number": "C1",
        "Date": occurred.strftime("%Y-%m-%d %H:%M:%S"),
        "Block": "B",
        "IUCR": iucr,
        "Primary_Type": "THEFT",
        "Description": "D",
        "Location_Description": "SCHOOL YARD",
        "Arrest": arrest,
        "Domestic": False,
        "Beat": "0111",
        "District": district,
        "Ward": "1",
        "Community_Area": "1",
        "FBI_Code": "06",
    }
    return json.dumps(doc).encode()


def land_topic_file(folder: str, name: str, records: list[tuple[int, datetime, bytes | None]]) -> None:
    """Write one file of topic records: (offset, arrival, value)."""
    os.makedirs(folder, exist_ok=True)
    table = pa.table(
        {
            "topic": ["crimes"] * len(records),
            "kafka_partition": [0] * len(records),
            "kafka_offset": [offset for offset, _, _ in records],
            "broker_ts": [arrival.replace(tzinfo=timezone.utc) for _, arrival, _ in records],
            "msg_key": [b"k"] * len(records),
            "msg_value": [value for _, _, value in records],
        },
        schema=TOPIC_SCHEMA,
    )
    pq.write_table(table, f"{folder}/{name}.parquet")


STEPS = ["write_version", "write_lines", "commit"]


def test_replay_of_an_empty_table(spark, scratch):
    replay = Replay(spark.createDataFrame([], INCIDENT_MESSAGES), step_start(F.col("broker_ts"), "quarter"), f"{scratch}/replay")
    assert replay.steps == []
    replay.run()
