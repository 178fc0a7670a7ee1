"""The Kafka source settings and the mapping of its columns to the topic table."""

from __future__ import annotations

from datetime import datetime

from blotter.schemas import INCIDENT_MESSAGES
from blotter.sources.incident_messages import from_kafka_records, kafka_options


def test_topic_is_read_from_earliest_offset():
    options = kafka_options("broker:9092")
    assert options["subscribe"] == "crimes"
    assert options["startingOffsets"] == "earliest"
    assert options["kafka.bootstrap.servers"] == "broker:9092"
    assert options["failOnDataLoss"] == "true"


def test_kafka_columns_map_to_topic_table(spark):
    records = spark.createDataFrame(
        [(b"k", b"{}", "crimes", 3, 42, datetime(2022, 1, 1), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    mapped = from_kafka_records(records)
    assert mapped.schema == INCIDENT_MESSAGES
    assert tuple(mapped.first()) == ("crimes", 3, 42, datetime(2022, 1, 1), b"k", b"{}")
