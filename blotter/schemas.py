"""Schemas of the raw tables, the typed incident rows and the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw export lines: one row per physical text line of a CSV export file.
INCIDENT_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("file_modified", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Raw topic records, with the message metadata a Kafka source provides.
INCIDENT_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.BinaryType()),
    ]
)

# Raw lines of the offense-code lookup file.
OFFENSE_CODE_LINES = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

# The fifteen incident fields, in export column order, with their JSON keys.
INCIDENT_FIELDS = [
    ("id", "ID", T.StringType()),
    ("case_number", "Case_Number", T.StringType()),
    ("occurred_at", "Date", T.TimestampType()),
    ("block", "Block", T.StringType()),
    ("iucr", "IUCR", T.StringType()),
    ("primary_type", "Primary_Type", T.StringType()),
    ("description", "Description", T.StringType()),
    ("location_description", "Location_Description", T.StringType()),
    ("arrest", "Arrest", T.BooleanType()),
    ("domestic", "Domestic", T.BooleanType()),
    ("beat", "Beat", T.StringType()),
    ("district", "District", T.StringType()),
    ("ward", "Ward", T.StringType()),
    ("community_area", "Community_Area", T.StringType()),
    ("fbi_code", "FBI_Code", T.StringType()),
]

INCIDENT_COLUMNS = [name for name, _, _ in INCIDENT_FIELDS]

# Typed incidents from CSV exports keep the file they came from.
CSV_INCIDENT_COLUMNS = ["source_file", *INCIDENT_COLUMNS]

# Typed incidents from the topic keep their position in it.
MESSAGE_INCIDENT_COLUMNS = ["kafka_partition", "kafka_offset", "broker_ts", *INCIDENT_COLUMNS]

# The five counters behind every district statistic.
COUNTER_COLUMNS = ["total", "arrests", "domestics", "index_offences", "narcotics"]

# The four rounded rates, in report order.
RATE_COLUMNS = ["pct_arrests", "pct_domestic", "pct_index", "pct_narcotics"]

WINDOW_STATS_COLUMNS = ["window_start", "window_end", "district", "total", *RATE_COLUMNS]
