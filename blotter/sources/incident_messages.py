"""Incident messages from the ``crimes`` topic to typed incident rows.

A message value must be UTF-8 text holding exactly one JSON object whose keys
are among the fifteen incident keys (exact case).  Missing keys and JSON
nulls give nulls.  Text fields take strings, or numbers and booleans as
their JSON text.  ``Date`` takes a 24-hour ``y-M-d H:m:s`` UTC string or
integer epoch milliseconds; ``Arrest`` and ``Domestic`` take JSON booleans,
the strings ``true``/``false``, or integers (0 is false).

Every message that fails is kept, with the first reason that applies:

``malformed``      null or empty value, invalid UTF-8, not exactly one JSON
                   object (single quotes, truncated text, trailing text)
``unknown_field``  a key outside the fifteen
``bad_type``       an object or array where a scalar is due
``bad_timestamp``  ``Date`` neither a 24-hour date string nor an integer
``bad_boolean``    ``Arrest`` or ``Domestic`` not a boolean form above
``missing_field``  ``Date``, ``District``, ``Primary_Type``, ``Arrest`` or
                   ``Domestic`` missing or null

The value is parsed once, into Spark's ``VARIANT`` type, which records each
value's JSON kind.  JSON readers stop after the first complete value and
ignore what follows, so the text is wrapped as ``[value, sentinel]``: it
parses to exactly that two-element array only when the value is a single
JSON value with nothing after it.

``VARIANT`` keeps numbers by value, not as written: ``1.10`` reads back as
``1.1``.  Where that can matter, the number's characters are taken from the
message itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions.timestamps import either_form_as_24h, timestamp_from_24h_parts, twenty_four_hour_parts
from blotter.schemas import INCIDENT_FIELDS, INCIDENT_MESSAGES, MESSAGE_INCIDENT_COLUMNS

REASON_MALFORMED = "malformed"
REASON_UNKNOWN_FIELD = "unknown_field"
REASON_BAD_TYPE = "bad_type"
REASON_BAD_TIMESTAMP = "bad_timestamp"
REASON_BAD_BOOLEAN = "bad_boolean"
REASON_MISSING_FIELD = "missing_field"

# Keys the incident needs; a message without any of them is rejected.
REQUIRED_KEYS = ["Date", "District", "Primary_Type", "Arrest", "Domestic"]

JSON_KEYS = [key for _, key, _ in INCIDENT_FIELDS]
BOOLEAN_KEYS = ["Arrest", "Domestic"]

# JSON escape of a NUL character: a string no real message ends with.
_SENTINEL_JSON = '"\\u0000"'
_SENTINEL = "\u0000"

_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _kind(value: Column) -> Column:
    """JSON kind of a variant value: STRING, BIGINT, BOOLEAN, OBJECT<..>, VOID, ..."""
    return F.schema_of_variant(value)


def _is_container(kind: Column) -> Column:
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def _present(kind: Column) -> Column:
    """The key exists and its value is not JSON null."""
    return kind.isNotNull() & (kind != "VOID")


def _raw_values(value: Column, prefix: str, as_types: list[tuple[str, Column, str]]) -> list[Column]:
    """Extract a value once per accepted JSON kind, as typed columns."""
    return [
        F.when(accepts, F.try_variant_get(value, "$", sql_type)).alias(f"{prefix}_{suffix}")
        for suffix, accepts, sql_type in as_types
    ]


def _boolean_kinds(kind: Column) -> list[tuple[str, Column, str]]:
    return [
        ("bool", kind == "BOOLEAN", "boolean"),
        ("text", kind == "STRING", "string"),
        ("int", kind.isin(_INTEGER_KINDS), "bigint"),
    ]


def _date_kinds(kind: Column) -> list[tuple[str, Column, str]]:
    return [("text", kind == "STRING", "string"), ("millis", kind.isin(_INTEGER_KINDS), "bigint")]


def _boolean_from_raw(prefix: str, written: Column) -> Column:
    """A flag from its extracted forms: JSON boolean, ``true``/``false`` text, or integer."""
    text = F.col(f"{prefix}_text")
    # An integer beyond 64 bits is not 0.
    wide_integer = written.rlike(r"^-?\d+$") & F.col(f"{prefix}_int").isNull()
    return (
        F.when(F.col(f"{prefix}_bool").isNotNull(), F.col(f"{prefix}_bool"))
        .when(text == "true", F.lit(True))
        .when(text == "false", F.lit(False))
        .when(F.col(f"{prefix}_int").isNotNull(), F.col(f"{prefix}_int") != 0)
        .when(text.isNull() & wide_integer, F.lit(True))
    )


def _is_wide_number(kind: Column) -> Column:
    """A number with a fraction or exponent, or an integer beyond 64 bits."""
    return kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def _may_be_rewritten(value: Column, kind: Column) -> Column:
    """The value is a number whose text may differ from what its variant gives (``-0`` reads as ``0``)."""
    zero = kind.isin(_INTEGER_KINDS) & (F.try_variant_get(value, "$", "bigint") == 0)
    return F.coalesce(_is_wide_number(kind) | zero, F.lit(False))


# A control character, which stands nowhere in valid JSON text.
_MARK = "\u0001"


def _texts_as_written(text: Column) -> Column:
    """Map from key to value of an object, numbers as they are written.

    Numbers are put in quotes before parsing.  Escapes are blanked first, so
    that every quote begins or ends a string; only numbers are read here, so
    it doesn't matter what strings become.
    """
    plain = F.regexp_replace(text, r"(?s)\\.", "__")
    string_or_number = r'("[^"]*+")|(-?\d[\d.eE+-]*+)'
    # Behind a string stand two marks, around a number one on each side.
    marked = F.regexp_replace(plain, string_or_number, f"$1{_MARK}$2{_MARK}")
    quoted = F.translate(F.replace(marked, F.lit(_MARK * 2), F.lit("")), _MARK, '"')
    return F.from_json(quoted, "map<string,string>")


def _text_value(value: Column, kind: Column, written: Column) -> Column:
    text = F.coalesce(F.when(~kind.isin("STRING", "BOOLEAN"), written), F.try_variant_get(value, "$", "string"))
    return F.when(_present(kind) & ~_is_container(kind), text)


# Epoch milliseconds of the years 1 to 9999.  Dates outside them would overflow
# timestamps or the windows built on them, so such messages are rejected.
DATE_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)


def decode_messages(messages: DataFrame, any_date_form: bool = False, extra_keys: bool = False) -> DataFrame:
    """Decode every message; rejected ones get a ``reason``, decoded ones a null one.

    ``messages`` has the topic-table columns ``kafka_partition``,
    ``kafka_offset``, ``broker_ts``, ``msg_key`` and ``msg_value``.  The
    result keeps them and adds ``reason`` and the typed incident columns.
    With ``any_date_form``, date texts may also be in the exports' 12-hour
    form and have spaces or quotes around them; with ``extra_keys``, keys
    outside the fifteen are ignored.
    """
    text = F.col("msg_value").cast("string")
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.lit(_SENTINEL_JSON), F.lit("]")))
    parsed = messages.select(
        "kafka_partition",
        "kafka_offset",
        "broker_ts",
        "msg_key",
        "msg_value",
        F.inline(
            F.array(
                F.struct(
                    (text.isNull() | (text == "") | ~F.is_valid_utf8(text)).alias("_bad_text"),
                    wrapped.alias("_doc"),
                )
            )
        ),
    )
    doc = F.col("_doc")
    single = (F.size(F.try_variant_get(doc, "$", "array<variant>")) == 2) & (
        F.try_variant_get(doc, "$[1]", "string") == _SENTINEL
    )
    fields = parsed.select(
        "kafka_partition",
        "kafka_offset",
        "broker_ts",
        "msg_key",
        "msg_value",
        "_bad_text",
        F.explode(
            F.array(F.when(single, F.try_variant_get(doc, "$[0]", "map<string,variant>")))
        ).alias("_obj"),
    )
    obj = F.col("_obj")
    keep = ["kafka_partition", "kafka_offset", "broker_ts", "msg_key", "msg_value", "_bad_text", "_obj"]
    kinded = fields.select(
        *keep,
        F.inline(F.array(F.struct(*[_kind(obj.getItem(key)).alias(f"_k_{key}") for key in JSON_KEYS]))),
    )
    kind = {key: F.col(f"_k_{key}") for key in JSON_KEYS}
    value = {key: obj.getItem(key) for key in JSON_KEYS}
    rewritten = F.lit(False)
    for key in JSON_KEYS:
        if key != "Date":
            rewritten = rewritten | _may_be_rewritten(value[key], kind[key])
    written = F.when(rewritten, _texts_as_written(F.col("msg_value").cast("string")))
    kind_columns = [*(kind[key] for key in JSON_KEYS), F.col("_written")]
    # Each step below is its own generator, so that a value read in several
    # places is extracted, split or parsed once per message.
    raw = kinded.select("*", F.explode(F.array(written)).alias("_written")).select(
        *keep,
        *kind_columns,
        F.inline(
            F.array(
                F.struct(
                    *_raw_values(value["Date"], "_date", _date_kinds(kind["Date"])),
                    *[
                        column
                        for key in BOOLEAN_KEYS
                        for column in _raw_values(value[key], f"_raw_{key}", _boolean_kinds(kind[key]))
                    ],
                )
            )
        ),
    )
    date_text = either_form_as_24h(F.col("_date_text")) if any_date_form else F.col("_date_text")
    parted = raw.select(
        *keep,
        *kind_columns,
        "_date_millis",
        F.inline(
            F.array(
                F.struct(
                    twenty_four_hour_parts(date_text).alias("_date_parts"),
                    *[_boolean_from_raw(f"_raw_{key}", F.col("_written")[key]).alias(f"_flag_{key}") for key in BOOLEAN_KEYS],
                )
            )
        ),
    )
    converted = parted.select(
        *keep,
        *kind_columns,
        *[F.col(f"_flag_{key}") for key in BOOLEAN_KEYS],
        F.explode(
            F.array(
                F.when(F.col("_date_parts").isNotNull(), timestamp_from_24h_parts(F.col("_date_parts"))).when(
                    F.col("_date_millis").between(*DATE_MILLIS), F.timestamp_millis(F.col("_date_millis"))
                )
            )
        ).alias("_date"),
    )
    occurred_at = F.col("_date")
    flags = {key: F.col(f"_flag_{key}") for key in BOOLEAN_KEYS}

    # A key outside the fifteen exists when the object has more keys than
    # the known ones it holds (an object's keys are unique).
    known_keys = sum(F.when(kind[key].isNotNull(), 1).otherwise(0) for key in JSON_KEYS)
    unknown = F.lit(False) if extra_keys else F.size(obj) > known_keys
    container = F.lit(False)
    for key in JSON_KEYS:
        container = container | F.coalesce(_is_container(kind[key]), F.lit(False))
    bad_timestamp = _present(kind["Date"]) & occurred_at.isNull()
    bad_boolean = F.lit(False)
    for key in BOOLEAN_KEYS:
        bad_boolean = bad_boolean | (_present(kind[key]) & flags[key].isNull())
    missing = F.lit(False)
    for key in REQUIRED_KEYS:
        missing = missing | ~F.coalesce(_present(kind[key]), F.lit(False))

    reason = (
        F.when(F.col("_bad_text") | obj.isNull(), F.lit(REASON_MALFORMED))
        .when(unknown, F.lit(REASON_UNKNOWN_FIELD))
        .when(container, F.lit(REASON_BAD_TYPE))
        .when(bad_timestamp, F.lit(REASON_BAD_TIMESTAMP))
        .when(bad_boolean, F.lit(REASON_BAD_BOOLEAN))
        .when(missing, F.lit(REASON_MISSING_FIELD))
    )
    columns = []
    for name, key, _ in INCIDENT_FIELDS:
        if key == "Date":
            columns.append(occurred_at.alias(name))
        elif key in BOOLEAN_KEYS:
            columns.append(flags[key].alias(name))
        else:
            columns.append(_text_value(value[key], kind[key], F.col("_written")[key]).alias(name))
    return converted.select(
        "kafka_partition",
        "kafka_offset",
        "broker_ts",
        "msg_key",
        "msg_value",
        reason.alias("reason"),
        *columns,
    )


def decoded_incidents(decoded: DataFrame) -> DataFrame:
    """Typed rows of the messages that decode, one per message."""
    return decoded.where(F.col("reason").isNull()).select(*MESSAGE_INCIDENT_COLUMNS)


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Position, arrival time and reason of every message that fails."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "broker_ts", "reason"
    )


def quarantined_messages(decoded: DataFrame) -> DataFrame:
    """Rejected messages with their raw key and value, for reprocessing."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "broker_ts", "reason", "msg_key", "msg_value"
    )


def message_table(spark, path: str) -> DataFrame:
    """Read a stored dump of the topic (one row per message)."""
    return spark.read.schema(INCIDENT_MESSAGES).parquet(path)


def encode_messages(incidents: DataFrame, topic: str = "crimes") -> DataFrame:
    """Typed incidents as topic records: ``topic``, ``msg_key`` and ``msg_value``, other columns following.

    Decoding a value gives back the incident.  ``Date`` is written to the
    second, as the incidents have it; a null field is left out.
    """
    values = [
        (F.date_format(name, "yyyy-MM-dd HH:mm:ss") if key == "Date" else F.col(name)).alias(key) for name, key, _ in INCIDENT_FIELDS
    ]
    return incidents.select(F.lit(topic).alias("topic"), F.col("id").alias("msg_key"), F.to_json(F.struct(*values)).alias("msg_value"), "*")


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to the topic-table names.

    Works for batch ``spark.read.format("kafka")`` and streaming
    ``spark.readStream.format("kafka")`` frames alike.
    """
    return records.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def kafka_options(bootstrap_servers: str, topic: str = "crimes") -> dict[str, str]:
    """Options for reading the incident topic from its earliest offset.

    Only the value is decoded; the key is kept for the quarantine and
    otherwise ignored.  ``failOnDataLoss`` stays on so that a retention gap
    stops the job instead of silently skipping messages.
    """
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
        "includeHeaders": "false",
    }
