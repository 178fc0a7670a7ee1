"""Topic message decoding: accepted forms, coercions and the first reject reason."""

from __future__ import annotations

import json
from datetime import datetime

from blotter.sources.incident_messages import decode_messages, decoded_incidents, rejected_messages
from tests.conftest import messages_frame

# A made-up incident message.
BASE = {
    "ID": "1",
    "Case_Number": "C1",
    "Date": "2022-01-10 00:00:00",
    "Block": "B1",
    "IUCR": "0110",
    "Primary_Type": "THEFT",
    "Description": "D",
    "Location_Description": "STREET",
    "Arrest": True,
    "Domestic": False,
    "Beat": "0111",
    "District": "001",
    "Ward": "1",
    "Community_Area": "1",
    "FBI_Code": "06",
}


def variant(**changes) -> str:
    doc = dict(BASE)
    for key, value in changes.items():
        if value is _DROP:
            doc.pop(key)
        else:
            doc[key] = value
    return json.dumps(doc)


_DROP = object()


def decode(spark, values):
    decoded = decode_messages(messages_frame(spark, values))
    rows = {r["kafka_offset"]: r for r in decoded.collect()}
    return [rows[i] for i in range(len(values))]


def test_accepted_forms_and_coercions(spark):
    values = [
        variant(),
        variant(District=1),
        variant(Arrest="true"),
        variant(Arrest=1, Domestic=0),
        variant(Ward=_DROP),
        variant(IUCR=_DROP),
        variant(Ward=None, Community_Area=None),
        variant(Date=1641772800000),
        variant(Date="2022-1-9 7:5:3"),
        variant(Description="café"),
        variant(Beat=True),
    ]
    rows = decode(spark, values)
    assert all(r["reason"] is None for r in rows), [r["reason"] for r in rows]
    assert rows[1]["district"] == "1"
    assert rows[2]["arrest"] is True
    assert rows[3]["arrest"] is True and rows[3]["domestic"] is False
    assert rows[4]["ward"] is None
    assert rows[5]["iucr"] is None
    assert rows[6]["ward"] is None and rows[6]["community_area"] is None
    assert rows[7]["occurred_at"] == datetime(2022, 1, 10, 0, 0)
    assert rows[8]["occurred_at"] == datetime(2022, 1, 9, 7, 5, 3)
    assert rows[9]["description"] == "café"
    assert rows[10]["beat"] == "true"
    assert rows[0]["occurred_at"] == datetime(2022, 1, 10, 0, 0)


def test_numbers_keep_their_text(spark):
    """Numbers in text fields read as they are written, among made-up texts full of quotes, escapes and digits."""
    numbers = ["11", "11.0", "1.10", "1e3", "-0", "0", "-0.0", "1E+2", "123456789012345678901234567890", "1" * 60, "1.0e400"]
    tricky = {"Block": 'a "5" \\', "Description": "\\\\", "Location_Description": '7, "Beat": 8' + '\\"' * 20_000}
    values = [variant(Beat=0, **tricky).replace('"Beat": 0', f'"Beat": {number}') for number in numbers]
    rows = decode(spark, values)
    assert [(r["reason"], r["beat"]) for r in rows] == [(None, number) for number in numbers]
    assert {(r["block"], r["description"], r["location_description"]) for r in rows} == {tuple(tricky.values())}


def test_flags_take_integers_of_any_size(spark):
    cases = {"1": True, "0": False, "-0": False, "-5": True, "9" * 25: True, "9" * 60: True, "1.0": None, "0.0": None, "1e3": None}
    rows = decode(spark, [variant(Arrest=0).replace('"Arrest": 0', f'"Arrest": {number}') for number in cases])
    assert [None if r["reason"] == "bad_boolean" else r["arrest"] for r in rows] == list(cases.values())
    # Wrong numbers stay malformed.
    assert [r["reason"] for r in decode(spark, [variant(Beat=0).replace('"Beat": 0', f'"Beat": {n}') for n in ("01", "1.", "+1", "1.2.3")])] == ["malformed"] * 4


def test_reject_reasons_in_order(spark):
    valid = variant()
    # Made-up corrupted values: truncated, single-quoted, trailing text, invalid UTF-8, wrong kinds.
    cases = [
        (None, "malformed"),
        ("", "malformed"),
        (valid[:40], "malformed"),
        (valid.replace('"', "'"), "malformed"),
        (valid + " trailing", "malformed"),
        (valid + valid, "malformed"),
        ("[" + valid + "]", "malformed"),
        ('"text"', "malformed"),
        (valid.encode("utf-8")[:-1] + b'\xff"}', "malformed"),
        (variant(Year=2022), "unknown_field"),
        (variant(district="001"), "unknown_field"),
        (variant(Year=2022, Block={"street": "x"}), "unknown_field"),
        (variant(Block={"street": "x"}), "bad_type"),
        (variant(Block=["x"], Date="bad"), "bad_type"),
        (variant(Date="01/10/2022"), "bad_timestamp"),
        (variant(Date="2022-02-30 00:00:00"), "bad_timestamp"),
        (variant(Date=1.5), "bad_timestamp"),
        (variant(Date=True, Arrest="maybe"), "bad_timestamp"),
        (variant(Arrest="maybe"), "bad_boolean"),
        (variant(Domestic="1"), "bad_boolean"),
        (variant(Arrest="maybe", District=_DROP), "bad_boolean"),
        (variant(Date=_DROP), "missing_field"),
        (variant(District=None), "missing_field"),
        (variant(Primary_Type=_DROP), "missing_field"),
        (variant(Arrest=None), "missing_field"),
        (variant(Domestic=_DROP), "missing_field"),
        ("{}", "missing_field"),
    ]
    rows = decode(spark, [value for value, _ in cases])
    assert [r["reason"] for r in rows] == [reason for _, reason in cases]


def test_decoded_plus_rejected_equals_input(spark):
    values = [variant(), variant(Year=1), None, variant(District=11), "{"]
    decoded = decode_messages(messages_frame(spark, values))
    assert decoded_incidents(decoded).count() + rejected_messages(decoded).count() == len(values)
    assert decoded_incidents(decoded).count() == 2
