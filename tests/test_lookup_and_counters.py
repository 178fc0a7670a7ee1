"""Offense-code lookup validation, enrichment, counters and rounding."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from blotter.functions import percentage
from blotter.operators import counters, enrich
from blotter.sources.offense_codes import InvalidLookup, load_offense_codes
from tests.conftest import code_lines_frame

# A made-up lookup file: header, two codes, one secondary description with a comma.
LOOKUP = ["IUCR,PRIMARY,SECONDARY,INDEX", '0110,THEFT,"SMALL, UNARMED",I', "0220,NARCOTICS,POSSESSION,N"]


def test_lookup_keeps_header_as_entry(spark):
    codes = load_offense_codes(code_lines_frame(spark, LOOKUP))
    assert codes.rows == 3
    assert dict((r["iucr"], r["index_code"]) for r in codes.table.collect()) == {
        "IUCR": "INDEX",
        "0110": "I",
        "0220": "N",
    }


def test_lookup_rejects_repeated_code(spark):
    with pytest.raises(InvalidLookup, match="repeated"):
        load_offense_codes(code_lines_frame(spark, LOOKUP + ["0110,THEFT,OTHER,N"]))


def test_lookup_rejects_short_line(spark):
    with pytest.raises(InvalidLookup, match="fewer than 4"):
        load_offense_codes(code_lines_frame(spark, LOOKUP + ["0330,THEFT,OTHER"]))


def test_enrichment_matches_codes_exactly(spark):
    codes = load_offense_codes(code_lines_frame(spark, LOOKUP + ["0440 ,X,Y,I", "0550,X,Y,i"]))
    incidents = spark.createDataFrame(
        [(i, code) for i, code in enumerate(["0110", "110", "0110 ", None, "9999", "0220", "0440", "0550", "0440 "])],
        "n int, iucr string",
    )
    got = {r["n"]: r["index_code"] for r in enrich.attach_index_code(incidents, codes).collect()}
    assert got == {0: "I", 1: "N", 2: "N", 3: "N", 4: "N", 5: "N", 6: "N", 7: "i", 8: "I"}
    assert enrich.unmatched_codes(incidents, codes).count() == 5


def test_enrichment_uses_broadcast_only_under_bound(spark):
    codes = load_offense_codes(code_lines_frame(spark, LOOKUP))
    incidents = spark.createDataFrame([("0110",)], "iucr string")
    small = enrich.attach_index_code(incidents, codes)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in small
    large = enrich.attach_index_code(incidents, codes, max_broadcast_rows=1)
    assert large.count() == 1


def test_percentage_rounding_examples(spark):
    pairs = [(2, 3, 66.67), (57, 800, 7.12), (23, 160, 14.38), (1, 1, 100.0), (0, 5, 0.0), (1, 2, 50.0)]
    df = spark.createDataFrame([(p, t) for p, t, _ in pairs], "p long, t long")
    got = [r["pct"] for r in df.select(percentage(F.col("p"), F.col("t")).alias("pct")).collect()]
    assert got == [expected for _, _, expected in pairs]


def test_percentage_matches_definition_exhaustively(spark):
    df = spark.createDataFrame([(p, t) for t in range(1, 301) for p in range(t + 1)], "p long, t long")
    got = df.select("p", "t", percentage(F.col("p"), F.col("t")).alias("pct")).collect()
    for r in got:
        assert r["pct"] == math.floor(r["p"] / r["t"] * 10000.0 + 0.5) / 100.0


def test_counters_follow_exact_rules(spark):
    rows = [
        ("011", "NARCOTICS", True, False, "I"),
        ("011", "Narcotics", False, True, "i"),
        ("011", " NARCOTICS", True, True, "I "),
        ("011", "NARCOTICS ", False, False, "N"),
        ("11", "OTHER NARCOTIC VIOLATION", True, False, "I"),
    ]
    df = spark.createDataFrame(
        [r + (datetime(2022, 1, 1),) for r in rows],
        "district string, primary_type string, arrest boolean, domestic boolean, index_code string, occurred_at timestamp",
    )
    got = {r["district"]: tuple(r[1:]) for r in counters.count_by(df, "district").collect()}
    assert got == {"011": (4, 2, 2, 1, 2), "11": (1, 1, 0, 1, 0)}
