"""Each stage of the corpus pipeline on made-up odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline


def prose(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 7))) for _ in range(60))


@pytest.fixture()
def tables(spark, scratch):
    spark.createDataFrame([(1, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, prose(9))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_extra_columns_stay_as_they_are(spark, tables, name, stage):
    extra = {"unnamed": 1, "class_id": 2, "score": 3, "toxic": 4, "kept": 5, "item_id": 6, "sketch": 7, "copy": 8, "length": 9}
    schema = "doc_id long, text string, n_chars long, " + ", ".join(f"{column} int" for column in extra)
    documents = spark.createDataFrame([(i, prose(i), 5, *extra.values()) for i in (1, 2)] + [(None, "", 0, *extra.values())], schema)
    for rows in (documents, documents.where("text = 'none'")):
        found = stage(spark, rows, tables).collect()
        assert len(found) == rows.count()
        if name != "packing":
            assert all(row[column] == value for row in found for column, value in extra.items())


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_rows_without_an_id_stay(spark, tables, name, stage):
    rows = [(1, prose(1)), (None, prose(2)), (None, prose(3)), (None, None)]
    documents = spark.createDataFrame([(i, text, None, "web", len(text or "")) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    found = stage(spark, documents, tables).collect()
    assert sorted(str(row["doc_id"]) for row in found) == ["1", "None", "None", "None"]
    if name != "packing":
        assert {row["text"] or "" for row in found} == {text or "" for _, text in rows}
