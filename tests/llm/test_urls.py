"""Web addresses against rules and spelling models, on made-up addresses."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from blotter.llm.urls import ALPHABET, Rule, judge_urls, score_texts, spelling_model

RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/")]
SCHEMA = "page_id long, url string, host int, verdict int"


def judged(spark, urls: list[str | None]) -> dict:
    pages = spark.createDataFrame([(i, url, 1, 1) for i, url in enumerate(urls)], SCHEMA)
    return {row.page_id: row for row in judge_urls(pages, RULES).collect()}


def test_the_longest_fitting_rule_decides(spark):
    expected = {
        "https://Shop.NET/x": ("shop.net", "/x", "net/", "block"),
        "https://shop.net": ("shop.net", "", None, "allow"),
        "http://www.example.net/en/1?q=/a#b": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://badexample.net/en/1": ("badexample.net", "/en/1", "net/", "block"),
        "http://example.com/de/?x": ("example.com", "/de/", "example.com/de/", "block"),
        "http://example.com?u=http://a.net/": ("example.com", "", None, "allow"),
        "example.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = judged(spark, list(expected))
    for i, (url, wanted) in enumerate(expected.items()):
        row = rows[i]
        assert (row.host, row.path, row.rule) == wanted[:3], url
        if row.rule or not row.host:
            assert row.verdict == wanted[3], url


def test_spelling_decides_where_no_rule_fits(spark):
    rng = random.Random(1)
    good = lambda: "".join(rng.choice(["news", "garden", "museum", "river"]) for _ in range(3))
    bad = lambda: "".join(rng.choice(["pillz", "xcash", "w1n", "zzbet"]) for _ in range(3))
    urls = [f"http://example.net/en/{good()}" for _ in range(200)] + [f"http://example.net/zz/{bad()}" for _ in range(200)]
    new = [f"http://{good()}.org/en/{good()}" for _ in range(20)] + [f"http://{bad()}.org/zz/{bad()}" for _ in range(20)]
    long = "http://" + "museum" * 20_000 + ".org/en/"
    rows = judged(spark, urls + new + [new[0], long])
    verdicts = [rows[i].verdict for i in range(400, 442)]
    assert all(rows[i].rule is None for i in range(400, 442))
    assert verdicts == ["allow"] * 20 + ["block"] * 20 + ["allow"] * 2


def test_chances_sum_to_one_and_scores_follow_from_them(spark):
    rng = random.Random(2)
    texts = [("".join(rng.choice("abc/.") for _ in range(rng.randint(1, 30))), rng.choice(["allow", "block"])) for _ in range(100)]
    frame = spark.createDataFrame(texts, "text string, verdict string")
    model = spelling_model(frame)
    sums = model.groupBy(F.expr("left(gram, length(gram) - 1)")).agg(F.sum("allow"), F.sum("block"), F.count("*")).collect()
    assert len(sums) > 50
    for _, allow, block, rows in sums:
        assert allow == pytest.approx(1) and block == pytest.approx(1) and rows == len(ALPHABET)

    chances = {row.gram: (row.allow, row.block) for row in model.collect()}
    from math import log

    for row in score_texts(frame.dropDuplicates(["text"]), model).collect():
        padded, total = "    " + row.text, 0.0
        for end in range(5, len(padded) + 1):
            allow, block = next(chances[padded[start:end]] for start in range(end - 5, end) if padded[start:end] in chances)
            total += log(allow) - log(block)
        assert row.score == pytest.approx(total / len(row.text))


def test_an_empty_table_gives_no_rows(spark):
    assert judge_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0
