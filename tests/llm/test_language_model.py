"""The word model against a plain reading of its formula, and the room it takes."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from blotter.llm import language_model


def made_up_texts(count: int, words: int, length: int) -> list[str]:
    """Made-up texts of numbered words, low numbers more often."""
    rng = random.Random(7)
    return [" ".join(f"w{int(words * rng.random() ** 3)}" for _ in range(rng.randint(0, length))) for _ in range(count)]


def tokens(text: str) -> list[str]:
    return ["<s>", "<s>", *text.split(), "</s>"]


def discounts(counts: Counter) -> list[float]:
    of = Counter(counts.values())
    one, two, three, four = (max(1, of[n]) for n in (1, 2, 3, 4))
    share = one / (one + 2 * two)
    found = (1 - 2 * share * two / one, 2 - 3 * share * three / two, 3 - 4 * share * four / three)
    return [0.0, *(min(max(d, 0.05), n - 0.05) for n, d in enumerate(found, 1))]


def plain_scores(read: list[str], asked: list[str]) -> list[float]:
    runs = Counter(run for text in read for run in zip(*(tokens(text)[i:] for i in range(3))))
    pairs = Counter(run[1:] for run in runs)
    words = Counter(pair[1:] for pair in pairs)
    known = {word for text in read for word in tokens(text)[2:]}
    levels = []
    for counts in (runs, pairs, words):
        lost = discounts(counts)
        total, open_share = Counter(), defaultdict(float)
        for run, n in counts.items():
            total[run[:-1]] += n
            open_share[run[:-1]] += lost[min(n, 3)]
        levels.append((counts, lost, total, open_share))

    def chance(run: tuple[str, ...]) -> float:
        if not run:
            return 1 / (len(known) + 1)
        counts, lost, total, open_share = levels[3 - len(run)]
        history, n = run[:-1], counts[run]
        if not total[history]:
            return chance(run[1:])
        return (n - lost[min(n, 3)] + open_share[history] * chance(run[1:])) / total[history]

    return [sum(np.log10(chance(run)) for run in zip(*(tokens(text)[i:] for i in range(3)))) for text in asked]


@pytest.mark.parametrize("runs", [50, 1 << 21])
def test_scores_follow_the_formula(spark, monkeypatch, runs):
    """Also when the model has many parts."""
    monkeypatch.setattr(language_model, "RUNS", runs)
    texts = made_up_texts(60, 40, 30)
    read = texts[:40]
    model = language_model.fit(spark.createDataFrame(list(enumerate(read)), "doc_id long, text string"))
    rows = language_model.score(spark.createDataFrame(list(enumerate([*texts, "w1 new w2"])), "doc_id long, text string"), model).collect()
    found = [row["score"] for row in sorted(rows, key=lambda row: row["doc_id"])]
    assert found == pytest.approx(plain_scores(read, [*texts, "w1 new w2"]), rel=1e-6)


def test_model_takes_little_room(spark):
    """Runs of words that hardly repeat take about 11 bytes each, pairs and all included."""
    texts = made_up_texts(300, 20_000, 1000)
    model = language_model.fit(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    size = sum(os.path.getsize(f"{model.folder}/{file}") for file in os.listdir(model.folder))
    assert size < 20 * model.tokens
