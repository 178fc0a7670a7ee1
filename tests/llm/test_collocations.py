"""Collocations against counts by hand, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from blotter.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, count int"
LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}


def by_hand(rows: list[tuple], least: int, covered: int, top: int) -> list[tuple]:
    counts, totals, found = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", (text or "").translate(LOWER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, of in counts.items():
        frequent = {phrase: count for phrase, count in of.items() if len(phrase) > 1 and count >= least}
        longer = Counter()
        for phrase, count in frequent.items():
            for size in range(2, len(phrase)):
                for at in range(len(phrase) - size + 1):
                    longer[phrase[at : at + size]] = max(longer[phrase[at : at + size]], count)
        best = []
        for phrase, a in frequent.items():
            if 100 * longer[phrase] < covered * a:
                score, cut = min((2_000_000 * a // (of[phrase[:k]] + of[phrase[k:]]), k) for k in range(1, len(phrase)))
                best.append((-score, -a, " ".join(phrase).encode(), of[phrase[:cut]], of[phrase[cut:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top])]
    return sorted(found)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    vocabulary = ["the", "The", "of", "new", "york", "city", "hall", "é", "\x00", "a-b", "中文"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t", "  ", ", ", "\n", ".", "! "]) for _ in range(rng.randint(0, 200))) for _ in range(120)]
    passage = "new york city hall of the new city " * 20
    texts += [passage + text for text in texts[:20]] + ["same " * 5000, "x" * 100_000, "", None, " \t", ".,;"]
    return [(text, rng.choice(["en", "en", "fr", None])) for text in texts]


@pytest.mark.parametrize(("least", "covered", "top"), [(30, 80, 2000), (3, 50, 10)])
def test_phrases_and_figures(spark, rows, least, covered, top):
    frame = spark.createDataFrame([(1, *row, "own", 1) for row in rows], SCHEMA)
    expected = by_hand(rows, least, covered, top)
    assert len(expected) > 20
    assert sorted(map(tuple, collocations(frame.repartition(5), least, covered, top).collect())) == expected


def test_an_empty_table_gives_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
