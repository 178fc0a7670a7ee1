"""Near-duplicates in large families of made-up texts, against a comparison of all pairs."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from blotter.llm import near_duplicates as near_duplicates_module
from blotter.llm.near_duplicates import labelled_shingles, near_duplicates, similarity

RNG = random.Random(5)


def word() -> str:
    return "".join(RNG.choice("abcdefghijklmnop") for _ in range(RNG.randint(3, 8)))


def edited(words: list[str], changes: int) -> list[str]:
    words = list(words)
    for _ in range(changes):
        words[RNG.randrange(len(words))] = word()
    return words


def copies_of_a_missing_text(count: int) -> list[list[str]]:
    original = [word() for _ in range(300)]
    return [edited(original, RNG.randint(3, 9)) for _ in range(count)]


def successive_versions(count: int) -> list[list[str]]:
    versions = [[word() for _ in range(250)]]
    while len(versions) < count:
        versions.append(edited(versions[-1], 3))
    return versions


def filled_forms(count: int) -> list[list[str]]:
    form = [word() for _ in range(14)]
    return [edited(form, RNG.randint(0, 2)) for _ in range(count)]


def classes_by_all_pairs(texts: list[str]) -> list[int]:
    labelled, starts = labelled_shingles(pa.array(texts))
    shingles = [labelled[a:b] for a, b in zip(starts[:-1], starts[1:])]
    classes = list(range(len(texts)))
    for i, own in enumerate(shingles):
        for j in range(i):
            if classes[i] != classes[j] and similarity(own, shingles[j]) >= 0.8:
                old, new = max(classes[i], classes[j]), min(classes[i], classes[j])
                classes = [new if c == old else c for c in classes]
    return classes


@pytest.mark.parametrize("family", [copies_of_a_missing_text, successive_versions, filled_forms])
def test_families_keep_together(spark, family):
    texts = [" ".join(words) for words in family(200)]
    expected = classes_by_all_pairs(texts)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["class_id"] for row in near_duplicates(frame).collect()}
    assert all(expected[text] == expected[of] for text, of in found.items())
    assert len(set(found.values())) == len(set(expected))


def test_texts_with_many_changes_are_not_compared_with_all_others(spark, monkeypatch):
    original = [word() for _ in range(300)]
    texts = [" ".join(edited(original, RNG.randint(0, 1) * RNG.randint(8, 20))) for _ in range(300)]
    texts += [" ".join(edited(text.split(), 1)) for text in texts[:20]]
    compared = []
    align = near_duplicates_module._aligned

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return align(pairs, *rest)

    monkeypatch.setattr(near_duplicates_module, "_aligned", counted)
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["class_id"] for row in near_duplicates(frame).collect()}
    assert [found[i] for i in range(len(texts))] == classes_by_all_pairs(texts)
    assert sum(compared) < 5 * len(texts)
