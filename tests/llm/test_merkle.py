"""The Merkle manifest against a plain reading of its rule, with two and three nodes to a run."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from blotter.llm.merkle import build_manifest, fold, proof_text, row_digest

SCHEMA = "doc_id long, lang string, text string, place long, digest string, width int"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def root_and_proofs(nodes: list[str], arity: int) -> tuple[str, list[str]]:
    proofs, owners = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), arity)
        for start in runs:
            for at in range(start, min(start + arity, len(nodes))):
                others = "".join(nodes[i] for i in range(start, min(start + arity, len(nodes))) if i != at)
                for owner in owners[at]:
                    proofs[owner] += others
        nodes = [digest("".join(nodes[i : i + arity])) for i in runs]
        owners = [sum(owners[i : i + arity], []) for i in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("arity", [2, 3])
def test_roots_and_proofs(spark, arity):
    rng = random.Random(arity)
    languages = [None, "", "de", "de", "de", "en", "é", "single"]
    rows = [(i * 3, rng.choice(languages[:-1]), rng.choice(["", None, "text", "x" * 50_000, "ü-:1"])) for i in range(60)]
    rows += [(1, "single", "alone"), (None, "de", "no id"), (6, "de", "twice"), (6, "de", "twice")]
    frame = spark.createDataFrame([(*row, 5, "own", 5) for row in rng.sample(rows, len(rows))], SCHEMA)
    leaf_digest = row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    manifest = build_manifest(frame, F.col("lang"), F.col("doc_id"), leaf_digest, [F.col("doc_id"), F.col("lang")], arity)

    trees: dict = {}
    for row in rows:
        trees.setdefault(row[1], []).append((-1 if row[0] is None else row[0], leaf(*row)))
    keys = sorted(trees, key=lambda key: (key is not None, (key or "").encode()))
    below = {key: root_and_proofs([d for _, d in sorted(trees[key])], arity) for key in keys}
    root, above = root_and_proofs([below[key][0] for key in keys], arity)
    expected = sorted((d, below[key][0], proof + above[i]) for i, key in enumerate(keys) for (_, d), proof in zip(sorted(trees[key]), below[key][1]))

    proofs = manifest.proofs().select("digest", "subroot", proof_text(F.col("proof")), fold(F.col("digest"), F.col("proof"))).collect()
    assert manifest.root == root
    assert sorted(tuple(row)[:3] for row in proofs) == expected
    assert {row[3] for row in proofs} == {root}


def test_a_changed_row_misses_the_root(spark):
    frame = spark.range(20).selectExpr("id as doc_id", "'en' as lang")
    manifest = build_manifest(frame, F.col("lang"), F.col("doc_id"), row_digest(F.col("doc_id")), [F.col("doc_id")])
    claimed = row_digest(F.when(F.col("doc_id") == 7, 8).otherwise(F.col("doc_id")))
    missed = manifest.proofs().where(fold(claimed, F.col("proof")) != manifest.root)
    assert [row.doc_id for row in missed.collect()] == [7]


def test_an_empty_table_has_no_root(spark):
    manifest = build_manifest(spark.createDataFrame([], SCHEMA), F.col("lang"), F.col("doc_id"), row_digest(F.col("text")), [F.col("doc_id")])
    assert manifest.root is None and manifest.proofs().count() == 0
