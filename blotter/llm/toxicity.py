"""Toxicity by the nearest labelled examples.

Examples and documents are TF-IDF vectors over the terms (words and word
beginnings) that tell toxic examples from others.  For each document the most
similar examples are found exactly, by cosine, in an inverted index whose
postings are cut into blocks: the greatest weight of a term in a block bounds
every similarity there, and blocks that can't reach the nearest found so far
are skipped.  The examples vote with their similarity, against the rate that
holds where no term stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import cut_lineage, text_slices
from blotter.llm.words import mixed, words_of

#: Labelled rows that become examples, which bounds the index.
EXAMPLES = 20_000
#: Examples that vote, examples in a block, and the weight of the rate without terms.
NEIGHBOURS, BLOCK, PRIOR = 15, 128, 0.5
#: Bytes of the word beginnings that are terms as well.
BEGINNINGS = (4, 5, 6)


def terms_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Term fingerprints of a text column and the text each stands in."""
    words = words_of(pc.utf8_lower(column))
    found = [(words.hashes, words.text)]
    for size in BEGINNINGS:
        prints, text = words.prefixes(size)
        found.append((mixed(prints + np.uint64(size)), text))
    return np.concatenate([f[0] for f in found]).view(np.int64), np.concatenate([f[1] for f in found])


def _vectors(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term number, count) for the vocabulary's terms, in order; ``vocabulary`` is sorted."""
    terms, text = terms_of(column)
    if not len(vocabulary) or not len(terms):
        none = np.empty(0, np.int64)
        return none, none, none
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    known = vocabulary[at] == terms
    pairs, counts = np.unique(text[known] * len(vocabulary) + at[known], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), counts


class BlockIndex:
    """Examples' unit vectors as postings by term, with the greatest weight in each block of examples."""

    def __init__(self, rows: list[tuple[int, int, int]], labels: np.ndarray, idf: np.ndarray):
        self.labels, self.idf = labels, idf
        data = np.array(rows, np.int64).reshape(-1, 3)
        example, term = data[:, 0], data[:, 1]
        weight = (1 + np.log(np.maximum(data[:, 2], 1))) * idf[term]
        norms = np.sqrt(np.bincount(example, weight**2, len(labels)))
        order = np.lexsort((example, term))
        self.example, self.weight, term = example[order], (weight / norms[example])[order], term[order]
        self.blocks = len(labels) // BLOCK + 1
        cell = term * self.blocks + self.example // BLOCK
        self.starts = np.searchsorted(cell, np.arange(len(idf) * self.blocks + 1))
        self.greatest = np.zeros(len(idf) * self.blocks)
        np.maximum.at(self.greatest, cell, self.weight)
        self.greatest = self.greatest.reshape(len(idf), self.blocks)
        silent = norms == 0
        self.quiet_rate = (labels[silent].sum() + 0.1) / (silent.sum() + 10)

    def nearest(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most similar examples and their cosines; ties go to the earlier example."""
        weights = (1 + np.log(counts)) * self.idf[terms]
        weights /= np.sqrt((weights**2).sum())
        bounds = weights @ self.greatest[terms]
        found, scores = np.empty(0, np.int64), np.empty(0)
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(found) == NEIGHBOURS and bounds[block] < scores[-1] - 1e-12:
                break
            own = np.zeros(BLOCK)
            for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
                a, b = self.starts[term * self.blocks + block], self.starts[term * self.blocks + block + 1]
                own[self.example[a:b] - block * BLOCK] += weight * self.weight[a:b]
            here = np.flatnonzero(own)
            found, scores = np.append(found, here + block * BLOCK), np.append(scores, own[here])
            order = np.lexsort((found, -scores))[:NEIGHBOURS]
            found, scores = found[order], scores[order]
        return found, scores

    def score(self, found: np.ndarray, cosines: np.ndarray) -> float:
        return float((self.labels[found] @ cosines + PRIOR * self.quiet_rate) / (cosines.sum() + PRIOR))


def _vocabulary(examples: DataFrame) -> np.ndarray:
    """The terms that stand in several toxic examples, and in no more others."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            terms, text = terms_of(batch.column(1))
            toxic = batch.column(2).to_numpy().astype(np.int64)
            order = np.lexsort((text, terms))
            terms, text = terms[order], text[order]
            once = np.append(True, (terms[1:] != terms[:-1]) | (text[1:] != text[:-1]))[: len(terms)]
            found, at = np.unique(terms[once], return_inverse=True)
            label = toxic[text[once]]
            yield pa.record_batch({"term": pa.array(found), "bad": pa.array(np.bincount(at, label, len(found)).astype(np.int64)), "n": pa.array(np.bincount(at, minlength=len(found)))})

    counts = examples.mapInArrow(counted, "term long, bad long, n long").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    telling = counts.where((F.col("bad") >= 4) & (F.col("bad") >= 0.5 * F.col("n")))
    return np.sort(np.array([row["term"] for row in telling.collect()], np.int64))


def _idf(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """Inverse document frequencies over all documents."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, rows = np.zeros(len(vocabulary), np.int64), 0
        for batch in text_slices(batches):
            totals += np.bincount(_vectors(batch.column(1), vocabulary)[1], minlength=len(vocabulary))
            rows += batch.num_rows
        yield pa.record_batch({"term": pa.array(np.arange(len(vocabulary) + 1)), "n": pa.array(np.append(totals, rows))})

    counts = np.zeros(len(vocabulary) + 1)
    for row in documents.mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[row["term"]] = row["n"]
    return np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 1


def _index(documents: DataFrame, labels: DataFrame) -> tuple[np.ndarray, BlockIndex, np.ndarray]:
    drawn = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where("toxic is not null and doc_id is not null")
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
    examples = cut_lineage(documents.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic"))
    vocabulary = _vocabulary(examples)
    idf = _idf(documents, vocabulary)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            text, term, count = _vectors(batch.column(1), vocabulary)
            ends = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.record_batch({"doc_id": batch.column(0), "toxic": batch.column(2), "terms": pa.ListArray.from_arrays(ends, pa.array(term)), "counts": pa.ListArray.from_arrays(ends, pa.array(count))})

    rows = examples.mapInArrow(vectors, "doc_id long, toxic int, terms array<long>, counts array<long>").orderBy("doc_id").collect()
    entries = [(i, t, n) for i, row in enumerate(rows) for t, n in zip(row["terms"], row["counts"], strict=True)]
    ids = np.array([row["doc_id"] for row in rows], np.int64)
    return vocabulary, BlockIndex(entries, np.array([row["toxic"] for row in rows], np.float64), idf), ids


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``score`` (0 to 1) and ``evidence``, the ids of the examples that voted, nearest first.

    ``labels`` (``doc_id``, ``toxic`` 0 or 1) may cover any part of the
    documents; at most :data:`EXAMPLES` of them, drawn by a hash of the id,
    become examples, while document frequencies cover all documents.  Texts
    without any telling term, empty and null ones among them, get the rate of
    such examples.  Without labels every score is that of no evidence.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(_index(documents, labels))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, index, ids = shared.value
        for batch in text_slices(batches):
            text, term, count = _vectors(batch.column(1), vocabulary)
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
            scores, evidence = np.full(batch.num_rows, index.quiet_rate), [[] for _ in range(batch.num_rows)]
            for i in np.flatnonzero(np.diff(ends)).tolist():
                found, cosines = index.nearest(term[ends[i] : ends[i + 1]], count[ends[i] : ends[i + 1]])
                scores[i], evidence[i] = index.score(found, cosines), ids[found].tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return documents.mapInArrow(scored, "doc_id long, score double, evidence array<long>")
