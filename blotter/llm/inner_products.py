"""Exact search for the greatest inner products.

Vectors are taken longest first and rotated onto the axes that carry most of
the data's energy.  A partial sum over the leading axes plus the
Cauchy-Schwarz bound of the rest limits a product from above, so most
candidates are dropped without their full product, and a batch is left as
soon as no vector in it is long enough.  What remains is computed in whole
numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries that a task holds at once; more are searched in further blocks.
QUERY_BLOCK = 2048
#: Candidates compared at a time.
STEP = 512
_LEAST = -(1 << 62)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles, shorter ones filled with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all vectors, from sums whose size doesn't depend on their number."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column(1), width)
            total += rows.T @ rows
        yield pa.record_batch({"cell": pa.array(np.arange(width * width)), "value": pa.array(total.ravel())})

    cells = vectors.select("vec_id", "vector").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    square = np.zeros(width * width)
    for row in cells:
        square[row["cell"]] = row["value"]
    _, axes = np.linalg.eigh(square.reshape(width, width))
    return axes[:, ::-1]


class _Best:
    """The k best candidates of each query so far; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), _LEAST)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, order, 1)
        self.ids[rows] = np.take_along_axis(ids, order, 1)


def _searched(batches: Iterator[pa.RecordBatch], query_ids: np.ndarray, queries: np.ndarray, axes: np.ndarray, k: int) -> _Best:
    width = len(axes)
    head = max(1, width // 4)
    best = _Best(len(queries), k)
    turned = queries @ axes
    lengths = np.linalg.norm(queries, axis=1)
    rest = np.linalg.norm(turned[:, head:], axis=1)
    for batch in batches:
        vectors, ids = _matrix(batch.column(1), width), batch.column(0).to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-norms, kind="stable")
        for at in range(0, len(order), STEP):
            part = order[at : at + STEP]
            least = best.scores[:, -1].astype(float)
            slack = 1e-9 * (lengths * norms[part[0]] + 1)  # rounding of the bounds
            open_queries = np.flatnonzero(lengths * norms[part[0]] + slack >= least)
            if not len(open_queries):
                break
            leading = vectors[part] @ axes[:, :head]
            left = np.sqrt(np.maximum(norms[part] ** 2 - (leading**2).sum(axis=1), 0))
            bound = turned[open_queries, :head] @ leading.T + rest[open_queries, None] * left
            likely = bound + (slack[open_queries] + 1e-6 * rest[open_queries] * norms[part[0]])[:, None] >= least[open_queries, None]
            rows, columns = np.flatnonzero(likely.any(axis=1)), np.flatnonzero(likely.any(axis=0))
            if not len(rows):
                continue
            scores = (queries[open_queries[rows]] @ vectors[part[columns]].T).astype(np.int64)
            scores[~likely[np.ix_(rows, columns)] | (query_ids[open_queries[rows], None] == ids[part[columns]])] = _LEAST
            better = scores.max(axis=1) >= best.scores[open_queries[rows], -1]
            best.add(open_queries[rows[better]], scores[better], ids[part[columns]])
    return best


def greatest_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors of the greatest inner product with each query, other than itself.

    Both tables have ``vec_id`` (distinct) and ``vector``, an array of whole
    numbers.  Products must stay below 2^53.  Null vectors and such with null
    components take no part; shorter ones count as filled with zeros.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id.  Fewer than ``k`` candidates are all returned.
    """
    whole = F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).where(whole)
    queries = queries.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).where(whole)
    width = max(1, vectors.union(queries).agg(F.max(F.size("vector"))).first()[0] or 1)
    axes = _rotation(vectors, width)
    blocks = queries.count() // QUERY_BLOCK + 1
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        part = _block(vectors, rows.combine_chunks(), axes, k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _block(vectors: DataFrame, rows: pa.Table, axes: np.ndarray, k: int) -> DataFrame:
    ids = rows.column(0).to_numpy()
    queries = _matrix(rows.column(1).combine_chunks(), len(axes)) if len(rows) else np.zeros((0, len(axes)))
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries, axes))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, matrix, turn = shared.value
        best = _searched(batches, query_ids, matrix, turn, k)
        query, place = np.nonzero(best.scores > _LEAST)
        yield pa.record_batch({"query_id": pa.array(query_ids[query]), "vec_id": pa.array(best.ids[query, place]), "score": pa.array(best.scores[query, place])})

    return vectors.mapInArrow(search, "query_id long, vec_id long, score long")
