"""Packing tokenized documents into as few fixed-length sequences as possible.

Sequences are planned over the histogram of piece lengths, which never has
more entries than a sequence has tokens, however many documents there are.
The plan comes from bin completion: take the longest piece left, enumerate
the undominated ways to fill the room around it, and branch on them, cutting
off branches whose wasted room can no longer beat the best plan so far.
Spark then numbers the pieces of each length and joins them to their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.byte_bpe import byte_bpe
from blotter.llm.frames import cut_lineage, text_slices

#: A way to fill a sequence, and how many sequences take it.
Filling = tuple[int, tuple[int, ...]]

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's token ids with a closing 0, cut into pieces of ``capacity`` ids; the first takes what is left over."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(tokenizer_path)
        for batch in text_slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.append(encoder.ids(text or ""), np.uint32(0)).astype("<u4", copy=False)
                start, end = 0, len(ids) % capacity or capacity
                piece = 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start, end, piece = end, end + capacity, piece + 1
            columns = list(zip(*rows, strict=True))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(cut, PIECES)


def fillings(counts: np.ndarray, room: int, width: int) -> list[tuple[int, ...]]:
    """Undominated ways to fill ``room`` with the lengths left, least waste first and then longest pieces first.

    A piece that fills the room exactly dominates all else.  Other fillings
    are maximal: no piece that is left fits in what they waste.
    """
    if room <= 0:
        return [()]
    if counts[room]:
        return [(room,)]
    lengths = np.arange(room + 1)
    at_most = np.maximum.accumulate(np.where(counts[: room + 1] > 0, lengths, 0))
    if not at_most[room]:
        return [()]
    first = np.flatnonzero(counts[: room + 1])[::-1]
    rest = room - first
    second = at_most[np.minimum(rest, np.where(counts[first] > 1, first, first - 1))]
    order = np.lexsort((-first, rest - second))[:width]
    found = []
    for a, b in zip(first[order].tolist(), second[order].tolist(), strict=True):
        filling, left, used = [a], room - a, {a: 1}
        length = b
        while length:
            filling.append(length)
            used[length] = used.get(length, 0) + 1
            left -= length
            length = int(at_most[min(left, length)])
            while length and counts[length] <= used.get(length, 0):
                length = int(at_most[length - 1])
        found.append(tuple(filling))
    return sorted(set(found), key=lambda f: (room - sum(f), tuple(-x for x in f)))


def plan_sequences(histogram: dict[int, int], capacity: int, steps: int = 20_000, width: int = 6) -> list[Filling]:
    """Fillings that hold every piece of the histogram in as few sequences as found within ``steps`` branches.

    The first descent always takes the least waste, which is best fit around
    the longest piece; it is the plan to beat.  The search ends early once no
    plan can be better, which is when the waste is less than one sequence.
    """
    start = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        start[length] += count
    total = int((start * np.arange(capacity + 1)).sum())
    fewest = max(-(-total // capacity), int(start[capacity // 2 + 1 :].sum()))
    best: list[Filling] | None = None
    best_size = 1 << 62
    stack: list[tuple[np.ndarray, tuple | None, int, int]] = [(start, None, 0, 0)]
    while stack and (best is None or steps > 0 and best_size > fewest):
        counts, chosen, size, waste = stack.pop()
        steps -= 1
        left = np.flatnonzero(counts)
        if not len(left):
            if size < best_size:
                best, best_size = [], size
                while chosen:
                    filling, chosen = chosen
                    best.append(filling)
            continue
        if waste > (best_size - 1) * capacity - total:
            continue
        longest = int(left[-1])
        counts[longest] -= 1
        options = fillings(counts, capacity - longest, width)
        counts[longest] += 1
        for option in reversed(options):
            filling = (longest, *option)
            used, need = np.unique(filling, return_counts=True)
            times = int((counts[used] // need).min())
            after = counts.copy()
            after[used] -= times * need
            stack.append((after, ((times, filling), chosen), size + times, waste + times * (capacity - sum(filling))))
    return best[::-1] if best else []


def _numbered(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Number the pieces of each length from 0, with a frequent length spread over many groups."""
    groups = max(64, max(histogram.values(), default=0) // 50_000)
    spread = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(groups)))
    counts = spread.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = spread.withColumn("own", F.row_number().over(own) - 1).join(offsets, ["length", "part"])
    return numbered.withColumn("number", F.col("own") + F.col("before")).drop("own", "before", "part")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; ``pieces`` has a ``length`` of 1 to ``capacity``.

    Pieces of equal length are interchangeable, so ties don't matter.  No
    pieces give no rows.
    """
    spark = pieces.sparkSession
    pieces = cut_lineage(pieces)
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    taken: dict[int, int] = {}
    places, sequence = [], 0
    for times, filling in plan_sequences(histogram, capacity):
        offset = 0
        for length in filling:
            first = taken.get(length, 0)
            places.append((length, first, first + times, sequence - first, offset))
            taken[length] = first + times
            offset += length
        sequence += times
    placed = spark.createDataFrame(places, "length long, first long, past long, shift long, offset long")
    return (
        _numbered(pieces, histogram)
        .join(F.broadcast(placed), "length")
        .where((F.col("number") >= F.col("first")) & (F.col("number") < F.col("past")))
        .withColumn("sequence_id", F.col("number") + F.col("shift"))
        .drop("number", "first", "past", "shift")
    )


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Pack whole documents; only those longer than a sequence are cut.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` per piece.  A null or empty text is the
    closing id alone.  Rows that repeat are packed as often as they stand.
    """
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return pack(token_pieces(documents, tokenizer_path, capacity), capacity).select(*columns)
