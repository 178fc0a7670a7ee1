"""Finding short test items inside long documents.

An item is a tiny share of a long document, so MinHash signatures of whole
documents would never agree with it.  Items are therefore partitioned by
size, and for each size class every document is covered with overlapping
windows not much longer than the class's items.  An item that stands in a
document then fills a good part of some window and shares one of the
window's minima almost surely (see :data:`HASHES`).  Candidates are verified
by the share of the item's shingles that really stand there.

Documents are read once for each block of items and never shuffled.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import text_slices
from blotter.llm.words import NONE, SHINGLE, mixed, words_of

#: Hash functions in a signature.  The windows of a class hold a passage with a
#: Jaccard similarity of at least 0.25, so all of them miss it once in a million cases.
HASHES = 48
#: Text of test items that a task holds at once; more items are searched in further blocks.
BLOCK_BYTES = 32 << 20

FOUND = "doc_id long, item_id long, containment double, first_word long"


class ItemIndex:
    """Signatures of test items by size class, and their shingles."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = words_of(pc.utf8_lower(pa.array(texts, pa.string())))
        self.items: list[tuple[int, int, np.ndarray]] = []  # id, words in a shingle, shingles
        lengths = np.diff(words.first)
        by_size = {size: words.shingles(size) for size in sorted({min(SHINGLE, int(n)) for n in lengths if n})}
        for item, start, length in zip(ids, words.first[:-1].tolist(), lengths.tolist(), strict=True):
            if length:  # an item without words is in no document
                size = min(SHINGLE, length)
                self.items.append((item, size, np.unique(by_size[size][start : start + length - size + 1])))
        self.classes: dict[tuple[int, int], list[int]] = defaultdict(list)
        for number, (_, size, shingles) in enumerate(self.items):
            self.classes[size, max(2, (len(shingles) - 1).bit_length())].append(number)
        self.minima = {key: [self._minima(numbers, i) for i in range(HASHES)] for key, numbers in self.classes.items()}

    def _minima(self, numbers: list[int], function: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The items' minima in order, whose they are, and a table of their low 16 bits."""
        least = np.array([permuted(self.items[n][2], function).min() for n in numbers])
        order = np.argsort(least, kind="stable")
        table = np.zeros(1 << 16, bool)
        table[(least & np.uint64(0xFFFF)).astype(np.int64)] = True
        return least[order], np.array(numbers)[order], table


def permuted(shingles: np.ndarray, function: int) -> np.ndarray:
    """The ``function``-th random order of fingerprints; ``NONE`` stays last."""
    factor = int(mixed(np.array([function + 1], np.uint64))[0]) | 1
    return np.where(shingles == NONE, NONE, shingles * np.uint64(factor))


def _candidates(shingles: np.ndarray, index: ItemIndex, size: int) -> set[tuple[int, int, int]]:
    """Items that share a minimum with a window: (item number, window start, window end)."""
    classes = sorted(power for own, power in index.classes if own == size)
    found = set()
    step = 1 << (classes[0] - 1)  # half of the smallest class's items
    starts = np.arange(0, len(shingles), step)
    for function in range(HASHES):
        blocks = np.minimum.reduceat(permuted(shingles, function), starts)
        width = 1
        for power in range(classes[0], classes[-1] + 1):
            if power > classes[0]:  # two blocks make one of the next class
                blocks = np.minimum(blocks[::2], np.append(blocks[1::2], NONE)[: len(blocks[::2])])
                width *= 2
            if power not in classes:
                continue
            padded = np.append(blocks, [NONE, NONE])
            windows = np.minimum(np.minimum(padded[:-2], padded[1:-1]), padded[2:])
            least, numbers, table = index.minima[size, power][function]
            likely = np.flatnonzero(table[(windows & np.uint64(0xFFFF)).astype(np.int64)])
            low, high = np.searchsorted(least, windows[likely], "left"), np.searchsorted(least, windows[likely], "right")
            for at, a, b in zip(likely[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist(), strict=True):
                for number in numbers[a:b].tolist():
                    found.add((number, at * width * step, (at + 3) * width * step))
    return found


def find_items(documents: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """Each document that holds at least ``containment`` of an item's shingles in one passage.

    Returns ``doc_id``, ``item_id``, ``containment`` and ``first_word``, the
    word of the document (from 0) where the item's first shingle found there
    starts.  One row per document row and item, with the best passage.  Items
    of fewer than five words are one shingle of all their words.  Null and
    empty texts on either side match nothing; an item repeated under another
    id is reported under both.  ``items`` is searched in blocks of bounded
    size, so it may be larger than a task's memory.
    """
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    volume = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = volume // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = _find(documents, [(row["item_id"], row["text"]) for row in rows], containment)
        found = part if found is None else found.union(part)
    return found


def _find(documents: DataFrame, items: list[tuple[int, str]], containment: float) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex([i for i, _ in shared.value], [t for _, t in shared.value])
        for batch in text_slices(batches):
            ids = batch.column(0).to_pylist()
            words = words_of(pc.utf8_lower(batch.column(1)))
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for size in sorted({size for size, _ in index.classes}):
                shingles = words.shingles(size)
                if not len(shingles):
                    continue
                for number, start, end in _candidates(shingles, index, size):
                    _, _, own = index.items[number]
                    passage = shingles[start:end]
                    at = np.flatnonzero(np.isin(passage, own)) + start
                    for text in np.unique(words.text[at]).tolist():
                        here = at[words.text[at] == text]
                        share = len(np.unique(shingles[here])) / len(own)
                        if share >= containment and share > best.get((text, number), (0.0, 0))[0]:
                            best[text, number] = share, int(here[0] - words.first[text])
            rows = [(ids[text], index.items[number][0], share, at) for (text, number), (share, at) in sorted(best.items())]
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "containment", "first_word"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(search, FOUND)
