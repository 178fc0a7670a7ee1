"""Removing passages that already stand earlier in the corpus, byte for byte.

Suffixes of the whole corpus can't be sorted in one place.  Each window of
``length`` bytes is therefore filed under its anchor, the byte string within
it that a random order puts first, so equal windows always meet.  Stretches
of text whose anchor stands nowhere else hold nothing repeated and stay where
they are.  Where an anchor always stands in the same content, fingerprints
tell its earliest place.  Other contents are sent once each, from their
earliest place, and sorted in a suffix array, where neighbours with a long
enough common prefix are equal windows.  An anchor with more contents than one
array should hold, as at the edge of a passage that many documents share, has
its windows told apart one by one by their fingerprints instead, which spreads
them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import cut_lineage, packed_text, text_slices
from blotter.llm.suffix_array import common_prefixes, suffix_array
from blotter.llm.words import fingerprints, mixed

#: Bytes in an anchor.
ANCHOR = 16
#: Bytes of text in one suffix array, up to twice as many with the last anchor's; the stretches of one anchor stay together.
ARRAY_BYTES = 1 << 20
_PLACE = np.uint64((1 << 26) - 1)


def stretches(data: np.ndarray, texts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor, which don't cross texts.

    ``texts`` holds where each text starts in ``data`` (and the end).  Returns
    where runs start, how many windows they have, and fingerprints of the
    anchor and of all their bytes.
    """
    sizes = np.maximum(np.diff(texts) - length + 1, 0)
    if not sizes.sum():
        none = np.empty(0, np.int64)
        return none, none, none, none
    grams = len(data) - ANCHOR + 1
    words = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), 0, (1,))
    prints = mixed(words[:grams] ^ mixed(words[8 : 8 + grams]))
    least = (prints & ~_PLACE) | (np.arange(grams, dtype=np.uint64) & _PLACE)  # ties go to the first place
    width, wanted = 1, length - ANCHOR + 1
    while width * 2 <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if rest := wanted - width:
        least = np.minimum(least[:-rest], least[rest:])
    changes = np.append(True, least[1:] != least[:-1])
    changes[texts[:-1][sizes > 0]] = True
    steps = np.zeros(len(data) + 1, np.int8)  # 1 from each text's first window on, 0 from the first that would cross its end
    steps[texts[:-1][sizes > 0]] = 1
    steps[(texts[:-1] + sizes)[sizes > 0]] -= 1
    starts = np.flatnonzero(changes & (np.cumsum(steps[: len(least)], dtype=np.int8) > 0))
    text = np.searchsorted(texts, starts, "right") - 1
    past = np.minimum(np.append(starts[1:], len(data)), (texts[:-1] + sizes)[text])
    place = starts + ((least[starts] - starts.astype(np.uint64)) & _PLACE).astype(np.int64)
    return starts, past - starts, prints[place].view(np.int64), fingerprints(data, starts, past + length - 1).view(np.int64)


def _texts(batch: pa.RecordBatch, column: int) -> Iterator[np.ndarray]:
    data, starts = packed_text(batch.column(column))
    return (data[a:b] for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True))


def _runs(documents: DataFrame, length: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, texts = packed_text(batch.column(1))
            starts, counts, anchors, contents = stretches(data, texts, length)
            text = np.searchsorted(texts, starts, "right") - 1
            run = ((starts - texts[text]) << 32) | counts
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), pa.array(run), pa.array(anchors), pa.array(contents)], ["doc_id", "run", "anchor", "content"])

    return documents.mapInArrow(found, "doc_id long, run long, anchor long, content long")


def _contents(marked: DataFrame, length: int) -> DataFrame:
    """The bytes of every stretch in ``runs``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            anchors, ids, starts, contents = [], [], [], []
            for doc_id, text, runs in zip(batch.column(0).to_pylist(), _texts(batch, 1), batch.column(2).to_pylist(), strict=True):
                whole = text.tobytes()
                for run in runs or []:
                    start, count = run["run"] >> 32, run["run"] & 0xFFFFFFFF
                    anchors.append(run["anchor"])
                    ids.append(doc_id)
                    starts.append(start)
                    contents.append(whole[start : start + count + length - 1])
            yield pa.RecordBatch.from_arrays([pa.array(anchors, pa.int64()), pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(contents, pa.binary())], ["anchor", "doc_id", "start", "content"])

    return marked.mapInArrow(cut, "anchor long, doc_id long, start long, content binary")


def _single_windows(marked: DataFrame, length: int) -> DataFrame:
    """Every window of the stretches in ``runs``, with the fingerprint of its bytes."""

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            for doc_id, text, runs in zip(batch.column(0).to_pylist(), _texts(batch, 1), batch.column(2).to_pylist(), strict=True):
                if not runs:
                    continue
                run = np.array([r["run"] for r in runs], np.int64)
                counts = run & 0xFFFFFFFF
                inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                starts = np.repeat(run >> 32, counts) + inside
                anchors = np.repeat(np.array([r["anchor"] for r in runs], np.int64), counts)
                windows = fingerprints(text, starts, starts + length).view(np.int64)
                yield pa.record_batch({"anchor": pa.array(anchors), "window": pa.array(windows), "doc_id": pa.array(np.full(len(starts), doc_id, np.int64)), "first": pa.array(starts)})

    return marked.mapInArrow(told, "anchor long, window long, doc_id long, first long")


def first_windows(ids: np.ndarray, starts: np.ndarray, contents: list[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """Of the windows in these stretches, those that stand nowhere earlier: document, first and past-last start."""
    data = np.frombuffer(b"".join(contents), np.uint8)
    sizes = np.fromiter(map(len, contents), np.int64, len(contents))
    begin = np.cumsum(sizes) - sizes
    inside = np.arange(len(data)) - np.repeat(begin, sizes)
    fits = inside <= np.repeat(sizes - length, sizes)
    order = suffix_array(data, length, np.flatnonzero(fits))
    group = np.cumsum(common_prefixes(data, order, length) < length)
    # All windows stay but those that equal an earlier one.
    tied = np.flatnonzero(np.bincount(group)[group] > 1)
    stretch = np.searchsorted(begin, order[tied], "right") - 1
    again = np.lexsort((starts[stretch] + inside[order[tied]], ids[stretch], group[tied]))
    ordered = group[tied][again]
    keep = fits
    keep[order[tied][again[1:]][ordered[1:] == ordered[:-1]]] = False
    edges = np.flatnonzero(np.diff(keep.astype(np.int8), prepend=0, append=0))
    first, past = edges[::2], edges[1::2]  # no run goes on into the next stretch, whose end is too short for a window
    stretch = np.searchsorted(begin, first, "right") - 1
    place = starts[stretch] + inside[first]
    return zip(ids[stretch].tolist(), place.tolist(), (place + past - first).tolist(), strict=True)


def _firsts(contents: DataFrame, length: int) -> DataFrame:
    """Windows to keep, from suffix arrays over all stretches of the same anchors."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        volume, before = 0, None

        def kept() -> pa.RecordBatch:
            ids, starts, texts = zip(*held, strict=True)
            columns = list(zip(*first_windows(np.array(ids), np.array(starts), list(texts), length), strict=True)) or [[], [], []]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "first", "past"])

        for batch in batches:
            for anchor, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if volume >= ARRAY_BYTES and anchor != before:
                    yield kept()
                    held, volume = [], 0
                held.append(row)
                volume += len(row[2])
                before = anchor
        if held:
            yield kept()

    return contents.mapInArrow(searched, "doc_id long, first long, past long")


def remove_repeats(documents: DataFrame, length: int = 100, whole_characters: bool = False, array_bytes: int = ARRAY_BYTES) -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which also starts earlier in the corpus.

    Earlier means in a document of a smaller id, or before in the same one.
    Texts are judged as given, not on what is left, and matches don't cross
    documents.  Returns ``doc_id``, ``kept`` (the bytes left, end to end) and
    ``removed`` (the maximal runs cut, each with ``start`` and ``past``).
    Null texts count as empty.  Ids must be distinct.  With
    ``whole_characters``, a character that would lose some of its bytes goes
    whole, so that what is kept is text.  Anchors with more than
    ``array_bytes`` of contents don't go into a suffix array.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # Dealt by anchor with all columns in use on both sides, so that texts are taken apart and shuffled once for the join.
    runs = _runs(documents, length).repartition("anchor")
    place = F.struct("doc_id", "run")
    same = F.min("content") == F.max("content")
    repeated = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), same.alias("same"), F.min(place).alias("at")).where("n > 1").drop("n")
    marked = cut_lineage(runs.join(repeated, "anchor").withColumn("first", place == F.col("at")).drop("at"))
    earliest = marked.where("first or not same").groupBy("anchor", "content", "same").agg(F.min(place).alias("at"))
    earliest = cut_lineage(earliest.select("anchor", "same", "at.*"))
    size = F.col("run").bitwiseAND(0xFFFFFFFF) + length - 1
    large = earliest.where("not same").groupBy("anchor").agg(F.sum(size).alias("size")).where(F.col("size") > array_bytes).select("anchor", F.lit(True).alias("large"))
    mixed_runs = earliest.where("not same").join(large, "anchor", "left").groupBy("doc_id")
    run = F.struct("run", "anchor")
    mixed_runs = mixed_runs.agg(F.collect_list(F.when(F.col("large").isNull(), run)).alias("runs"), F.collect_list(F.when(F.col("large"), run)).alias("single"))
    # A left join, as at the end, so that the texts are shuffled once for all.
    sought = documents.join(mixed_runs, "doc_id", "left")
    contents = _contents(sought.select("doc_id", "text", "runs"), length)
    windows = _single_windows(sought.select("doc_id", "text", "single"), length)
    single = windows.groupBy("anchor", "window").agg(F.min(F.struct("doc_id", "first")).alias("at")).select("at.doc_id", "at.first", (F.col("at.first") + 1).alias("past"))
    start = F.shiftright("run", 32)
    whole = earliest.where("same").select("doc_id", start.alias("first"), (start + F.col("run").bitwiseAND(0xFFFFFFFF)).alias("past"))
    firsts = _firsts(contents.repartition("anchor").sortWithinPartitions("anchor"), length).union(whole).union(single)
    keeps = firsts.groupBy("doc_id").agg(F.collect_list(F.shiftleft("first", 32) + F.col("past") - F.col("first")).alias("keeps"))
    marks = marked.groupBy("doc_id").agg(F.collect_list("run").alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            data, texts = packed_text(batch.column(1))
            gone = _removed(texts, _in_texts(batch.column(2), texts), _in_texts(batch.column(3), texts), length)
            if whole_characters and gone.any():
                character = np.cumsum((data & 0xC0) != 0x80) - 1
                gone = np.bincount(character, gone)[character] > 0
            left = np.concatenate([[0], np.cumsum(~gone)])[texts]
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
            # Runs end where texts do.
            inner = texts[texts < len(data)]
            begins, ends = gone.copy(), gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[inner] = gone[inner]
            ends[:-1] &= ~gone[1:]
            ends[inner - 1] = gone[inner - 1]
            start, past = np.flatnonzero(begins), np.flatnonzero(ends) + 1
            first = texts[np.searchsorted(texts, start, "right") - 1]
            removed = pa.StructArray.from_arrays([pa.array(start - first), pa.array(past - first)], ["start", "past"])
            removed = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, texts).astype(np.int32)), removed)
            yield pa.RecordBatch.from_arrays([batch.column(0), kept.cast(pa.binary()), removed], ["doc_id", "kept", "removed"])

    every = documents.join(marks, "doc_id", "left").join(keeps, "doc_id", "left").select("doc_id", "text", "runs", "keeps")
    return every.mapInArrow(cut, "doc_id long, kept binary, removed array<struct<start:long,past:long>>")


def _in_texts(runs: pa.Array, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of each text begin and end among the bytes of all texts; null means none."""
    run = runs.flatten().to_numpy()
    first = np.repeat(texts[:-1], runs.value_lengths().fill_null(0).to_numpy()) + (run >> 32)
    return first, first + (run & 0xFFFFFFFF)


def _removed(texts: np.ndarray, runs: tuple[np.ndarray, np.ndarray], keeps: tuple[np.ndarray, np.ndarray], length: int) -> np.ndarray:
    """Which bytes go: those covered by a window of ``runs`` that isn't in ``keeps``."""
    size = int(texts[-1])
    steps = sum(sign * np.bincount(at, minlength=size + 1) for sign, at in zip((1, -1, -1, 1), (*runs, *keeps), strict=True))
    begun = np.cumsum(np.cumsum(steps[:size]) > 0)
    begun[length:] -= begun[:-length].copy()
    return begun > 0
