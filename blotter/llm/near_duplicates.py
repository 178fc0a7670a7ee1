"""Near-duplicate documents by Order MinHash.

A sketch keeps the few smallest word shingles under a random order, each
labelled with its occurrence in the text, and lists them as they stand in the
text.  Two texts share a sketch if they hold the same shingles in the same
order, which follows edit similarity more closely than set overlap does.

Documents that share a sketch are not paired with each other.  Each group has
a leader, its most typical text, and the members are aligned with it: copies
that were changed here and there are closer to what they were made from than
to each other.  Exact copies count as one text from the start.

In groups that are not of one class by then, any two texts of different
classes may still be alike.  Such texts can differ in a few shingles only, so
they also share one of their rarest: with the shingles of all texts in one
order, rare ones first, two alike texts have one in common near the beginning
of both.  How near follows from their lengths.  Texts with many changes of
their own begin with those and meet nobody, however large their group is, and
no link between the others is lost.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.frames import cut_lineage, packed_text, text_slices
from blotter.llm.words import NONE, mixed, words_of

#: Sketches of a text, and shingles in a sketch.  At a similarity of 0.8 two
#: texts share none of 16 sketches of 3 shingles about once in 100,000 cases.
SKETCHES, DEPTH = 16, 3
#: Shingles are counted in this many slots to tell rare ones from common ones, and the counts added up in parts.
#: Shingles that share a slot only make their texts meet more often.
SLOTS, PARTS = 1 << 18, 64
#: Texts meet by length in bands, each about 3 % wide.
BANDS = 32
#: Shingles beyond the depth that are looked at closely to find the smallest; too few among them are made up for.
LIKELY = 21.0


def _labelled(shingles: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Fingerprints that also tell a shingle's first occurrence in its text from the second, and so on."""
    own = mixed(shingles + mixed(text.astype(np.uint64)))
    order = np.argsort(own, kind="stable")
    run = np.concatenate([[True], own[order][1:] != own[order][:-1]])
    at = np.arange(len(order))
    occurrence = np.empty(len(order), np.uint64)
    occurrence[order] = at - np.maximum.accumulate(np.where(run, at, 0))
    return mixed(shingles + occurrence * np.uint64(0x9E3779B97F4A7C15))


def labelled_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The labelled shingles of all texts, in their order, and where each text's begin (and the end)."""
    words = words_of(column)
    shingles = words.shingles()
    there = np.flatnonzero(shingles != NONE)
    text = words.text[there]
    labelled = _labelled(shingles[there], text) if len(there) else np.empty(0, np.uint64)
    return labelled, np.searchsorted(text, np.arange(len(column) + 1))


def sketches(labelled: np.ndarray, starts: np.ndarray, functions: int = SKETCHES, depth: int = DEPTH) -> np.ndarray:
    """``functions`` fingerprints per text, each of ``depth`` shingles; all 0 for texts of fewer than five words."""
    counts = np.diff(starts)
    texts = len(counts)
    text = np.repeat(np.arange(texts), counts)
    out = np.zeros((texts, functions), np.uint64)
    if not len(labelled):
        return out
    share = np.minimum((LIKELY + depth) / np.maximum(counts, 1), 1.0)
    limits = np.where(share >= 1, float(1 << 63) * 2 - 4096, share * 2.0**64).astype(np.uint64)[text]
    for function in range(functions):
        values = mixed(labelled ^ mixed(np.array([function + 1], np.uint64)))
        likely = np.flatnonzero(values <= limits)
        found = np.bincount(text[likely], minlength=texts)
        if (short := np.flatnonzero((found < depth) & (found < counts))).size:
            likely = np.union1d(likely, np.flatnonzero(np.isin(text, short)))
        order = likely[np.lexsort((values[likely], text[likely]))]
        first = np.searchsorted(text[order], np.arange(texts))
        least = order[np.arange(len(order)) - first[text[order]] < depth]
        least.sort()  # as they stand in the text
        place = np.arange(len(least)) - np.searchsorted(text[least], text[least])
        part = mixed(labelled[least] + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93))
        np.add.at(out[:, function], text[least], part)
    return out


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Shingles in common in the same order, over all shingles of both.

    With occurrence labels no fingerprint repeats, so the best alignment is
    the longest rising run of places.  Places further apart than texts of a
    similarity of 0.5 can be shifted lie outside the band.
    """
    _, at, other = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    other = other[np.argsort(at)]
    at = np.sort(at)
    band = max(len(left), len(right)) // 2 + 1
    other = other[np.abs(at - other) <= band]
    if len(other) and (np.diff(other) < 0).any():
        ends: list[int] = []
        for place in other.tolist():
            k = bisect_left(ends, place)
            ends[k : k + 1] = [place]
        common = len(ends)
    else:
        common = len(other)
    return common / max(1, len(left) + len(right) - common)


def _sketch_column(labelled: np.ndarray, starts: np.ndarray, functions: int, depth: int) -> pa.Array:
    found = sketches(labelled, starts, functions, depth).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, functions, dtype=np.int32)), pa.array(found.ravel()))


def _sketched(documents: DataFrame) -> DataFrame:
    """Every document's sketches, number of shingles, and a digest that exact copies share."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            labelled, starts = labelled_shingles(batch.column(1))
            columns = [batch.column(0), batch.column(2), pa.array(np.diff(starts)), _sketch_column(labelled, starts, SKETCHES, DEPTH)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy", "size", "sketches"])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.col("doc_id").cast("long"), text, F.md5(text)).mapInArrow(sketch, "doc_id long, copy string, size long, sketches array<long>")


def _shingled(documents: DataFrame) -> DataFrame:
    """Every text's labelled shingles, end to end, so that a text that is compared often is read once."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            labelled, starts = labelled_shingles(batch.column(1))
            data = [labelled[a:b].tobytes() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(data, pa.binary())], ["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(shingle, "doc_id long, shingles binary")


def _prints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """What :func:`_shingled` stored, as :func:`labelled_shingles` gave it."""
    data, starts = packed_text(column)
    return data.view(np.uint64), starts // 8


def _slots(labelled: np.ndarray) -> np.ndarray:
    return (labelled % np.uint64(SLOTS)).astype(np.int64)


def _slot_counts(shingled: DataFrame) -> np.ndarray:
    """How many shingles of all texts fall into each slot."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in text_slices(batches):
            counts += np.bincount(_slots(_prints(batch.column(1))[0]), minlength=SLOTS)
        parts = [part.tobytes() for part in counts.reshape(PARTS, -1)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], ["part", "counts"])

    def add(part: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(counts.as_py(), np.int64) for counts in part["counts"])
        return pa.table({"part": part["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, counts binary"
    parts = {row["part"]: row["counts"] for row in shingled.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()}
    return np.concatenate([np.frombuffer(parts[part], np.int64) if part in parts else np.zeros(SLOTS // PARTS, np.int64) for part in range(PARTS)])


def _rarest(shingled: DataFrame, threshold: float) -> DataFrame:
    """Every text's rarest shingles, as many as can matter, each with its ``reach``.

    Of two alike texts, the first shingle in common has a reach of at least
    the other text's size in both: what follows it must be enough for all that
    they have to have in common.
    """
    counts = _slot_counts(shingled)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            labelled, starts = _prints(batch.column(1))
            sizes = np.diff(starts)
            text = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((labelled, counts[_slots(labelled)], text))
            size = sizes[text]
            following = size - (np.arange(len(order)) - starts[text])
            reach = np.floor(following * (1 + threshold) / threshold - size + 1e-6).astype(np.int64)
            near = reach >= np.floor(threshold * size)
            columns = [batch.column(0).take(pa.array(text[near])), pa.array(size[near]), pa.array(labelled[order][near].view(np.int64)), pa.array(reach[near])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "size", "shingle", "reach"])

    return shingled.mapInArrow(select, "doc_id long, size long, shingle long, reach long")


def _band(size: Column) -> Column:
    return F.floor(F.log(F.greatest(size, F.lit(1))) * BANDS).cast("int")


def _of_several_classes(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose group holds more than one class, and whether each is outside the group's ``main`` one, the largest."""
    main = F.max(F.struct("others", "class_id"))["class_id"].alias("main")
    groups = rows.groupBy(*key).agg(main, F.min("class_id").alias("least"), F.max("class_id").alias("most")).where("least < most")
    return rows.join(groups.select(*key, "main"), key).withColumn("outside", F.col("class_id") != F.col("main")).drop("main")


def _meetings(shingled: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """All pairs of ``leader`` and ``doc_id`` of different classes that may be alike, by the rare shingles they share."""
    sizes = classes.groupBy("class_id").agg(F.count(F.lit(1)).alias("others"))
    rare = _rarest(shingled, threshold).join(classes.join(sizes, "class_id"), "doc_id", "left")
    rare = rare.withColumns({"class_id": F.coalesce("class_id", "doc_id"), "others": F.coalesce("others", F.lit(1))})
    rare = cut_lineage(_of_several_classes(cut_lineage(rare), ["shingle"]).drop("outside"))
    # The shorter text of a pair looks for longer ones, and the other way round.
    own, reach = _band(F.col("size")), _band(F.least("reach", F.ceil(F.col("size") / threshold)))
    shorter = rare.where("reach >= size").select("*", F.lit(True).alias("short"), own.alias("from"), F.explode(F.sequence(own, reach)).alias("to"))
    least, most = _band(F.floor(F.col("size") * threshold)), _band(F.least("reach", "size"))
    longer = rare.select("*", F.lit(False).alias("short"), F.explode(F.sequence(least, most)).alias("from"), own.alias("to"))
    key = ["shingle", "from", "to"]
    met = cut_lineage(_of_several_classes(shorter.union(longer), key))
    left = met.where("short").select(*key, *(F.col(name).alias(f"left_{name}") for name in ("doc_id", "size", "reach", "class_id", "outside")))
    right = met.where("not short").drop("short", "others")
    # Within the main class nothing is left to find.
    both = left.where("left_outside").join(right, key).union(left.where("not left_outside").join(right.where("outside"), key))
    both = both.where("left_class_id != class_id and left_size <= size and size <= left_reach and left_size <= reach")
    return both.select(F.greatest("left_doc_id", "doc_id").alias("doc_id"), F.least("left_doc_id", "doc_id").alias("leader")).distinct()


def _shared(sketched: DataFrame) -> DataFrame:
    """Every text's sketches that others share, and how typical the text is: the sizes of its groups, added up."""
    members = sketched.select("doc_id", "size", F.posexplode("sketches").alias("function", "sketch")).where("sketch != 0")
    sizes = members.groupBy("function", "sketch").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    typical = F.sum("n").over(Window.partitionBy("doc_id"))
    return cut_lineage(members.join(sizes, ["function", "sketch"]).withColumn("typical", typical).drop("n"))


def _aligned(pairs: DataFrame, shingled: DataFrame, threshold: float) -> DataFrame:
    """The pairs of ``leader`` and ``doc_id`` whose texts are similar enough."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(text_slices(batches, 2), 3):
            (a, at), (b, bt) = _prints(batch.column(2)), _prints(batch.column(3))
            close = [similarity(a[at[i] : at[i + 1]], b[bt[i] : bt[i + 1]]) >= threshold for i in range(batch.num_rows)]
            yield batch.select([0, 1]).filter(pa.array(close, pa.bool_()))

    led = shingled.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("leading"))
    return pairs.join(shingled, "doc_id").join(led, "leader").select("leader", "doc_id", "shingles", "leading").mapInArrow(align, "leader long, doc_id long")


def connected(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the least id that links lead to, for every document in ``links`` (left, right)."""
    both = cut_lineage(links.union(links.select("right", "left")).distinct())
    labels = cut_lineage(both.groupBy(F.col("left").alias("doc_id")).agg(F.least(F.min("right"), F.first("left")).alias("class_id")))
    while True:
        seen = both.join(labels, both["right"] == labels["doc_id"]).groupBy(F.col("left").alias("doc_id")).agg(F.min("class_id").alias("near"))
        nearer = labels.join(seen, "doc_id").select("doc_id", F.least("class_id", "near").alias("near"), "class_id")
        # A label is a document too, and may have a smaller label by now.
        onward = labels.select(F.col("doc_id").alias("near"), F.col("class_id").alias("further"))
        step = cut_lineage(nearer.join(onward, "near", "left").select("doc_id", F.least("near", "further").alias("class_id"), F.col("class_id").alias("before")))
        labels = step.select("doc_id", "class_id")
        if step.where("class_id < before").isEmpty():
            return labels


def _classes(found: DataFrame) -> DataFrame:
    return connected(found.select(F.col("leader").alias("left"), F.col("doc_id").alias("right")))


def _led(members: DataFrame) -> DataFrame:
    """The groups' members, each with its rank as a leader."""
    # One order for all functions, so that groups of the same texts have the same leaders.
    rank = F.row_number().over(Window.partitionBy("function", "sketch").orderBy(F.desc("typical"), "doc_id"))
    return cut_lineage(members.withColumn("rank", rank))


def _apart(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The texts of groups that hold more than one class."""
    known = members.select("function", "sketch", "doc_id").join(classes, "doc_id", "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    groups = known.groupBy("function", "sketch").agg(F.min("class_id").alias("least"), F.max("class_id").alias("most")).where("least < most")
    return known.join(groups, ["function", "sketch"], "left_semi").select("doc_id").distinct()


def near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The class of every document: ``doc_id``, ``class_id`` (the least id in it) and ``links``.

    Texts are alike if their shingles of five words, in order, are alike to
    ``threshold``; classes are what such links connect.  ``links`` counts the
    links found between the document's text and others.  Texts of fewer than
    five words, empty and null ones (which count as empty) only match exact
    copies.  Every row has its result, also rows that repeat.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = cut_lineage(_sketched(documents))
    copies = cut_lineage(sketched.groupBy("copy").agg(F.min("doc_id").alias("first")))
    originals = sketched.join(copies.select(F.col("first").alias("doc_id"), "copy"), ["doc_id", "copy"]).dropDuplicates(["doc_id"])
    members = _shared(originals)
    shingled = cut_lineage(_shingled(documents.join(members.select("doc_id").distinct(), "doc_id").dropDuplicates(["doc_id"])))
    members = _led(members)
    leaders = members.where("rank = 1").select("function", "sketch", F.col("doc_id").alias("leader"), F.col("size").alias("leader_size"))
    # Texts of too different lengths can't be alike.
    fits = F.least("size", "leader_size") >= threshold * F.greatest("size", "leader_size")
    facing = members.where("rank > 1").join(leaders, ["function", "sketch"]).where(fits)
    pairs = facing.select(F.greatest("leader", "doc_id").alias("doc_id"), F.least("leader", "doc_id").alias("leader")).distinct()
    found = cut_lineage(_aligned(pairs, shingled, threshold))
    classes = _classes(found)
    # Leaders have met their whole group.
    apart = cut_lineage(shingled.join(_apart(members.where("rank > 1"), classes), "doc_id", "left_semi"))
    further = cut_lineage(_aligned(_meetings(apart, classes, threshold), shingled, threshold))
    if not further.isEmpty():
        found = found.union(further)
        classes = _classes(found)
    ends = found.select("doc_id").union(found.select("leader"))
    links = ends.groupBy("doc_id").agg(F.count(F.lit(1)).alias("links"))
    known = copies.join(classes.withColumnRenamed("doc_id", "first"), "first", "left").join(links.withColumnRenamed("doc_id", "first"), "first", "left")
    return sketched.select("doc_id", "copy").join(known, "copy").select("doc_id", F.coalesce("class_id", "first").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
