"""Phrases whose words stand together more often than their parts suggest.

Corpora repeat themselves, so texts are parsed into a dictionary first: a
chunk starts wherever the next words happen to have a certain fingerprint,
whatever stands before them, and reaches over the first words of the chunk
behind it.  Equal passages thus fall into equal chunks, and each distinct
chunk is counted once, times its frequency.  A phrase belongs to the chunk
that owns its first word, so that overlaps count once.

Phrases are counted from short to long.  One can only be frequent if both its
parts without the last and without the first word are, so a bitmap of the
frequent ones of one length spares most rows of the next.  The bitmap has a
fixed size; phrases that share a bit with a frequent one are merely counted
in vain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import cut_lineage, packed_text, text_slices
from blotter.llm.words import LOWER, Words, words_of

#: Words in the longest phrase.
LONGEST = 4
#: A chunk holds this many words on average.
CHUNK_WORDS = 32
#: Bits in the bitmap of frequent phrases, a power of two: 16 MB.
BITS = 1 << 27

#: Bytes that end a piece of text, and bytes of words.
_ENDS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_WORDS = ~_ENDS & ~np.isin(np.arange(256), list(b" \t"))


def collocations(documents: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each ``lang`` in ``text``, best first.

    Words are what spaces and tabs separate, in lower case (ASCII); phrases
    don't cross ``. , ; : ! ?`` or line breaks.  A phrase that stands ``a``
    times, ``least`` or more, is cut in two where its parts, standing ``l``
    and ``r`` times, make the score ``floor(2000000 a / (l + r))`` lowest
    (the first such cut).  Phrases are left out if a longer one with
    ``covered`` per cent of their occurrences contains them.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n``
    (all words of the language) and ``score``; ties in score go to the greater
    ``a``, then to the lesser phrase in byte order.  A null ``lang`` counts
    as ``und``, null and empty texts have no words, repeated rows count each
    time, and other columns are ignored.
    """
    chunks = cut_lineage(_chunks(documents))
    words = cut_lineage(_phrases(chunks, 1, None).groupBy("lang", "phrase").agg(F.sum("count").alias("count")))
    totals = words.groupBy("lang").agg(F.sum("count").alias("n"))
    frequent = [words.where(F.col("count") >= least)]
    for size in range(2, LONGEST + 1):
        bitmap = _bitmap(frequent[-1], size - 1)
        counted = _phrases(chunks, size, bitmap).groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
        frequent.append(cut_lineage(counted.where(F.col("count") >= least)))
    counts = reduce(DataFrame.union, frequent)
    phrases = reduce(DataFrame.union, frequent[1:]).withColumn("words", F.split("phrase", " "))
    best = _scored(_not_covered(phrases, covered), counts)
    ranked = best.selectExpr("*", "row_number() over (partition by lang order by score desc, a desc, phrase) as rank").where(F.col("rank") <= top)
    return ranked.join(totals, "lang").selectExpr("lang", "cast(rank as long) as rank", "phrase", "a", "l", "r", "n", "score")


def _chunks(documents: DataFrame) -> DataFrame:
    """Every distinct ``chunk`` per ``lang`` with the number of words it owns and its ``frequency``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = words_of(batch.column(1), _WORDS)
            count = len(words.hashes)
            if not count:
                continue
            starts = words.shingles(LONGEST - 1) % np.uint64(CHUNK_WORDS) == 0
            starts[np.flatnonzero(np.diff(words.text, prepend=-1))] = True
            first = np.flatnonzero(starts)
            owned = np.diff(first, append=count)
            past = np.searchsorted(words.text, words.text[first], "right")
            last = np.minimum(first + owned + LONGEST - 2, past - 1)
            data, _ = packed_text(batch.column(1))
            yield pa.record_batch(
                {
                    "lang": batch.column(0).take(pa.array(words.text[first])),
                    "chunk": _parts(LOWER[data], words.begin[first], words.end[last]),
                    "owned": pa.array(owned.astype(np.int32)),
                }
            )

    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string"))
    return texts.mapInArrow(cut, "lang string, chunk string, owned int").groupBy("lang", "chunk", "owned").agg(F.count("*").alias("frequency"))


def _phrases(chunks: DataFrame, size: int, bitmap: np.ndarray | None) -> DataFrame:
    """Phrases of ``size`` words that chunks own, as often as each chunk stands; only those whose parts are in the bitmap."""
    known = None if bitmap is None else chunks.sparkSession.sparkContext.broadcast(bitmap)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = words_of(batch.column(1), _WORDS)
            data, _ = packed_text(batch.column(1))
            at = np.arange(len(words.hashes) - size + 1)
            if len(at) == 0:
                continue
            owned = at - words.first[words.text[at]] < batch.column(2).to_numpy()[words.text[at]]
            ends = np.cumsum(_ENDS[data])
            together = (words.text[at] == words.text[at + size - 1]) & (ends[words.begin[at]] == ends[words.begin[at + size - 1]])
            at = at[owned & together]
            if known is not None:
                parts = _bits(words, size - 1)
                at = at[_is_set(known.value, parts[at]) & _is_set(known.value, parts[at + 1])]
            letters = _parts(LOWER[data], words.begin, words.end)
            text = words.text[at]
            columns = [letters.take(pa.array(at + i)) for i in range(size)]
            phrase = pc.binary_join_element_wise(*columns, " ") if size > 1 else columns[0]
            yield pa.record_batch({"lang": batch.column(0).take(pa.array(text)), "phrase": phrase, "count": batch.column(3).take(pa.array(text))})

    return chunks.mapInArrow(count, "lang string, phrase string, count long")


def _parts(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes between each begin and end as a text column."""
    offsets = np.concatenate([[0], np.cumsum(end - begin)])
    places = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], end - begin)
    return pa.LargeStringArray.from_buffers(len(begin), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[places])).cast(pa.string())


def _bits(words: Words, size: int) -> np.ndarray:
    """The bit of the phrase of ``size`` words from each word on."""
    return words.shingles(size) & np.uint64(BITS - 1)


def _is_set(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _bitmap(phrases: DataFrame, size: int) -> np.ndarray:
    """A bit for each phrase, gathered by Spark in blocks of a fixed number and size."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = words_of(batch.column(0), _WORDS)
            yield pa.record_batch({"bit": pa.array(_bits(words, size)[words.first[:-1]].astype(np.int64))})

    # Spark numbers bits from 1 within buckets from 1.
    place = F.col("bit") + 1
    blocks = phrases.select("phrase").mapInArrow(bits, "bit long").groupBy(F.bitmap_bucket_number(place).alias("block"))
    bitmap = np.zeros(BITS >> 3, np.uint8)
    for row in blocks.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).toLocalIterator():
        start = (row["block"] - 1) * len(row["bits"])
        bitmap[start : start + len(row["bits"])] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def _not_covered(phrases: DataFrame, covered: int) -> DataFrame:
    """Phrases without those that mostly stand inside one longer phrase."""
    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), size -> transform(sequence(1, size(words) - size + 1), at -> array_join(slice(words, at, size), ' '))))"
    )
    longer = phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), F.col("count").alias("longer"))
    longest = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = F.col("longer").isNull() | (F.col("longer").cast("decimal(20)") * 100 < F.col("count").cast("decimal(20)") * covered)
    return phrases.join(longest, ["lang", "phrase"], "left").where(kept).drop("longer")


def _scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Each phrase at the cut with the lowest score."""
    cuts = phrases.select("lang", "phrase", F.col("count").alias("a"), "words", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut"))
    cuts = cuts.selectExpr("lang", "phrase", "a", "cut", "array_join(slice(words, 1, cut), ' ') as left", "array_join(slice(words, cut + 1, size(words)), ' ') as right")
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    # Decimals, since the product may pass 64 bits.
    score = F.expr("cast(a as decimal(20)) * 2000000 div (cast(l as decimal(20)) + r)").alias("score")
    lowest = F.min(F.struct(score, "cut", "l", "r")).alias("lowest")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.score", "lowest.l", "lowest.r")
