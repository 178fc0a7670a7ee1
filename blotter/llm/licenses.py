"""Finding license statements in texts by diagonal voting.

Every pair of neighbouring words of a text is joined to the places where the
pair stands in a set of license phrases and notices.  Hits that belong to one
statement share a diagonal: the word's place in the text less its place in
the notice.  Votes are summed per diagonal; neighbouring diagonals, which a
left-out or added word causes, are merged; and a span counts once it covers
enough of the notice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.frames import text_slices
from blotter.llm.words import words_of

#: Phrases that name a license family; each place where all words stand in a row counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Common notices, with the label of the exact license; a span may differ in some words.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit-notice",
    "licensed under the gnu general public license version 2": "gpl-2.0",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl-notice",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under cc by 4 0": "cc-by-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2.0",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: Words that tell licenses apart; a span must hold them, with the words beside them, as the notice does.
NAMES = frozenset("apache mit gnu lesser general cc by sa nc attribution mozilla 0 2 3 4".split())
#: For each so many word pairs of a notice, one word may be changed, added or left out, which costs two pairs at most.
PAIRS_PER_CHANGE = 10
#: Diagonals this close belong to one span.
NEIGHBOURS = 2


def _templates(spark: SparkSession) -> DataFrame:
    """Where each word pair stands: ``pair``, ``template``, ``place``; with the template's label, kind and number of pairs."""
    rows = []
    for number, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        pairs = words_of(pa.array([text])).shingles(2)[:-1].view(np.int64).tolist()
        words = text.split()
        named = sum(1 << place for place in range(len(pairs)) if not NAMES.isdisjoint(words[place : place + 2]))
        rows += [(pair, number, place, 1 << place, len(pairs), named, label, number < len(PHRASES)) for place, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "pair long, template int, place int, bit long, pairs int, named long, label string, phrase boolean")


def _word_pairs(documents: DataFrame) -> DataFrame:
    """Per document the fingerprints of its word pairs, after a 0 that keeps documents without any."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = words_of(batch.column(1))
            counts = np.diff(words.first)
            hashes = words.shingles(2).view(np.int64)
            ends = np.concatenate([[0], np.cumsum(counts + 1)])
            values = np.zeros(ends[-1], np.int64)
            values[np.arange(len(hashes)) + words.text + 1] = hashes
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "n_words": pa.array(counts.astype(np.int64)),
                    "pairs": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values)),
                }
            )

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pairs, "doc_id long, n_words long, pairs array<long>"
    )


def find_licenses(documents: DataFrame) -> DataFrame:
    """License phrases and notices of every whole text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of :data:`PHRASES`),
    ``first_word`` and ``last_word`` (their least and greatest start, else
    null), ``base_labels``, ``labels`` (with those of :data:`NOTICES`) and
    ``score``, the best coverage of any of them, 0 if none.  A null text
    counts as empty.  Rows are expected to have distinct ids; rows that share
    an id are reported as one, with the words of the longest.
    """
    templates = _templates(documents.sparkSession)
    pairs = _word_pairs(documents).select("doc_id", "n_words", F.posexplode("pairs").alias("at", "pair"))
    hits = pairs.join(F.broadcast(templates), "pair", "left").where("template is not null or at = 0")
    diagonals = hits.groupBy("doc_id", "template", (F.col("at") - 1 - F.col("place")).alias("diagonal")).agg(
        F.max("n_words").alias("n_words"),
        F.bit_or("bit").alias("covered"),
        F.first("pairs").alias("pairs"),
        F.first("named").alias("named"),
        F.first("label").alias("label"),
        F.first("phrase").alias("phrase"),
    )
    # A phrase needs all its pairs on one diagonal; a change near an end of a notice leaves few votes on that side.
    enough = ~F.col("phrase") | (F.bit_count("covered") == F.col("pairs"))
    whole = F.col("pairs") - F.bit_count("covered") <= 2 * F.floor(F.col("pairs") / PAIRS_PER_CHANGE)
    named = F.col("covered").bitwiseAND(F.col("named")) == F.col("named")
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(order) > NEIGHBOURS)
    spans = (
        diagonals.where(F.col("template").isNull() | enough)
        .withColumn("apart", F.coalesce(apart.cast("int"), F.lit(0)))
        .withColumn("span", F.sum("apart").over(order))
        .groupBy("doc_id", "template", "span")
        .agg(*(F.first(c).alias(c) for c in ("pairs", "named", "label", "phrase")), F.max("n_words").alias("n_words"), F.min("diagonal").alias("start"), F.bit_or("covered").alias("covered"))
        .withColumn("share", F.bit_count("covered") / F.col("pairs"))
        .where(F.col("template").isNull() | (whole & named))
    )
    base = F.when(F.col("phrase"), F.col("start"))

    def labels(column: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.collect_set(column)))

    return spans.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.count(base).alias("n_base"),
        F.min(base).cast("long").alias("first_word"),
        F.max(base).cast("long").alias("last_word"),
        labels(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    )
