"""Exact token counts of every prefix of a text.

Counts are built up from left to right: that of a prefix is the count before
its last word plus the tokens of that word as far as it goes, and the counts
within a word are kept for every distinct word.  With the counts stored,
truncation and budget questions need no further encoding:
:func:`tokens_in_prefix` and :func:`longest_prefix` are plain column
expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.byte_bpe import byte_bpe
from blotter.llm.frames import text_slices


def count_tokens(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and ``prefix_tokens``.

    ``prefix_tokens[i]`` is the token count of the first ``i + 1`` characters
    of the whole text.  A null text counts as empty: 0 tokens and an empty
    array.  Repeated rows each keep their own result, and other columns are
    ignored.  An empty table gives no rows.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_bpe(tokenizer_path)
        for batch in text_slices(batches):
            texts = batch.column(1).fill_null("").to_pylist()
            encoder.learn_cuts(texts)
            counts = [encoder.prefix_counts(text) for text in texts]
            ends = np.cumsum([0, *map(len, counts)]).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc_id": batch.column(0),
                    "n_bytes": pc.binary_length(batch.column(1).fill_null("")).cast(pa.int64()),
                    "n_tokens": pa.array([int(c[-1]) if len(c) else 0 for c in counts], pa.int64()),
                    "prefix_tokens": pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(counts))),
                }
            )

    return documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(
        counted, "doc_id long, n_bytes long, n_tokens long, prefix_tokens array<int>"
    )


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Tokens of a text's first ``n_chars`` characters (of the whole text, if it is shorter)."""
    n_chars = F.lit(n_chars) if isinstance(n_chars, int) else n_chars
    within = F.least(n_chars, F.size(prefix_tokens))
    return F.when(within > 0, F.element_at(prefix_tokens, within.cast("int"))).otherwise(0)


def longest_prefix(prefix_tokens: Column, budget: Column | int) -> Column:
    """The most characters from the start of a text that take ``budget`` tokens or fewer."""
    fits = F.reverse(F.transform(prefix_tokens, lambda n: n <= budget))
    last = F.array_position(fits, True)
    return F.when(last > 0, F.size(prefix_tokens) - last + 1).otherwise(0).cast("int")
