"""Small helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from blotter.session import new_run_dir

#: Bytes of text that a task takes apart at once, which takes up to 70 times as much memory; one longer text is still taken whole.
SLICE_BYTES = 1 << 20

#: Spark then removes a query's shuffle files when the query ends, not when the driver next collects garbage.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def cut_lineage(frame: DataFrame) -> DataFrame:
    """The same rows, stored as a table in the cluster's shared checkpoint folder."""
    folder = new_run_dir(frame.sparkSession, "step")
    conf = frame.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP, None)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        frame.write.parquet(folder)
    finally:
        conf.unset(_SHUFFLE_CLEANUP) if before is None else conf.set(_SHUFFLE_CLEANUP, before)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def text_slices(batches: Iterator[pa.RecordBatch], text_column: int = 1) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text, so that memory doesn't follow the batch size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        column = batch.column(text_column)
        offsets = np.frombuffer(column.buffers()[1], np.int64 if pa.types.is_large_string(column.type) else np.int32)
        offsets = offsets[column.offset : column.offset + len(column) + 1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, int(offsets[start]) + SLICE_BYTES, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def packed_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column end to end, and the start of each text (and the end); null counts as empty."""
    column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return whole[int(offsets[0]) : int(offsets[-1])], (offsets - offsets[0]).astype(np.int64)
