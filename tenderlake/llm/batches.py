"""Walking Arrow batches of documents in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

#: Bytes of text handled at once in a Python worker. A longer single text is handled alone.
SLICE_BYTES = 4 << 20
#: Rows that Spark hands to a Python worker at once.
BATCH_ROWS = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(documents: DataFrame) -> DataFrame:
    """The same rows, sent to Python workers in batches of ``BATCH_ROWS`` at most.

    An executor holds each batch several times over, so thousands of whole texts in one cost
    hundreds of MB. The session's setting is lowered for that; a lower one stays.
    """
    settings = documents.sparkSession.conf
    if not 0 < int(settings.get(BATCH_SETTING)) <= BATCH_ROWS:
        settings.set(BATCH_SETTING, str(BATCH_ROWS))
    return documents


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut each batch into runs of rows whose texts hold at most ``limit`` bytes together."""
    for batch in batches:
        sizes = batch.column(column)
        if batch.num_rows == 0:
            continue
        lengths = np.nan_to_num(
            np.asarray(pa.compute.binary_length(sizes).to_numpy(zero_copy_only=False), dtype=float)
        )
        first, held = 0, 0.0
        for row, length in enumerate(lengths):
            if row > first and held + length > limit:
                yield batch.slice(first, row - first)
                first, held = row, 0.0
            held += length
        yield batch.slice(first)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch as strings, null as the empty text."""
    return [text or "" for text in batch.column(column).to_pylist()]


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of every range, one after the other."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, dtype=np.int64)
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)
