"""Helpers for operators that work on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

#: Rows and text bytes that a step holds at once.
SLICE_ROWS = 8192
SLICE_BYTES = 24 << 20


def slices(batch: pa.RecordBatch, text: str, rows: int = SLICE_ROWS, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` of at most ``rows`` rows and about ``size`` bytes in ``text``; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, min(start + rows, int(np.searchsorted(ends, before + size, side="right"))))
        yield batch.slice(start, stop - start)
        start = stop


def map_slices(
    df: DataFrame,
    step: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
    text: str = "text",
    rows: int = SLICE_ROWS,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``step`` to slices of every partition of ``df``, each of bounded rows and text bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, rows, size):
                yield step(part)

    return df.mapInArrow(run, schema)


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of all texts, split at ASCII white space, as codes into their distinct values.

    Returns the number of words of each text (0 for NULL), the code of every
    word in order, and the distinct words. Equal words are processed once.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = split.flatten()
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    filled = pc.not_equal(flat, "")
    if not pc.all(filled).as_py():
        kept = filled.to_numpy(zero_copy_only=False)
        counts = np.bincount(np.repeat(np.arange(len(counts)), counts)[kept], minlength=len(counts)).astype(np.int64)
        flat = flat.filter(filled)
    coded = flat.dictionary_encode()
    return counts, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
