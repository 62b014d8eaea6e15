"""NumPy views of Arrow arrays, and chunking helpers that limit task memory usage."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_MAX_TEXT_BATCH_BYTES = 6 * 2**20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and n + 1 row offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array whose row i holds the bytes of `data[bounds[i]:bounds[i + 1]]`."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of n consecutive segments to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_row_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given per-row item counts, return each item's row index and position within that row."""
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(counts)[row_indices],
    )


def iter_row_ranges(bounds: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices totaling at most `max_size`; an oversized row gets its own."""
    start = 0
    while start < len(bounds) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Each batch has several copies outside the JVM heap, and text data fills the 64 MB default.
    Spark closes a batch only after exceeding the limit, so half the chunk size leaves headroom.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, _MAX_TEXT_BATCH_BYTES // 2)


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a text array into chunks of a few megabytes."""
    return (texts[row_slice] for row_slice in _iter_text_ranges(texts))


def iter_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the `text` column of each holds a few megabytes."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in _iter_text_ranges(batch["text"]))


def _iter_text_ranges(texts: pa.Array) -> Iterator[slice]:
    for row_slice in iter_row_ranges(byte_view(texts)[1], _MAX_TEXT_BATCH_BYTES):
        yield row_slice
        # Arrow's pool retains freed memory; release it so that NumPy and later tasks can use it.
        pa.default_memory_pool().release_unused()
