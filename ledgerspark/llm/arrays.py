"""Helpers for converting between Arrow columns and NumPy arrays inside a task."""

from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

BATCH_BYTES = 4 * 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to ``BATCH_BYTES``, unless the session already sets a limit.

    A task holds several off-heap copies of a batch, and a default batch of documents is about ten times larger.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield contiguous row slices of about ``target_bytes`` each. An oversized text is never split.

    Unused Arrow memory is released after each slice; otherwise the worker would hold it until it exits.
    """
    for row_slice in slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
    ):
        yield row_slice
        pa.default_memory_pool().release_unused()


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield contiguous row slices whose total weight, excluding the last row, is less than ``limit``."""
    for start, end in pairwise(
        find_run_boundaries(offsets(weights)[:-1] // limit).tolist()
    ):
        yield slice(start, end)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def groups(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key in ascending order, with the sorted indices where it occurs."""
    order = np.argsort(keys, kind="stable")
    bounds = find_run_boundaries(keys[order])
    for key, (start, end) in zip(
        keys[order[bounds[:-1]]].tolist(), pairwise(bounds.tolist())
    ):
        yield key, order[start:end]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and per-row lengths of a list column. Null rows have length 0."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths.to_numpy(
        zero_copy_only=False
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and per-row lengths. This is the inverse of ``flatten``."""
    return pa.ListArray.from_arrays(
        pa.array(offsets(lengths), pa.int32()), pa.array(values)
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    """Convert a list column to a matrix with one row per list, zero-padded to a common width."""
    values, lengths = flatten(lists)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def to_batches(
    rows: Iterator[dict], schema: pa.Schema, batch_size: int = 512
) -> Iterator[pa.RecordBatch]:
    """Group a stream of rows into Arrow record batches of at most ``batch_size`` rows."""
    while batch := list(islice(rows, batch_size)):
        yield pa.RecordBatch.from_pylist(batch, schema)
