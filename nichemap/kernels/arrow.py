"""Conversions between Arrow columns and NumPy arrays."""

from collections.abc import Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    """Return a column as a contiguous array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values = to_contiguous_array(vectors).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return from_lengths(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def from_lengths(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def build_record_batch(
    columns: Mapping[str, Any],
    schema: pa.Schema,
    constants: Mapping[str, Any] | None = None,
) -> pa.RecordBatch:
    """Build a batch from equal-length columns, filling other fields with ``constants`` or null."""
    n_rows = len(next(iter(columns.values())))
    constant_columns = {
        field.name: pa.repeat(
            pa.scalar((constants or {}).get(field.name), field.type), n_rows
        )
        for field in schema
        if field.name not in columns
    }
    return pa.RecordBatch.from_pydict({**columns, **constant_columns}, schema)


def factorize(column: ArrowColumn) -> np.ndarray:
    """Dictionary-encode a column and return each row's zero-based integer code."""
    return (
        to_contiguous_array(column)
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over the distinct integer keys and their row indices, both in ascending order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))


def split_batch_by_key(
    batch: pa.RecordBatch, key_column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Group a batch by an integer column, yielding each key with its rows."""
    for key, indices in group_indices_by_key(batch[key_column].to_numpy()):
        yield key, batch if len(indices) == len(batch) else batch.take(indices)


def release_unused_memory() -> None:
    """Return freed Arrow and NumPy memory to the OS so idle workers don't stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_chunk_slices(
    n_rows: int, row_width: int, cells: int = 1 << 19
) -> Iterator[slice]:
    """Iterate over row slices sized so a work array of ``row_width`` columns is cache-friendly."""
    chunk_size = max(cells // max(row_width, 1), 32)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))
