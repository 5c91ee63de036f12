"""Conversions between Arrow batches and NumPy arrays."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_ROWS = 131_072


def rebatch(
    batches: Iterable[pa.RecordBatch], target_rows: int = BLOCK_ROWS
) -> Iterator[pa.Table]:
    """Combine a partition's batches into non-empty tables of about ``target_rows`` rows."""
    buffer = []
    buffered_rows = 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
            buffered_rows = 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()


def with_memory_cleanup[T](results: Iterable[T]) -> Iterator[T]:
    """Yield a task's results, then release unused memory to the operating system.

    Spark keeps idle Python workers alive (several per core for chained operators), and each would otherwise
    retain its peak memory allocation.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    # NumPy allocates through malloc, and glibc only releases free pages inside its heap on an explicit trim.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def serialize_table(table: pa.Table) -> bytes:
    """Serialize a table to compressed Arrow IPC bytes, which are far cheaper to store and shuffle than single rows."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_batches(
    payloads: Iterable[pa.BinaryScalar],
) -> Iterator[pa.RecordBatch]:
    """Yield record batches from a column of Arrow IPC payloads, deserializing one payload at a time."""
    for payload in payloads:
        yield from pa.ipc.open_stream(
            payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
        )


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list. Null elements become NaN."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def to_ragged_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into a list column of consecutive slices with the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return to_ragged_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a ``(key, indices)`` pair for each distinct integer key, with the indices in ascending order."""
    order = np.argsort(keys, kind="stable")
    unique_keys, starts = np.unique(keys[order], return_index=True)
    return zip(unique_keys.tolist(), np.split(order, starts[1:]))
