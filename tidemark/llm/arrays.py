"""Executor-side helpers for ragged arrays, stored as a flat values array and per-row lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of this size to bound the memory used by a task's temporary arrays.
SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flat array, followed by the last row's end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of all ranges [start, start + length)."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and per-row lengths. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return np.asarray(pc.list_flatten(lists)), np.asarray(lengths)


def to_binary(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy view of the flat array with one binary value per row."""
    offsets = pa.array(lengths_to_offsets(lengths) * data.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten string or binary values into bytes and lengths. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integers in each row. Empty rows sum to zero."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def slices(
    batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `max_bytes` in `column`. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(
        np.asarray(pc.binary_length(batch[column]).fill_null(0))
    )
    start = 0
    while start < len(batch):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1,
        )
        yield batch.slice(start, stop - start)
        start = stop
