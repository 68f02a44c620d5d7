"""Small numpy and Arrow helpers for the work inside a task.

Lists of varying length are held flat: list `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one. The constants are those of SplitMix64."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each flat value, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, in one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the stretches in which all columns stay the same."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changes)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like `np.unique`, whose hash table is many times slower than a sort for hashes."""
    values = np.sort(values)
    return values[find_run_offsets(values)[:-1]]


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each list, 0 for an empty one. Unsigned sums wrap around."""
    running = np.cumsum(values)
    return np.diff(np.concatenate([np.zeros(1, running.dtype), running])[offsets])


def find_sorted_indices(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value among the sorted `keys`, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, places, -1)


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut items into stretches that exceed the budget by at most their last item."""
    cuts = find_run_offsets(lengths_to_offsets(sizes)[:-1] // budget)
    return map(slice, cuts[:-1], cuts[1:])


def to_binary_array(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """A binary column with one list in each row; without offsets, one row with all values."""
    values = np.ascontiguousarray(values).ravel()
    ends = np.array([0, len(values)]) if offsets is None else offsets
    buffers = [
        None,
        pa.py_buffer(ends.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype
) -> tuple[np.ndarray, np.ndarray]:
    """The flat values and the offsets of a binary or string column. Null is an empty list."""
    blobs = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    if not len(blobs):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, ends, data = blobs.buffers()
    ends = np.frombuffer(ends, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(memoryview(data or b"")[ends[0] : ends[-1]], dtype)
    return values, (ends - ends[0]) // values.itemsize


def release_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its tasks, and would keep it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Cut batches into pieces with about `size` bytes of `text`, which bounds a task's memory."""
    for batch in batches:
        _, offsets = from_binary_array(batch["text"], np.uint8)
        for piece in slice_by_budget(np.diff(offsets), size):
            yield batch[piece]
            # Arrow's allocator would otherwise hold on to all that the piece needed.
            pa.default_memory_pool().release_unused()
    release_memory()


def apply_in_chunks(
    work: Callable[..., pa.Array], *texts: pa.Array, size: int = 2**20
) -> pa.Array:
    """Apply `work` to about `size` bytes of some columns of text at a time."""
    sizes = sum(np.diff(from_binary_array(column, np.uint8)[1]) for column in texts)
    return pa.concat_arrays(
        [
            work(*(column[piece] for column in texts))
            for piece in slice_by_budget(sizes, size)
        ]
    )
