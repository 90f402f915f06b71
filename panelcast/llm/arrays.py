"""Hashing, grouping and slicing of the flat NumPy arrays that a task holds."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each row of equally long integer columns. The order of the columns matters."""
    state = np.uint64(0)
    for column in columns:
        state = column.astype(np.uint64, copy=False) + _INCREMENT + state
        for shift, factor in ((30, _FIRST_FACTOR), (27, _SECOND_FACTOR)):
            state ^= state >> shift
            state *= factor
        state ^= state >> 31
    return state


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins."""
    begins = np.ones(len(values), bool)
    begins[1:] = values[1:] != values[:-1]
    return np.flatnonzero(begins)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values in ascending order."""
    ordered = np.sort(values)
    return ordered[find_run_starts(ordered)]


def sum_by_key(
    keys: np.ndarray, values: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """For each different key, in ascending order: one position that has it, and its sum of ``values`` or its count.

    ``values`` may have several rows, each of which is summed.
    """
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    if values is None:
        return order[starts], np.diff(starts, append=len(keys))
    return order[starts], np.add.reduceat(values.take(order, axis=-1), starts, axis=-1)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where segments of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """The segment of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The segments of ``data`` as Arrow binary values, without copying them."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def flatten_string_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null Arrow strings laid end to end, and the bounds of each."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
