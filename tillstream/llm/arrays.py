"""NumPy helpers for hashing and for ragged arrays stored as flat values plus row offsets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers to uniformly distributed 64-bit hashes with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for values in columns:
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def flatten_matrix(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a matrix."""
    return matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each row. An empty row sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def flag_duplicates_in_row(
    hashes: np.ndarray, offsets: np.ndarray, *, with_first: bool
) -> np.ndarray:
    """Flag duplicate hashes within each row, including first occurrences if ``with_first``."""
    keys = hashes + np.repeat(mix64(np.arange(len(offsets) - 1)), np.diff(offsets))
    return (
        pd.Series(keys, copy=False)
        .duplicated(False if with_first else "first")
        .to_numpy()
    )


def find_covered_intervals(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_depth: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the maximal ranges covered by at least ``min_depth`` half-open intervals of a group.

    Returns ``(groups, starts, ends)``. With a ``min_depth`` of 1, this merges overlapping and
    adjacent intervals.
    """
    endpoints = np.concatenate([starts, ends])
    group_ids = np.concatenate([groups, groups])
    # The sort is stable, so starts come before ends at the same position.
    order = np.lexsort((endpoints, group_ids))
    is_covered = np.cumsum(np.where(order < len(starts), 1, -1)) >= min_depth
    transitions = order[np.diff(is_covered, prepend=False)]
    start_idx = transitions[::2]
    end_idx = transitions[1::2]
    nonempty = endpoints[start_idx] < endpoints[end_idx]
    return (
        group_ids[start_idx][nonempty],
        endpoints[start_idx][nonempty],
        endpoints[end_idx][nonempty],
    )


def get_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte view and the row offsets of a string or binary array without nulls."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row as raw bytes, which Spark shuffles far faster than an array column."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).ravel())
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def pack_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array of ``dtype`` from named field arrays."""
    records = np.empty(np.broadcast(*fields.values()).size, dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def from_binary_array(
    array: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`to_binary_array`. A row may also be a list of binary values."""
    if pa.types.is_nested(array.type):
        elements, row_offsets = flatten_list_array(array)
        values, element_offsets = from_binary_array(elements, dtype)
        return values, element_offsets[row_offsets]
    data, row_offsets = get_byte_buffers(array)
    return data.view(dtype), row_offsets // dtype.itemsize


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_list_array(
    row_indices: np.ndarray, num_rows: int, **fields: np.ndarray
) -> pa.ListArray:
    """Build ``num_rows`` lists of structs from field arrays and ascending ``row_indices``."""
    records = pa.record_batch(fields).to_struct_array()
    return to_list_array(records, np.searchsorted(row_indices, np.arange(num_rows + 1)))


def flatten_struct_list_array(
    lists: pa.ListArray,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Invert :func:`to_struct_list_array`, returning row indices and field arrays by name."""
    records, offsets = flatten_list_array(lists)
    return offsets_to_row_indices(offsets), dict(
        zip(records.type.names, map(np.asarray, records.flatten()))
    )


def flatten_list_array(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and row offsets of an Arrow list array. Null rows count as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
