"""Array utilities shared by the tasks of several operators."""

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group id and position within its group, given the sizes of consecutive groups."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices whose weight may exceed ``limit``, but by less than their last element's."""
    starts = np.flatnonzero(
        mark_run_starts(sizes_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return [
        slice(start, end) for start, end in zip(starts, [*starts[1:], len(weights)])
    ]


def to_fixed_size_binary(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a matrix to one fixed-size binary value."""
    width = matrix.shape[1] * matrix.itemsize
    return pa.Array.from_buffers(
        pa.binary(width), len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    )


def factorize(values: np.ndarray) -> np.ndarray:
    """Assign integer ids to the distinct values of a vector, or rows of a matrix, in order of first appearance."""
    if values.ndim == 2 and values.shape[1] > 1:
        return to_fixed_size_binary(values).dictionary_encode().indices.to_numpy()
    first_rows = _find_first_occurrences(values.ravel().astype(np.uint64))
    return (np.cumsum(first_rows == np.arange(len(first_rows))) - 1).take(first_rows)


def mark_first_in_group(group_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the first row of each group. Group ids must be assigned in order of first appearance."""
    return mark_run_starts(np.maximum.accumulate(group_ids))


def min_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each row, the minimum value in its group. Group ids must be less than the row count."""
    minima = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(minima, group_ids, values)
    return minima[group_ids]


def to_list_array(is_start: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split values into lists, starting a new list wherever ``is_start`` is true."""
    return pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_start), len(is_start)).astype(np.int32), values
    )


def _find_first_occurrences(keys: np.ndarray) -> np.ndarray:
    """Return the row index of each key's first occurrence. Colliding keys are rehashed into a new hash table."""
    rows = np.arange(len(keys))
    first_rows = np.empty(len(keys), np.int64)
    while len(keys):
        keys *= _GOLDEN_RATIO
        keys ^= keys >> np.uint64(32)
        bits = len(keys).bit_length() + 1
        slots = (keys >> np.uint64(64 - bits)).view(np.int64)
        table = np.full(2**bits, len(keys), np.int32)
        np.minimum.at(table, slots, np.arange(len(keys), dtype=np.int32))
        first_in_slot = table.take(slots).astype(np.int64)
        first_rows[rows] = rows.take(first_in_slot)
        collisions = np.flatnonzero(keys.take(first_in_slot) != keys)
        rows = rows.take(collisions)
        keys = keys.take(collisions)
    return first_rows
