"""In-memory suffix sorting and search within a single task."""

from collections.abc import Iterator

import numpy as np

from tallyweave.llm.arrays import (
    enumerate_groups,
    sizes_to_offsets,
    mark_run_starts,
    split_by_weight,
)

_MAX_MATCHES_PER_BATCH = 2**20


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows, using Bentley and Sedgewick's three-way radix quicksort.

    Each range of rows is partitioned around a pivot in one column. Only rows equal to the pivot advance to the next
    column, so long common prefixes are compared once. All active ranges are partitioned in one vectorized step.
    """
    n_rows, n_cols = keys.shape
    order = np.arange(n_rows)
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([n_rows])
    depths = np.array([0])
    while (is_active := (sizes > 1) & (depths < n_cols)).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        range_ids, offsets = enumerate_groups(sizes)
        rows = order[starts[range_ids] + offsets]
        values = keys[rows, depths[range_ids]]
        pivots = values[sizes_to_offsets(sizes)[:-1] + rng.integers(sizes)][range_ids]
        partitions = []
        for mask, depth_step in (
            (values < pivots, 0),
            (values == pivots, 1),
            (values > pivots, 0),
        ):
            partition_sizes = np.bincount(range_ids[mask], minlength=len(sizes))
            partition_ids, partition_offsets = enumerate_groups(partition_sizes)
            order[starts[partition_ids] + partition_offsets] = rows[mask]
            partitions.append((starts, partition_sizes, depths + depth_step))
            starts = starts + partition_sizes
        starts, sizes, depths = map(np.concatenate, zip(*partitions))
    return order


def common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and the previous row; 0 for the first row."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = rows[1:] != rows[:-1]
    return differs.argmax(axis=1)


class SuffixArray:
    """Suffix array over a token sequence, sorted by prefix doubling up to the maximum search depth.

    Token 0 is a sentinel that never matches. It separates texts and must start and end the sequence.
    """

    def __init__(self, tokens: np.ndarray, depth: int):
        self.tokens, n_tokens = tokens, len(tokens)
        self.order = np.flatnonzero(tokens)
        # Each separator has a unique rank below all words, so ties are always broken at a separator.
        ranks = np.arange(n_tokens)
        tied = np.arange(len(self.order))
        keys = tokens[self.order]
        prefix_length = 1
        while True:
            key_order = np.argsort(keys, kind="stable")
            self.order[tied] = self.order[tied][key_order]
            is_run_start = mark_run_starts(keys[key_order])
            ranks[self.order[tied]] = n_tokens + np.maximum.accumulate(
                np.where(is_run_start, tied, 0)
            )
            tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
            if prefix_length >= depth or not len(tied):
                break
            keys = (
                ranks[self.order[tied]] * (2 * n_tokens)
                + ranks[self.order[tied] + prefix_length]
            )
            prefix_length *= 2

    def maximal_matches(
        self, query: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
    ) -> np.ndarray:
        """Return (position in ``tokens``, position in ``query``, length) for matches that can't be extended either way.

        Searches for the query suffix at each of ``starts``. A match must reach the corresponding ``min_lengths``
        value, which must be at least 1. Negative tokens start, separate and end the query's texts.
        """
        matches = [np.empty((0, 3), np.int64)]
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        length = 0
        while len(starts):
            targets = query[starts + length]
            next_low = self._bisect(low, high, length, targets)
            next_high = self._bisect(next_low, high, length, targets + 1)
            is_long_enough = min_lengths <= length
            for range_start, range_end in ((low, next_low), (next_high, high)):
                matches.extend(
                    self._beginning(
                        query,
                        starts[is_long_enough],
                        range_start[is_long_enough],
                        range_end[is_long_enough],
                        length,
                    )
                )
            active = np.flatnonzero(next_low < next_high)
            # A single match that extends to the left is already covered by the search from an earlier suffix.
            extends_left = (
                self.tokens[self.order[next_low[active]] - 1]
                == query[starts[active] - 1]
            )
            active = active[~extends_left | ((next_high - next_low)[active] > 1)]
            starts = starts[active]
            min_lengths = min_lengths[active]
            low = next_low[active]
            high = next_high[active]
            length += 1
        return np.concatenate(matches)

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary-search each range for the first suffix whose token at ``depth`` is at least the target.

        The suffixes in a range must share their first ``depth`` tokens.
        """
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.tokens[self.order[middle] + depth] < targets[active]
            low[active[is_below]], high[active[~is_below]] = (
                middle[is_below] + 1,
                middle[~is_below],
            )
            active = active[low[active] < high[active]]
        return low

    def _beginning(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        length: int,
    ) -> Iterator[np.ndarray]:
        """Yield batches of the left-maximal matches in the given suffix ranges."""
        for batch in split_by_weight(high - low, _MAX_MATCHES_PER_BATCH):
            range_ids, offsets = enumerate_groups(high[batch] - low[batch])
            token_positions = self.order[low[batch][range_ids] + offsets]
            query_positions = starts[batch][range_ids]
            is_left_maximal = (
                self.tokens[token_positions - 1] != query[query_positions - 1]
            )
            yield np.column_stack(
                [
                    token_positions[is_left_maximal],
                    query_positions[is_left_maximal],
                    np.full(is_left_maximal.sum(), length),
                ]
            )
