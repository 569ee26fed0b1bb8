"""Anchor suffixes that a sparse suffix array needs to find every duplicate substring of a given length.

Among the first ``reach + 1`` positions of each substring of that length, those whose next bytes have the lowest hash
are *anchors* (minimizers). The selection depends only on the substring, so all of its copies have an anchor at the
same offset from their start, called the *shift*. About one byte in ten is an anchor.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyweave.llm.arrays import factorize, min_by_group, mark_run_starts
from tallyweave.llm.hashing import BASES, sliding_uint64_view, hash_strings, mix64
from tallyweave.llm.parcels import Records, build_records
from tallyweave.llm.suffix_sorting import common_prefix_lengths, multikey_quicksort
from tallyweave.llm.words import concat_texts

# Sentinel for positions outside a text. This byte never occurs in UTF-8.
OUT_OF_BOUNDS_BYTE = 0xFF

_TIE_BYTES = 4


class AnchoredSuffixes:
    """Byte layout of a suffix: its first ``length`` bytes, then the preceding ``reach`` bytes in reverse order.

    Regardless of its shift, a substring contains the first ``core`` bytes of its anchor's suffix.
    """

    def __init__(self, length: int):
        self.length, self.reach = length, 3 * length // 8
        self.core = length - self.reach
        self.width = 8 * -(-(length + self.reach + _TIE_BYTES) // 8)

    def joined(self, block: pa.Table) -> tuple[bytes, np.ndarray]:
        """Return the block's concatenated texts and their offsets, padded so that no suffix spans two texts."""
        return concat_texts(
            block["text"], bytes([OUT_OF_BOUNDS_BYTE]) * (self.reach + 8)
        )

    def core_hashes(self, block: pa.Table) -> tuple[Records, np.ndarray]:
        """Return the anchors of a block, with two hashes of each anchor's core."""
        data, text_starts = self.joined(block)
        prefix_hashes = sliding_uint64_view(data) << np.uint64(
            8 * max(0, 8 - self.core)
        )
        prefix_hashes *= np.uint64(BASES[0])
        anchors = _find_window_minima(
            prefix_hashes.view(np.uint32)[1::2].copy(), self.reach + 1
        )
        byte_view = np.frombuffer(data, np.uint8)
        anchors = anchors[byte_view[anchors] != OUT_OF_BOUNDS_BYTE]
        rows = np.searchsorted(text_starts, anchors, "right") - 1
        in_bounds = anchors + self.core <= text_starts[rows + 1] - text_starts[0]
        anchors = anchors[in_bounds]
        rows = rows[in_bounds]
        fingerprints = hash_strings(data, anchors, np.full(len(anchors), self.core))
        records = build_records(
            block, rows, anchors - text_starts[rows], fingerprints[:, None]
        )
        return records, mix64(fingerprints + prefix_hashes[anchors])

    def cut(self, data: bytes, anchors: np.ndarray) -> np.ndarray:
        """Extract the suffixes at the given anchors of the concatenated texts as a record payload."""
        windows = sliding_window_view(
            np.frombuffer(data, np.uint8), self.reach + self.length
        )[anchors - self.reach]
        return _pack_words(
            [windows[:, self.reach :], windows[:, : self.reach][:, ::-1]], self.width
        )

    def sort_keys(self, suffixes: Records) -> np.ndarray:
        """Return sort keys salted with a hash of document and position, so range bounds can split equal suffixes."""
        keys = suffixes.payload.copy()
        keys.view(np.uint32)[:, -1] = mix64(
            mix64(suffixes.doc_id) + suffixes.place.astype(np.uint64)
        )
        return keys.view(f"S{self.width}")[:, 0]

    def shares_core(self, suffixes: Records, sort_keys: np.ndarray) -> np.ndarray:
        """Return a mask of the suffixes that share a core with any of a small set of sort keys."""
        cores = sort_keys.view(np.uint8).reshape(-1, 1, self.width)[:, :, : self.core]
        return (
            (suffixes.payload.view(np.uint8)[:, : self.core] == cores)
            .all(axis=2)
            .any(axis=0)
        )

    def has_string(self, suffixes: Records, shift: int) -> np.ndarray:
        """Return a mask of the suffixes whose text has a full substring starting ``shift`` bytes before the anchor."""
        byte_view = suffixes.payload.view(np.uint8)
        first = self.length + shift - 1 if shift else 0
        last = self.length - shift - 1
        return (byte_view[:, first] != OUT_OF_BOUNDS_BYTE) & (
            byte_view[:, last] != OUT_OF_BOUNDS_BYTE
        )

    def strings(self, suffixes: Records, shift: int) -> Records:
        """Return the substrings that start ``shift`` bytes before the anchors."""
        byte_view = suffixes.payload.view(np.uint8)
        parts = [
            byte_view[:, self.length : self.length + shift][:, ::-1],
            byte_view[:, : self.length - shift],
        ]
        return suffixes._replace(
            place=suffixes.place - shift, payload=_pack_words(parts, self.length)
        )


class SortedBucket:
    """A bucket's distinct suffixes, sorted lexicographically and, within each core, by their preceding bytes.

    Two substrings with the same shift are equal if they fall in the same run in both sort orders: a run of suffixes
    with a long enough match to the right, and a run with a long enough match to the left.
    """

    def __init__(self, layout: AnchoredSuffixes, suffixes: Records):
        self._length = layout.length
        order = _argsort_bytewise(suffixes.payload)
        sorted_payload = suffixes.payload[order]
        is_run_start = mark_run_starts(*sorted_payload.T)
        self._variants = _restore_row_order(order, np.cumsum(is_run_start) - 1)
        self._first_ids = np.minimum.reduceat(
            suffixes.doc_id[order], np.flatnonzero(is_run_start)
        )

        distinct = sorted_payload[is_run_start].view(np.uint8)
        self._right = common_prefix_lengths(distinct[:, : layout.length])
        core_ids = np.cumsum(self._right < layout.core)[:, None].view(np.uint8)
        left_keys = _pack_words(
            [core_ids, distinct[:, layout.length : layout.length + layout.reach]],
            8 + layout.reach,
        )
        self._left_order = _argsort_bytewise(left_keys)
        self._left = (
            common_prefix_lengths(left_keys[self._left_order].view(np.uint8)) - 8
        )

    def first_holders(self, shift: int) -> np.ndarray:
        """Return, for each suffix, the smallest ``doc_id`` in the bucket with the same substring at this shift."""
        right_runs = np.cumsum(self._right < self._length - shift)
        left_runs = _restore_row_order(self._left_order, np.cumsum(self._left < shift))
        substring_ids = factorize(right_runs * (len(left_runs) + 1) + left_runs)
        return min_by_group(substring_ids, self._first_ids)[self._variants]


def _find_window_minima(scores: np.ndarray, width: int) -> np.ndarray:
    """Return the positions of sliding-window minima, including ties, except within the first and last windows."""
    if len(scores) < 2 * width - 1:
        return np.empty(0, np.int64)
    max_of_minima = _reduce_sliding_window(
        np.maximum, _reduce_sliding_window(np.minimum, scores, width), width
    )
    return (
        np.flatnonzero(max_of_minima == scores[width - 1 : len(scores) - width + 1])
        + width
        - 1
    )


def _reduce_sliding_window(
    reducer: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = reducer(values[:-step], values[step:])
        covered = covered + step
    return values


def _pack_words(parts: list[np.ndarray], size: int) -> np.ndarray:
    """Stack byte matrices horizontally and zero-pad to ``size`` bytes, rounded up to whole 64-bit words."""
    padding = size + -size % 8 - sum(part.shape[1] for part in parts)
    return np.ascontiguousarray(
        np.hstack([*parts, np.zeros((len(parts[0]), padding), np.uint8)])
    ).view(np.uint64)


def _argsort_bytewise(words: np.ndarray) -> np.ndarray:
    return multikey_quicksort(words.view(">u8").astype(np.uint64))


def _restore_row_order(order: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Map values from sorted order back to the original row order."""
    restored = np.empty_like(values)
    restored[order] = values
    return restored
