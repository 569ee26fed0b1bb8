"""Vectorized hashing of byte strings and token windows. All arithmetic is modulo 2**64."""

from hashlib import blake2b

import numpy as np

# The multipliers of the SplitMix64 finalizer. They are odd, so they also serve as invertible polynomial bases.
BASES = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_STRING_THRESHOLD = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each input bit affects every output bit."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), BASES):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return a view whose element ``i`` is the little-endian uint64 at byte offset ``i``."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def hash_strings(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash substrings of ``data``. The buffer must extend at least seven bytes past the end of each substring."""
    chunks = sliding_uint64_view(data)
    hashes = mix64(lengths)
    active_indices = np.flatnonzero(lengths <= _LONG_STRING_THRESHOLD)
    for offset in range(0, _LONG_STRING_THRESHOLD, 8):
        remaining_bytes = lengths[active_indices] - offset
        chunk = (
            chunks[starts[active_indices] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[active_indices] = mix64(hashes[active_indices] ^ chunk)
        active_indices = active_indices[remaining_bytes > 8]
    for index in np.flatnonzero(lengths > _LONG_STRING_THRESHOLD):
        digest = blake2b(
            data[starts[index] : starts[index] + lengths[index]], digest_size=8
        ).digest()
        hashes[index] = int.from_bytes(digest, "little")
    return hashes


def rabin_karp(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int
) -> np.ndarray:
    """Compute the polynomial hash of each ``tokens[start:end]`` in constant time per window, regardless of length."""
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * _powers(base, len(tokens)), out=prefix_sums[1:])
    inverse_powers = _powers(pow(base, -1, 2**64), len(tokens))[starts]
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
