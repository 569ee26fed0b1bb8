"""Tokenization of text blocks for the language model.

A text is encoded as its words, each followed by a space, plus an end-of-text marker. A byte's context is the preceding
bytes of its word; for a word's first byte and the end marker, it is the suffix of the previous word. A text's cost is
therefore a sum over *pieces* (words and the junctions between them), and a piece's cost is a sum over *steps*
(single-byte predictions).
"""

import numpy as np
import pyarrow as pa

from tallyweave.llm.arrays import (
    to_fixed_size_binary,
    factorize,
    enumerate_groups,
    mark_first_in_group,
)
from tallyweave.llm.blocks import Arrays, Occurrences, as_arrays
from tallyweave.llm.context_mixing import ORDERS
from tallyweave.llm.hashing import BASES, sliding_uint64_view, rabin_karp, mix64
from tallyweave.llm.words import Words, concat_texts

_GAP, _END = b" " * 8, b"\n"
# A junction is a word's space-padded suffix, followed by a space and the next byte.
_JUNCTION_BYTES = ORDERS + 1


def encode_texts(texts: pa.Table) -> Arrays:
    """Dictionary-encode each text as its lowercased words plus an end-of-text token, passing other columns through.

    ``slots`` holds each token's index in ``vocabulary``. The end-of-text token uses the vocabulary size as its index.
    """
    words = Words(texts["text"], lower=True)
    encoded = words.strings().dictionary_encode()
    return {
        **as_arrays(texts.drop_columns("text")),
        "vocabulary": encoded.dictionary.cast(pa.binary()),
        "slots": pa.array(
            np.insert(
                encoded.indices.to_numpy(), words.offsets[1:], len(encoded.dictionary)
            )
        ),
    }


class Tokens:
    """The tokens of a block of encoded texts."""

    def __init__(self, block: Arrays):
        self.vocabulary = block["vocabulary"]
        self.slots = block["slots"].to_numpy()
        self.weights = block["weight"].to_numpy()
        self.is_word = self.slots < len(self.vocabulary)
        self.follows_word = np.roll(self.is_word, 1)
        self.rows = np.cumsum(~self.follows_word) - 1

    def junctions(self) -> tuple[pa.Array, Occurrences]:
        """Return the distinct junctions and their occurrences, one before each token."""
        data, starts = concat_texts(
            pa.concat_arrays([self.vocabulary, pa.array([b""])]), _GAP
        )
        suffixes = sliding_uint64_view(data)[
            starts[1:] - len(_GAP) - ORDERS + 1
        ] & np.uint64(256**ORDERS - 1)
        first_bytes = np.append(
            np.frombuffer(data, np.uint8)[starts[:-2]], _END[0]
        ).astype(np.uint64)
        junctions = (
            suffixes[np.roll(self.slots, 1)]
            | (first_bytes << np.uint64(8 * ORDERS))[self.slots]
        )
        junction_ids = factorize(junctions)
        distinct = junctions[mark_first_in_group(junction_ids)][:, None].view(np.uint8)[
            :, :_JUNCTION_BYTES
        ]
        return to_fixed_size_binary(distinct).cast(pa.binary()), Occurrences(
            self.rows, junction_ids
        )

    def pieces(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words followed by the distinct junctions, and the weighted count of each."""
        junctions, occurrences = self.junctions()
        word_weights = Occurrences(self.rows, self.slots).per_slot(self.weights)[:-1]
        return (
            pa.concat_arrays([self.vocabulary, junctions]),
            np.r_[word_weights, occurrences.per_slot(self.weights)],
        )

    def pairs(self) -> tuple[np.ndarray, np.ndarray, Occurrences]:
        """Return the distinct (word, next token) bigrams as two arrays of token ids, and their occurrences."""
        word_ids = self.slots[self.is_word]
        next_ids = self.slots[self.follows_word]
        bigram_ids = factorize(word_ids.astype(np.int64) << 32 | next_ids)
        first_indices = np.flatnonzero(mark_first_in_group(bigram_ids))
        return (
            word_ids[first_indices],
            next_ids[first_indices],
            Occurrences(self.rows[self.is_word], bigram_ids),
        )


def spell(pieces: pa.Array) -> tuple[np.ndarray, Occurrences]:
    """Return the pieces' distinct prediction steps as (context hash, recent bytes) rows, and their occurrences.

    A junction encodes only its last byte. A word encodes every byte after its first, plus a trailing space.
    """
    data, starts = concat_texts(pieces, _GAP)
    byte_values = np.frombuffer(data, np.uint8)
    lengths = np.diff(starts) - len(_GAP)
    is_junction = (lengths == _JUNCTION_BYTES) & (
        byte_values[starts[:-1] + _JUNCTION_BYTES - 2] == _GAP[0]
    )
    rows, offsets = enumerate_groups(np.where(is_junction, 1, lengths))
    positions = (
        starts[rows] + np.where(is_junction, _JUNCTION_BYTES - 1, 1)[rows] + offsets
    )

    context_hashes = rabin_karp(
        mix64(np.arange(1, 257))[byte_values], starts[rows], positions, BASES[0]
    )
    step_ids = factorize(context_hashes + byte_values[positions])
    first_indices = np.flatnonzero(mark_first_in_group(step_ids))
    recent_bytes = sliding_uint64_view(data)[
        positions[first_indices] - 7
    ].byteswap() & np.uint64(256**_JUNCTION_BYTES - 1)
    return np.column_stack([context_hashes[first_indices], recent_bytes]), Occurrences(
        rows, step_ids
    )
