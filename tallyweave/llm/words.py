"""Word tokenization for Spark columns and for Arrow batches within a task."""

import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyweave.llm.arrays import sizes_to_offsets
from tallyweave.llm.hashing import hash_strings

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
# A run of characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
# A run of ASCII alphanumeric or non-ASCII characters.
PLAIN_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only ASCII letters, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column | str, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Tokenize text into an array of words. Null text gives an empty array."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(pattern), 0)


def word_count(text: Column | str, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Return the number of words in the text, or 0 for null."""
    return F.size(extract_words(text, pattern)).cast("long")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``func``. Spark would otherwise recompute it per lambda call."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def total(values: Column, data_type: str = "long") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Encode each text as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def concat_texts(
    texts: pa.Array | pa.ChunkedArray, separator: bytes
) -> tuple[bytes, np.ndarray]:
    """Concatenate texts into one buffer, with ``separator`` between them and at both ends.

    Returns the buffer and an array of each text's start offset, followed by the buffer length.
    """
    items = texts.cast(pa.binary()).fill_null(b"")
    padding = pa.array([b""])
    padded = pa.concat_arrays(
        [
            padding,
            *(items.chunks if isinstance(items, pa.ChunkedArray) else [items]),
            padding,
        ]
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(padded)], padded), separator
    )[0].as_py()
    return joined, sizes_to_offsets(
        pc.binary_length(padded[1:-1]).to_numpy() + len(separator)
    ) + len(separator)


class Words:
    """A tokenized block of texts with consecutively indexed words. Text ``i`` starts at word ``offsets[i]``."""

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        pattern: str = NON_WHITESPACE_PATTERN,
        lower: bool = False,
    ):
        data, text_starts = concat_texts(texts, b" " * 8)
        self.data = data.lower() if lower else data
        word_bytes = b"".join(re.findall(pattern.encode(), bytes(range(256))))
        in_word = np.frombuffer(
            self.data.translate(bytes(byte in word_bytes for byte in range(256))), bool
        )
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.data, self.starts, self.ends - self.starts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(np.append(self._edges, len(self.data))),
            pa.py_buffer(self.data),
        ]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(np.arange(0, len(self._edges), 2))
