"""Deduplicate passages across documents using Rabin-Karp hashes of sliding word windows."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm import repeats, spans
from tallyweave.llm.arrays import enumerate_groups
from tallyweave.llm.corpus import KEY_COLUMNS, Corpus
from tallyweave.llm.hashing import BASES, rabin_karp
from tallyweave.llm.parcels import Records, build_records
from tallyweave.llm.staging import run_staged
from tallyweave.llm.words import (
    WHITESPACE_PATTERN,
    NON_WHITESPACE_PATTERN,
    Words,
    evaluate_once,
    extract_words,
)


def find_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Find words in any sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Text is split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input, before any removal. Adds these columns, replacing existing columns of the same name:

    - ``removed_spans``: the maximal intervals of duplicate words, zero-indexed;
    - ``n_removed``: the number of duplicate words;
    - ``kept_text``: the remaining words with their trailing whitespace, or the original text if nothing is removed.

    Null, empty and short texts have no windows. Rows with a null id are excluded from matching.
    Rows with the same id are not deduplicated against each other, so duplicate rows get the same result.
    """
    corpus = Corpus(docs)

    def build_output_columns(removals: Column) -> dict[str, Column]:
        removed = spans.spans_or_empty(removals["spans"])
        return {
            "removed_spans": removed,
            "n_removed": spans.covered(removed),
            "kept_text": _build_kept_text(removals),
        }

    return corpus.attach(_find_removals(corpus, window), build_output_columns)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Replace ``text`` with the ``kept_text`` from :func:`find_repeated_passages`, leaving other columns unchanged."""
    corpus = Corpus(docs)
    return corpus.attach(
        _find_removals(corpus, window),
        lambda removals: {"text": _build_kept_text(removals)},
    )


def _find_removals(corpus: Corpus, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")

    def find_duplicate_spans() -> DataFrame:
        starts = repeats.find_previously_seen_positions(
            corpus, partial(_window_hashes, width=window)
        )
        return starts.select(
            *KEY_COLUMNS, spans.merge_windows(F.col("found"), window).alias("spans")
        )

    return run_staged(corpus.spark, find_duplicate_spans)


def _window_hashes(block: pa.Table, width: int) -> tuple[Records, np.ndarray]:
    words = Words(block["text"])
    rows, positions = enumerate_groups(np.maximum(words.counts - width + 1, 0))
    starts = words.offsets[rows] + positions
    tokens = words.hashes()
    fingerprints, keys = (
        rabin_karp(tokens, starts, starts + width, base) for base in BASES
    )
    return build_records(block, rows, positions, fingerprints[:, None]), keys


def _build_kept_text(removals: Column) -> Column:
    def concat_kept_words(words: Column) -> Column:
        def slice_words(span: Column) -> Column:
            return F.slice(
                words,
                span["start"].cast("int") + 1,
                (span["end"] - span["start"]).cast("int"),
            )

        return F.concat_ws(
            "",
            F.flatten(
                F.transform(
                    spans.between(removals["spans"], F.size(words)), slice_words
                )
            ),
        )

    return F.when(removals.isNull(), F.col("text")).otherwise(
        evaluate_once(
            extract_words("text", f"{NON_WHITESPACE_PATTERN}{WHITESPACE_PATTERN}*"),
            concat_kept_words,
        )
    )
