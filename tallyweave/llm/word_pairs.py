"""Bigram statistics for the language model's longest context: a hash of the whole word preceding a token.

A pair's first occurrence is discounted, since even random pairs occur once. Each later occurrence (a *repeat*)
shifts some of the context word's probability mass from the mixer's prediction to the observed token.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.arrays import factorize, mark_first_in_group
from tallyweave.llm.blocks import Arrays, Blocks, BlockEntries, build_block_entries
from tallyweave.llm.hashing import hash_strings
from tallyweave.llm.parcels import IS_RESOLVED, PARCEL_SCHEMA, RecordBuckets, Records
from tallyweave.llm.pieces import Tokens
from tallyweave.llm.words import concat_texts
from tallyweave.sources.scratch import materialize

# A pair's fingerprint is its word's hash, with this many low bits replaced by bits of the next token's hash.
_TOKEN_BITS = np.uint64(26)


def count_pairs(documents: Blocks) -> tuple[DataFrame, DataFrame]:
    """Count word-token pairs across all blocks.

    Returns packed records giving each block the weights of its pairs in other blocks, and ``repeats`` per ``context``.
    """
    block_buckets = documents.buckets
    pair_buckets = RecordBuckets(2 * documents.buckets.count)

    def emit_pair_counts(block: int, arrays: Arrays) -> pa.Table:
        tokens = Tokens(arrays)
        word_ids, next_token_ids, occurrences = tokens.pairs()
        hashes = np.append(_hash_words(tokens.vocabulary), np.uint64(0))
        word_hashes = hashes[word_ids]
        next_token_hashes = hashes[next_token_ids]
        fingerprints = (word_hashes >> _TOKEN_BITS << _TOKEN_BITS) | (
            next_token_hashes >> (64 - _TOKEN_BITS)
        )
        entries = build_block_entries(
            block, occurrences.per_slot(tokens.weights), fingerprints[:, None]
        )
        return pair_buckets.send(
            entries, (word_hashes >> np.uint64(1)) + next_token_hashes
        )

    def aggregate_pair_counts(_bucket: int, records: Records) -> Iterator[pa.Table]:
        entries = BlockEntries(*records.bare())
        pair_ids = factorize(records.payload)
        totals = np.bincount(pair_ids, entries.weight).astype(np.int64)
        other_block_weights = totals[pair_ids] - entries.weight
        yield BlockEntries(
            *entries._replace(weight=other_block_weights)
            .records()
            .take(other_block_weights > 0)
        ).sent_back(block_buckets)

        contexts = records.payload[mark_first_in_group(pair_ids), 0] >> _TOKEN_BITS
        unique_contexts, context_ids = np.unique(
            contexts[totals > 1], return_inverse=True
        )
        repeats = np.bincount(context_ids, totals[totals > 1] - 1).astype(np.int64)
        yield block_buckets.send_settled(
            build_block_entries(0, repeats, unique_contexts[:, None])
        )

    def build_repeats_table(records: Records) -> pa.Table:
        return pa.table(
            {
                "context": records.payload[:, 0].astype(np.int64),
                "repeats": BlockEntries(*records).weight,
            }
        )

    pair_counts = materialize(
        pair_buckets.receive(
            documents.visit(emit_pair_counts, PARCEL_SCHEMA), aggregate_pair_counts
        )
    )
    repeats = block_buckets.receive(
        pair_counts.filter(IS_RESOLVED),
        aggregate_pair_counts,
        "context long, repeats long",
        settled=build_repeats_table,
    )
    return pair_counts.filter(f"NOT {IS_RESOLVED}"), repeats.groupBy("context").agg(
        F.sum("repeats").alias("repeats")
    )


def compute_contexts(words: pa.Array) -> np.ndarray:
    """Return each word's context key, used to predict the next token."""
    return (_hash_words(words) >> _TOKEN_BITS).astype(np.int64)


def refine_token_costs(
    mixer_bits: np.ndarray,
    tokens: Tokens,
    word_counts: np.ndarray,
    repeats: np.ndarray,
    pairs: BlockEntries,
) -> np.ndarray:
    """Adjust a block's token costs (``mixer_bits``) by conditioning on the preceding word.

    ``word_counts`` and ``repeats`` have one value per vocabulary word. ``pairs`` holds pair weights from other blocks.
    """
    word_ids, _, occurrences = tokens.pairs()
    pair_counts = occurrences.per_slot(tokens.weights)
    pair_counts[pairs.slot] += pairs.weight
    mixer_weights = np.maximum(word_counts + 1 - repeats, 1) / (word_counts + 1)
    pair_probs = (np.maximum(pair_counts - 1, 0) / (word_counts + 1)[word_ids])[
        occurrences.slots
    ]

    costs = (
        mixer_bits[tokens.follows_word]
        - np.log2(mixer_weights)[tokens.slots[tokens.is_word]]
    )
    repeat_indices = np.flatnonzero(pair_probs)
    costs[repeat_indices] = -np.log2(
        np.exp2(-costs[repeat_indices]) + pair_probs[repeat_indices]
    )
    refined_bits = mixer_bits.copy()
    refined_bits[tokens.follows_word] = costs
    return refined_bits


def _hash_words(words: pa.Array) -> np.ndarray:
    data, starts = concat_texts(words, b" " * 8)
    return hash_strings(data, starts[:-1], np.diff(starts) - 8)
