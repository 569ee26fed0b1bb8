"""Detect benchmark contamination in training documents using a suffix array per corpus shard.

Every suffix of every benchmark item is binary-searched in every shard to find the longest verbatim matches and their
positions. Words are compared exactly rather than by hash, and the corpus is never shuffled.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.llm.arrays import enumerate_groups
from tallyweave.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, Corpus, map_blocks
from tallyweave.llm.staging import run_staged
from tallyweave.llm.suffix_sorting import SuffixArray
from tallyweave.llm.words import PLAIN_WORD_PATTERN, Words
from tallyweave.sources.scratch import materialize, materialize_with_metrics

# Target size of each broadcast benchmark block. Larger benchmarks require multiple passes over the corpus.
BENCHMARK_BLOCK_BYTES = 8 * 2**20

_ITEM_OVERHEAD = 32
_MATCH_SCHEMA = (
    f"{KEY_SCHEMA}, item_id string, doc_start long, item_start long, length long"
)


def find_verbatim_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the maximal matches of at least ``window`` consecutive words between documents and benchmark items.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Items shorter than ``window`` must match in full. Words
    are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. Each output row has ``doc_id``,
    ``item_id`` as a string, the zero-based word offsets ``doc_start`` and ``item_start``, and the match ``length``.

    Null texts and texts without words never match. Null ids are preserved. Duplicate rows in either input count once.
    """
    corpus = Corpus(docs)
    return run_staged(
        corpus.spark, lambda: _find_matches(corpus, benchmark, window).drop("edition")
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Aggregate the results of :func:`find_verbatim_matches` per row, adding or replacing these columns:

    - ``n_hit``: the number of words covered by at least one match;
    - ``item_ids``: the distinct ids of the matching items, sorted as strings; null ids match but are not listed;
    - ``longest_match``: the ``length``, ``item_id``, ``doc_start`` and ``item_start`` of the longest match, or null if
      there is none. Ties are broken by taking the highest values, in that field order.

    Rows with null or duplicate ids are each evaluated on their own text.
    """
    corpus = Corpus(docs)

    def build_columns(summary: Column) -> dict[str, Column]:
        return {
            "n_hit": F.coalesce(summary["n_hit"], F.lit(0)),
            "item_ids": F.coalesce(summary["item_ids"], F.array()),
            "longest_match": summary["longest_match"],
        }

    return corpus.attach(
        run_staged(
            corpus.spark,
            lambda: _aggregate_matches_by_document(
                _find_matches(corpus, benchmark, window)
            ),
        ),
        build_columns,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows matched by :func:`find_verbatim_matches`. Other rows, including null and empty texts, are unchanged."""
    corpus = Corpus(docs)
    return corpus.without(
        run_staged(
            corpus.spark,
            lambda: _find_matches(corpus, benchmark, window)
            .select(*KEY_COLUMNS)
            .distinct(),
        )
    )


def _find_matches(corpus: Corpus, benchmark: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one word")
    items, metrics = materialize_with_metrics(
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.col("text") != "")
        .distinct(),
        size=F.sum(F.octet_length("text") + _ITEM_OVERHEAD),
    )
    num_blocks = max(1, math.ceil((metrics["size"] or 0) / BENCHMARK_BLOCK_BYTES))
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    block_matches = [
        _search_benchmark_block(corpus, items.filter(block_id == i).toArrow(), window)
        for i in range(num_blocks)
    ]
    return reduce(DataFrame.unionByName, block_matches)


def _search_benchmark_block(corpus: Corpus, items: pa.Table, window: int) -> DataFrame:
    """Search the corpus for one block of benchmark items and materialize the matches."""
    item_words = Words(items["text"], PLAIN_WORD_PATTERN, lower=True)
    vocabulary = item_words.strings().unique()
    query_tokens, item_starts = _encode_tokens(item_words, vocabulary, separator=-1)
    min_lengths = np.clip(item_words.counts, 1, window)
    item_indices, suffix_offsets = enumerate_groups(item_words.counts - min_lengths + 1)
    depth = int(item_words.counts.max(initial=1))
    search_args = (
        query_tokens,
        item_starts[item_indices] + suffix_offsets,
        min_lengths[item_indices],
    )
    benchmark_broadcast = corpus.spark.sparkContext.broadcast(
        (vocabulary, search_args, item_starts, items["item_id"])
    )

    def search_shard(shard: pa.Table) -> Iterator[pa.Table]:
        vocabulary, search_args, item_starts, item_ids = benchmark_broadcast.value
        tokens, text_starts = _encode_tokens(
            Words(shard["text"], PLAIN_WORD_PATTERN, lower=True),
            vocabulary,
            separator=0,
        )
        suffix_array = SuffixArray(
            tokens.astype(np.min_scalar_type(len(vocabulary))), depth
        )
        shard_offsets, query_offsets, lengths = suffix_array.maximal_matches(
            *search_args
        ).T
        doc_rows = np.searchsorted(text_starts, shard_offsets, "right") - 1
        item_rows = np.searchsorted(item_starts, query_offsets, "right") - 1
        yield pa.table(
            {
                **{name: shard[name].take(doc_rows) for name in KEY_COLUMNS},
                "item_id": item_ids.take(item_rows),
                "doc_start": shard_offsets - text_starts[doc_rows],
                "item_start": query_offsets - item_starts[item_rows],
                "length": lengths,
            }
        )

    matches = materialize(map_blocks(corpus.texts(), search_shard, _MATCH_SCHEMA))
    benchmark_broadcast.destroy()
    return matches


def _encode_tokens(
    words: Words, vocabulary: pa.Array, separator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return one-based token ids, with texts delimited by ``separator``, and each text's offset. Unknown words are 0."""
    token_ids = pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy() + 1
    return (
        np.insert(token_ids, words.offsets, separator),
        words.offsets[:-1] + np.arange(len(words.counts)) + 1,
    )


def _aggregate_matches_by_document(matches: DataFrame) -> DataFrame:
    """Aggregate matches per document, merging them by offset before the shuffle as many items may share a phrase."""
    match_struct = F.struct("length", "item_id", "doc_start", "item_start")
    longest_by_start = matches.groupBy(*KEY_COLUMNS, "doc_start").agg(
        F.max(match_struct).alias("longest")
    )
    end = F.col("doc_start") + F.col("longest.length")
    preceding_window = (
        Window.partitionBy(*KEY_COLUMNS)
        .orderBy("doc_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_coverage = F.greatest(
        F.lit(0), end - F.greatest("doc_start", F.max(end).over(preceding_window))
    )
    return (
        longest_by_start.select(*KEY_COLUMNS, "longest", added_coverage.alias("n_hit"))
        .unionByName(matches.select(*KEY_COLUMNS, "item_id"), allowMissingColumns=True)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.sum("n_hit").alias("n_hit"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("longest").alias("longest_match"),
        )
    )
