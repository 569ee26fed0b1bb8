"""Exact Jaccard similarity self-join on documents' word shingles, using vertical partitioning.

1. Identical shingle sets are deduplicated into one *set*. Sets with too many unshared shingles to match are pruned.
2. Shingles are globally ordered, rarest first, and range-partitioned by pivots into *fragments*.
3. Similar sets are grouped into *blocks* of bounded size. A set is compared with another block in a *tile* only if
   their leading shingles pass the prefix, length and position filters.
4. Partial overlaps are counted independently for each fragment of each tile, then summed per pair.

Each tile emits one link and one count per set, so even huge near-duplicate clusters are never expanded into all pairs.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm import overlaps, repeats
from tallyweave.llm.arrays import (
    to_list_array,
    factorize,
    enumerate_groups,
    mark_first_in_group,
    sizes_to_offsets,
    mark_run_starts,
)
from tallyweave.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, Corpus, map_blocks
from tallyweave.llm.hashing import BASES, rabin_karp, mix64
from tallyweave.llm.parcels import Records, build_records
from tallyweave.llm.staging import run_staged
from tallyweave.llm.words import Words, evaluate_once
from tallyweave.operators.graph import connected_components
from tallyweave.operators.skew import salted_join
from tallyweave.sources.scratch import materialize, materialize_with_metrics

# A set's weight is its shingle count plus SET_WEIGHT, so BLOCK_WEIGHT bounds both the sets and shingles per block.
SET_WEIGHT = 1_024
BLOCK_WEIGHT = 512 * SET_WEIGHT

_SET_COLUMNS = ["set", "size", "copies"]
_DIGEST_COLUMNS = ["digest", "second_digest"]
# A shingle's rank stores its log frequency in the high bits, followed by this many bits of its hash.
_HASH_BITS = 57


def link_similar(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, fragments: int = 4
) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with ASCII letters lowercased. A text with fewer than ``words`` words forms a
    single shingle. The threshold is compared as an exact decimal rather than a float. Adds or replaces these columns
    on every row:

    - ``n_shingles``: the number of distinct shingles;
    - ``n_links``: the number of other documents it is linked to, including exact duplicates;
    - ``component_id``: the smallest ``doc_id`` in its connected component, which may be its own.

    Null and blank texts have no shingles or links. Rows with a null id have no links and a null component.
    Rows with the same id and text are treated as one document and get the same result.
    """
    corpus = Corpus(docs)
    links = _find_links(corpus, words, threshold, fragments)
    output_columns = ("n_shingles", "n_links", "component_id")
    return corpus.attach(
        links,
        lambda result: {name: result[name] for name in output_columns},
        for_all=True,
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, fragments: int = 4
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`link_similar` component, with its columns unchanged.

    Rows with no words or a null id are kept. Rows with the same id and text are deduplicated.
    """
    corpus = Corpus(docs)
    duplicates = _find_links(corpus, words, threshold, fragments).filter(
        F.col("component_id") < F.col("doc_id")
    )
    return corpus.without_repeats(corpus.without(duplicates))


def _find_links(
    corpus: Corpus, words: int, threshold: float, fragments: int
) -> DataFrame:
    if words < 1 or fragments < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "words and fragments must be positive, and the threshold above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)

    def run_stages() -> DataFrame:
        schema = f"{KEY_SCHEMA}, size long, digest long, second_digest long"
        doc_digests = materialize(
            map_blocks(
                corpus.texts(), partial(_compute_set_digests, width=words), schema
            )
        )
        sets = materialize(_deduplicate_sets(doc_digests))
        segmented_sets = _segment_sets(
            _filter_candidate_sets(corpus, sets, words, min_jaccard),
            min_jaccard,
            fragments,
        )
        tile_links = materialize(
            overlaps.find_links_in_tiles(
                _build_tiles(*_assign_blocks(segmented_sets), min_jaccard), min_jaccard
            )
        )
        return _join_components_to_documents(
            doc_digests, _assign_components(sets, tile_links)
        )

    return run_staged(corpus.spark, run_stages)


def _hash_shingles(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and two hashes for each distinct shingle of each text."""
    words = Words(block["text"], lower=True)
    rows, positions = enumerate_groups(
        np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    )
    starts = words.offsets[rows] + positions
    tokens = words.hashes()
    ends = np.minimum(starts + width, words.offsets[rows + 1])
    primary_hashes, secondary_hashes = (
        rabin_karp(tokens, starts, ends, base) for base in BASES
    )
    is_first = mark_first_in_group(
        factorize(primary_hashes ^ mix64(np.arange(len(block)))[rows])
    )
    return rows[is_first], primary_hashes[is_first], secondary_hashes[is_first]


def _compute_set_digests(block: pa.Table, width: int) -> Iterator[pa.Table]:
    """Yield each text's shingle set size and two digests, computed by summing its shingle hashes."""
    rows, *hashes = _hash_shingles(block, width)
    sizes = np.bincount(rows, minlength=len(block))
    digests = (
        np.diff(sizes_to_offsets(column.view(np.int64))[sizes_to_offsets(sizes)])
        for column in hashes
    )
    yield pa.table(
        {
            "doc_id": block["doc_id"],
            "edition": block["edition"],
            "size": sizes,
            **dict(zip(_DIGEST_COLUMNS, digests)),
        }
    )


def _can_link() -> Column:
    return F.isnotnull("doc_id") & (F.col("size") > 0)


def _deduplicate_sets(doc_digests: DataFrame) -> DataFrame:
    """Return distinct sets with their lowest document key, ``copies`` count and an id, stable only once materialized."""
    first_key = F.min(F.struct(*KEY_COLUMNS)).alias("first")
    copies = F.count("*").alias("copies")
    sets = (
        doc_digests.filter(_can_link())
        .groupBy(*_DIGEST_COLUMNS, "size")
        .agg(first_key, copies)
    )
    return sets.select(
        *_DIGEST_COLUMNS,
        "size",
        "copies",
        "first.*",
        F.monotonically_increasing_id().alias("set"),
    )


def _can_meet_threshold(shared_count: Column, min_jaccard: Fraction) -> Column:
    return (
        shared_count.cast("long") * min_jaccard.denominator
        >= F.col("size") * min_jaccard.numerator
    )


def _filter_candidate_sets(
    corpus: Corpus, sets: DataFrame, width: int, min_jaccard: Fraction
) -> DataFrame:
    """Return the sets that overlap the rest of the corpus enough to meet the threshold, with their ``shingles``."""

    def compute_fingerprints(block: pa.Table) -> tuple[Records, np.ndarray]:
        rows, primary_hashes, secondary_hashes = _hash_shingles(block, width)
        return (
            build_records(
                block,
                rows,
                enumerate_groups(np.bincount(rows))[1],
                primary_hashes[:, None],
            ),
            secondary_hashes,
        )

    def list_shingles(block: pa.Table) -> Iterator[pa.Table]:
        rows, primary_hashes, _ = _hash_shingles(block, width)
        yield block.select(_SET_COLUMNS).append_column(
            "shingles",
            to_list_array(mark_run_starts(rows), primary_hashes.view(np.int64)),
        )

    shared_counts = repeats.find_duplicate_positions(
        corpus, compute_fingerprints
    ).select(*KEY_COLUMNS, F.size("found").alias("shared"))
    candidates = materialize(
        sets.join(shared_counts, KEY_COLUMNS)
        .filter(_can_meet_threshold(F.col("shared"), min_jaccard))
        .select(*KEY_COLUMNS, *_SET_COLUMNS)
    )
    schema = "set long, size long, copies long, shingles array<long>"
    return materialize(map_blocks(corpus.texts_for(candidates), list_shingles, schema))


def _segment_sets(
    candidates: DataFrame, min_jaccard: Fraction, fragments: int
) -> DataFrame:
    """Split the shingles each set shares with other candidates into per-fragment ``segments`` of sorted ``ranks``."""
    set_shingles = candidates.select("set", F.explode("shingles").alias("shingle"))
    log_frequency = F.floor(F.log2("count"))
    rank = F.shiftleft(log_frequency, _HASH_BITS) + F.shiftrightunsigned(
        "shingle", 64 - _HASH_BITS
    )
    shingle_ranks, metrics = materialize_with_metrics(
        set_shingles.groupBy("shingle")
        .count()
        .filter(F.col("count") > 1)
        .select("shingle", rank.alias("rank")),
        pivots=F.percentile_approx(
            "rank", [i / fragments for i in range(fragments)], 100
        ),
    )
    fragment = sum(
        (
            (F.col("rank") >= pivot).cast("int")
            for pivot in (metrics["pivots"] or [])[1:]
        ),
        F.lit(0),
    )
    segments = (
        salted_join(set_shingles, shingle_ranks, ["shingle"], spread_by=["set"])
        .select("set", "rank")
        .repartition("set")
        .groupBy("set", fragment.alias("fragment"))
        .agg(F.sort_array(F.collect_list("rank")).alias("ranks"))
        .groupBy("set")
        .agg(
            F.sort_array(F.collect_list(F.struct("fragment", "ranks"))).alias(
                "segments"
            )
        )
    )
    return segments.join(candidates.select(*_SET_COLUMNS), "set").filter(
        _can_meet_threshold(F.size(_flatten_ranks()), min_jaccard)
    )


def _flatten_ranks() -> Column:
    return F.flatten("segments.ranks")


def _assign_blocks(segmented_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the sets and assign blocks. Any assignment is correct, but co-locating near duplicates is cheaper.

    Near duplicates usually share a MinHash over their more frequent shingles, which excludes incidental edits.
    """

    def compute_blocking_key(ranks: Column) -> Column:
        min_log_frequency = (
            F.shiftright(F.get(ranks, F.shiftright(F.size(ranks), 1)), _HASH_BITS) - 1
        )
        hashes = F.transform(
            ranks,
            lambda rank: F.when(
                F.shiftright(rank, _HASH_BITS) >= min_log_frequency, F.xxhash64(rank)
            ),
        )
        return F.array_min(hashes)

    weighted_sets = segmented_sets.withColumns(
        {
            "leader": evaluate_once(_flatten_ranks(), compute_blocking_key),
            "weight": F.size(_flatten_ranks()) + SET_WEIGHT,
        }
    )
    materialized_sets, metrics = materialize_with_metrics(
        weighted_sets, weight=F.sum("weight")
    )
    num_bins = max(1, math.ceil(4 * (metrics["weight"] or 0) / BLOCK_WEIGHT))
    binned_sets = materialized_sets.select(
        "set", "weight", F.pmod("leader", F.lit(num_bins)).alias("bin")
    )
    blocks_per_bin = binned_sets.groupBy("bin").agg(
        F.ceil(F.sum("weight") / BLOCK_WEIGHT).alias("parts")
    )
    block_id = F.col("bin") + num_bins * F.pmod(F.xxhash64("set"), "parts")
    return materialized_sets, materialize(
        salted_join(binned_sets, blocks_per_bin, ["bin"], ["set"]).select(
            "set", block_id.alias("block")
        )
    )


def _build_tiles(
    segmented_sets: DataFrame, block_assignments: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Replicate each set's segments to every block that may contain a match.

    Matching sets must have a common shingle in their prefixes. From the first such shingle on, each must have enough
    shingles for the overlap their sizes require. ``reach`` is the largest partner size for which this holds.
    """
    sets = segmented_sets.join(block_assignments, "set")
    size = F.col("size")
    min_overlap = F.call_function(
        "div",
        size * min_jaccard.numerator + min_jaccard.denominator - 1,
        F.lit(min_jaccard.denominator),
    )
    shared_count = F.size(_flatten_ranks())
    prefix = F.slice(_flatten_ranks(), 1, (shared_count - min_overlap + 1).cast("int"))
    remaining_count = (F.col("shared") - F.col("place")).cast("long")
    max_partner_size = (
        F.call_function(
            "div",
            remaining_count * (min_jaccard.numerator + min_jaccard.denominator),
            F.lit(min_jaccard.numerator),
        )
        - size
    )
    prefixes = materialize(
        sets.select(
            "set", "block", "size", shared_count.alias("shared"), prefix.alias("prefix")
        )
        .select(
            "set",
            "block",
            "size",
            "shared",
            F.posexplode("prefix").alias("place", "rank"),
        )
        .select("set", "block", "size", "rank", max_partner_size.alias("reach"))
    )
    postings = prefixes.groupBy("rank", F.col("block").alias("partner")).agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    candidate_blocks = (
        salted_join(prefixes, postings, ["rank"], spread_by=["set"])
        .filter((F.col("reach") >= F.col("least_size")) & (F.col("most_reach") >= size))
        .select("set", "partner")
        .distinct()
    )
    return candidate_blocks.join(sets, "set").select(
        "set", "size", "copies", "block", "partner", F.inline("segments")
    )


def _assign_components(sets: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Return each linked set's digests, ``component_id`` and per-document ``n_links``."""
    components = connected_components(
        tile_links.select(F.col("set").alias("a"), F.col("neighbour").alias("b"))
    )
    degrees = tile_links.groupBy("set").agg(F.sum("links").alias("links"))
    linked_sets = materialize(
        sets.join(components.withColumnRenamed("node", "set"), "set", "left")
        .join(degrees, "set", "left")
        .select(
            *_DIGEST_COLUMNS,
            "doc_id",
            F.coalesce("component", "set").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    component_ids = linked_sets.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return salted_join(
        linked_sets, component_ids, ["component"], _DIGEST_COLUMNS
    ).select(*_DIGEST_COLUMNS, "component_id", "n_links")


def _join_components_to_documents(
    doc_digests: DataFrame, linked_sets: DataFrame
) -> DataFrame:
    return salted_join(
        doc_digests, linked_sets, _DIGEST_COLUMNS, spread_by=KEY_COLUMNS, how="left"
    ).select(
        *KEY_COLUMNS,
        F.col("size").alias("n_shingles"),
        F.coalesce(F.when(_can_link(), F.col("n_links")), F.lit(0)).alias("n_links"),
        F.coalesce(F.when(_can_link(), F.col("component_id")), "doc_id").alias(
            "component_id"
        ),
    )
