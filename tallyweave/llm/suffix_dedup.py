"""Deduplicate byte substrings across documents using a distributed sparse suffix array.

1. Extract suffixes only at anchors with a duplicate core, since no others can match (see ``anchors``).
   In periodic text, each run of identical suffixes is collapsed into one record.
2. Range-partition the suffixes by their leading bytes, using sampled splitters.
3. Sort each bucket with multikey quicksort and compare adjacent suffixes.
4. A splitter may separate suffixes that share a core, which is necessary for very frequent passages. Substrings
   around those anchors with no earlier match in their own bucket are then compared across the partition boundary.

Hashes are only used to prune candidates. Every removal is confirmed by an exact byte comparison.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm import spans
from tallyweave.llm.anchors import AnchoredSuffixes, SortedBucket
from tallyweave.llm.arrays import (
    to_list_array,
    factorize,
    min_by_group,
    mark_run_starts,
)
from tallyweave.llm.corpus import KEY_COLUMNS, KEY_SCHEMA, Corpus, map_blocks
from tallyweave.llm.hashing import hash_strings
from tallyweave.llm.parcels import (
    PARCEL_SCHEMA,
    MAX_POSITIONS_PER_TEXT,
    RecordBuckets,
    Records,
    build_records,
)
from tallyweave.llm.repeats import has_earlier_duplicate, find_duplicate_positions
from tallyweave.llm.staging import run_staged
from tallyweave.llm.words import evaluate_once, text_or_empty
from tallyweave.operators.ordered import number_rows
from tallyweave.sources.scratch import materialize, materialize_with_metrics

SUFFIXES_PER_BUCKET = 150_000
SAMPLES_PER_RANGE = 32

# Limits the size of the splitter broadcast. If more buckets are needed, each range is hash-partitioned by core.
MAX_RANGES = 2**18


def find_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Find UTF-8 bytes in any substring of ``length`` bytes that also occurs in a document with a smaller id.

    Matches never cross document boundaries and are computed on the original input, before any removal. Adds these
    columns, replacing existing columns of the same name:

    - ``removed_spans``: the maximal intervals of duplicate bytes, zero-indexed;
    - ``n_removed``: the number of duplicate bytes;
    - ``kept_bytes``: the remaining bytes. This is binary because a span can end inside a multi-byte character.

    Null text is treated as empty. Rows with a null id are excluded from matching. Rows with the same id are not
    deduplicated against each other, so duplicate rows get the same result.
    """
    if length < 1:
        raise ValueError("a repeat has at least one byte")
    corpus = Corpus(docs)

    def build_output_columns(removals: Column) -> dict[str, Column]:
        removed = spans.spans_or_empty(removals["spans"])
        kept_bytes = evaluate_once(
            text_or_empty("text").cast("binary"),
            lambda data: _remove_byte_spans(data, removed),
        )
        return {
            "removed_spans": removed,
            "n_removed": spans.covered(removed),
            "kept_bytes": kept_bytes,
        }

    return corpus.attach(
        run_staged(
            corpus.spark, lambda: _find_removals(corpus, AnchoredSuffixes(length))
        ),
        build_output_columns,
    )


def _find_removals(corpus: Corpus, layout: AnchoredSuffixes) -> DataFrame:
    duplicate_positions = find_duplicate_positions(corpus, layout.core_hashes)
    anchors, metrics = materialize_with_metrics(
        duplicate_positions, suffixes=F.sum(F.size("found"))
    )
    anchored_docs = materialize(corpus.numbered_texts().join(anchors, KEY_COLUMNS))

    n_suffixes = metrics["suffixes"] or 0
    batch_size = SUFFIXES_PER_BUCKET
    min_buckets = max(1, math.ceil(n_suffixes / SUFFIXES_PER_BUCKET))
    n_ranges = min(min_buckets, MAX_RANGES)
    buckets_per_range = math.ceil(min_buckets / MAX_RANGES)
    splitters = corpus.spark.sparkContext.broadcast(
        _sample_splitters(anchored_docs, layout, n_suffixes, n_ranges)
    )
    buckets = RecordBuckets(n_ranges * buckets_per_range)

    def partition_suffixes(block: pa.Table) -> Iterator[pa.Table]:
        for suffixes in _extract_suffixes(block, layout, batch_size):
            runs, group_ids = collapse_runs(suffixes, layout.length)
            is_duplicate = runs.doc_id > min_by_group(group_ids, runs.doc_id)
            duplicates, first_occurrences = runs.take(is_duplicate), runs.take(
                ~is_duplicate
            )
            shift_masks = [
                layout.has_string(duplicates, shift)
                for shift in range(layout.reach + 1)
            ]
            yield buckets.send_settled(
                _compute_covered_spans(duplicates, shift_masks, layout.length)
            )
            range_ids = np.searchsorted(
                splitters.value, layout.sort_keys(first_occurrences)
            )
            yield buckets.send(
                first_occurrences,
                range_ids * buckets_per_range
                + (
                    _hash_prefixes(first_occurrences, layout.core) % buckets_per_range
                ).astype(np.int64),
            )

    def compare_in_bucket(bucket: int, suffixes: Records) -> Iterator[pa.Table]:
        range_id = bucket // buckets_per_range
        at_boundary = layout.shares_core(
            suffixes, splitters.value[max(0, range_id - 1) : range_id + 1]
        )
        sorted_bucket = SortedBucket(layout, suffixes)
        shift_masks = []
        for shift in range(layout.reach + 1):
            has_substring = layout.has_string(suffixes, shift)
            is_later_doc = suffixes.doc_id > sorted_bucket.first_holders(shift)
            shift_masks.append(has_substring & is_later_doc)
            unresolved = layout.strings(
                suffixes.take(
                    np.flatnonzero(has_substring & at_boundary & ~is_later_doc)
                ),
                shift,
            )
            yield buckets.send(unresolved, _hash_prefixes(unresolved, layout.length))
        yield buckets.send_settled(
            _compute_covered_spans(suffixes, shift_masks, layout.length)
        )

    def compare_across_boundaries(
        _bucket: int, substrings: Records
    ) -> Iterator[pa.Table]:
        yield buckets.send_by_document(
            _compute_covered_spans(
                substrings, [has_earlier_duplicate(substrings)], layout.length
            )
        )

    partitioned = map_blocks(anchored_docs, partition_suffixes, PARCEL_SCHEMA)
    bucket_results = buckets.receive(
        partitioned, compare_in_bucket, settled=buckets.send_settled
    )
    duplicate_spans = buckets.receive(
        bucket_results, compare_across_boundaries, settled=buckets.send_by_document
    )
    return buckets.receive(
        duplicate_spans, _merge_by_document, f"{KEY_SCHEMA}, spans {spans.SPANS_TYPE}"
    )


def _sample_splitters(
    anchored_docs: DataFrame, layout: AnchoredSuffixes, n_suffixes: int, n_ranges: int
) -> np.ndarray:
    """Sample fewer than ``n_ranges`` sort keys as partition boundaries. They affect load balance, not the result."""
    stride = max(1, n_suffixes // (n_ranges * SAMPLES_PER_RANGE))
    batch_size = SUFFIXES_PER_BUCKET

    def extract_sort_keys(block: pa.Table) -> Iterator[pa.Table]:
        for suffixes in _extract_suffixes(block, layout, batch_size):
            yield pa.table(
                {"key": pa.array(layout.sort_keys(suffixes).tolist(), pa.binary())}
            )

    splitters = []
    if n_ranges > 1:
        sampled_anchors = F.filter(
            "found",
            lambda position: F.pmod(F.xxhash64("doc_id", position), F.lit(stride)) == 0,
        )
        sampled_docs = anchored_docs.withColumn("found", sampled_anchors).filter(
            F.size("found") > 0
        )
        sampled_keys, metrics = materialize_with_metrics(
            map_blocks(sampled_docs, extract_sort_keys, "key binary"), keys=F.count("*")
        )
        is_splitter = F.col("number") % (metrics["keys"] // n_ranges + 1) == 0
        splitter_rows = number_rows(sampled_keys, ["key"], "number").filter(is_splitter)
        splitters = sorted(bytes(row.key) for row in splitter_rows.collect())
    return np.array(splitters, f"S{layout.width}")


def _extract_suffixes(
    block: pa.Table, layout: AnchoredSuffixes, batch_size: int
) -> Iterator[Records]:
    """Yield batches of suffixes at the anchor positions in the block's ``found`` column."""
    data, text_starts = layout.joined(block)
    all_rows = pc.list_parent_indices(block["found"]).to_numpy()
    all_positions = pc.list_flatten(block["found"]).to_numpy()
    for start in range(0, len(all_rows), batch_size):
        rows = all_rows[start : start + batch_size]
        positions = all_positions[start : start + batch_size]
        yield build_records(
            block, rows, positions, layout.cut(data, text_starts[rows] + positions)
        )


def collapse_runs(suffixes: Records, length: int) -> tuple[Records, np.ndarray]:
    """Return each run's first suffix with its distance to the last, and a group id shared by identical suffixes.

    A run is a sequence of identical suffixes in one text, each at most ``length`` from the next, so their substrings
    cover a contiguous span. The input must be sorted by text and position.
    """
    group_ids = factorize(suffixes.payload)
    order = np.argsort(group_ids, kind="stable")
    doc_id, edition, positions, _ = suffixes.bare().take(order)
    is_run_start = mark_run_starts(group_ids[order], doc_id, edition) | (
        np.diff(positions, prepend=0) > length
    )
    distances = np.full(len(order), -1)
    distances[order[is_run_start]] = (
        positions[np.roll(is_run_start, -1)] - positions[is_run_start]
    )
    run_starts = np.flatnonzero(distances >= 0)
    return (
        suffixes.take(run_starts).with_distances(distances[run_starts]),
        group_ids[run_starts],
    )


def _hash_prefixes(records: Records, length: int) -> np.ndarray:
    """Hash the first ``length`` bytes of each payload."""
    n_records, n_words = records.payload.shape
    return hash_strings(
        records.payload.tobytes() + bytes(8),
        np.arange(n_records) * 8 * n_words,
        np.full(n_records, length),
    )


def _compute_covered_spans(
    runs: Records, shift_masks: list[np.ndarray], length: int
) -> Records:
    """Return the span of each anchor run's duplicate substrings (always contiguous), with its length as payload."""
    is_duplicate = np.array(shift_masks)
    rows = np.flatnonzero(is_duplicate.any(axis=0))
    min_shift = is_duplicate[:, rows].argmax(axis=0)
    max_shift = len(shift_masks) - 1 - is_duplicate[::-1, rows].argmax(axis=0)
    anchors, extents = runs.bare().take(rows).without_distances()
    lengths = (length + max_shift - min_shift + extents).astype(np.uint64)[:, None]
    return anchors._replace(place=anchors.place - max_shift, payload=lengths)


def _merge_by_document(_bucket: int, covering: Records) -> Iterator[pa.Table]:
    doc_id, edition, starts, lengths = covering.take(
        np.lexsort((covering.place, covering.edition, covering.doc_id))
    )
    is_new_text = mark_run_starts(doc_id, edition)
    # Offset each text past the previous one so a single cumulative maximum works across all texts.
    text_offsets = np.cumsum(is_new_text) * MAX_POSITIONS_PER_TEXT
    max_ends = (
        np.maximum.accumulate(text_offsets + starts + lengths[:, 0].astype(np.int64))
        - text_offsets
    )
    is_span_start = is_new_text | (starts > np.roll(max_ends, 1))
    merged = pa.StructArray.from_arrays(
        [starts[is_span_start], max_ends[np.roll(is_span_start, -1)]], ["start", "end"]
    )
    yield pa.table(
        {
            "doc_id": doc_id[is_new_text],
            "edition": edition[is_new_text],
            "spans": to_list_array(is_new_text[is_span_start], merged),
        }
    )


def _remove_byte_spans(data: Column, removed: Column) -> Column:
    def slice_bytes(span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        # concat_ws only accepts strings, and Spark's casts between binary and string preserve the bytes.
        return F.substring(data, start + 1, end - start).cast("string")

    return F.concat_ws(
        "", F.transform(spans.between(removed, F.length(data)), slice_bytes)
    ).cast("binary")
