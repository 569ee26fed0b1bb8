"""Test that periodic texts are deduplicated exactly, without sending any task one record per repetition."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyweave.llm import corpus, parcels, substring_dedup, suffix_dedup
from tallyweave.llm.anchors import AnchoredSuffixes
from tests.llm import brute_force
from tests.llm.samples import make_dataframe

WIDTH = 12


def generate_periodic_texts(
    seed: int, alphabet: list[str], separator: str
) -> list[tuple[int, str]]:
    """Generate texts of a few periodic runs each, with periods above and below WIDTH and some duplicate IDs."""
    rng = random.Random(seed)
    patterns = [
        rng.choices(alphabet, k=period)
        for period in (1, 1, 2, 3, 7, 11, 12, 13, 14, 30)
    ]
    texts = [
        [
            token
            for pattern in rng.choices(patterns, k=3)
            for token in pattern * rng.randint(1, 30)
        ]
        for _ in range(25)
    ]
    texts += [
        (pattern * 30)[start : start + WIDTH]
        for pattern in patterns
        for start in (0, 5)
    ]
    return [(rng.randrange(100), separator.join(text)) for text in texts]


def check_spans(actual: list, tokenize) -> None:
    expected = brute_force.covered_positions(
        [(row.doc_id, tokenize(row.text)) for row in actual], WIDTH
    )
    assert [row.removed_spans for row in actual] == list(
        map(brute_force.as_spans, expected)
    )
    assert any(expected) and not all(expected)


def test_suffix_dedup_matches_brute_force_on_periodic_texts(spark, any_limits):
    docs = make_dataframe(spark, generate_periodic_texts(1, list("abc"), ""))
    check_spans(suffix_dedup.find_repeated_bytes(docs, WIDTH).collect(), str.encode)


def test_shuffled_suffix_count_is_independent_of_run_length():
    def count_shuffled_suffixes(text: str) -> int:
        layout = AnchoredSuffixes(50)
        block = pa.table({"doc_id": [1], "edition": [0], "text": [text]})
        (anchors, _), (data, starts) = layout.core_hashes(block), layout.joined(block)
        suffixes = anchors._replace(payload=layout.cut(data, starts[0] + anchors.place))
        return len(suffix_dedup.collapse_runs(suffixes, layout.length)[1])

    for pattern in ("=", "la ", "a line that goes on and on\n"):
        assert (
            count_shuffled_suffixes(pattern * 20_000)
            == count_shuffled_suffixes(pattern * 200)
            < 100
        )


def test_substring_dedup_matches_brute_force_on_periodic_texts(spark, any_limits):
    docs = make_dataframe(spark, generate_periodic_texts(2, ["la", "lo", "li"], " "))
    check_spans(
        substring_dedup.find_repeated_passages(docs, WIDTH).collect(),
        brute_force.spaced_words,
    )


@pytest.fixture
def fullest_buckets(monkeypatch):
    """Capture the record count of the largest bucket in each subsequent RecordBuckets shuffle."""
    max_sizes = []
    original_relayed = parcels.RecordBuckets.relayed

    def record_max_bucket_size(self, *args):
        relayed_df = original_relayed(self, *args)
        bucket_sizes_df = (
            relayed_df.filter(f"NOT {parcels.IS_RESOLVED}")
            .groupBy("address")
            .agg(F.sum("size").alias("size"))
        )
        max_sizes.append(bucket_sizes_df.agg(F.max("size")).first()[0])
        return relayed_df

    monkeypatch.setattr(parcels.RecordBuckets, "relayed", record_max_bucket_size)
    return max_sizes


def test_repeated_window_is_shuffled_to_its_bucket_once(spark, fullest_buckets):
    result_df = substring_dedup.find_repeated_passages(
        make_dataframe(spark, [(1, "la " * 5_000)])
    )
    assert result_df.first().n_removed == 0 and fullest_buckets[0] == 1


def test_relays_reduce_skew_from_window_shared_by_all_blocks(
    spark, monkeypatch, fullest_buckets
):
    monkeypatch.setattr(corpus, "BLOCK_BYTES", 300)
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 4)
    result_df = substring_dedup.find_repeated_passages(
        make_dataframe(spark, [(doc_id, "la " * 100) for doc_id in range(400)])
    )
    assert {row.doc_id: row.n_removed for row in result_df.collect()} == {
        0: 0
    } | dict.fromkeys(range(1, 400), 100)
    assert fullest_buckets[0] <= 20
