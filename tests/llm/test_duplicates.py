import random
from collections import Counter

import pytest

from tallyweave.llm import jaccard, substring_dedup, suffix_dedup
from tests.llm import brute_force
from tests.llm.samples import (
    apply_random_edits,
    make_dataframe,
    generate_words,
    generate_corpus,
)
from tests.support import to_sorted_rows


def check_links(spark, rows, width, threshold):
    actual = jaccard.link_similar(
        make_dataframe(spark, rows), width, float(threshold)
    ).collect()
    expected = brute_force.jaccard_links(rows, width, threshold)
    assert Counter(map(tuple, actual)) == Counter(
        (*row, *expected[row]) for row in rows
    )


def test_links_and_components_match_brute_force(spark):
    check_links(spark, generate_corpus(1), 3, "0.9")


def test_links_large_near_duplicate_cluster_across_tiles(spark, small_limits):
    rng = random.Random(2)
    original = generate_words(rng, 120)
    near_duplicates = [
        (20_000 + i, " ".join(apply_random_edits(rng, original, rng.randint(0, 5))))
        for i in range(90)
    ]
    check_links(spark, generate_corpus(2) + near_duplicates, 5, "0.8")


def test_keeps_one_document_per_component_with_inclusive_threshold(spark):
    words = [f"w{i}" for i in range(10)]
    # Jaccard similarity to the next longer text: 9/10, then 8/9, which is below the 0.9 threshold.
    chain = [
        (5, words),
        (4, words[:9]),
        (3, words[:8]),
        (6, [*words, "more"]),
        (4, words[:9]),
        (7, []),
        (8, []),
    ]
    docs = make_dataframe(
        spark,
        [(doc_id, " ".join(tokens)) for doc_id, tokens in [*chain, (None, words)]],
    )
    assert to_sorted_rows(jaccard.drop_near_duplicates(docs, 1, 0.9), "doc_id") == [
        (3,),
        (4,),
        (7,),
        (8,),
        (None,),
    ]


@pytest.mark.parametrize("window", [4, 50])
def test_substring_dedup_matches_brute_force(spark, any_limits, window):
    rows = generate_corpus(3)
    actual = substring_dedup.find_repeated_passages(
        make_dataframe(spark, rows), window
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    sequences = [(row.doc_id, brute_force.spaced_words(row.text)) for row in actual]
    for row, (_, words), removed in zip(
        actual, sequences, brute_force.covered_positions(sequences, window)
    ):
        assert (row.removed_spans, row.n_removed) == (
            brute_force.as_spans(removed),
            len(removed),
        )
        assert brute_force.spaced_words(row.kept_text) == tuple(
            w for i, w in enumerate(words) if i not in removed
        )
        assert removed or row.kept_text == row.text
    assert any(row.n_removed for row in actual)


def test_substring_dedup_preserves_whitespace_and_within_document_repeats(spark):
    docs = make_dataframe(
        spark, [(1, "a b c a b c"), (2, "x\ty a\nb  c z\n\nend "), (3, "A B C")]
    )
    assert to_sorted_rows(substring_dedup.remove_repeated_passages(docs, 3)) == [
        (1, "a b c a b c"),
        (2, "x\ty z\n\nend "),
        (3, "A B C"),
    ]


@pytest.mark.parametrize("length", [7, 50])
def test_suffix_dedup_matches_brute_force(spark, any_limits, length):
    rows = generate_corpus(4, size=3 * length)
    actual = suffix_dedup.find_repeated_bytes(
        make_dataframe(spark, rows), length
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    sequences = [(row.doc_id, (row.text or "").encode()) for row in actual]
    for row, (_, data), removed in zip(
        actual, sequences, brute_force.covered_positions(sequences, length)
    ):
        assert (row.removed_spans, row.n_removed) == (
            brute_force.as_spans(removed),
            len(removed),
        )
        assert row.kept_bytes == bytes(
            byte for i, byte in enumerate(data) if i not in removed
        )
    assert any(row.n_removed for row in actual)


def test_suffix_dedup_requires_full_length_match_within_one_document(spark):
    shared = "".join(random.Random(5).choices("abcdefgh", k=50))
    docs = make_dataframe(
        spark,
        [
            (1, shared[:25]),
            (2, shared[25:]),
            (3, shared),
            (4, f"<{shared[:49]}>"),
            (5, f"[{shared}]"),
        ],
    )
    removed_counts = to_sorted_rows(
        suffix_dedup.find_repeated_bytes(
            docs.coalesce(1).sortWithinPartitions("doc_id")
        ),
        "n_removed",
    )
    assert removed_counts == [(0,)] * 4 + [(50,)]
