import random
from collections import Counter

import pyarrow as pa
import pytest

from tallyweave.llm import decontamination
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    make_dataframe,
    generate_corpus,
)

ROWS = generate_corpus(6, size=70)


def generate_benchmark_items() -> list[tuple]:
    """Generate edited excerpts with altered case and punctuation, plus short, repetitive, edge-case, null-ID and duplicate items."""
    rng = random.Random(6)
    long_texts = [words for _, text in ROWS if len(words := (text or "").split()) > 40]
    excerpts = [
        ", ".join(apply_random_edits(rng, words[5 : rng.randint(8, 40)], 1))
        for words in rng.sample(long_texts, 12)
    ]
    items = list(
        enumerate(
            [
                *(text.replace("k", "K") for text in excerpts),
                "la " * 30,
                "lo la lo",
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    return [*items, items[0], (None, "w" * 300)]


BENCHMARK_ITEMS = generate_benchmark_items()


@pytest.fixture
def tables(spark):
    return make_dataframe(spark, ROWS), make_dataframe(
        spark, BENCHMARK_ITEMS, item_id=pa.int64(), text=pa.string()
    )


def expected_matches(text: str | None) -> list[tuple]:
    return [
        (None if item_id is None else str(item_id), *match)
        for item_id, item_text in set(BENCHMARK_ITEMS)
        for match in brute_force.maximal_matches(
            brute_force.plain_words(text), brute_force.plain_words(item_text), 10
        )
    ]


def test_finds_all_maximal_matches(tables):
    expected = Counter(
        (doc_id, *match)
        for doc_id, text in set(ROWS)
        for match in expected_matches(text)
    )
    assert (
        Counter(map(tuple, decontamination.find_verbatim_matches(*tables).collect()))
        == expected
    )


def test_aggregates_matches_per_row(tables, any_limits):
    results = decontamination.find_contamination(*tables).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(ROWS)
    for row in results:
        matches = expected_matches(row.text)
        assert row.n_hit == len(
            {
                start + offset
                for _, start, _, length in matches
                for offset in range(length)
            }
        )
        assert row.item_ids == sorted({item_id for item_id, *_ in matches} - {None})
        assert (row.longest_match and row.longest_match.length) == max(
            (match[3] for match in matches), default=None
        )


def test_drop_contaminated_keeps_only_clean_rows(tables):
    docs_df, benchmark_df = tables
    clean_rows = Counter(row for row in ROWS if not expected_matches(row[1]))
    assert 0 < clean_rows.total() < len(ROWS)
    assert (
        Counter(
            map(
                tuple,
                decontamination.drop_contaminated(docs_df, benchmark_df).collect(),
            )
        )
        == clean_rows
    )
    assert decontamination.drop_contaminated(
        docs_df, benchmark_df.limit(0)
    ).count() == len(ROWS)
