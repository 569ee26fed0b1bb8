import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tallyweave.llm.mixing import MixtureConfig, choose_exponent, mix_sources
from tests.llm.samples import make_dataframe
from tests.support import to_sorted_rows

SOURCE_TOKEN_COUNTS = [9_000, 800, 100, 100]


def weights(exponent: float) -> list[float]:
    powers = [token_count**exponent for token_count in SOURCE_TOKEN_COUNTS]
    return [power / sum(powers) for power in powers]


def entropy(exponent: float) -> float:
    return -sum(weight * math.log(weight) for weight in weights(exponent))


def make_source_df(spark, rows):
    return make_dataframe(
        spark, rows, doc_id=pa.int64(), source=pa.string(), text=pa.string()
    )


@pytest.mark.parametrize("flattening", [0, 0.5, 0.9, 1])
def test_exponent_reaches_target_entropy(flattening):
    exponent = choose_exponent(
        Counter(SOURCE_TOKEN_COUNTS), 10_000, MixtureConfig(flattening, max_epochs=100)
    )
    assert entropy(exponent) == pytest.approx(
        entropy(1) + flattening * (math.log(4) - entropy(1))
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = choose_exponent(
        Counter(SOURCE_TOKEN_COUNTS), 10_000, MixtureConfig(1, max_epochs=3)
    )
    assert weights(exponent)[-1] * 10_000 / SOURCE_TOKEN_COUNTS[-1] == pytest.approx(3)


def test_sampling_matches_source_weights_per_block_and_repeats_documents_evenly(
    spark, any_limits
):
    rng = random.Random(11)
    sources = ["hot"] * 600 + ["cold"] * 90 + [None] * 40
    rows = [
        (doc_id, source, "word " * rng.randint(1, 10))
        for doc_id, source in enumerate(sources)
    ]
    config = MixtureConfig(budget=3_000, block_tokens=500)
    samples = mix_sources(make_source_df(spark, rows), config).collect()

    source_weights = {row.source: row.source_weight for row in samples}
    assert (
        sum(source_weights.values()) == pytest.approx(1)
        and source_weights["hot"]
        > source_weights["cold"]
        > source_weights[None]
        > 40 / 730
    )
    sample_counts = Counter(row.doc_id for row in samples)
    for source, weight in source_weights.items():
        source_rows = [row for row in samples if row.source == source]
        assert sum(row.n_tokens for row in source_rows) == pytest.approx(
            3_000 * weight, abs=5
        )
        for block in range(6):
            assert sum(
                row.n_tokens for row in source_rows if row.block == block
            ) == pytest.approx(500 * weight, abs=10)
        repeat_counts = [
            sample_counts[doc_id]
            for doc_id, name in enumerate(sources)
            if name == source
        ]
        assert (
            max(repeat_counts) - min(repeat_counts) <= 1
            and max(repeat_counts) <= config.max_epochs
        )

    positions_by_block = defaultdict(list)
    for row in samples:
        positions_by_block[row.block].append(row.position)
    assert all(
        sorted(positions) == list(range(1, len(positions) + 1))
        for positions in positions_by_block.values()
    )
    assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples)
    assert set(
        mix_sources(make_source_df(spark, rows[::-1]).repartition(5), config).collect()
    ) == set(samples)


def test_single_source_is_sampled_once_excluding_empty_texts(spark):
    rows = [
        (1, "s", "a b"),
        (1, "s", "a b"),
        (1, "s", "c"),
        (None, "s", "d"),
        (2, "s", None),
        (3, "empty", " "),
    ]
    mixed_rows = to_sorted_rows(
        mix_sources(make_source_df(spark, rows)),
        "text",
        "n_tokens",
        "source_weight",
        "epoch",
    )
    assert mixed_rows == [
        ("a b", 2, 1, 0),
        ("a b", 2, 1, 0),
        ("c", 1, 1, 0),
        ("d", 1, 1, 0),
    ]
