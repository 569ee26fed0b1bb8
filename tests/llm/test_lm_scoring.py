import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyweave.llm import context_mixing, lm_scoring
from tallyweave.llm.blocks import Blocks, Occurrences
from tests.llm import brute_force
from tests.llm.samples import make_dataframe, generate_words, generate_corpus

HOLDOUT_START_ID = 50_000


def tokenize(text: str | None) -> list[str | None]:
    return [*brute_force.spaced_words(brute_force.lowercase_ascii(text)), None]


def generate_probes() -> dict[str, str]:
    rng = random.Random(70)
    fluent = " ".join(generate_words(rng, 200))
    return {
        "fluent": fluent,
        "respaced": fluent.upper().replace(" ", " \n"),
        "scrambled": fluent[::-1],
    }


PROBES = generate_probes()
TRAINING_ROWS = generate_corpus(7, size=80)
ROWS = [*TRAINING_ROWS, *enumerate(PROBES.values(), HOLDOUT_START_ID)]


def score(spark, rows):
    is_held_out = F.col("doc_id").between(HOLDOUT_START_ID, 2 * HOLDOUT_START_ID)
    return lm_scoring.score_documents(
        make_dataframe(spark, rows), ~is_held_out
    ).collect()


@pytest.fixture(scope="module")
def scored(spark):
    return score(spark, ROWS)


def test_token_counts_and_unigram_baseline_are_exact(scored):
    counts = Counter(
        token
        for doc_id, text in TRAINING_ROWS
        if doc_id is not None
        for token in tokenize(text)
    )
    assert Counter((row.doc_id, row.text) for row in scored) == Counter(ROWS)
    for row in scored:
        frequencies = [counts[token] for token in tokenize(row.text)]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
        )
        probabilities = [
            (count + 1) / (counts.total() + len(counts) + 1) for count in frequencies
        ]
        assert row.unigram_log10 == pytest.approx(
            sum(map(math.log10, probabilities)), rel=1e-12
        )
        n_bytes = sum(len((token or "").encode()) + 1 for token in tokenize(row.text))
        assert (
            row.model_log10
            == pytest.approx(-row.bits_per_byte * n_bytes * math.log10(2))
            and row.model_log10 < 0
        )


def test_bits_per_byte_is_near_entropy_for_fluent_text_and_high_for_scrambled_text(
    scored,
):
    bits_per_byte = {
        name: next(row.bits_per_byte for row in scored if row.text == text)
        for name, text in PROBES.items()
    }
    # A word has one of 4 lengths and averages 2.5 syllables (6 choices each), or 2.5 * 14 / 6 + 1 bytes.
    entropy = (2 + 2.5 * math.log2(6)) / (2.5 * 14 / 6 + 1)
    assert 0.95 * entropy < bits_per_byte["fluent"] < 1.25 * entropy
    assert bits_per_byte["respaced"] == pytest.approx(bits_per_byte["fluent"])
    assert bits_per_byte["scrambled"] > 4 * bits_per_byte["fluent"]


def test_scores_are_independent_of_held_out_rows_and_block_layout(
    spark, scored, small_limits
):
    expected = {row.text: row.model_log10 for row in scored}
    for row in score(
        spark,
        [*TRAINING_ROWS[::-1], (HOLDOUT_START_ID, "kalo quite other words " * 50)],
    ):
        assert row.doc_id == HOLDOUT_START_ID or row.model_log10 == pytest.approx(
            expected[row.text], rel=1e-6
        )


def test_next_byte_probabilities_sum_to_one(spark):
    def encode_second_byte(pieces: pa.Array) -> tuple[np.ndarray, Occurrences]:
        steps = np.array(
            [(context, context << 8 | byte) for context, byte in pieces.to_pylist()],
            np.uint64,
        )
        return steps, Occurrences(np.arange(len(steps)), np.arange(len(steps)))

    def attach_costs(block, steps) -> pa.Table:
        return pa.table(
            {
                "piece": block["piece"],
                "bits": steps.by_slot(steps.payload[:, 0].view(float)),
            }
        )

    pair_counts = Counter({(0, 97): 500, (0, 98): 100, (1, 99): 1})
    rows = [(bytes(pair), pair_counts[pair]) for pair in product(range(3), range(256))]
    pieces_df = make_dataframe(spark, rows, piece=pa.binary(), weight=pa.int64())
    blocks = Blocks(pieces_df, "piece", 500)
    costs = context_mixing.compute_step_costs(blocks, encode_second_byte, shards=2)
    actual = blocks.revisit(
        [costs], attach_costs, "piece binary, bits double"
    ).collect()
    probabilities = {tuple(piece): 2**-bits for piece, bits in actual}
    for context in range(3):
        assert sum(
            probabilities[context, byte] for byte in range(256)
        ) == pytest.approx(1, abs=1e-4)
    assert probabilities[0, 97] == pytest.approx(5 / 6, abs=0.03)


def test_text_probabilities_depend_on_word_order_and_sum_to_at_most_one(spark):
    # Both leading words share a suffix, so predicting the next word requires the whole word as context.
    training_texts = ["first-word left", "other-word right"] * 100
    probes = [
        f"{first} {second}"
        for first in ("first-word", "other-word")
        for second in ("left", "right", "")
    ]
    actual = score(
        spark, [*enumerate(training_texts), *enumerate(probes, HOLDOUT_START_ID)]
    )
    probabilities = {row.text: 10**row.model_log10 for row in actual}
    assert probabilities["first-word left"] > 20 * probabilities["first-word right"]
    assert 0.9 < sum(probabilities.values()) <= 1


def test_untrained_model_scores_eight_bits_per_byte(spark):
    actual = lm_scoring.score_documents(
        make_dataframe(spark, [(1, "some words"), (2, None)]), F.lit(False)
    ).collect()
    assert all(
        row.bits_per_byte == pytest.approx(8)
        and (row.n_known, row.train_tokens) == (0, 0)
        for row in actual
    )
