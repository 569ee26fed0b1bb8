"""Tests for chat formatting and turn validation. All conversations are synthetic."""

import random
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyweave.llm import chat
from tests.llm.samples import make_dataframe
from tests.support import to_sorted_rows

TAGS = replace(
    chat.HEADINGS_TEMPLATE,
    opening="<|start|>",
    separator="\n",
    closing="<|end|>",
    controls=("<|",),
)


def make_turns_df(spark, rows):
    return make_dataframe(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def test_loss_applies_only_to_assistant_text(spark):
    turns_df = make_turns_df(
        spark, [(1, 1, "assistant", "A </turn>"), (1, 0, "user", "\\ ### Q")]
    )
    (example,) = chat.format_conversations(
        turns_df.withColumn("segments", F.lit(0))
    ).collect()
    assert (
        example.formatted == "### User: \\0 \\1 Q</turn>\n### Assistant: A \\2</turn>\n"
    )
    assert [segment.text for segment in example.segments if segment.loss] == ["A \\2"]
    turn_with_closing_loss = chat.with_segments(
        turns_df.filter("turn = 1"), replace(chat.HEADINGS_TEMPLATE, learn_closing=True)
    ).first()
    assert turn_with_closing_loss.segments == [
        ("### Assistant: ", False),
        ("A \\2", True),
        ("</turn>\n", True),
    ]


@pytest.mark.parametrize(
    "template", [chat.HEADINGS_TEMPLATE, TAGS], ids=["headings", "tags"]
)
def test_arbitrary_turns_round_trip(spark, template):
    rng = random.Random(10)
    fragments = (
        "\\,\\0,\\1,2,#,###,### User: ,</turn>,</turn>\n,</,<|end|>,<,: ,\n,𝄞".split(
            ","
        )
    )

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    def generate_role() -> str | None:
        return rng.choice(
            [
                "user",
                "assistant",
                "assistant",
                "User",
                None,
                generate_adversarial_text(),
            ]
        )

    conv_ids = [None, *range(60)]
    turn_numbers = [None, *range(9)]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice(turn_numbers),
            generate_role(),
            generate_adversarial_text() or None,
        )
        for _ in range(500)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long ### " * 100_000)]
    parsed_df = chat.format_conversations(make_turns_df(spark, rows), template).select(
        "conv_id",
        chat.parse_turns(F.col("formatted"), template),
        chat.extract_loss_text(F.col("segments"), template),
    )
    results = parsed_df.collect()
    assert len(results) == len({row[0] for row in rows})
    for conv_id, turns, loss_text in results:
        expected_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        assert turns == [row[2:] for row in expected_turns]
        assert loss_text == "".join(
            text for *_, role, text in expected_turns if role == "assistant"
        )


def test_turn_order_validation_reports_first_error(spark, as_if_large):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
    cases = {
        "suata": (None, None),
        "ua" * 100: (None, None),
        "au": ("BAD_OPENING", 0),
        "ua" * 60 + "auu": ("BAD_TRANSITION", 120),
        "uasua": ("BAD_TRANSITION", 2),
        "u?a": ("UNKNOWN_ROLE", 1),
        "uau": ("BAD_ENDING", 2),
    }
    rows = [
        (conv_id, turn, roles[role_code], "")
        for conv_id, case in enumerate(cases)
        for turn, role_code in enumerate(case)
    ]
    rows += [
        (50, 0, "user", "x"),
        (50, 0, "user", "x"),
        (None, 0, "user", "x"),
        (None, None, "assistant", "y"),
    ]
    expected = [(conv_id, *error) for conv_id, error in enumerate(cases.values())]
    expected += [(50, "REPEATED_TURN", 0), (None, "UNNUMBERED_TURN", None)]
    assert (
        to_sorted_rows(chat.validate_turn_order(make_turns_df(spark, rows))) == expected
    )


def test_empty_input_produces_no_examples(spark):
    assert (
        chat.compute_round_trip_stats(
            chat.format_conversations(make_turns_df(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "flaw",
    [{"controls": ("###",)}, {"separator": "::"}, {"controls": ("</turn>", "User")}],
)
def test_rejects_template_that_cannot_round_trip(flaw):
    with pytest.raises(ValueError):
        replace(chat.HEADINGS_TEMPLATE, **flaw)
