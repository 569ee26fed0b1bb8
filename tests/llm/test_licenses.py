import random

import pytest

from tallyweave.llm import licenses
from tallyweave.llm.licenses import Notice
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, make_dataframe


def test_indexed_scan_matches_brute_force(spark):
    # Synthetic texts built by concatenating complete and truncated notices.
    rng = random.Random(9)
    notice_words = [notice.wording.split() for notice in licenses.NOTICES]

    def generate_fragment() -> str:
        words = rng.choice(notice_words)
        return " ".join(
            words[rng.choice([0, 0, 1]) : len(words) - rng.choice([0, 0, 1])]
        )

    texts = [
        rng.choice(" \n_").join(generate_fragment() for _ in range(rng.randint(1, 6)))
        for _ in range(150)
    ]
    rows = [
        (None, text)
        for text in [
            *texts,
            *texts[:5],
            *EDGE_CASE_TEXTS,
            "CC BY-NCé",
            "cc by nc " * 2_000,
        ]
    ]
    actual = licenses.scan_licenses(make_dataframe(spark, rows), min_score=0).collect()
    assert len(actual) == len(rows)
    for row in actual:
        words, expected = dict(enumerate(brute_force.plain_words(row.text))), []
        for notice_index, notice in enumerate(licenses.NOTICES):
            keywords = [
                (offset, word)
                for offset, (word, mandatory) in enumerate(notice.words())
                if mandatory
            ]
            starts = [
                pos
                for pos in words
                if all(
                    words.get(pos + offset - keywords[0][0]) == word
                    for offset, word in keywords
                )
            ]
            expected += [(start, notice_index, notice.label) for start in starts]
        assert row.licenses.n_words == len(words)
        assert [match[:3] for match in row.licenses.matches] == sorted(expected)


def test_rare_optional_words_have_higher_weight_than_common_words(spark):
    # A fictional license.
    notice = Notice("garden", "the [garden licence] of quince")
    texts = [
        "The Garden Licence of Quince",
        "garden licence, a quince",
        "the garden licence of",
        "garden of quince",
    ]
    docs = make_dataframe(spark, list(enumerate([*texts, *["the end of it"] * 30])))
    actual = licenses.scan_licenses(docs, [notice]).collect()
    scores = {
        row.doc_id: [match.score for match in row.licenses.matches] for row in actual
    }
    assert [1.0] == scores[0] > scores[1] > scores[2] > scores[3] == []


def test_rejects_notice_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        licenses.scan_licenses(
            make_dataframe(spark, []), [Notice("vague", "some words")]
        )
