import random

import numpy as np
import pyarrow as pa
import pytest

from tallyweave.llm import language
from tests.llm.samples import SYLLABLES, make_dataframe, generate_words
from tests.support import to_sorted_rows


def make_labelled_df(spark, rows):
    return make_dataframe(spark, rows, lang=pa.string(), text=pa.string())


def generate_texts(seed: int, languages: list[str]) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (lang, " ".join(generate_words(rng, rng.randint(3, 80), lang)))
        for lang in languages
    ]


TRAINING_ROWS = [
    *generate_texts(1, ["aa"] * 300 + ["bb", "cc"] * 25),
    (None, "unlabelled"),
    ("dd", None),
    ("dd", "1 2 3"),
]


@pytest.fixture(scope="module")
def model(spark):
    return language.train_language_model(
        make_labelled_df(spark, TRAINING_ROWS), sample_size=90, landmarks=30
    )


def test_identifies_held_out_texts_regardless_of_case_and_length(spark, model):
    held_out = generate_texts(2, list(SYLLABLES) * 40)
    held_out += [(lang, text.upper()) for lang, text in held_out[:9]] + [
        ("bb", f"{held_out[1][1]} " * 5_000)
    ]
    predictions = language.identify_languages(
        make_labelled_df(spark, held_out), model
    ).collect()
    assert model.languages == tuple(SYLLABLES)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.lang_score <= 1 for row in predictions
    )


def test_rejects_texts_without_letters_or_in_unknown_script(spark, model):
    docs = make_labelled_df(
        spark,
        [(None, text) for text in (None, "", "12 ... 3", "名前です", "kalo minu the")],
    )
    predictions = {
        row.text: (row.lang_pred, row.lang_score)
        for row in language.identify_languages(docs, model).collect()
    }
    assert predictions[None] == predictions[""] == predictions["12 ... 3"] == ("und", 0)
    assert predictions["名前です"][0] in SYLLABLES
    assert to_sorted_rows(language.filter_by_language_score(docs, model)) == [
        (None, "kalo minu the")
    ]


def test_training_ignores_row_order_and_duplicates(spark, model):
    retrained = language.train_language_model(
        make_labelled_df(spark, TRAINING_ROWS[::-1] + TRAINING_ROWS[:1] * 200), 90, 30
    )
    assert np.allclose(retrained.weights, model.weights, atol=1e-4)


def test_predicts_undetermined_without_training_labels(spark):
    docs = make_labelled_df(spark, [(None, "kalo minu")])
    assert to_sorted_rows(
        language.identify_languages(docs, language.train_language_model(docs)),
        "lang_pred",
    ) == [("und",)]
