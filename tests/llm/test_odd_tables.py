"""Test that every document operator handles empty input, very long texts and column name collisions."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyweave.llm import (
    decontamination,
    jaccard,
    language,
    licenses,
    lm_scoring,
    mixing,
    quality,
    substring_dedup,
    suffix_dedup,
)
from tallyweave.session import run_concurrently
from tallyweave.sources.scratch import materialize
from tests.llm.samples import make_dataframe, generate_words

NUM_WORDS = 300_000
LONG_TEXT = (
    " ".join(generate_words(random.Random(12), NUM_WORDS - 4))
    + " under the MIT license"
)

# Each operator, with a SQL predicate its output must satisfy for the second of two copies of LONG_TEXT.
OPERATORS = {
    "jaccard": (jaccard.link_similar, "component_id = 1 AND n_links = 1"),
    "substrings": (
        substring_dedup.find_repeated_passages,
        f"n_removed = {NUM_WORDS} AND kept_text = ''",
    ),
    "suffixes": (
        suffix_dedup.find_repeated_bytes,
        f"n_removed = {len(LONG_TEXT)} AND size(removed_spans) = 1",
    ),
    "scores": (
        lm_scoring.score_documents,
        f"n_known = {NUM_WORDS + 1} AND bits_per_byte < 1.3",
    ),
    "licenses": (
        licenses.scan_licenses,
        f"licenses.matches[0].start = {NUM_WORDS - 4}",
    ),
    "quality": (quality.assess_quality, f"quality.measures.n_words = {NUM_WORDS}"),
    "mixing": (mixing.mix_sources, f"n_tokens = {NUM_WORDS} AND epoch = 0"),
    "language": (
        lambda docs: language.identify_languages(
            docs, language.train_language_model(docs)
        ),
        "lang_pred = 'aa'",
    ),
    "contamination": (
        lambda docs: decontamination.find_contamination(
            docs,
            make_dataframe(
                docs.sparkSession,
                [(1, "MIT license")],
                item_id=pa.int64(),
                text=pa.string(),
            ),
        ),
        f"n_hit = 2 AND longest_match.doc_start = {NUM_WORDS - 2}",
    ),
}

# Input columns that collide with internal columns must be preserved; those that collide with results are overwritten.
INTERNAL_COLUMN_NAMES = [
    "edition",
    "weight",
    "found",
    "spans",
    "size",
    "set",
    "count",
    "identity",
    "number",
    "piece",
    "a.b",
]
RESULT_COLUMN_NAMES = [
    "component_id",
    "n_removed",
    "n_known",
    "licenses",
    "quality",
    "n_tokens",
    "lang_pred",
    "n_hit",
]


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_long_texts_column_collisions_and_empty_input(spark, name):
    operator, predicate = OPERATORS[name]
    extra_columns = {
        column: F.lit("aa")
        for column in ["lang", "source", *INTERNAL_COLUMN_NAMES, *RESULT_COLUMN_NAMES]
    }
    docs = materialize(
        make_dataframe(spark, [(1, LONG_TEXT), (2, LONG_TEXT)]).withColumns(
            extra_columns
        )
    )
    result_df, empty_result_df = run_concurrently(
        spark, lambda: operator(docs), lambda: operator(docs.limit(0))
    )

    assert len(set(result_df.columns)) == len(result_df.columns)
    second_doc_df = result_df.filter("doc_id = 2").select(
        F.expr(predicate), *(f"`{column}`" for column in INTERNAL_COLUMN_NAMES)
    )
    assert second_doc_df.collect() == [(True, *["aa"] * len(INTERNAL_COLUMN_NAMES))]
    assert (
        empty_result_df.dtypes == result_df.dtypes and empty_result_df.collect() == []
    )
