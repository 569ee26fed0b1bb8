"""Test the queries on the sample tables against equivalent SQL where possible, and against labels otherwise."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyweave.llm import chat, queries, statements
from tests.support import assert_same_rows, to_sorted_rows

SQL_BY_QUERY = {
    queries.near_duplicate_components: statements.NEAR_DUPLICATE_COMPONENTS,
    queries.repeated_passages: statements.REPEATED_PASSAGES,
    queries.language_model_scores: statements.UNIGRAM_SCORES,
    queries.license_notices: statements.BASE_LICENSE_PHRASES,
    queries.quality_verdicts: statements.BASE_QUALITY_MEASURES,
    queries.benchmark_contamination: statements.BENCHMARK_CONTAMINATION,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_equivalent_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(
                str(Path(sample_dir, f"{table}.parquet"))
            ).create_view(table)
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_rows(
        to_sorted_rows(query(spark, sample_dir), *expected.column_names),
        to_sorted_rows(expected),
    )


def test_language_prediction_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = queries.predicted_languages(spark, sample_dir).filter("held_out")
    labelled_df = predictions_df.join(
        queries.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert labelled_df.agg(F.avg(F.expr("int(lang_pred = lang)"))).first()[0] >= 0.98


def test_quality_rules_agree_with_labels(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir).filter("n_words >= 50")
    labelled_df = quality_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.expr("int(kept)"))).collect()
    )
    assert pass_rates[1] >= 0.95 and pass_rates[0] <= 0.05


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def test_quality_license_and_chat_plans_avoid_python_udfs_and_tokenize_once(
    spark, sample_dir
):
    for query in (queries.quality_verdicts, queries.license_notices):
        plan = get_query_plan(query(spark, sample_dir))
        assert not re.search("Python|Arrow|Exchange", plan)
        assert len(re.findall(r"\]\+, 0\)", plan)) == 1
    examples_df = chat.format_conversations(
        queries.read_table(spark, sample_dir, "conversations")
    )
    assert not re.search("Python|Arrow", get_query_plan(examples_df))
