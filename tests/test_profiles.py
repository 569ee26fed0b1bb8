"""Test that approximate aggregates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from tallyweave.audit import profiles, queries
from tests.support import to_sorted_rows, select


def assert_close_in_rank(row, amounts) -> None:
    row_count = len(amounts)
    assert (row.line_count, row.min_usd, row.max_usd) == (
        row_count,
        amounts[0],
        amounts[-1],
    )
    for name, quantile in profiles.QUANTILES.items():
        min_rank = bisect_left(amounts, row[name]) + 1
        max_rank = bisect_right(amounts, row[name])
        tolerance = row_count / 200 + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= quantile * row_count <= max_rank + tolerance
        )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    debit_filter = (
        "entry_type = 'DEBIT' AND account_code IS NOT NULL AND amount_usd IS NOT NULL"
    )
    amounts_sql = f"SELECT account_code, list(amount_usd ORDER BY amount_usd) FROM lines WHERE {debit_filter} GROUP BY 1"
    amounts_by_account = dict(select(data_dir, amounts_sql))
    rows = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert {row.account_code for row in rows} == set(amounts_by_account)
    for row in rows:
        assert_close_in_rank(row, amounts_by_account[row.account_code])


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_approx_distinct_document_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = select(
        data_dir,
        """SELECT account_code, period, count(*), count(DISTINCT document)
        FROM (SELECT *, unnest([year_month, year::VARCHAR, 'ALL']) AS period FROM lines)
        WHERE account_code IS NOT NULL AND document IS NOT NULL GROUP BY ALL""",
    )
    actual = to_sorted_rows(queries.approx_distinct_documents(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        abs(estimate[3] - exact[3]) <= max(2, 0.05 * exact[3])
        for estimate, exact in zip(actual, expected)
    )


def test_estimates_are_within_tolerance_when_group_exceeds_sketch_size(spark):
    row_count, row_id = 200_000, F.col("id")
    lines_df = spark.range(row_count, numPartitions=7).select(
        F.lit("A").alias("account_code"),
        F.lit("DEBIT").alias("entry_type"),
        (row_id * 7919 % row_count).cast("decimal(18,2)").alias("amount_usd"),
        F.add_months(F.lit("2024-01-01").cast("date"), (row_id % 23).cast("int")).alias(
            "entry_date"
        ),
        (row_id % 60_000).cast("string").alias("document_reference"),
    )
    assert_close_in_rank(
        profiles.estimate_amount_quantiles(lines_df).first(), range(row_count)
    )
    overall = (
        profiles.estimate_distinct_documents(profiles.document_sketches(lines_df))
        .filter("period = 'ALL'")
        .first()
    )
    assert overall.approx_documents == pytest.approx(60_000, rel=0.05)
