"""Ledger profiling using summaries that support partial aggregation before the shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.bookkeeping import is_debit
from tallyweave.functions.dates import period_label, date_to_period, period_year
from tallyweave.functions.text import trim_whitespace, zero_pad

QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000

# 2**14 registers give a standard error of 0.8% in about 16 KiB per sketch.
SKETCH_REGISTER_BITS = 14


def estimate_amount_quantiles(lines: DataFrame) -> DataFrame:
    """Return the minimum, maximum, and approximate median and upper percentiles of each account's debits."""
    debits = lines.filter(
        is_debit() & F.isnotnull("account_code") & F.isnotnull("amount_usd")
    )
    approx_quantiles = F.percentile_approx(
        "amount_usd", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return debits.groupBy("account_code").agg(
        F.count("*").alias("line_count"),
        F.min("amount_usd").alias("min_usd"),
        *(approx_quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("amount_usd").alias("max_usd"),
    )


def document_sketches(lines: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of source documents per account and month, to be persisted."""
    document_lines = lines.filter(
        F.isnotnull("account_code") & F.isnotnull("document_reference")
    )
    # Hash the reference first: HLL sketches ignore empty strings, which count as documents here.
    document_hash = F.xxhash64(trim_whitespace("document_reference"))
    return document_lines.groupBy(
        "account_code", date_to_period("entry_date").alias("period")
    ).agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg(document_hash, SKETCH_REGISTER_BITS).alias("sketch"),
    )


def estimate_distinct_documents(sketches: DataFrame) -> DataFrame:
    """Estimate distinct documents per account by month, by year and overall (ALL), using only the sketches."""
    month = F.col("period")
    rollup_periods = F.array(
        period_label(month), zero_pad(period_year(month), 4), F.lit("ALL")
    )
    return (
        sketches.withColumn("period", F.explode(rollup_periods))
        .groupBy("account_code", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_documents"),
        )
    )


def find_frequent_amounts(
    lines: DataFrame, support_denominator: int = 1_000
) -> DataFrame:
    """Return the amounts that appear on at least ``1 / support_denominator`` of positive debit lines.

    Counts are partially aggregated before the shuffle and evenly partitioned after it. They are exact,
    yet as cheap as a frequent-items sketch, whose final merge would run in a single task.
    """
    debits = lines.filter(is_debit() & (F.col("amount_usd") > 0))
    counts = debits.groupBy("amount_usd").agg(F.count("*").alias("approx_lines"))
    counts_with_total = counts.withColumn(
        "total_lines", counts.agg(F.sum("approx_lines")).scalar()
    )
    return counts_with_total.filter(
        F.col("approx_lines") * support_denominator >= F.col("total_lines")
    )
