"""Audit tests on line amounts: Benford's law, outlier detection and monetary unit sampling."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.bookkeeping import LINE_KEY, has_side, is_debit
from tallyweave.functions.dates import REPORTING_YEARS, FiscalYears, fiscal_year_label
from tallyweave.functions.money import TOTAL_TYPE, total
from tallyweave.operators.ordered import OrderedGroups, exact_quantiles, running_sum
from tallyweave.operators.reshape import stack_records
from tallyweave.operators.skew import salted_join
from tallyweave.sources.scratch import materialize

BENFORD_SHARES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}
BENFORD_MINIMUM_USD = 10

QUARTILES = {"q1_usd": Fraction(1, 4), "q3_usd": Fraction(3, 4)}


def run_benford_test(lines: DataFrame) -> DataFrame:
    """Compare the first-digit distribution of debits with Benford's law, returning nine rows per entity."""
    eligible_lines = lines.filter(
        is_debit()
        & F.isnotnull("entity_id")
        & (F.col("amount_usd") >= BENFORD_MINIMUM_USD)
    )
    first_digit = F.substring(
        F.col("amount_usd").cast("long").cast("string"), 1, 1
    ).cast("int")
    count_exprs = (
        F.count_if(F.col("digit") == digit).alias(f"n{digit}")
        for digit in BENFORD_SHARES
    )
    entity_counts = (
        eligible_lines.withColumn("digit", first_digit)
        .groupBy("entity_id")
        .agg(F.count("*").alias("lines"), *count_exprs)
    )
    observed_shares = {
        digit: F.col(f"n{digit}") / F.col("lines") for digit in BENFORD_SHARES
    }
    deviation = sum(
        F.abs(observed_shares[digit] - share) for digit, share in BENFORD_SHARES.items()
    ) / len(BENFORD_SHARES)
    digit_records = stack_records(
        {
            "first_digit": F.lit(digit),
            "line_count": F.col(f"n{digit}"),
            "observed_share": observed_shares[digit],
            "expected_share": F.lit(share),
        }
        for digit, share in BENFORD_SHARES.items()
    )
    return entity_counts.select(
        "entity_id", digit_records, deviation.alias("mean_abs_deviation")
    )


def find_amount_outliers(
    lines: DataFrame, min_group_size: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return the lines whose amount exceeds ``Q3 + iqr_multiplier * IQR`` for their account and entry type.

    Quartiles are exact: they are the amounts ranked at 25% and 75% of the sorted group.
    """
    group_keys = ["account_code", "entry_type"]
    eligible_lines = lines.filter(
        has_side() & F.isnotnull("account_code") & (F.col("amount_usd") > 0)
    )
    amounts = materialize(eligible_lines.select(*LINE_KEY, *group_keys, "amount_usd"))
    q1, q3 = map(F.col, QUARTILES)
    upper_fences = (
        exact_quantiles(amounts, group_keys, "amount_usd", QUARTILES)
        .filter(F.col("size") >= min_group_size)
        .withColumn("fence_usd", (q3 + (q3 - q1) * iqr_multiplier).cast(TOTAL_TYPE))
    )
    amounts_with_fences = salted_join(
        amounts, materialize(upper_fences), group_keys, spread_by=LINE_KEY
    )
    return amounts_with_fences.filter(F.col("amount_usd") > F.col("fence_usd")).select(
        *LINE_KEY, *group_keys, "amount_usd", "q1_usd", "q3_usd", "fence_usd"
    )


def sample_monetary_units(
    lines: DataFrame, years: FiscalYears = REPORTING_YEARS, num_points: int = 100
) -> DataFrame:
    """Sample debits at evenly spaced selection points along each fiscal year's running total.

    Selection probability increases with the line amount, and the sample is deterministic for a given ledger.
    """
    debits = lines.filter(
        is_debit() & (F.col("amount_usd") > 0) & years.cover(F.col("entry_date"))
    )
    population = OrderedGroups(
        debits.select("year", *LINE_KEY, "amount_usd"), ["year"], LINE_KEY
    )
    yearly_totals = population.rows.groupBy("year").agg(
        total("amount_usd").alias("population_usd")
    )
    running_total = F.col("cumulative_usd")
    population_total = F.col("population_usd")

    def count_points_up_to(amount: Column) -> Column:
        return F.call_function(
            "div", amount * (2 * num_points) + population_total, population_total * 2
        )

    hits = count_points_up_to(running_total) - count_points_up_to(
        running_total - F.col("amount_usd")
    )
    return (
        population.through(cumulative_usd=running_sum(F.col("amount_usd")))
        .withColumn("cumulative_usd", running_total.cast(TOTAL_TYPE))
        .join(F.broadcast(yearly_totals), "year")
        .select(
            fiscal_year_label(F.col("year")).alias("fiscal_year"),
            *LINE_KEY,
            "amount_usd",
            "cumulative_usd",
            "population_usd",
            hits.cast("int").alias("hits"),
        )
        .filter(F.col("hits") > 0)
    )
