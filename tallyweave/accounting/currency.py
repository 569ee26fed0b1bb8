"""Foreign exchange conversion, revaluation and constant-currency revenue. Rates are USD per currency unit."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.bookkeeping import (
    LINE_KEY,
    exceeds_tolerance,
    has_side,
    in_class,
    in_subclass,
    net,
)
from tallyweave.functions.dates import (
    REPORTING_YEARS,
    FiscalYears,
    period_label,
    date_to_period,
)
from tallyweave.functions.money import (
    MONEY_TYPE,
    REPORTING_CURRENCY,
    TOTAL_TYPE,
    to_usd,
    total,
    total_to_usd,
)
from tallyweave.silver.catalogs import with_account_attributes

MONETARY_SUBCLASSES = ("CASH", "RECEIVABLES", "PAYABLES", "DEBT", "INTERCOMPANY")
CONVERSION_TOLERANCE = Decimal("0.01")


def with_latest_rate(
    df: DataFrame, rates: DataFrame, date_col: str, currency_col: str = "currency_code"
) -> DataFrame:
    """Add ``rate_date`` and ``rate_to_usd`` from the latest rate published on or before ``date_col``.

    Rates are forward-filled to one row per currency and calendar day, which turns the as-of join
    into an equi-join and avoids sorting the input.
    """
    published_rates = rates.select(
        F.col("currency_code").alias(currency_col), "rate_date", "rate_to_usd"
    )
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy(currency_col).orderBy("rate_date")
    )
    effective_dates = F.sequence(
        "rate_date", F.coalesce(F.date_sub(next_rate_date, 1), "rate_date")
    )
    daily_rates = (
        published_rates.withColumn("_days", effective_dates)
        .withColumn("_rate_day", F.explode("_days"))
        .drop("_days")
    )
    last_rate_dates = published_rates.groupBy(currency_col).agg(
        F.max("rate_date").alias("_feed_end")
    )
    return (
        df.join(last_rate_dates, currency_col, "left")
        .withColumn("_rate_day", F.least(date_col, "_feed_end"))
        .join(daily_rates, [currency_col, "_rate_day"], "left")
        .drop("_feed_end", "_rate_day")
    )


def convert_at_daily_rate(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each line to USD at the rate published for its entry date and compare it with the booked amount."""
    converted = (
        lines.join(
            rates.withColumnRenamed("rate_date", "entry_date"),
            ["entry_date", "currency_code"],
            "left",
        )
        .withColumn(
            "converted_usd", to_usd(F.col("amount_local"), F.col("rate_to_usd"))
        )
        .withColumn("difference_usd", F.col("amount_usd") - F.col("converted_usd"))
    )
    status = (
        F.when(F.isnull("rate_to_usd"), "NO_RATE")
        .when(F.isnull("difference_usd"), "NO_AMOUNT")
        .when(exceeds_tolerance("difference_usd", CONVERSION_TOLERANCE), "DIFFERENT")
        .otherwise("OK")
    )
    return converted.select(
        *LINE_KEY,
        "entry_date",
        "currency_code",
        "amount_local",
        "rate_to_usd",
        "converted_usd",
        F.col("amount_usd").alias("booked_usd"),
        F.col("difference_usd").try_cast(MONEY_TYPE),
        status.alias("status"),
    )


def convert_at_latest_rate(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each line to USD at the latest rate as of its entry date and include the rate's age in days."""
    return with_latest_rate(lines, rates, "entry_date").select(
        *LINE_KEY,
        "entry_date",
        "currency_code",
        "rate_date",
        F.datediff("entry_date", "rate_date").alias("rate_age_days"),
        "rate_to_usd",
        to_usd(F.col("amount_local"), F.col("rate_to_usd")).alias("converted_usd"),
    )


def revalue_monetary_balances(
    lines: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    years: FiscalYears = REPORTING_YEARS,
) -> DataFrame:
    """Revalue foreign-currency monetary balances at each year's closing rate and compute the unrealized gain."""
    position_keys = ["entity_id", "account_code", "currency_code"]
    monetary_lines = with_account_attributes(
        _filter_convertible_lines(lines),
        accounts.filter(in_subclass(*MONETARY_SUBCLASSES)),
    )
    balances = (
        monetary_lines.filter(F.col("currency_code") != REPORTING_CURRENCY)
        .groupBy(*position_keys, F.year("entry_date").alias("posted"))
        .agg(
            total(net("amount_local")).alias("balance_local"),
            total(net()).alias("booked_usd"),
        )
        .withColumn("year", years.since(F.col("posted")))
        .groupBy(
            F.make_date("year", F.lit(12), F.lit(31)).alias("closing_date"),
            *position_keys,
        )
        .agg(*(total(name).alias(name) for name in ("balance_local", "booked_usd")))
    )
    revalued_amount = total_to_usd(F.col("balance_local"), F.col("rate_to_usd"))
    return with_latest_rate(balances, rates, "closing_date").select(
        *balances.columns,
        F.col("rate_to_usd").alias("closing_rate"),
        revalued_amount.alias("revalued_usd"),
        (revalued_amount - F.col("booked_usd")).cast(TOTAL_TYPE).alias("gain_usd"),
    )


def compute_constant_currency_revenue(
    lines: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    years: FiscalYears = REPORTING_YEARS,
) -> DataFrame:
    """Compute monthly revenue per currency, as booked and at the average rate of the same month in the prior year."""
    has_prior_year = F.year("entry_date").between(years.first + 1, years.last)
    revenue = (
        with_account_attributes(
            _filter_convertible_lines(lines), accounts.filter(in_class("REVENUE"))
        )
        .filter(has_prior_year & F.isnotnull("currency_code"))
        .groupBy(date_to_period("entry_date").alias("period"), "currency_code")
        .agg(
            total(-net("amount_local")).alias("revenue_local"),
            total(-net()).alias("revenue_usd"),
        )
    )
    prior_year_rates = rates.groupBy(
        (date_to_period("rate_date") + 12).alias("period"), "currency_code"
    ).agg(F.avg("rate_to_usd").alias("mean_rate"))
    rate = F.when(F.col("currency_code") == REPORTING_CURRENCY, 1.0).otherwise(
        F.col("mean_rate")
    )
    return revenue.join(prior_year_rates, ["period", "currency_code"], "left").select(
        period_label(F.col("period")).alias("year_month"),
        "currency_code",
        "revenue_local",
        "revenue_usd",
        rate.alias("prior_year_rate"),
        (F.col("revenue_local").cast("double") * rate).alias("constant_revenue_usd"),
    )


def _filter_convertible_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(
        has_side() & F.isnotnull("amount_local") & F.isnotnull("amount_usd")
    )
