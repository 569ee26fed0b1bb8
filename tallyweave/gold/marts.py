"""Management reports built on the star schema. Lines with no match in a joined dimension are excluded."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.bookkeeping import (
    gross_profit,
    income_statement_columns,
    income_totals,
    net_income,
    on_income_statement,
)
from tallyweave.functions.dates import period_label, period_number
from tallyweave.functions.money import percentage, total
from tallyweave.gold.star import StarSchema
from tallyweave.gold.tables import ACCOUNTS, CALENDAR, COST_CENTERS, ENTITIES
from tallyweave.operators.reshape import sort_report

_DIMENSION_JOIN_KEYS = {
    CALENDAR: "date_key",
    ENTITIES: "entity_key",
    COST_CENTERS: "cost_center_key",
}


def income_statement(star: StarSchema, *, with_line_count: bool = False) -> DataFrame:
    """Compute revenue, cost of sales, gross profit, operating expense and net income per fiscal year."""
    extra_cols = ["line_count"] if with_line_count else []
    yearly_df = _aggregate_by_dimension(
        star, CALENDAR, ["fiscal_year"], income_only=True
    )
    return sort_report(
        yearly_df.select("fiscal_year", *extra_cols, *income_statement_columns()),
        "fiscal_year",
    )


def compute_gross_margin(star: StarSchema) -> DataFrame:
    """Compute gross profit and gross margin percentage per fiscal year."""
    yearly_df = _aggregate_by_dimension(
        star, CALENDAR, ["fiscal_year"], income_only=True
    )
    return yearly_df.select(
        "fiscal_year",
        "revenue_usd",
        gross_profit().alias("gross_profit_usd"),
        _gross_margin_pct(),
    )


def monthly_trend(star: StarSchema) -> DataFrame:
    """Compute revenue and operating expense for each month with postings, in chronological order."""
    year_month = period_label(period_number(F.col("year"), F.col("month"))).alias(
        "year_month"
    )
    monthly_df = _aggregate_by_dimension(
        star, CALENDAR, ["year", "month"], income_only=True
    )
    return sort_report(
        monthly_df.select("year", "month", year_month, "revenue_usd", "opex_usd"),
        "year",
        "month",
    )


def compute_entity_performance(star: StarSchema) -> DataFrame:
    """Compute line count, revenue, operating expense and operating margin per entity, highest revenue first."""
    entity_cols = ("entity_id", "entity_name", "functional_currency")
    margin = percentage(net_income(), F.col("revenue_usd"), 2).alias(
        "operating_margin_pct"
    )
    report_df = _aggregate_by_dimension(star, ENTITIES, entity_cols).select(
        *entity_cols, "line_count", "revenue_usd", "opex_usd", margin
    )
    return sort_report(report_df, F.desc("revenue_usd"), *entity_cols)


def entity_country(star: StarSchema) -> DataFrame:
    """Compute revenue and operating expense by entity name, country and currency, with a short chart label."""
    entity_cols = ("entity_name", "country", "functional_currency")
    label = F.concat(
        F.substring_index("entity_name", " ", 1), F.lit(" ("), "country", F.lit(")")
    ).alias("chart_label")
    report_df = _aggregate_by_dimension(star, ENTITIES, entity_cols).select(
        *entity_cols, "line_count", "revenue_usd", "opex_usd", label
    )
    return sort_report(report_df, F.desc("revenue_usd"), *entity_cols)


def cost_center_expense(star: StarSchema) -> DataFrame:
    """Compute operating expense by cost center name, highest first. Those with only non-expense postings show 0."""
    report_df = _aggregate_by_dimension(
        star, COST_CENTERS, ["cost_center_name"]
    ).select("cost_center_name", "opex_usd")
    return sort_report(report_df, F.desc("opex_usd"), "cost_center_name")


def headline_figures(star: StarSchema) -> DataFrame:
    """Compute income totals across all fiscal years, plus the line count and imbalance of the entire ledger."""
    postings_df = (
        star.totals("date_key")
        .join(star.table(ACCOUNTS).filter(on_income_statement()), "account_key", "left")
        .join(star.table(CALENDAR), "date_key", "left")
    )
    totals_df = postings_df.agg(
        *income_totals(F.when(F.isnotnull("fiscal_year"), F.col("net_usd"))),
        F.coalesce(F.sum("line_count"), F.lit(0)).alias("line_count"),
        total("net_usd").alias("imbalance_usd"),
    )
    return totals_df.select(
        "revenue_usd",
        "cogs_usd",
        "opex_usd",
        net_income().alias("net_income_usd"),
        _gross_margin_pct(),
        "line_count",
        "imbalance_usd",
    )


def _aggregate_by_dimension(
    star: StarSchema,
    dimension: str,
    group_cols: Sequence[str],
    *,
    income_only: bool = False
) -> DataFrame:
    """Aggregate line counts and income totals by the given dimension columns."""
    join_key = _DIMENSION_JOIN_KEYS[dimension]
    accounts_df = star.table(ACCOUNTS)
    return (
        star.totals(join_key)
        .join(
            accounts_df.filter(on_income_statement()) if income_only else accounts_df,
            "account_key",
        )
        .join(star.table(dimension), join_key)
        .groupBy(*group_cols)
        .agg(F.sum("line_count").alias("line_count"), *income_totals(F.col("net_usd")))
    )


def _gross_margin_pct() -> Column:
    return percentage(gross_profit(), F.col("revenue_usd"), 1).alias("gross_margin_pct")
