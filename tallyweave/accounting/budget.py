"""Budget variance reporting for operating expenses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.bookkeeping import in_class, net
from tallyweave.functions.dates import (
    REPORTING_YEARS,
    FiscalYears,
    period_label,
    date_to_period,
    period_year,
)
from tallyweave.functions.money import TOTAL_TYPE, percentage, to_cents, total
from tallyweave.functions.text import trim_whitespace
from tallyweave.operators.versions import newest

_CODE_COLUMNS = ("entity_id", "cost_center_id", "account_code")


def get_latest_budget_items(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each budget item, with codes trimmed and the amount rounded to cents."""
    latest = newest(revisions, ["budget_item_id"], "revision")
    return latest.withColumns(
        {
            **{name: trim_whitespace(name) for name in _CODE_COLUMNS},
            "amount_usd": to_cents(F.col("amount_usd")),
        }
    )


def compute_budget_variance(
    lines: DataFrame,
    budget_items: DataFrame,
    accounts: DataFrame,
    years: FiscalYears = REPORTING_YEARS,
) -> DataFrame:
    """Compare each cost center's monthly expenses with its budget; a positive variance means overspending.

    Spending counts as ``unbudgeted_usd`` if no budget item matches its entity, cost center, account and month.
    A zero-amount item counts as a match. Actuals and budget items are unioned and aggregated instead of joined,
    so null codes match and there is no join skew.
    """
    actuals = lines.select(
        *_CODE_COLUMNS, F.col("entry_date").alias("day"), net().alias("actual")
    )
    budget = budget_items.select(
        *_CODE_COLUMNS,
        F.col("budget_month").alias("day"),
        F.zeroifnull("amount_usd").alias("plan")
    )
    account_totals = (
        actuals.unionByName(budget, allowMissingColumns=True)
        .filter(years.cover(F.col("day")))
        .groupBy(*_CODE_COLUMNS, date_to_period("day").alias("period"))
        .agg(total("actual").alias("actual"), F.sum("plan").alias("plan"))
        .join(accounts.filter(in_class("EXPENSE")), "account_code", "left_semi")
    )
    monthly_totals = account_totals.groupBy("cost_center_id", "period").agg(
        total("actual").alias("actual_usd"),
        total("plan").alias("budget_usd"),
        total(F.when(F.isnull("plan"), F.col("actual"))).alias("unbudgeted_usd"),
    )
    variance = (F.col("actual_usd") - F.col("budget_usd")).cast(TOTAL_TYPE)
    ytd_window = Window.partitionBy(
        "cost_center_id", period_year(F.col("period"))
    ).orderBy("period")
    return monthly_totals.select(
        "cost_center_id",
        period_label(F.col("period")).alias("year_month"),
        "actual_usd",
        "budget_usd",
        variance.alias("variance_usd"),
        percentage(variance, F.abs("budget_usd"), 2)
        .cast(TOTAL_TYPE)
        .alias("variance_pct"),
        F.sum(variance).over(ytd_window).cast(TOTAL_TYPE).alias("ytd_variance_usd"),
        "unbudgeted_usd",
    )
