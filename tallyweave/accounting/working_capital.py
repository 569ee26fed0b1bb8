"""Working capital metrics: days sales, inventory and payables outstanding, and the cash conversion cycle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.bookkeeping import in_class, in_subclass, net
from tallyweave.functions.dates import (
    REPORTING_YEARS,
    FiscalYears,
    fiscal_quarter_label,
)
from tallyweave.functions.money import TOTAL_TYPE, rounded_quotient, total
from tallyweave.operators.series import fill_missing_steps
from tallyweave.silver.catalogs import with_account_attributes

# Maps each balance column to its account subclass and the sign that makes its normal balance positive.
BALANCES = {
    "receivables_usd": ("RECEIVABLES", 1),
    "inventory_usd": ("INVENTORY", 1),
    "payables_usd": ("PAYABLES", -1),
}

_QUARTERS_PER_YEAR = 4


def compute_working_capital_days(
    lines: DataFrame, accounts: DataFrame, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Compute each entity's quarter-end receivables, inventory and payables, and their days outstanding.

    Receivable days are based on the quarter's revenue, the other two on its cost of sales. Days are
    null when the denominator isn't positive. Postings before ``years`` count toward the opening balances.
    """
    quarter_index = (
        (F.year("entry_date") - years.first) * _QUARTERS_PER_YEAR
        + F.quarter("entry_date")
        - 1
    )
    movements = (
        with_account_attributes(
            lines.filter(
                F.isnotnull("entity_id") & (F.year("entry_date") <= years.last)
            ),
            accounts,
        )
        .groupBy("entity_id", F.greatest(quarter_index, F.lit(-1)).alias("step"))
        .agg(
            *(
                total(F.when(in_subclass(subclass), net() * sign)).alias(name)
                for name, (subclass, sign) in BALANCES.items()
            ),
            total(F.when(in_class("REVENUE"), -net())).alias("revenue_usd"),
            total(F.when(in_class("COGS"), net())).alias("cogs_usd"),
        )
    )
    last_quarter_index = (years.last - years.first + 1) * _QUARTERS_PER_YEAR - 1
    cumulative_window = Window.partitionBy("entity_id").orderBy("step")
    quarterly_balances = (
        fill_missing_steps(
            movements, ["entity_id"], "step", last_quarter_index, first=0
        )
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window).cast(TOTAL_TYPE)
                for name in BALANCES
            }
        )
        .filter(F.col("step") >= 0)
    )
    quarter_start = F.add_months(F.lit(years.first_day), F.col("step") * 3)
    days_in_quarter = F.datediff(F.add_months(quarter_start, 3), quarter_start).cast(
        "decimal(2,0)"
    )

    def days_outstanding(balance_col: str, flow_col: str) -> Column:
        return F.when(
            F.col(flow_col) > 0,
            rounded_quotient(F.col(balance_col) * days_in_quarter, F.col(flow_col), 1),
        )

    metrics = quarterly_balances.select(
        "entity_id",
        fiscal_quarter_label(quarter_start).alias("fiscal_quarter"),
        *BALANCES,
        "revenue_usd",
        "cogs_usd",
        days_outstanding("receivables_usd", "revenue_usd").alias("receivable_days"),
        days_outstanding("inventory_usd", "cogs_usd").alias("inventory_days"),
        days_outstanding("payables_usd", "cogs_usd").alias("payable_days"),
    )
    cash_cycle_days = (
        F.col("receivable_days") + F.col("inventory_days") - F.col("payable_days")
    )
    return metrics.withColumn("cash_cycle_days", cash_cycle_days)
