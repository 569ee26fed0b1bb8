"""Daily cash positions, cash flow statements and account-to-account flows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.bookkeeping import (
    credit,
    debit,
    has_side,
    in_subclass,
    net,
    debit_credit_difference,
    debit_credit_totals,
)
from tallyweave.functions.dates import (
    REPORTING_YEARS,
    FiscalYears,
    fiscal_quarter_label,
)
from tallyweave.functions.money import TOTAL_TYPE, total
from tallyweave.operators.series import fill_missing_steps
from tallyweave.silver.catalogs import with_account_attributes

CASH = "CASH"
UNCLASSIFIED = "UNCLASSIFIED"

# All other subclasses are classified as OPERATING activities.
INVESTING_SUBCLASSES = ("FIXED_ASSETS",)
FINANCING_SUBCLASSES = ("DEBT", "SHARE_CAPITAL")

TRAILING_DAYS = 30

# Entries that debit more than this many accounts justify an extra shuffle to reduce skew.
WIDE_ENTRY = 64


def compute_daily_cash_position(
    lines: DataFrame, accounts: DataFrame, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Compute each entity's daily cash balance over the fiscal years, with a 30-day rolling average and minimum.

    Posting dates outside the reporting range are clamped to the day immediately before or after it.
    """
    last_offset = (years.last_day - years.first_day).days
    day_offset = F.datediff("entry_date", F.lit(years.first_day))
    movements = (
        with_account_attributes(
            lines.filter(F.isnotnull("entity_id")), accounts.filter(in_subclass(CASH))
        )
        .groupBy(
            "entity_id",
            F.least(F.greatest(day_offset, F.lit(-1)), F.lit(last_offset + 1)).alias(
                "day"
            ),
        )
        .agg(*debit_credit_totals())
    )
    entity_window = Window.partitionBy("entity_id").orderBy("day")
    daily_balances = (
        fill_missing_steps(movements, ["entity_id"], "day", last_offset, first=0)
        .withColumn(
            "closing_usd",
            F.sum(debit_credit_difference()).over(entity_window).cast(TOTAL_TYPE),
        )
        .filter(F.col("day").between(0, last_offset))
    )
    rolling_window = entity_window.rowsBetween(1 - TRAILING_DAYS, 0)
    return daily_balances.select(
        "entity_id",
        F.date_add(F.lit(years.first_day), "day").alias("balance_date"),
        F.col("debit_usd").alias("inflow_usd"),
        F.col("credit_usd").alias("outflow_usd"),
        "closing_usd",
        (
            F.sum("closing_usd").over(rolling_window).cast("double")
            / F.count("*").over(rolling_window)
        ).alias("average_30d_usd"),
        F.min("closing_usd").over(rolling_window).alias("lowest_30d_usd"),
    )


def build_cash_flow_statement(
    lines: DataFrame, accounts: DataFrame, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Compute quarterly cash flows by the subclass of the offsetting accounts in entries with a cash line.

    Each entry is pre-aggregated by quarter and subclass, which keeps window partitions small even for large entries.
    """
    subclass = F.col("subclass")
    entry_date = F.col("entry_date")
    entry_subtotals = (
        with_account_attributes(lines, accounts, "left")
        .groupBy(
            "entry_id",
            F.when(years.cover(entry_date), F.trunc(entry_date, "quarter")).alias(
                "quarter_start"
            ),
            F.coalesce(subclass, F.lit(UNCLASSIFIED)).alias("subclass"),
        )
        .agg(total(-net()).alias("cash_flow_usd"))
    )
    has_cash_line = F.bool_or(subclass == CASH).over(Window.partitionBy("entry_id"))
    counterparts = entry_subtotals.withColumn("touches_cash", has_cash_line).filter(
        F.col("touches_cash") & (subclass != CASH) & F.isnotnull("quarter_start")
    )
    flows = counterparts.groupBy("quarter_start", "subclass").agg(
        total("cash_flow_usd").alias("cash_flow_usd"), F.count("*").alias("entry_count")
    )
    activity = (
        F.when(subclass.isin(*INVESTING_SUBCLASSES), "INVESTING")
        .when(subclass.isin(*FINANCING_SUBCLASSES), "FINANCING")
        .otherwise("OPERATING")
    )
    return flows.select(
        fiscal_quarter_label("quarter_start").alias("fiscal_quarter"),
        "subclass",
        activity.alias("activity"),
        "cash_flow_usd",
        "entry_count",
    )


def compute_account_flows(lines: DataFrame) -> DataFrame:
    """Compute the total flow from each credited account to each debited account.

    Within an entry, each credit is allocated pro rata across the debits. Entries are pre-aggregated
    by account to avoid a line-level cross join, so each produces one row per account pair regardless
    of its line count. Credit legs of entries that debit many accounts are rebalanced across tasks
    before being exploded into pairs.
    """
    postings = lines.filter(
        has_side() & F.isnotnull("account_code") & (F.col("amount_usd") > 0)
    )
    account_totals = postings.groupBy("entry_id", "account_code").agg(
        F.sum(debit()).cast("double").alias("debited"),
        F.sum(credit()).cast("double").alias("credited"),
    )
    entries = account_totals.groupBy("entry_id").agg(
        F.collect_list(_build_entry_leg("from_account", "credited")).alias("sources"),
        F.collect_list(_build_entry_leg("to_account", "debited")).alias("targets"),
        F.sum("debited").alias("entry_debits"),
    )
    credit_legs = entries.select(F.inline("sources"), "targets", "entry_debits")
    is_wide = F.size("targets") > WIDE_ENTRY
    rebalanced = (
        credit_legs.filter(is_wide)
        .hint("rebalance", "from_account")
        .unionByName(credit_legs.filter(~is_wide))
    )
    account_pairs = rebalanced.select("*", F.inline("targets"))
    return account_pairs.groupBy("from_account", "to_account").agg(
        F.sum(F.col("credited") * (F.col("debited") / F.col("entry_debits"))).alias(
            "flow_usd"
        ),
        F.count("*").alias("entry_count"),
    )


def _build_entry_leg(account_name: str, amount_col: str) -> Column:
    return F.when(
        F.isnotnull(amount_col),
        F.struct(F.col("account_code").alias(account_name), amount_col),
    )
