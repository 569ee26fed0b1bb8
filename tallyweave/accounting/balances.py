"""Account balance reports: trial balance, balance sheet, running balances and account hierarchy rollups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.bookkeeping import (
    CREDIT,
    LINE_KEY,
    net,
    normal_sign,
    on_income_statement,
    debit_credit_difference,
    debit_credit_totals,
)
from tallyweave.functions.dates import (
    REPORTING_YEARS,
    FiscalYears,
    fiscal_year_label,
    period_label,
    date_to_period,
)
from tallyweave.functions.money import MONEY_TYPE, TOTAL_TYPE, total
from tallyweave.operators.ordered import OrderedGroups, running_sum
from tallyweave.operators.reshape import listed, pad_required_groups
from tallyweave.operators.series import fill_missing_steps

EARNINGS = "EARNINGS"

_EARNINGS_ACCOUNT = {
    "account_code": EARNINGS,
    "financial_class": "EQUITY",
    "subclass": None,
    "normal_balance": CREDIT,
}


def trial_balance(lines: DataFrame, years: FiscalYears = REPORTING_YEARS) -> DataFrame:
    """Compute the opening balance, movements and closing balance per entity, account and month.

    Balances are carried forward from their first posting to the end of the reporting range. Postings before
    the range are aggregated into the month preceding it to provide the first opening balance.
    """
    keys = ["entity_id", "account_code"]
    period = F.greatest(
        date_to_period("entry_date"), F.lit(years.first_period - 1)
    ).alias("period")
    movements = (
        lines.filter(F.year("entry_date") <= years.last)
        .groupBy(*keys, period)
        .agg(*debit_credit_totals())
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("period")
    monthly_balances = fill_missing_steps(
        movements, keys, "period", years.last_period
    ).withColumn(
        "closing_usd",
        F.sum(debit_credit_difference()).over(cumulative_window).cast(TOTAL_TYPE),
    )
    return monthly_balances.filter(F.col("period") >= years.first_period).select(
        *keys,
        period_label(F.col("period")).alias("year_month"),
        (F.col("closing_usd") - debit_credit_difference())
        .cast(TOTAL_TYPE)
        .alias("opening_usd"),
        "debit_usd",
        "credit_usd",
        "closing_usd",
    )


def balance_sheet(
    lines: DataFrame, accounts: DataFrame, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Build the balance sheet by account at each fiscal year end, reporting cumulative net income as EARNINGS."""
    yearly_totals = lines.groupBy(
        "account_code", F.year("entry_date").alias("posted")
    ).agg(total(net()).alias("net_usd"))
    attribute_cols = list(_EARNINGS_ACCOUNT)
    earnings = F.struct(
        *(
            F.lit(value).cast("string").alias(name)
            for name, value in _EARNINGS_ACCOUNT.items()
        )
    )
    on_balance_sheet = F.col("financial_statement") == "BALANCE_SHEET"
    line_item = F.when(on_income_statement(), earnings).when(
        on_balance_sheet, F.struct(*attribute_cols)
    )
    postings = yearly_totals.join(accounts, "account_code").select(
        line_item.alias("line"), "posted", "net_usd"
    )
    earnings_placeholder = listed(
        lines.sparkSession, "posted", [years.first]
    ).withColumn("line", earnings)
    year_end_balances = (
        pad_required_groups(postings.filter(F.isnotnull("line")), earnings_placeholder)
        .select("line.*", "net_usd", years.since(F.col("posted")).alias("year"))
        .groupBy("year", *attribute_cols)
        .agg(total("net_usd").alias("net_usd"))
    )
    balance = (F.col("net_usd") * normal_sign()).cast(TOTAL_TYPE)
    return year_end_balances.select(
        fiscal_year_label(F.col("year")).alias("fiscal_year"),
        "account_code",
        "financial_class",
        "subclass",
        "net_usd",
        balance.alias("balance_usd"),
        (balance < 0).alias("is_abnormal"),
    )


def compute_running_balances(lines: DataFrame) -> DataFrame:
    """Return each line with its row number and running balance within its account."""
    net_usd = F.coalesce(net(), F.lit(0)).cast(MONEY_TYPE).alias("net_usd")
    postings = lines.filter(F.isnotnull("account_code")).select(
        *LINE_KEY, "account_code", "entry_date", net_usd
    )
    running_balances = OrderedGroups(
        postings, ["account_code"], ["entry_date", *LINE_KEY]
    ).through(
        line_position=running_sum(F.lit(1)), balance=running_sum(F.col("net_usd"))
    )
    return running_balances.select(
        *LINE_KEY,
        "account_code",
        "entry_date",
        "line_position",
        "net_usd",
        F.col("balance").cast(TOTAL_TYPE).alias("running_balance_usd"),
    )


def rollup_account_hierarchy(
    lines: DataFrame, accounts: DataFrame, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Roll up yearly totals to every prefix of the dotted account codes, such as 6, 6.1 and 6.1.20."""
    account_totals = (
        lines.filter(years.cover(F.col("entry_date")))
        .groupBy(F.year("entry_date").alias("year"), "account_code")
        .agg(F.count("*").alias("line_count"), *debit_credit_totals())
        .join(accounts, "account_code", "left_semi")
    )
    levels = F.sequence(F.lit(1), F.size(F.split("account_code", r"\.")))
    nodes = account_totals.withColumn("node_level", F.explode(levels)).groupBy(
        fiscal_year_label(F.col("year")).alias("fiscal_year"),
        F.expr("substring_index(account_code, '.', node_level)").alias("node_code"),
        "node_level",
        F.expr(
            "IF(node_level > 1, substring_index(account_code, '.', node_level - 1), NULL)"
        ).alias("parent_code"),
    )
    return nodes.agg(
        F.count("*").alias("account_count"),
        F.sum("line_count").alias("line_count"),
        total("debit_usd").alias("debit_usd"),
        total("credit_usd").alias("credit_usd"),
    )
