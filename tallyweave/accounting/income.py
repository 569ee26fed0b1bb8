"""Views of the income statement: sliced, compared over time, restated and drilled into."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions import dates
from tallyweave.functions.bookkeeping import (
    INCOME_CLASSES,
    LINE_KEY,
    in_class,
    income_statement_columns,
    income_totals,
    is_debit,
    net,
    net_income,
    on_income_statement,
)
from tallyweave.functions.dates import (
    REPORTING_YEARS,
    FiscalYears,
    fiscal_year_label,
    period_label,
    date_to_period,
)
from tallyweave.functions.money import TOTAL_TYPE, percentage, total
from tallyweave.operators.reshape import listed, pad_required_groups
from tallyweave.operators.series import fill_missing_steps
from tallyweave.operators.versions import newest
from tallyweave.silver.catalogs import with_account_attributes
from tallyweave.silver.ledger import conform

_INCOME_TOTALS = ("revenue_usd", "cogs_usd", "opex_usd")


def filter_income_lines(
    lines: DataFrame, accounts: DataFrame, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """The lines of the fiscal years on income statement accounts, classified by the catalog."""
    return with_account_attributes(
        lines.filter(years.cover(F.col("entry_date"))),
        accounts.filter(on_income_statement()),
    )


def build_income_cube(
    lines: DataFrame, accounts: DataFrame, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """The income statement for every subset of fiscal year, entity and cost center.

    ``total_mask`` has bit 4, 2 or 1 set where that column is totalled over, which tells a total
    from a null code. Lines are summed before the cube multiplies them by eight.
    """
    axes = ["fiscal_year", "entity_id", "cost_center_id"]
    cells = (
        filter_income_lines(lines, accounts, years)
        .groupBy(F.year("entry_date").alias("posted"), *axes[1:])
        .agg(*income_totals(net()))
        .withColumn("fiscal_year", fiscal_year_label(F.col("posted")))
    )
    cube = cells.cube(*axes).agg(
        F.grouping_id().cast("int").alias("total_mask"),
        *(total(name).alias(name) for name in _INCOME_TOTALS),
    )
    return cube.select(
        "total_mask", *axes, *_INCOME_TOTALS, net_income().alias("net_income_usd")
    )


def compare_periods(
    lines: DataFrame, accounts: DataFrame, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Each entity's every month beside its year to date, its trailing year and the year before."""
    results = (
        filter_income_lines(lines.filter(F.isnotnull("entity_id")), accounts, years)
        .groupBy("entity_id", date_to_period("entry_date").alias("period"))
        .agg(*income_totals(net()))
        .select(
            "entity_id", "period", "revenue_usd", net_income().alias("net_income_usd")
        )
    )
    months = fill_missing_steps(
        results, ["entity_id"], "period", years.last_period, years.first_period
    )
    timeline = Window.partitionBy("entity_id").orderBy("period")
    within_year = Window.partitionBy(
        "entity_id", dates.period_year(F.col("period"))
    ).orderBy("period")
    compared = months.select(
        "entity_id",
        period_label(F.col("period")).alias("year_month"),
        "revenue_usd",
        "net_income_usd",
        F.sum("net_income_usd")
        .over(within_year)
        .cast(TOTAL_TYPE)
        .alias("ytd_net_income_usd"),
        F.sum("revenue_usd")
        .over(timeline.rowsBetween(-11, 0))
        .cast(TOTAL_TYPE)
        .alias("trailing_revenue_usd"),
        F.lag("revenue_usd", 12).over(timeline).alias("prior_year_revenue_usd"),
    )
    prior = F.col("prior_year_revenue_usd")
    return compared.withColumn(
        "revenue_growth_pct", percentage(F.col("revenue_usd") - prior, F.abs(prior), 2)
    )


def compute_restatements(
    journal: DataFrame, accounts: DataFrame, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Each month's revenue and net income as reported at its close, and as known now.

    A version was reported if it arrived before its month closed and no higher version of the line
    did. Of the versions that arrived between the same two closes only the highest can matter, so
    a line is down to one row per month before its versions are compared.
    """
    arrival = dates.first_open_period("ingested_at")
    arrival = F.least(
        F.greatest(arrival, F.lit(years.first_period)), F.lit(years.last_period + 1)
    )
    versions = conform(journal).select(
        *LINE_KEY,
        "record_seq",
        "entry_date",
        "account_code",
        net().alias("net_usd"),
        arrival.alias("arrival"),
    )
    newer = (
        Window.partitionBy(*LINE_KEY)
        .orderBy(F.desc("record_seq"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = newest(versions, [*LINE_KEY, "arrival"], "record_seq").withColumn(
        "superseded", F.min("arrival").over(newer)
    )
    period = date_to_period("entry_date")
    is_current = F.isnull("superseded")
    was_reported = (F.col("arrival") <= period) & (
        is_current | (F.col("superseded") > period)
    )
    postings = filter_income_lines(candidates, accounts, years).select(
        period.alias("period"),
        "financial_class",
        F.when(was_reported, -F.col("net_usd")).alias("reported"),
        F.when(is_current, -F.col("net_usd")).alias("current"),
    )
    figures = {"revenue": ["REVENUE"], "net_income": list(INCOME_CLASSES)}
    months = listed(
        journal.sparkSession, "period", range(years.first_period, years.last_period + 1)
    )
    totals = (
        pad_required_groups(postings, months)
        .groupBy("period")
        .agg(
            *(
                total(F.when(in_class(*classes), F.col(view))).alias(
                    f"{view}_{figure}_usd"
                )
                for figure, classes in figures.items()
                for view in ("reported", "current")
            )
        )
    )
    change = (F.col("current_net_income_usd") - F.col("reported_net_income_usd")).cast(
        TOTAL_TYPE
    )
    return totals.select(
        period_label(F.col("period")).alias("year_month"),
        *totals.columns[1:],
        change.alias("restatement_usd"),
    )


def compute_point_in_time_income(
    lines: DataFrame, history: DataFrame, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """The yearly income statement with each account as its ``history`` had it on the posting date."""
    daily = (
        lines.filter(years.cover(F.col("entry_date")))
        .groupBy("account_code", "entry_date")
        .agg(total(net()).alias("net_usd"))
    )
    day = F.col("entry_date")
    has_begun = F.isnull("valid_from") | (day >= F.col("valid_from"))
    has_not_ended = F.isnull("valid_to") | (day < F.col("valid_to"))
    yearly = (
        daily.join(history.filter(on_income_statement()), "account_code")
        .filter(has_begun & has_not_ended)
        .groupBy(fiscal_year_label(F.year(day)).alias("fiscal_year"))
        .agg(*income_totals(F.col("net_usd")))
    )
    return yearly.select("fiscal_year", *income_statement_columns())


def get_top_expense_lines(
    lines: DataFrame,
    accounts: DataFrame,
    years: FiscalYears = REPORTING_YEARS,
    count: int = 10,
) -> DataFrame:
    """Each cost center's largest expense lines per fiscal year, with their share of its total."""
    center = ["fiscal_year", "cost_center_id"]
    expenses = (
        with_account_attributes(lines, accounts.filter(in_class("EXPENSE")))
        .filter(is_debit() & (F.col("amount_usd") > 0) & F.isnotnull("cost_center_id"))
        .filter(years.cover(F.col("entry_date")))
        .withColumn("fiscal_year", fiscal_year_label(F.year("entry_date")))
    )
    # The filter on the rank becomes a limit that each task applies before the shuffle.
    by_size = Window.partitionBy(*center).orderBy(F.desc("amount_usd"), *LINE_KEY)
    largest = expenses.withColumn("line_rank", F.row_number().over(by_size)).filter(
        F.col("line_rank") <= count
    )
    totals = expenses.groupBy(*center).agg(
        F.sum("amount_usd").cast("double").alias("center_usd")
    )
    share = (F.col("amount_usd").cast("double") / F.col("center_usd")).alias(
        "share_of_center"
    )
    return largest.join(totals, center).select(
        *center, "line_rank", *LINE_KEY, "account_code", "amount_usd", share
    )
