"""Entry points that run financial statements and subledger reports on a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyweave.accounting import (
    balances,
    budget,
    cash,
    consolidation,
    currency,
    income,
    ownership,
    subledgers,
    working_capital,
)
from tallyweave.books import LedgerDataset
from tallyweave.functions.bookkeeping import in_class, in_subclass, on_income_statement
from tallyweave.functions.dates import REPORTING_DATE, REPORTING_YEARS, FiscalYears
from tallyweave.plans import analyses
from tallyweave.silver.accounts import account_history
from tallyweave.silver.catalogs import cleanse_catalog
from tallyweave.sources.scratch import create_scratch_dir


def trial_balance(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Return the monthly trial balance per entity and account, carried forward through months with no activity."""
    return balances.trial_balance(LedgerDataset(spark, data_dir).lines, years)


def balance_sheet(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Return the group's balance sheet by account at each fiscal year end."""
    dataset = LedgerDataset(spark, data_dir)
    return balances.balance_sheet(dataset.lines, dataset.accounts, years)


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the general ledger detail: every line with its account's running balance."""
    return balances.compute_running_balances(LedgerDataset(spark, data_dir).lines)


def account_hierarchy_rollup(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Roll up postings along the hierarchy of dot-separated account codes, for drill-down."""
    dataset = LedgerDataset(spark, data_dir)
    return balances.rollup_account_hierarchy(dataset.lines, dataset.accounts, years)


def pnl_cube(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Return the income statement for every combination of fiscal year, entity and cost center."""
    dataset = LedgerDataset(spark, data_dir, only_accounts=on_income_statement())
    return income.build_income_cube(dataset.lines, dataset.accounts, years)


def pnl_period_comparison(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Compare each entity's monthly results with year-to-date, trailing-year and prior-year figures."""
    dataset = LedgerDataset(spark, data_dir, only_accounts=on_income_statement())
    return income.compare_periods(dataset.lines, dataset.accounts, years)


def pnl_restatement(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Return each month's result as of its close and as restated for late postings and corrections."""
    dataset = LedgerDataset(spark, data_dir)
    return income.compute_restatements(dataset.journal, dataset.accounts, years)


def pnl_point_in_time(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Return the yearly income statement with accounts classified as of the posting date."""
    dataset = LedgerDataset(spark, data_dir)
    return income.compute_point_in_time_income(
        dataset.lines, account_history(dataset.accounts, dataset.account_changes), years
    )


def top_expense_lines(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Return the ten largest expense lines per cost center and fiscal year."""
    dataset = LedgerDataset(spark, data_dir, only_accounts=in_class("EXPENSE"))
    return income.get_top_expense_lines(dataset.lines, dataset.accounts, years)


def year_end_close(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Return the entries that close income accounts to retained earnings, validated and written to scratch storage."""
    return analyses.close_years(
        spark, data_dir, create_scratch_dir(spark, "closing"), years
    ).rows


def closed_period_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open-month adjustments for late postings and corrections, validated and written to scratch storage."""
    return analyses.adjust_closed_months(
        spark, data_dir, create_scratch_dir(spark, "adjustments")
    ).rows


def budget_variance(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Compare each cost center's monthly expenses with its latest budget, including unbudgeted spending."""
    dataset = LedgerDataset(spark, data_dir, only_accounts=in_class("EXPENSE"))
    return budget.compute_budget_variance(
        dataset.lines,
        budget.get_latest_budget_items(dataset.raw("budget_lines")),
        dataset.accounts,
        years,
    )


def net_income_attribution(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Split each entity's yearly net income into pre-acquisition, non-controlling interest and group shares."""
    dataset = LedgerDataset(spark, data_dir, only_accounts=on_income_statement())
    ownership_stakes = cleanse_catalog(dataset.raw("entity_ownership"))
    return ownership.attribute_income(
        dataset.lines, dataset.accounts, ownership_stakes, years
    )


def daily_cash_position(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Return each entity's daily cash balance with its rolling 30-day average and minimum."""
    dataset = LedgerDataset(spark, data_dir, only_accounts=in_subclass("CASH"))
    return cash.compute_daily_cash_position(dataset.lines, dataset.accounts, years)


def cash_flow_statement(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Return the quarterly change in cash, broken down by the offsetting lines of cash entries."""
    dataset = LedgerDataset(spark, data_dir)
    return cash.build_cash_flow_statement(dataset.lines, dataset.accounts, years)


def account_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount that flows from each source account to each target account."""
    return cash.compute_account_flows(LedgerDataset(spark, data_dir).lines)


def consolidated_statements(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Return the consolidated statements with currency translation, eliminations and a translation reserve."""
    dataset = LedgerDataset(spark, data_dir)
    return consolidation.build_consolidated_statements(
        dataset.lines, dataset.accounts, dataset.entities, dataset.rates, years
    )


def fx_convert_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each line at the rate published for its date and compare it with the booked amount."""
    dataset = LedgerDataset(spark, data_dir)
    return currency.convert_at_daily_rate(dataset.lines, dataset.rates)


def fx_convert_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each line at the latest rate as of its date, forward-filling gaps in the rate feed."""
    dataset = LedgerDataset(spark, data_dir)
    return currency.convert_at_latest_rate(dataset.lines, dataset.rates)


def fx_revaluation(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Revalue foreign-currency monetary balances at each year end and compute the unrealized gain or loss."""
    dataset = LedgerDataset(
        spark, data_dir, only_accounts=in_subclass(*currency.MONETARY_SUBCLASSES)
    )
    return currency.revalue_monetary_balances(
        dataset.lines, dataset.accounts, dataset.rates, years
    )


def revenue_constant_currency(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Return monthly revenue at prior-year rates, to separate growth from currency effects."""
    dataset = LedgerDataset(spark, data_dir, only_accounts=in_class("REVENUE"))
    return currency.compute_constant_currency_revenue(
        dataset.lines, dataset.accounts, dataset.rates, years
    )


def receivables_aging(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the open receivables and their age as of the reporting date."""
    dataset = LedgerDataset(spark, data_dir, only_accounts=in_subclass("RECEIVABLES"))
    return subledgers.receivables_aging(dataset.lines, dataset.accounts, as_of)


def payables_fifo_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply supplier payments to open bills in FIFO order and compute the days to pay for each amount."""
    dataset = LedgerDataset(spark, data_dir, only_accounts=in_subclass("PAYABLES"))
    return subledgers.settle_payables_fifo(dataset.lines, dataset.accounts)


def intercompany_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile intercompany due-from and due-to amounts by document."""
    dataset = LedgerDataset(spark, data_dir, only_accounts=in_subclass("INTERCOMPANY"))
    return subledgers.reconcile_intercompany(dataset.lines, dataset.accounts)


def working_capital_days(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Return days sales, inventory and payables outstanding (DSO, DIO, DPO) per entity and quarter."""
    dataset = LedgerDataset(spark, data_dir)
    return working_capital.compute_working_capital_days(
        dataset.lines, dataset.accounts, years
    )
