"""Star schema tables and reports, computed from a data directory without persisting anything."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.books import LedgerDataset
from tallyweave.functions.bookkeeping import on_income_statement
from tallyweave.functions.dates import REPORTING_YEARS, FiscalYears
from tallyweave.gold import marts, quality, tables


def fct_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger fact table, with surrogate keys and debit, credit and net measures."""
    return tables.build_ledger_fact(LedgerDataset(spark, data_dir).lines)


def dim_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account dimension, with each account's normal balance multiplier."""
    return tables.build_account_dimension(LedgerDataset(spark, data_dir).accounts)


def dim_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legal entity dimension."""
    return tables.build_entity_dimension(LedgerDataset(spark, data_dir).entities)


def dim_cost_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cost center dimension."""
    return tables.build_cost_center_dimension(
        LedgerDataset(spark, data_dir).cost_centers
    )


def posting_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar dimension for every year with postings, with daily line counts."""
    return tables.build_posting_calendar(LedgerDataset(spark, data_dir).lines)


def gold_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the star schema's 17 uniqueness, not-null and balance tests."""
    return quality.run_checks(LedgerDataset(spark, data_dir).star.tables())


def gold_quality_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows and values that fail the star schema's data quality tests."""
    return quality.get_failure_details(LedgerDataset(spark, data_dir).star.tables())


def gold_entity_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line count, revenue, operating expense and operating margin per legal entity."""
    return marts.compute_entity_performance(LedgerDataset(spark, data_dir).star)


def gold_entity_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and operating expense by entity name, country and currency."""
    return marts.entity_country(LedgerDataset(spark, data_dir).star)


def gold_cost_center_expense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute operating expense by cost center."""
    return marts.cost_center_expense(LedgerDataset(spark, data_dir).star)


def gold_monthly_trend(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Compute revenue and operating expense by month."""
    return marts.monthly_trend(
        LedgerDataset(
            spark, data_dir, only_accounts=on_income_statement(), years=years
        ).star
    )


def gold_gross_margin(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Compute gross margin per fiscal year."""
    return marts.compute_gross_margin(
        LedgerDataset(
            spark, data_dir, only_accounts=on_income_statement(), years=years
        ).star
    )
