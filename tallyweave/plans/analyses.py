"""Jobs that write outputs derived from the ledger: closing and adjusting entries, sketches and models.

``data_dir`` can point to either the raw or the cleansed layer.
"""

from datetime import date

from pyspark.sql import SparkSession

from tallyweave.accounting import adjustments, closing
from tallyweave.audit import profiles
from tallyweave.books import LedgerDataset
from tallyweave.functions.bookkeeping import COST_CLASSES, in_class, on_income_statement
from tallyweave.functions.dates import REPORTING_YEARS, FiscalYears
from tallyweave.models import coding, forecast, peers
from tallyweave.outcome import JobResult
from tallyweave.sources import files, folders, raw


def close_years(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    years: FiscalYears = REPORTING_YEARS,
) -> JobResult:
    """Generate, validate and write the year-end closing entries."""
    dataset = LedgerDataset(spark, data_dir, only_accounts=on_income_statement())
    entries = closing.closing_entries(dataset.lines, dataset.accounts, years)
    return JobResult(closing.write_closing_entries(entries, output_dir))


def adjust_closed_months(
    spark: SparkSession, raw_dir: str, output_dir: str
) -> JobResult:
    """Write adjusting lines for records that arrived after month-end close, validated against the current ledger."""
    return JobResult(
        adjustments.write_adjustments(raw.read_journal(spark, raw_dir), output_dir)
    )


def sketch_documents(spark: SparkSession, data_dir: str, output_dir: str) -> JobResult:
    """Write a document sketch per account and month, and use the sketches to estimate distinct document counts."""
    sketches = profiles.document_sketches(LedgerDataset(spark, data_dir).lines)
    stored_sketches = files.write_parquet(
        sketches, folders.join(output_dir, "document_sketches")
    )
    return JobResult(profiles.estimate_distinct_documents(stored_sketches))


def train_coding_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    first_held_out_day: date = coding.HOLDOUT_START_DATE,
) -> JobResult:
    """Train and save the account coding model, and report its accuracy on a holdout set of the latest lines."""
    dataset = LedgerDataset(spark, data_dir, only_accounts=in_class(*COST_CLASSES))
    return coding.train_and_evaluate(
        dataset.lines, dataset.accounts, output_dir, first_held_out_day
    )


def forecast_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    year: int = forecast.FORECAST_YEAR,
    last_month: int = forecast.FORECAST_MONTHS,
) -> JobResult:
    """Forecast each entity's monthly revenue and report the forecast error."""
    dataset = LedgerDataset(spark, data_dir, only_accounts=in_class("REVENUE"))
    return forecast.forecast_and_evaluate(
        dataset.lines, dataset.accounts, output_dir, year, last_month
    )


def group_cost_centers(
    spark: SparkSession, data_dir: str, output_dir: str
) -> JobResult:
    """Cluster cost centers into peer groups and write the groups with their mean profiles."""
    dataset = LedgerDataset(spark, data_dir, only_accounts=in_class("EXPENSE"))
    return JobResult(
        peers.cluster_cost_centers(dataset.lines, dataset.accounts, output_dir)
    )
