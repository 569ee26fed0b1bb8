"""Wrappers that run each batch job on a data directory, write to scratch space and return the output.

Use these for trial runs and validation. To persist the output, call the job directly.
Each run registers its tables and views in isolated metastore schemas prefixed with ``trial_``.
"""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyweave.books import LedgerDataset
from tallyweave.functions.dates import REPORTING_YEARS, FiscalYears
from tallyweave.gold import staging, warehouse
from tallyweave.plans import accounts, bronze, gold, medallion
from tallyweave.silver import ledger, store
from tallyweave.sources import folders, metastore, monthly
from tallyweave.sources.schemas import LEDGER_COLUMNS
from tallyweave.sources.scratch import create_scratch_dir

# Year-end cutoff of the previous load, and the months most affected by late-arriving corrections.
PREVIOUS_LOAD_DATE = date(2026, 1, 1)
LATE_MONTHS = ((2025, 11), (2025, 12))


def bronze_post_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post business events as balanced two-line entries at the daily exchange rate, then audit and write them."""
    return bronze.post_ledger(spark, data_dir, create_scratch_dir(spark, "bronze")).rows


def bronze_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV drops with the ledger schema and return each record with its validation status."""
    records = bronze.ingest_csv_drops(
        spark, data_dir, create_scratch_dir(spark, "drops")
    ).rows
    return records.select("row_id", "file_name", "status", *LEDGER_COLUMNS)


def bronze_ledger_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw ledger as CSV and Parquet, and return control totals for verifying completeness."""
    return bronze.export_ledger(
        spark, data_dir, create_scratch_dir(spark, "export")
    ).rows


def account_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the stored dimension and return the current chart of accounts."""
    return accounts.upsert_accounts(
        spark, data_dir, create_scratch_dir(spark, "accounts")
    ).rows


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each account with its validity period (SCD Type 2)."""
    return accounts.store_account_history(
        spark, data_dir, create_scratch_dir(spark, "history")
    ).rows


def stg_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the partitioned cleansed ledger and return its staging view."""
    cleansed_dir = create_scratch_dir(spark, "silver")
    monthly.write_monthly(
        LedgerDataset(spark, data_dir).lines, store.ledger_path(cleansed_dir)
    )
    return gold.register_staging_view(
        spark, cleansed_dir, staging.LEDGER, schema_prefix=_trial_prefix()
    )


def gold_executive_pnl(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Write the star schema, then compute and export the income statement per fiscal year."""
    scratch_dir = create_scratch_dir(spark, "statement")
    warehouse_dir = folders.join(scratch_dir, "gold")
    warehouse.write_star_schema(
        LedgerDataset(spark, data_dir, years=years).star, warehouse_dir
    )
    return gold.report_results(
        spark, warehouse_dir, folders.join(scratch_dir, "export")
    ).rows


def dashboard_marts_export(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Export the four dashboard datasets as JSON and return the headline KPIs."""
    star = LedgerDataset(spark, data_dir, years=years).star
    return gold.export_dashboard(
        spark, star, create_scratch_dir(spark, "dashboard")
    ).rows


def dashboard_status_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard datasets and status summary (passed checks, balance, currencies), and return the summary."""
    scratch_dir = create_scratch_dir(spark, "dashboard")
    warehouse_dir = folders.join(scratch_dir, "gold")
    warehouse.write_star_schema(LedgerDataset(spark, data_dir).star, warehouse_dir)
    return gold.export_dashboard_with_status(
        spark, warehouse_dir, folders.join(scratch_dir, "export")
    ).rows


def fct_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes that bring the year-end fact table up to date."""
    scratch_dir = create_scratch_dir(spark, "fact")
    gold.upsert_fact(_previous_load_lines(spark, data_dir), scratch_dir)
    return gold.upsert_fact(LedgerDataset(spark, data_dir).lines, scratch_dir).rows


def medallion_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full medallion pipeline on the business events and return the income statement."""
    output_dir = create_scratch_dir(spark, "lakehouse")
    return medallion.run_all_layers(
        spark, data_dir, output_dir, schema_prefix=_trial_prefix()
    ).rows


def _previous_load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.cleanse(
        ledger.known_before(LedgerDataset(spark, data_dir).journal, PREVIOUS_LOAD_DATE),
        in_place=True,
    )


def _trial_prefix() -> str:
    return f"trial_{uuid.uuid4().hex}_"
