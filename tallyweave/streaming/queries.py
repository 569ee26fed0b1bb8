"""Run each streaming job over all files in a data directory, writing to scratch space and returning the result."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.sources.scratch import create_scratch_dir
from tallyweave.streaming import alerts, events, ledger, settlements

_LINE_COLUMNS = (
    "entry_id",
    "line_number",
    "entry_date",
    "entity_id",
    "cost_center_id",
    "account_code",
    "entry_type",
    "currency_code",
    "amount_local",
    "amount_usd",
)


def stream_post_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post each business event to the ledger exactly once as it arrives."""
    posted_df = events.post_events(spark, data_dir, create_scratch_dir(spark, "stream"))
    return posted_df.select(*_LINE_COLUMNS, "document_reference")


def stream_event_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event counts and amounts per entity, reporting events over 48 hours late separately."""
    return events.monitor_volumes(spark, data_dir, create_scratch_dir(spark, "stream"))


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw journal stream into the cleansed ledger and return its lines."""
    lines_df = ledger.upsert_ledger(
        spark, data_dir, create_scratch_dir(spark, "stream")
    )
    return lines_df.select(*_LINE_COLUMNS, "record_seq", "year", "month")


def stream_monthly_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incrementally maintained monthly income statement per entity."""
    return ledger.maintain_income_statement(
        spark, data_dir, create_scratch_dir(spark, "stream")
    )


def stream_entry_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that were out of balance at any point as their lines and corrections arrived."""
    return alerts.watch_entry_balance(
        spark, data_dir, create_scratch_dir(spark, "stream")
    )


def stream_invoice_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoices with their receipt totals and whether they were settled within 90 days."""
    return settlements.settle_invoices(
        spark, data_dir, create_scratch_dir(spark, "stream")
    )
