"""Data quality queries for the raw layer that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.books import LedgerDataset
from tallyweave.bronze import activity, drops, integrity, posting
from tallyweave.sources import raw


def event_posting_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """List business events that can't be posted or have unusual amounts, with the reasons."""
    dataset = LedgerDataset(spark, data_dir)
    return posting.find_event_issues(
        posting.enrich_events(dataset.raw("business_events"), dataset.posting_rules)
    )


def event_mix_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each entity's and event type's share of business events with its planned share."""
    dataset = LedgerDataset(spark, data_dir)
    return activity.compare_event_shares_to_plan(
        dataset.raw("business_events"),
        dataset.entities,
        dataset.raw("posting_templates"),
    )


def bronze_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the raw ledger passes the total balance, per-entry balance and null checks."""
    return integrity.summarize_integrity(LedgerDataset(spark, data_dir).journal)


def audit_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each column of the raw ledger."""
    return integrity.count_nulls(LedgerDataset(spark, data_dir).journal)


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between each CSV drop's header and the declared ledger schema."""
    return drops.detect_schema_drift(raw.read_csv_records(spark, data_dir))
