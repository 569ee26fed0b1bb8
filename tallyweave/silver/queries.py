"""Reporting queries for the cleansed layer, each run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.books import LedgerDataset
from tallyweave.silver import ledger, publication, statistics


def silver_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of rows read, duplicates removed, and lines rejected and loaded, plus the years covered."""
    return statistics.compute_load_statistics(LedgerDataset(spark, data_dir).journal)


def silver_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleansed ledger lines per year and quarter."""
    return statistics.count_lines_per_quarter(LedgerDataset(spark, data_dir).lines)


def silver_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that a load would quarantine, so they can be corrected at the source."""
    return ledger.filter_rejected(
        ledger.get_latest_versions(LedgerDataset(spark, data_dir).journal)
    )


def silver_withheld_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that publishing would withhold and the reasons, without publishing anything."""
    lines = publication.with_published_types(LedgerDataset(spark, data_dir).lines)
    return publication.explode_reasons(publication.find_withheld_entries(lines))
