"""Queries that run each model on a data directory. Model output is written to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.books import LedgerDataset
from tallyweave.functions.bookkeeping import in_subclass
from tallyweave.models import anomalies, receipts
from tallyweave.plans import analyses
from tallyweave.sources.scratch import create_scratch_dir


def account_coding_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cost accounts for the latest lines with a model trained on earlier lines."""
    return analyses.train_coding_model(
        spark, data_dir, create_scratch_dir(spark, "model")
    ).rows


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's monthly revenue forecast with actual and prior-year revenue."""
    return analyses.forecast_revenue(
        spark, data_dir, create_scratch_dir(spark, "model")
    ).rows


def spend_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cost centers of all entities into five peer groups by expense mix."""
    return analyses.group_cost_centers(
        spark, data_dir, create_scratch_dir(spark, "model")
    ).rows


def entry_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all entries by an anomaly score based on their accounts, amount, timing and description."""
    dataset = LedgerDataset(spark, data_dir)
    return anomalies.score_anomalies(dataset.lines, dataset.accounts)


def unreferenced_receipt_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match receipts that have no document reference to the open invoices they most likely pay."""
    dataset = LedgerDataset(spark, data_dir, only_accounts=in_subclass("RECEIVABLES"))
    return receipts.propose_matches(dataset.lines, dataset.accounts)
