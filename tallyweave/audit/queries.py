"""Audit and data quality queries that run against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyweave.audit import (
    amounts,
    balance,
    deliveries,
    documents,
    entries,
    master_data,
    profiles,
    rules,
)
from tallyweave.books import LedgerDataset
from tallyweave.functions.bookkeeping import COST_CLASSES, in_class
from tallyweave.functions.dates import REPORTING_DATE, REPORTING_YEARS, FiscalYears
from tallyweave.plans import analyses
from tallyweave.sources.scratch import create_scratch_dir


def audit_ledger_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the cleansed ledger's debits and credits, and count the entries that exceed each tolerance."""
    return balance.compute_ledger_totals(LedgerDataset(spark, data_dir).lines)


def audit_entry_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute debit and credit totals for each journal entry."""
    return balance.compute_entry_balances(LedgerDataset(spark, data_dir).lines)


def audit_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cleansed ledger by debit/credit side to expose invalid side values."""
    return balance.compute_totals_by_side(LedgerDataset(spark, data_dir).lines)


def audit_unbalanced_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries whose debits and credits differ, checked against both tolerances."""
    return balance.unbalanced_entries(LedgerDataset(spark, data_dir).lines)


def audit_entity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of lines and USD volume across entities."""
    return balance.compute_entity_distribution(LedgerDataset(spark, data_dir).lines)


def audit_period_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imbalance by entity and month, with entity subtotals and a grand total."""
    return balance.compute_period_balances(LedgerDataset(spark, data_dir).lines)


def dq_orphan_keys(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Find ledger keys that have no matching dimension row."""
    dataset = LedgerDataset(spark, data_dir)
    catalog_codes = master_data.get_catalog_codes(
        dataset.accounts, dataset.entities, dataset.cost_centers
    )
    return master_data.find_orphan_keys(dataset.lines, catalog_codes, years)


def dq_dormant_codes(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Find accounts, entities and cost centers with no recent postings, or none at all."""
    dataset = LedgerDataset(spark, data_dir)
    catalog_codes = master_data.get_catalog_codes(
        dataset.accounts, dataset.entities, dataset.cost_centers
    )
    return master_data.find_dormant_codes(dataset.lines, catalog_codes, as_of)


def dq_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that violate posting conventions or are inconsistent with the master data."""
    dataset = LedgerDataset(spark, data_dir)
    return rules.find_rule_violations(dataset.lines, dataset.accounts, dataset.entities)


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate line keys in the raw journal, distinguishing replays from new versions."""
    return deliveries.find_duplicate_keys(LedgerDataset(spark, data_dir).journal)


def audit_correction_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field-level changes made by each later version of a posted line."""
    return deliveries.build_correction_audit_trail(
        LedgerDataset(spark, data_dir).journal
    )


def layer_reconciliation(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Reconcile rows from the raw layer through to the reports."""
    dataset = LedgerDataset(spark, data_dir)
    return deliveries.reconcile_layers(dataset.journal, dataset.accounts, years)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ingestion lag per entity and count the postings that miss the monthly close."""
    return deliveries.summarize_late_arrivals(LedgerDataset(spark, data_dir).lines)


def entry_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the journal's entry number sequence."""
    return deliveries.find_entry_number_gaps(LedgerDataset(spark, data_dir).journal)


def journal_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag weekend, night-time, backdated, round-amount and unexplained entries."""
    return entries.flag_risky_entries(LedgerDataset(spark, data_dir).lines)


def duplicate_posting_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find costs that appear to be posted twice within a week under different entry numbers."""
    dataset = LedgerDataset(spark, data_dir, only_accounts=in_class(*COST_CLASSES))
    return entries.find_suspected_duplicates(dataset.lines, dataset.accounts)


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversing entry to its original entry."""
    return entries.find_reversals(LedgerDataset(spark, data_dir).lines)


def benford_first_digit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each entity's first-digit distribution against Benford's law."""
    return amounts.run_benford_test(LedgerDataset(spark, data_dir).lines)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that are high outliers for their account and side."""
    return amounts.find_amount_outliers(LedgerDataset(spark, data_dir).lines)


def audit_monetary_sample(
    spark: SparkSession, data_dir: str, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Draw a deterministic sample of 100 monetary units per fiscal year."""
    return amounts.sample_monetary_units(LedgerDataset(spark, data_dir).lines, years)


def document_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each settlement, reversal and rebooking back to its root document."""
    return documents.resolve_document_chains(LedgerDataset(spark, data_dir).lines)


def linked_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that reference one another into connected components."""
    return documents.group_connected_documents(LedgerDataset(spark, data_dir).lines)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of debits per account, as a basis for approval limits."""
    return profiles.estimate_amount_quantiles(LedgerDataset(spark, data_dir).lines)


def approx_distinct_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct source documents per account and period from monthly sketches in scratch storage."""
    return analyses.sketch_documents(
        spark, data_dir, create_scratch_dir(spark, "sketches")
    ).rows


def approx_frequent_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent amounts, such as tariffs and values just under a limit."""
    return profiles.find_frequent_amounts(LedgerDataset(spark, data_dir).lines)
