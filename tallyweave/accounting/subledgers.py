"""Open-item reports for the receivables, payables and intercompany subledgers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.bookkeeping import (
    LINE_KEY,
    PUBLISHING_TOLERANCE,
    exceeds_tolerance,
    has_side,
    in_class,
    in_subclass,
    is_credit,
    net,
)
from tallyweave.functions.dates import REPORTING_DATE
from tallyweave.functions.money import TOTAL_TYPE, total
from tallyweave.functions.text import extract_first_document_ref, trim_whitespace
from tallyweave.operators.allocation import allocate_in_order
from tallyweave.silver.catalogs import with_account_attributes

# Inclusive upper bound, in days, of each aging bucket except the last.
AGE_BUCKETS = {"0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_BUCKET = "91+"


def filter_subledger(lines: DataFrame, accounts: DataFrame, subclass: str) -> DataFrame:
    """Return the debit and credit lines posted to accounts of the given subclass."""
    return with_account_attributes(
        lines.filter(has_side()), accounts.filter(in_subclass(subclass))
    )


def item_document() -> Column:
    """Return the document a line opens or settles: the first in its description, falling back to its own."""
    return F.coalesce(
        extract_first_document_ref("description"), trim_whitespace("document_reference")
    )


def receivables_aging(
    lines: DataFrame, accounts: DataFrame, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return the open receivables and their age as of the given date. Overpayments are negative."""
    item_keys = ["entity_id", "currency_code", "item_document"]
    open_items = (
        filter_subledger(
            lines.filter(F.col("entry_date") <= F.lit(as_of)), accounts, "RECEIVABLES"
        )
        .withColumn("item_document", item_document())
        .groupBy(*item_keys)
        .agg(
            F.min("entry_date").alias("opened_date"),
            total(net("amount_local")).alias("open_local"),
        )
        .filter(F.isnotnull("item_document") & (F.col("open_local") != 0))
    )
    age_days = F.datediff(F.lit(as_of), "opened_date")
    age_bucket = F.coalesce(
        *(
            F.when(age_days <= max_days, label)
            for label, max_days in AGE_BUCKETS.items()
        ),
        F.lit(OLDEST_BUCKET),
    )
    return open_items.select(
        *item_keys,
        "opened_date",
        age_days.alias("age_days"),
        age_bucket.alias("age_bucket"),
        "open_local",
    )


def settle_payables_fifo(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Apply payments to bills in FIFO order within each entity, account and currency.

    Returns one row per matched bill and payment, plus a row with null payment columns for each
    bill's unpaid remainder.
    """
    partition_cols = ["entity_id", "account_code", "currency_code"]
    order_cols = ["entry_date", *LINE_KEY]
    items = filter_subledger(
        lines.filter(F.col("amount_local") > 0), accounts, "PAYABLES"
    ).select(
        *partition_cols,
        *order_cols,
        is_credit().alias("is_claim"),
        F.col("amount_local").alias("amount"),
    )
    return allocate_in_order(items, partition_cols, order_cols).select(
        *(F.col(f"claim.{name}").alias(f"bill_{name}") for name in LINE_KEY),
        *(F.col(f"fund.{name}").alias(f"payment_{name}") for name in LINE_KEY),
        *partition_cols,
        F.col("applied").alias("applied_local"),
        F.datediff("fund.entry_date", "claim.entry_date").alias("days_to_pay"),
    )


def reconcile_intercompany(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Reconcile the creditor entity's due-from amount with the debtor entity's due-to amount for each document."""
    is_asset = in_class("ASSET")
    is_liability = in_class("LIABILITY")
    document_totals = (
        with_account_attributes(
            lines,
            accounts.filter(in_subclass("INTERCOMPANY") & (is_asset | is_liability)),
        )
        .filter(F.isnotnull("document_reference"))
        .groupBy(trim_whitespace("document_reference").alias("document_reference"))
        .agg(
            F.min(F.when(is_asset, F.col("entity_id"))).alias("creditor_entity_id"),
            F.min(F.when(is_liability, F.col("entity_id"))).alias("debtor_entity_id"),
            total(F.when(is_asset, net())).alias("due_from_usd"),
            total(F.when(is_liability, -net())).alias("due_to_usd"),
            (F.bool_or(is_asset) & F.bool_or(is_liability)).alias("two_sided"),
        )
    )
    difference = (F.col("due_from_usd") - F.col("due_to_usd")).cast(TOTAL_TYPE)
    status = (
        F.when(~F.col("two_sided"), "ONE_SIDED")
        .when(exceeds_tolerance(difference, PUBLISHING_TOLERANCE), "DIFFERENT")
        .otherwise("MATCHED")
    )
    return document_totals.withColumns(
        {"difference_usd": difference, "status": status}
    ).drop("two_sided")
