"""Propose invoice matches for customer receipts whose description has no document reference.

Receipts are matched within their entity, currency and account, by the first method that succeeds:

1. CUSTOMER_AND_AMOUNT: an earlier open invoice with the same customer and exact amount
2. AMOUNT: an earlier open invoice with the exact amount, unless it names a different customer
3. CUSTOMER: the customer's earlier open invoices in FIFO order, allowing partial and multi-invoice payments

Each method runs on the items that higher-priority methods left unmatched. Every method scans
invoices and receipts chronologically instead of generating candidate pairs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.accounting.subledgers import item_document, filter_subledger
from tallyweave.functions.bookkeeping import LINE_KEY, is_credit, is_debit, net
from tallyweave.functions.money import MONEY_TYPE, total
from tallyweave.functions.text import extract_first_document_ref, words
from tallyweave.operators.allocation import (
    allocate_in_order,
    pair_with_latest,
    exclude_advances,
)
from tallyweave.operators.reshape import stack_records
from tallyweave.sources.scratch import materialize

# In a description, the customer name follows a slash and ends at any note or document reference.
CUSTOMER_PATTERN = r"(?is)/(.*?)(?: - |\bref:|\z)"

_SUBLEDGER_KEY = ("entity_id", "currency_code", "account_code")
_ORDER_COLUMNS = ("day", "is_fund", "item_id", "line_number")


def get_open_items(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return unreferenced receipts and the invoices still open after applying referenced receipts."""
    receivables = filter_subledger(lines, accounts, "RECEIVABLES")
    is_receipt = (
        is_credit()
        & extract_first_document_ref("description").isNull()
        & (F.col("amount_local") > 0)
    )
    is_receipt = F.coalesce(is_receipt, F.lit(False))
    customer_name = F.nullif(
        F.array_join(words(F.regexp_extract("description", CUSTOMER_PATTERN, 1)), " "),
        F.lit(""),
    )
    is_receipt_or_debit = is_receipt | is_debit()
    items = receivables.groupBy(
        *_SUBLEDGER_KEY,
        is_receipt.alias("is_fund"),
        F.when(is_receipt, F.col("entry_id"))
        .otherwise(item_document())
        .alias("item_id"),
        F.when(is_receipt, F.col("line_number")).otherwise(0).alias("line_number"),
    ).agg(
        F.min(F.when(is_receipt_or_debit, F.col("entry_date"))).alias("day"),
        F.min(F.when(is_receipt_or_debit, customer_name)).alias("customer"),
        total(F.when(is_receipt, F.col("amount_local")).otherwise(net("amount_local")))
        .try_cast(MONEY_TYPE)
        .alias("amount"),
    )
    return items.filter(
        F.isnotnull("item_id") & F.isnotnull("day") & (F.col("amount") > 0)
    )


def propose_matches(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per receipt and proposed invoice, plus an UNMATCHED row for any unapplied remainder.

    A receipt's rows sum to its amount, and no invoice is allocated more than its open balance.
    """
    items = materialize(
        get_open_items(lines, accounts).withColumn("is_claim", ~F.col("is_fund"))
    )
    has_customer = F.isnotnull("customer")
    is_fund = F.col("is_fund")
    # Each pass filters to mutually compatible items, so no match has to be undone.
    passes = [
        ("CUSTOMER_AND_AMOUNT", has_customer, ["customer"]),
        ("AMOUNT", has_customer == is_fund, []),
        ("AMOUNT", ~(has_customer & is_fund), []),
    ]
    unmatched, amount_matches = items, []
    for method, is_eligible, extra_keys in passes:
        amount_matches.append(
            materialize(
                _match_by_amount(unmatched.filter(is_eligible), extra_keys, method)
            )
        )
        unmatched = _exclude_matched(unmatched, amount_matches[-1])
    matches = reduce(
        DataFrame.unionByName, [*amount_matches, _match_by_customer(unmatched)]
    )

    allocations = matches.select(
        F.col("fund.item_id").alias("entry_id"),
        "fund.line_number",
        F.struct(
            F.col("claim.item_id").alias("document"), "claim.day", "applied", "method"
        ).alias("match"),
    )
    receipts = items.filter("is_fund").withColumnRenamed("item_id", "entry_id")
    return _with_unmatched_remainder(receipts, materialize(allocations))


def _match_by_amount(items: DataFrame, extra_keys: list[str], method: str) -> DataFrame:
    pairs = pair_with_latest(
        items, [*_SUBLEDGER_KEY, *extra_keys, "amount"], _ORDER_COLUMNS
    )
    return _as_matches(pairs.withColumnRenamed("amount", "applied"), method)


def _match_by_customer(items: DataFrame) -> DataFrame:
    keys = [*_SUBLEDGER_KEY, "customer"]
    without_advances = exclude_advances(
        items.filter(F.isnotnull("customer")), keys, _ORDER_COLUMNS
    )
    return _as_matches(
        allocate_in_order(without_advances, keys, _ORDER_COLUMNS), "CUSTOMER"
    )


def _as_matches(pairs: DataFrame, method: str) -> DataFrame:
    return pairs.select(
        *_SUBLEDGER_KEY,
        _item_key("fund"),
        _item_key("claim"),
        "applied",
        F.lit(method).alias("method"),
    )


def _exclude_matched(items: DataFrame, matches: DataFrame) -> DataFrame:
    subledger_key = F.struct(*_SUBLEDGER_KEY).alias("book")
    matched_keys = matches.select(
        subledger_key,
        stack_records({"item": F.col(side)} for side in ("fund", "claim")),
    )
    matched_keys = matched_keys.select(
        "book", "item.is_fund", "item.item_id", "item.line_number"
    )
    return (
        items.select("*", subledger_key)
        .join(matched_keys, matched_keys.columns, "left_anti")
        .drop("book")
    )


def _item_key(side: str) -> Column:
    return F.struct(*(F.col(side)[name].alias(name) for name in _ORDER_COLUMNS)).alias(
        side
    )


def _with_unmatched_remainder(receipts: DataFrame, allocations: DataFrame) -> DataFrame:
    applied_totals = allocations.groupBy(*LINE_KEY).agg(
        total("match.applied").alias("covered")
    )
    remainder = (F.col("amount") - F.coalesce("covered", F.lit(0))).cast(MONEY_TYPE)
    matched = receipts.join(allocations, list(LINE_KEY)).withColumn(
        "applied_local", F.col("match.applied")
    )
    unmatched = receipts.join(applied_totals, list(LINE_KEY), "left").withColumn(
        "applied_local", remainder
    )
    return matched.unionByName(
        unmatched.filter(F.col("applied_local") > 0), allowMissingColumns=True
    ).select(
        *(F.col(name).alias(f"receipt_{name}") for name in LINE_KEY),
        *_SUBLEDGER_KEY,
        F.col("day").alias("receipt_date"),
        F.col("amount").alias("receipt_local"),
        F.col("match.document").alias("invoice_document"),
        F.col("match.day").alias("invoice_date"),
        "applied_local",
        F.datediff("day", "match.day").alias("days_to_pay"),
        F.coalesce("match.method", F.lit("UNMATCHED")).alias("method"),
    )
