"""Checks that debits equal credits: in total, by side, by entry, and by entity and month."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.bookkeeping import (
    POSTING_TOLERANCE,
    PUBLISHING_TOLERANCE,
    exceeds_tolerance,
    debit_credit_difference,
    debit_credit_totals,
)
from tallyweave.functions.dates import period_label, date_to_period
from tallyweave.functions.money import total
from tallyweave.operators.reshape import listed, pad_required_groups, stack_records


def compute_totals_by_side(lines: DataFrame) -> DataFrame:
    """Return the total amount and line count per ``entry_type``, including invalid and null types."""
    return lines.groupBy("entry_type").agg(
        F.sum("amount_usd").alias("total_usd"), F.count("*").alias("total_lines")
    )


def compute_entity_distribution(lines: DataFrame) -> DataFrame:
    """Return the line count and volume per entity. Volume includes both debits and credits."""
    return lines.groupBy("entity_id").agg(
        F.count("*").alias("line_count"), total("amount_usd").alias("volume_usd")
    )


def compute_entry_balances(lines: DataFrame) -> DataFrame:
    """Return the debit total, credit total, difference and line count for each entry."""
    entry_totals = lines.groupBy("entry_id").agg(
        *debit_credit_totals(), F.count("*").alias("line_count")
    )
    difference = debit_credit_difference().alias("difference_usd")
    return entry_totals.select(
        "entry_id", "debit_usd", "credit_usd", difference, "line_count"
    )


def unbalanced_entries(
    lines: DataFrame, tolerance: Decimal = POSTING_TOLERANCE
) -> DataFrame:
    """Return the entries whose imbalance exceeds ``tolerance``, flagging those that block publishing."""
    unbalanced = compute_entry_balances(lines).filter(
        exceeds_tolerance("difference_usd", tolerance)
    )
    return unbalanced.withColumn(
        "blocks_publish", exceeds_tolerance("difference_usd", PUBLISHING_TOLERANCE)
    )


def compute_ledger_totals(lines: DataFrame) -> DataFrame:
    """Return a single row with the ledger totals and the number of entries exceeding each tolerance."""
    totals = compute_entry_balances(lines).agg(
        *(
            total(name).alias(name)
            for name in ("debit_usd", "credit_usd", "difference_usd")
        ),
        F.count("*").alias("entry_count"),
        F.count_if(exceeds_tolerance("difference_usd", POSTING_TOLERANCE)).alias(
            "unbalanced_entries"
        ),
        F.count_if(exceeds_tolerance("difference_usd", PUBLISHING_TOLERANCE)).alias(
            "unpublishable_entries"
        ),
    )
    return totals.withColumn(
        "balanced", ~exceeds_tolerance("difference_usd", PUBLISHING_TOLERANCE)
    )


def compute_period_balances(lines: DataFrame) -> DataFrame:
    """Compare debit and credit totals at three scopes: MONTH (per entity), ENTITY and LEDGER."""
    monthly_totals = lines.groupBy(
        "entity_id", date_to_period("entry_date").alias("period")
    ).agg(*debit_credit_totals())
    entity_id = F.col("entity_id")
    year_month = period_label(F.col("period"))
    null_string = F.lit(None).cast("string")
    scopes = {
        "MONTH": (entity_id, year_month),
        "ENTITY": (entity_id, null_string),
        "LEDGER": (null_string, null_string),
    }
    scoped_totals = monthly_totals.select(
        stack_records(
            {"scope": F.lit(scope), "entity_id": entity, "year_month": month}
            for scope, (entity, month) in scopes.items()
        ),
        "debit_usd",
        "credit_usd",
    )
    totals = (
        pad_required_groups(
            scoped_totals, listed(lines.sparkSession, "scope", ["LEDGER"])
        )
        .groupBy("scope", "entity_id", "year_month")
        .agg(*(total(name).alias(name) for name in ("debit_usd", "credit_usd")))
    )
    return totals.withColumns(
        {
            "difference_usd": debit_credit_difference(),
            "balanced": ~exceeds_tolerance(
                debit_credit_difference(), PUBLISHING_TOLERANCE
            ),
        }
    )
