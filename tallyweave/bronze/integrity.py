"""Integrity checks on the raw ledger, without any trimming, case normalization or deduplication."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyweave.errors import AuditError
from tallyweave.functions.bookkeeping import (
    POSTING_TOLERANCE,
    exceeds_tolerance,
    debit_credit_difference,
    debit_credit_totals,
)
from tallyweave.functions.money import to_cents, total
from tallyweave.functions.text import is_blank
from tallyweave.operators.reshape import listed, pad_required_groups, stack_records
from tallyweave.sources.schemas import LEDGER, LEDGER_COLUMNS, REQUIRED_COLUMNS
from tallyweave.sources.scratch import materialize_with_metrics

_TEXT_COLUMNS = tuple(
    field.name for field in LEDGER if isinstance(field.dataType, StringType)
)


def summarize_integrity(ledger: DataFrame) -> DataFrame:
    """Check total balance, per-entry balance and nulls in a single pass, and return a one-row summary."""
    return _aggregate_entries(ledger).agg(*_summary_columns())


def compute_audited_volumes(posted_lines: DataFrame) -> DataFrame:
    """Compute line count and volume per entity, and raise if the audit fails. Assumes one entity per entry.

    Audit metrics are collected with an Observation during aggregation, so the lines are computed only once.
    """
    observation = Observation()
    grouped = (
        _aggregate_entries(posted_lines, "entity_id")
        .observe(observation, *_summary_columns())
        .groupBy("entity_id")
    )
    entity_totals = grouped.agg(
        F.sum("line_count").alias("line_count"), total("volume_usd").alias("volume_usd")
    )
    volumes, metrics = materialize_with_metrics(entity_totals, entities=F.count("*"))
    if metrics["entities"]:
        require_integrity(Row(**observation.get))
    return volumes


def require_integrity(summary: Row) -> None:
    """Raise AuditError unless the row from :func:`summarize_integrity` passed."""
    if not summary.passed:
        raise AuditError(
            f"the raw ledger failed its audit: debits and credits differ by {summary.difference_usd} USD, "
            f"{summary.unbalanced_entries} entries are unbalanced and {summary.null_values} values are null"
        )


def count_nulls(ledger: DataFrame) -> DataFrame:
    """Count nulls and blank strings per ledger column. A column fails if it is required and contains a null."""
    counts = ledger.agg(
        F.count("*").alias("row_count"),
        *(F.count(name).alias(f"filled_{name}") for name in LEDGER_COLUMNS),
        *(F.count_if(is_blank(name)).alias(f"blank_{name}") for name in _TEXT_COLUMNS),
    )
    column_stats = stack_records(
        {
            "column_name": F.lit(name),
            "row_count": F.col("row_count"),
            "null_count": F.col("row_count") - F.col(f"filled_{name}"),
            "blank_count": (
                F.col(f"blank_{name}")
                if name in _TEXT_COLUMNS
                else F.lit(0).cast("long")
            ),
            "required": F.lit(name in REQUIRED_COLUMNS),
        }
        for name in LEDGER_COLUMNS
    )
    return counts.select(column_stats).withColumn(
        "passed", ~F.col("required") | (F.col("null_count") == 0)
    )


def control_figures(ledger: DataFrame) -> DataFrame:
    """Count rows, nulls, exact distinct values and characters per column, for reconciling two copies."""
    unpivoted = ledger.select(
        stack_records(
            {
                "position": F.lit(position),
                "text": (
                    F.col(name) if name in _TEXT_COLUMNS else F.lit(None).cast("string")
                ),
                "number": (
                    F.lit(None).cast("double")
                    if name in _TEXT_COLUMNS
                    else F.col(name).cast("double")
                ),
            }
            for position, name in enumerate(LEDGER_COLUMNS)
        )
    )
    value_counts = unpivoted.groupBy("position", "text", "number").agg(
        F.count("*").alias("copies")
    )
    is_null = F.isnull("text") & F.isnull("number")
    frequency = F.coalesce("copies", F.lit(0))
    stats = (
        pad_required_groups(
            value_counts,
            listed(ledger.sparkSession, "position", range(len(LEDGER_COLUMNS))),
        )
        .groupBy(F.get(F.lit(list(LEDGER_COLUMNS)), "position").alias("column_name"))
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(is_null, frequency).otherwise(0)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.sum(F.coalesce(F.length("text"), F.lit(0)) * frequency).alias(
                "char_count"
            ),
        )
    )
    return stats.withColumn(
        "char_count",
        F.when(F.col("column_name").isin(*_TEXT_COLUMNS), F.col("char_count")),
    )


def _aggregate_entries(ledger: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute totals per entry. Also group by ``extra_keys``, since aggregating strings would force a sort."""
    null_count = reduce(add, (F.isnull(name).cast("int") for name in LEDGER_COLUMNS))
    lines = ledger.withColumns(
        {"amount_usd": to_cents(F.col("amount_usd")), "nulls": null_count}
    )
    return lines.groupBy("entry_id", *extra_keys).agg(
        *debit_credit_totals(),
        F.sum("nulls").alias("nulls"),
        F.count("*").alias("line_count"),
        total("amount_usd").alias("volume_usd"),
    )


def _summary_columns() -> list[Column]:
    difference = total(debit_credit_difference())
    unbalanced_count = F.count_if(
        exceeds_tolerance(debit_credit_difference(), POSTING_TOLERANCE)
    )
    null_count = F.coalesce(F.sum("nulls"), F.lit(0))
    return [
        total("debit_usd").alias("total_debit_usd"),
        total("credit_usd").alias("total_credit_usd"),
        difference.alias("difference_usd"),
        F.count("entry_id").alias("entry_count"),
        unbalanced_count.alias("unbalanced_entries"),
        null_count.alias("null_values"),
        ((difference == 0) & (unbalanced_count == 0) & (null_count == 0)).alias(
            "passed"
        ),
    ]
