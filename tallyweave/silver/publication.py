"""Validation for the published ledger: incomplete or unbalanced entries are withheld with all their lines."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyweave.functions.bookkeeping import (
    PUBLISHING_TOLERANCE,
    exceeds_tolerance,
    net,
    debit_credit_totals,
)
from tallyweave.functions.money import total
from tallyweave.operators.reshape import labels_where
from tallyweave.operators.sieve import KeySieve
from tallyweave.operators.skew import join_entries, summarize_entries
from tallyweave.sources.schemas import (
    CLEANSED_LEDGER_SCHEMA,
    REQUIRED_COLUMNS,
    extend_schema,
)

UNBALANCED = "UNBALANCED"
PUBLISHED_RATE_TYPE = DecimalType(18, 6)
PUBLISHED_SCHEMA = extend_schema(
    CLEANSED_LEDGER_SCHEMA, exchange_rate_to_usd=PUBLISHED_RATE_TYPE
)


def with_published_types(lines: DataFrame) -> DataFrame:
    """Cast the exchange rate to decimal, since published tables must not have floating-point columns."""
    return lines.withColumn(
        "exchange_rate_to_usd",
        F.col("exchange_rate_to_usd").try_cast(PUBLISHED_RATE_TYPE),
    )


def find_withheld_entries(lines: DataFrame) -> DataFrame:
    """Return the entries that are unbalanced or missing a required value, with their ``reasons``."""
    has_null = reduce(or_, (F.isnull(name) for name in REQUIRED_COLUMNS))
    entries = summarize_entries(
        lines,
        total(net()).alias("difference_usd"),
        F.bool_or(has_null).alias("incomplete"),
    )
    reasons = {
        UNBALANCED: exceeds_tolerance("difference_usd", PUBLISHING_TOLERANCE),
        "MISSING_VALUE": F.col("incomplete"),
    }
    return (
        entries.filter(reduce(or_, reasons.values()))
        .withColumn("reasons", labels_where(reasons))
        .drop("incomplete")
    )


def explode_reasons(withheld_entries: DataFrame) -> DataFrame:
    """Return one row per withheld entry and reason, for use as a correction report."""
    return withheld_entries.select(
        "entry_id", F.explode("reasons").alias("reason"), "difference_usd"
    )


def get_publishable_lines(lines: DataFrame, withheld_entries: DataFrame) -> DataFrame:
    """Return the lines of entries that aren't withheld. A key prefilter lets most lines skip the shuffle."""
    key_filter = KeySieve.of(withheld_entries, ["entry_id"])
    return join_entries(
        key_filter.caught(lines), withheld_entries, "left_anti"
    ).unionByName(key_filter.passed(lines))


def get_withheld_lines(lines: DataFrame, withheld_entries: DataFrame) -> DataFrame:
    """Return the lines of withheld entries, each with its entry's ``difference_usd`` and ``reasons``."""
    return join_entries(
        KeySieve.of(withheld_entries, ["entry_id"]).caught(lines), withheld_entries
    )


def control_figures(published_lines: DataFrame, table_format: str) -> DataFrame:
    """Compute monthly control totals for reconciling copies of the published ledger."""
    return published_lines.groupBy(
        F.lit(table_format).alias("table_format"), "year", "month"
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("entry_id").alias("entry_count"),
        *debit_credit_totals(),
        F.coalesce(F.sum("exchange_rate_to_usd"), F.lit(0))
        .cast(DecimalType(28, 6))
        .alias("rate_total"),
        F.max("entry_timestamp").alias("last_entry_timestamp"),
        F.count_if(F.isnull("description")).alias("null_descriptions"),
        F.coalesce(F.sum(F.length("description")), F.lit(0)).alias("description_chars"),
    )
