"""Validate journal lines against posting conventions and master data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.bookkeeping import LINE_KEY, has_side
from tallyweave.functions.text import normalize_text, trim_whitespace
from tallyweave.operators.reshape import labels_where
from tallyweave.operators.skew import join_entries, summarize_entries
from tallyweave.sources.scratch import materialize


def find_rule_violations(
    lines: DataFrame, accounts: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return one row per line and violated rule.

    BAD_SIDE, BAD_AMOUNT and BAD_TIMESTAMP check the line's own values. WRONG_CURRENCY and STALE_ACCOUNT
    compare it with the catalogs, and MIXED_ENTRY compares it with the first line of its entry.
    """
    account_lookup = accounts.select(
        "account_code",
        F.struct("account_name", "financial_statement", "financial_class").alias(
            "listed"
        ),
    )
    entity_lookup = entities.select("entity_id", F.struct("currency").alias("entity"))
    line_account_attributes = F.struct(
        trim_whitespace("account_name").alias("account_name"),
        *(
            normalize_text(name).alias(name)
            for name in ("financial_statement", "financial_class")
        ),
    )
    rules = {
        "BAD_SIDE": _is_false_or_null(has_side()),
        "BAD_AMOUNT": _is_false_or_null(
            (F.col("amount_usd") > 0) & (F.col("amount_local") > 0)
        ),
        "BAD_TIMESTAMP": F.isnull("entry_timestamp"),
        "WRONG_CURRENCY": F.isnotnull("entity")
        & ~F.col("currency_code").eqNullSafe(F.col("entity.currency")),
        "STALE_ACCOUNT": line_account_attributes != F.col("listed"),
    }
    joined = lines.join(account_lookup, "account_code", "left").join(
        entity_lookup, "entity_id", "left"
    )
    flagged = materialize(
        joined.select(
            *LINE_KEY, "entry_date", "entity_id", labels_where(rules).alias("broken")
        )
    )
    violations = flagged.select(*LINE_KEY, F.explode("broken").alias("rule_name"))
    return violations.unionByName(
        _find_inconsistent_lines(flagged).withColumn("rule_name", F.lit("MIXED_ENTRY"))
    )


def _find_inconsistent_lines(lines: DataFrame) -> DataFrame:
    """Find lines whose date or entity differs from their entry's first line. Struct fields compare null-safely."""
    entry_header = F.struct("entry_date", "entity_id")
    entries = summarize_entries(
        lines,
        F.min_by(entry_header, "line_number").alias("first_heading"),
        (F.min(entry_header) != F.max(entry_header)).alias("is_mixed"),
    )
    return (
        join_entries(lines, entries.filter("is_mixed"))
        .filter(entry_header != F.col("first_heading"))
        .select(*LINE_KEY)
    )


def _is_false_or_null(condition: Column) -> Column:
    return ~F.coalesce(condition, F.lit(False))
