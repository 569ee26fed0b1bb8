"""Standardize, deduplicate and validate raw journal line versions to produce the cleansed ledger.

The order matters. Keys are trimmed first so that a resent line with extra whitespace is still deduplicated. Dates
are validated last so that an invalid latest version rejects the line instead of falling back to an older version.
"""

from collections.abc import Collection
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions import dates
from tallyweave.functions.bookkeeping import LINE_KEY
from tallyweave.functions.money import to_cents
from tallyweave.functions.text import normalize_text, trim_whitespace
from tallyweave.operators.skew import fits_broadcast
from tallyweave.operators.versions import newest, newest_in_place
from tallyweave.sources.schemas import CLEANSED_LEDGER_SCHEMA, JOURNAL_SCHEMA


def known_before(journal: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the journal rows ingested before the start of ``cutoff_date`` (UTC)."""
    return journal.filter(F.col("ingested_at") < dates.utc_midnight(cutoff_date))


def conform(journal: DataFrame) -> DataFrame:
    """Standardize and cast every version. Rows with an invalid date keep their raw values in ``delivered``."""
    return journal.withColumns(_conformed_columns())


def get_latest_versions(journal: DataFrame, *, in_place: bool = False) -> DataFrame:
    """Return the conformed version with the highest ``record_seq`` for each line, valid or not.

    ``in_place`` produces the same rows using three scans, and shuffles only lines that have duplicates.
    Use it for jobs that keep all columns and don't need the output partitioned by line key.
    """
    return (newest_in_place if in_place else newest)(
        conform(journal), LINE_KEY, "record_seq"
    )


def with_calendar(versions: DataFrame) -> DataFrame:
    """Add calendar columns derived from ``entry_date``."""
    return versions.withColumns(_calendar_columns())


def accepted(latest_versions: DataFrame) -> DataFrame:
    """Return the latest versions that have a valid date, in the cleansed ledger schema."""
    return with_calendar(latest_versions.filter(F.isnotnull("entry_date"))).selectExpr(
        *CLEANSED_LEDGER_SCHEMA.names
    )


def filter_rejected(latest_versions: DataFrame) -> DataFrame:
    """Return the latest versions that lack a valid date, with their raw values and rejection reason."""
    return latest_versions.filter(F.isnotnull("delivered")).select(
        "delivered.*", F.lit("INVALID_ENTRY_DATE").alias("reason")
    )


def cleanse(journal: DataFrame, *, in_place: bool = False) -> DataFrame:
    """Build the cleansed ledger. Unbalanced entries and lines with unknown codes are retained."""
    return accepted(get_latest_versions(journal, in_place=in_place))


def cleanse_months(journal: DataFrame, periods: Collection[int]) -> DataFrame:
    """Return the cleansed lines for the given months. Much cheaper than cleansing the full journal."""
    period = dates.date_to_period(dates.parse_date(F.col("entry_date")))
    return _cleanse_where(journal, period.isin(sorted(periods)))


def cleanse_accounts(journal: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the cleansed lines for the given accounts. Much cheaper than a full cleanse if the codes can be broadcast."""
    codes = accounts.select(F.col("account_code").alias("wanted_code"))
    if not fits_broadcast(codes):
        return cleanse(journal).join(
            codes, F.col("account_code") == F.col("wanted_code"), "left_semi"
        )
    joined_journal = journal.join(
        F.broadcast(codes),
        trim_whitespace("account_code") == F.col("wanted_code"),
        "left",
    )
    return _cleanse_where(joined_journal, F.isnotnull("wanted_code"))


def _cleanse_where(journal: DataFrame, predicate: Column) -> DataFrame:
    """Return the cleansed lines whose latest version matches a predicate on the raw values.

    Non-matching versions can't be filtered out first, since they may supersede a matching one. Instead, they
    are shuffled with only their key and ``record_seq`` populated, then dropped because their date is null.
    """
    return cleanse(
        journal.withColumn("is_wanted", predicate).withColumns(_values_if_wanted())
    )


# Cached because nearly every plan uses these expressions, and building them takes hundreds of JVM calls.
@cache
def _conformed_columns() -> dict[str, Column]:
    entry_date = dates.parse_date(F.col("entry_date"))
    return {
        **{
            name: trim_whitespace(name)
            for name in ("entry_id", "entity_id", "cost_center_id", "account_code")
        },
        **{name: normalize_text(name) for name in ("entry_type", "currency_code")},
        **{name: to_cents(F.col(name)) for name in ("amount_local", "amount_usd")},
        "entry_date": entry_date,
        "entry_timestamp": dates.parse_timestamp(F.col("entry_timestamp")),
        "delivered": F.when(entry_date.isNull(), F.struct(*JOURNAL_SCHEMA.names)),
    }


@cache
def _calendar_columns() -> dict[str, Column]:
    return {
        "year": F.year("entry_date"),
        "month": F.month("entry_date"),
        "quarter": F.quarter("entry_date"),
        "day_name": dates.day_name("entry_date"),
        "is_weekend": dates.is_weekend("entry_date"),
    }


@cache
def _values_if_wanted() -> dict[str, Column]:
    value_columns = (
        name for name in JOURNAL_SCHEMA.names if name not in (*LINE_KEY, "record_seq")
    )
    return {name: F.when(F.col("is_wanted"), F.col(name)) for name in value_columns}
