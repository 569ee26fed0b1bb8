"""Apply an effective-dated change feed to the chart of accounts. Both inputs must already be cleansed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.operators.versions import newest
from tallyweave.sources.schemas import ACCOUNT_ATTRIBUTES

DELETE = "DELETE"


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Return each account's latest change by effective date, including deletes. The highest ID breaks ties."""
    return newest(changes, ["account_code"], "effective_date", "change_id")


def current_accounts(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply all changes and return the current accounts, each with its ``last_change_id``."""
    latest_changes = deciding_changes(_with_catalog_rows(accounts, changes))
    active_accounts = latest_changes.filter(~F.col("change_type").eqNullSafe(DELETE))
    return active_accounts.select(
        "account_code", *ACCOUNT_ATTRIBUTES, F.col("change_id").alias("last_change_id")
    )


def account_history(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 account history, with inclusive ``valid_from`` and exclusive ``valid_to``.

    A null date means the interval is unbounded on that side. No-op changes don't create a version, and a
    deleted account has no version until it is added again. An account has at most one state per day, so
    window partition sizes are bounded by the number of days.
    """
    daily_changes = newest(
        _with_catalog_rows(accounts, changes),
        ["account_code", "effective_date"],
        "change_id",
    )
    states = daily_changes.select(
        "account_code",
        F.col("effective_date").alias("valid_from"),
        F.when(
            ~F.col("change_type").eqNullSafe(DELETE), F.struct(*ACCOUNT_ATTRIBUTES)
        ).alias("state"),
    )
    account_window = Window.partitionBy("account_code").orderBy(
        F.asc_nulls_first("valid_from")
    )
    versions = (
        states.withColumn("previous", F.lag("state").over(account_window))
        .filter(~F.col("state").eqNullSafe(F.col("previous")))
        .withColumn("valid_to", F.lead("valid_from").over(account_window))
        .filter(F.isnotnull("state"))
    )
    return versions.select(
        "account_code",
        F.row_number().over(account_window).alias("version_no"),
        "state.*",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def _with_catalog_rows(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """Union the changes with the catalog rows, which act as undated changes that precede all others."""
    return changes.unionByName(accounts, allowMissingColumns=True)
