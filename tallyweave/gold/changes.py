"""Change data capture (CDC) between two snapshots of the ledger fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.bookkeeping import LINE_KEY
from tallyweave.gold.tables import line_key
from tallyweave.operators.sieve import KeySieve
from tallyweave.sources import monthly

FACT_KEY = "ledger_line_key"


def detect_fact_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return inserted, updated and deleted lines, with the full ``old`` and ``new`` rows as structs.

    Snapshots are joined on the natural key. A fact DataFrame that comes directly from deduplication
    is already partitioned by that key, which avoids another shuffle. The old row's surrogate key is
    an incompressible hash, so it is only shuffled if it can't be recomputed after the join.
    """
    new_row = F.struct(*new_df.columns)
    non_key_values = F.struct(
        *(name for name in new_df.columns if name not in (FACT_KEY, *LINE_KEY))
    )
    mismatched_key = F.when(~F.col(FACT_KEY).eqNullSafe(line_key()), F.struct(FACT_KEY))
    restored_keys = {
        FACT_KEY: F.when(F.isnull("odd_key"), line_key()).otherwise(
            F.col("odd_key")[FACT_KEY]
        ),
        **{name: F.col(name) for name in LINE_KEY},
    }
    old_row = F.struct(
        *(
            restored_keys.get(name, F.col("old")[name]).alias(name)
            for name in new_df.columns
        )
    )
    joined_df = (
        old_df.select(
            *LINE_KEY, non_key_values.alias("old"), mismatched_key.alias("odd_key")
        )
        .join(new_df.select(*LINE_KEY, new_row.alias("new")), [*LINE_KEY], "full")
        .withColumn("old", F.when(F.isnotnull("old"), old_row))
    )
    change_type = (
        F.when(F.isnull("old"), "INSERT")
        .when(F.isnull("new"), "DELETE")
        .otherwise("UPDATE")
    )
    return joined_df.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.coalesce(f"new.{FACT_KEY}", f"old.{FACT_KEY}").alias(FACT_KEY),
        *LINE_KEY,
        change_type.alias("change_type"),
        "old",
        "new",
    )


def apply_changes(old_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Merge changes into the stored fact rows and return the result, clustered by month.

    Inserts, which make up most changes, bypass the join. Unaffected existing rows bypass it too
    and are not shuffled.
    """
    stale_keys_df = changes_df.filter(F.col("change_type") != "INSERT").select(FACT_KEY)
    inserts_df, updates_df = (
        changes_df.filter(F.col("change_type") == change_type).select("new.*")
        for change_type in ("INSERT", "UPDATE")
    )
    key_filter = KeySieve.of(stale_keys_df, [FACT_KEY])
    retained_df = key_filter.caught(old_df).join(stale_keys_df, FACT_KEY, "left_anti")
    # Deduplicate updates: an interrupted run can leave a moved line in two month partitions, each yielding an update.
    to_rebalance_df = retained_df.unionByName(inserts_df).unionByName(
        updates_df.distinct()
    )
    return key_filter.passed(old_df).unionByName(
        monthly.rebalance_by_month(to_rebalance_df)
    )


def summarize_changes(changes_df: DataFrame) -> DataFrame:
    """Select each change's keys and type, with its old and new date key and USD amount."""
    summary_fields = [
        (version, name)
        for name in ("date_key", "amount_usd")
        for version in ("old", "new")
    ]
    summary_cols = (
        F.col(version)[name].alias(f"{version}_{name}")
        for version, name in summary_fields
    )
    return changes_df.select(FACT_KEY, *LINE_KEY, "change_type", *summary_cols)
