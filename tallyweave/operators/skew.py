"""Salted joins for skewed join keys.

Adaptive query execution can't split a skewed join when the other side comes directly from an
aggregation on the same key, which is the usual case here. These joins salt the key explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 50_000
MAX_SALTS = 65_536
MAX_HOT_KEYS = 10_000

LINES_PER_PART = 1_024
MAX_PARTS = 1_024


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the session's broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size_bytes))
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key. Supports inner, left, semi and anti joins.

    If the lookup is within the session's broadcast threshold, Spark broadcasts it in a regular join.
    Otherwise, hot keys are salted with a hash of ``spread_by`` and only their lookup rows are
    replicated. ``df`` is then scanned twice, so it should be materialized or cheap to compute.

    The hot key list is also broadcast, with a hash and a salt count for at most MAX_HOT_KEYS keys.
    A hot key beyond that limit is joined unsalted, but has at most 1 / MAX_HOT_KEYS of the rows.
    """
    if fits_broadcast(lookup):
        return df.join(lookup, list(keys), how)

    key_hash = F.xxhash64(*keys).alias("_key_hash")
    num_salts = F.least(F.ceil(F.count("*") / ROWS_PER_SALT), F.lit(MAX_SALTS)).cast(
        "int"
    )
    skewed_keys = (
        df.groupBy(key_hash).agg(num_salts.alias("_salts")).filter(F.col("_salts") > 1)
    )
    hot_keys = F.broadcast(
        skewed_keys.orderBy(F.desc("_salts"), "_key_hash").limit(MAX_HOT_KEYS)
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.select("*", key_hash)
            .join(hot_keys, "_key_hash", "left")
            .select(*side.columns, salt.alias("_salt"))
        )

    salted = add_salt(df, F.coalesce(F.pmod(F.hash(*spread_by), "_salts"), F.lit(0)))
    replicated_lookup = add_salt(
        lookup,
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts") - 1, F.lit(0)))),
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def summarize_entries(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate lines to one row per journal entry, with the salt values that :func:`join_entries` needs."""
    salts = F.sequence(F.min(_entry_salt()), F.max(_entry_salt()))
    return lines.groupBy("entry_id").agg(*aggregates, salts.alias("_parts"))


def join_entries(lines: DataFrame, entries: DataFrame, how: str = "inner") -> DataFrame:
    """Join lines to the output of :func:`summarize_entries`.

    The salt is derived from the line number, so no counting pass is needed. A very large entry
    spans many salt buckets, while a typical entry uses just one.
    """
    replicated = entries.withColumn("_part", F.explode("_parts")).drop("_parts")
    return (
        lines.withColumn("_part", _entry_salt())
        .join(replicated, ["entry_id", "_part"], how)
        .drop("_part")
    )


def _entry_salt() -> Column:
    return (F.abs(F.col("line_number") / LINES_PER_PART) % MAX_PARTS).cast("int")
