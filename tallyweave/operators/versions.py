"""Deduplicate rows by keeping the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.operators.sieve import KeySieve


def newest(rows: DataFrame, key: Sequence[str], *version: str) -> DataFrame:
    """Return the latest row per key, ranked by the ``version`` columns descending with nulls last.

    Spark plans this as a window group limit that also runs before the shuffle, so each map task
    emits one row per key, regardless of the number of duplicates or versions.
    """
    window = Window.partitionBy(*key).orderBy(*map(F.desc_nulls_last, version))
    return (
        rows.withColumn("_rank", F.row_number().over(window))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def newest_in_place(
    rows: DataFrame, key: Sequence[str], *version: str, gather_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like :func:`newest`, optimized for materialized input with mostly unique keys.

    Only potential duplicates are shuffled, then rebalanced by ``gather_by`` if given. Costs three scans instead of one.
    """
    duplicate_filter = KeySieve.of_repeated(rows, key)
    deduplicated = newest(duplicate_filter.caught(rows), key, *version)
    return duplicate_filter.passed(rows).unionByName(
        deduplicated.hint("rebalance", *gather_by) if gather_by else deduplicated
    )
