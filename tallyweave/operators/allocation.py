"""Match funds (payments) to claims (amounts due) with ordered scans, avoiding a many-to-many join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.money import MONEY_TYPE, TOTAL_TYPE
from tallyweave.operators.ordered import OrderedGroups, running_max, running_sum


def allocate_in_order(
    items: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Allocate each group's funds to its claims in FIFO order.

    ``items`` must have the ``keys``, the ``order_by`` columns (no ties on either side), a boolean
    ``is_claim`` and a positive ``amount``. Returns the keys, ``claim`` and ``fund`` structs holding
    the other input columns, and the ``applied`` amount. Unpaid claim amounts have a null ``fund``.

    Running totals map claims and funds to two sequences of contiguous intervals. The start of each
    interval begins a segment that belongs to one claim and one fund, so the output has at most as
    many rows as the input.
    """
    payload_cols = [name for name in items.columns if name not in (*keys, "is_claim")]
    queues = OrderedGroups(items, [*keys, "is_claim"], order_by)
    intervals = queues.through(end=running_sum(F.col("amount"))).select(
        *keys,
        "is_claim",
        (F.col("end") - F.col("amount")).cast(TOTAL_TYPE).alias("start"),
        F.struct(
            F.struct(*payload_cols).alias("item"),
            F.col("end").cast(TOTAL_TYPE).alias("end"),
        ).alias("tile"),
    )
    # Add an open-ended sentinel interval after the last fund to capture unpaid claim amounts.
    sentinels = (
        queues.rows.filter(~F.col("is_claim"))
        .groupBy(*keys, "is_claim")
        .agg(F.sum("amount").cast(TOTAL_TYPE).alias("start"))
        .withColumn(
            "tile", F.struct(F.lit(None).alias("item"), F.lit(None).alias("end"))
        )
    )

    ordered_intervals = OrderedGroups(
        intervals.unionByName(sentinels), keys, ["start", "is_claim"]
    )
    segments = ordered_intervals.through(
        claim=ordered_intervals.last_of(F.when(F.col("is_claim"), F.col("tile"))),
        fund=ordered_intervals.last_of(F.when(~F.col("is_claim"), F.col("tile"))),
    )
    applied_amount = F.least("claim.value.end", "fund.value.end") - F.col("start")
    return segments.filter(F.col("claim.value.end") > F.col("start")).select(
        *keys,
        F.col("claim.value.item").alias("claim"),
        F.col("fund.value.item").alias("fund"),
        applied_amount.cast(MONEY_TYPE).alias("applied"),
    )


def exclude_advances(
    items: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Cap each fund at its group's open balance at that point, and drop funds reduced to zero.

    This stops :func:`allocate_in_order` from paying a claim with an earlier fund. The cumulative amount
    excluded up to an item is the running maximum of the excess of funds over claims.
    """
    amount = F.col("amount")
    is_claim = F.col("is_claim")
    with_excess = OrderedGroups(items, keys, order_by).through(
        excess=running_sum(F.when(is_claim, -amount).otherwise(amount))
    )
    with_peak = OrderedGroups(with_excess, keys, order_by).before(
        peak=running_max(F.col("excess"))
    )
    advance = F.greatest(F.col("excess") - F.greatest("peak", F.lit(0)), F.lit(0))
    return (
        with_peak.withColumn("amount", (amount - advance).cast(MONEY_TYPE))
        .filter(amount > 0)
        .select(*items.columns)
    )


def pair_with_latest(
    items: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Match each fund one-to-one with the latest preceding unmatched claim in its group (LIFO).

    ``items`` must have the ``keys``, the ``order_by`` columns and a boolean ``is_claim``. Returns the
    keys plus ``claim`` and ``fund`` structs holding the other input columns.

    This works like bracket matching: a claim increments the group's nesting depth and a fund decrements
    it. Within a nesting level, claims and funds alternate, so each fund directly follows its claim.
    """
    payload_cols = [name for name in items.columns if name not in (*keys, "is_claim")]
    depth_delta = F.when(F.col("is_claim"), 1).otherwise(-1)
    with_depth = OrderedGroups(items, keys, order_by).through(
        depth=running_sum(depth_delta)
    )
    with_level = with_depth.withColumn(
        "level", F.col("depth") + (~F.col("is_claim")).cast("int")
    )
    level_groups = OrderedGroups(with_level, [*keys, "level"], order_by)
    with_previous = level_groups.before(
        previous=level_groups.last_of(F.struct(*payload_cols))
    )
    return with_previous.filter(~F.col("is_claim") & F.isnotnull("previous")).select(
        *keys,
        F.col("previous.value").alias("claim"),
        F.struct(*payload_cols).alias("fund"),
    )
