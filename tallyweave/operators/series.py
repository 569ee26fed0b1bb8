"""Gap filling and gap detection for integer series."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.sources.scratch import materialize

_BLOCK_BITS = 16


def fill_missing_steps(
    totals: DataFrame,
    keys: Sequence[str],
    step_col: str,
    last: int,
    first: int | None = None,
) -> DataFrame:
    """Add a row for each group's missing steps up to ``last``, with all measures set to 0.

    ``totals`` must have one row per group and step, so window sizes are bounded by the number of calendar
    periods. Each group starts at its own earliest step, or at ``first`` if that is earlier.
    """
    window = Window.partitionBy(*keys).orderBy(step_col)
    start = F.col(step_col)
    if first is not None:
        start = F.when(
            F.lag(step_col).over(window).isNull(), F.least(start, F.lit(first))
        ).otherwise(start)
    end = F.coalesce(
        F.lead(step_col).over(window) - 1, F.greatest(F.col(step_col), F.lit(last))
    )
    ranges = totals.withColumn("_steps", F.sequence(start, end))
    measures = [name for name in totals.columns if name not in (*keys, step_col)]
    return ranges.withColumn("_step", F.explode("_steps")).select(
        *keys,
        F.col("_step").alias(step_col),
        *(
            F.when(F.col("_step") == F.col(step_col), F.col(name))
            .otherwise(0)
            .alias(name)
            for name in measures
        ),
    )


def find_missing_ranges(df: DataFrame, column: str) -> DataFrame:
    """Return the gaps between the values of ``column`` as ``first_missing`` and ``last_missing``.

    Values must be non-negative and may repeat. Gaps are found hierarchically: within blocks of
    65,536 values, then between those blocks, and so on. No window partition exceeds 65,536 rows,
    however dense or sparse the values are.
    """
    distinct_values = materialize(
        df.filter(F.isnotnull(column)).select(F.col(column).alias("low")).distinct()
    )
    ranges = distinct_values.withColumn("high", F.col("low"))
    gaps = []
    for shift in range(_BLOCK_BITS, 64 + _BLOCK_BITS, _BLOCK_BITS):
        blocks = ranges.withColumn("block", F.shiftright("low", min(shift, 63)))
        previous_high = F.lag("high").over(Window.partitionBy("block").orderBy("low"))
        candidates = blocks.select(
            (previous_high + 1).alias("first_missing"),
            (F.col("low") - 1).alias("last_missing"),
        )
        gaps.append(candidates.filter(F.col("first_missing") <= F.col("last_missing")))
        ranges = blocks.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return reduce(DataFrame.unionByName, gaps)
