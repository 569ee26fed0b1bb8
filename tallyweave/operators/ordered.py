"""Running totals, previous values, quantiles and row numbers for groups too large for one task.

A window function processes each group in a single task. Here, large groups are range-partitioned into
*slices* at sampled cut points. Each slice is computed independently, seeded with the aggregate of the
preceding slices. Sampling only affects load balancing: any choice of cut points gives the same result.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.sources.scratch import materialize, materialize_with_metrics

ROWS_PER_SLICE = 10_000

# Cut points are broadcast, so their number is capped. Larger inputs get larger slices instead.
MAX_CUTS = 65_535

_SLICE = "_slice"
_CUTS = "_cuts"
_GROUP = "_group"
_POSITION = "_position"
_CARRIED = "_carried"

# monotonically_increasing_id() stores the row index within the partition in this many low bits.
_POSITION_BITS = 33


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate function and its input. It must be associative so that it can resume from a partial result."""

    aggregate: Callable[[Column | str], Column]
    value: Column


def running_sum(value: Column) -> RunningAggregate:
    """Define a running total of ``value``."""
    return RunningAggregate(F.sum, value)


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum of ``value``."""
    return RunningAggregate(F.max, value)


class OrderedGroups:
    """Rows grouped by ``keys`` (null-safe) and sorted by ``order_by``, which must have no ties.

    The constructor materializes the input and the cut points so that later steps and retries see
    the same slices; ``rows`` reads the materialized copy. Each scan then shuffles the rows once.
    If no group is large, a scan uses a regular window.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order_by)
        self.rows, metrics = materialize_with_metrics(df, size=F.count("*"))
        self._cuts, self._most_cuts = self._sample_cuts(metrics["size"])

    def last_of(self, value: Column) -> RunningAggregate:
        """Define an aggregate for the last non-null value, as a struct of the sort columns and ``value``."""
        return running_max(
            F.when(value.isNotNull(), F.struct(*self._order, value.alias("value")))
        )

    def before(self, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates per group, excluding the current row. They are null on a group's first row."""
        return self._scan(aggregates, last_row=-1)

    def through(self, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates per group, including the current row."""
        return self._scan(aggregates, last_row=Window.currentRow)

    def _sample_cuts(self, size: int) -> tuple[DataFrame | None, int]:
        """Return sorted cut points for each group sampled more than once, and the maximum count per group."""
        if size < 2 * ROWS_PER_SLICE:
            return None, 0
        sample = self.rows.sample(
            min(1 / ROWS_PER_SLICE, MAX_CUTS / (2 * size)), seed=0
        ).limit(MAX_CUTS)
        sorted_cuts = F.sort_array(F.collect_list(F.struct(*self._order))).alias(_CUTS)
        large_groups = (
            sample.groupBy(self._group_hash())
            .agg(sorted_cuts)
            .filter(F.size(_CUTS) > 1)
        )
        cut_points, metrics = materialize_with_metrics(
            large_groups, most=F.max(F.size(_CUTS))
        )
        return cut_points, metrics["most"] or 0

    def _scan(
        self, aggregates: Mapping[str, RunningAggregate], last_row: int
    ) -> DataFrame:
        values = {name: agg.value for name, agg in aggregates.items()}
        if not self._most_cuts:
            return _apply_running_aggregates(
                self.rows.withColumns(values),
                aggregates,
                self._keys,
                self._order,
                last_row,
            )

        sliced = self._sliced().withColumns(values)
        partial_aggs = (
            sliced.filter(F.isnotnull(_CUTS))
            .groupBy(*self._keys, _SLICE)
            .agg(*(agg.aggregate(name).alias(name) for name, agg in aggregates.items()))
        )
        # Prepend a seed row to each slice that carries the aggregate of all preceding slices.
        seed_rows = _apply_running_aggregates(
            partial_aggs, aggregates, self._keys, [_SLICE], last_row=-1
        ).withColumn(_CARRIED, F.lit(True))
        seeded = sliced.drop(_CUTS).unionByName(seed_rows, allowMissingColumns=True)
        scanned = _apply_running_aggregates(
            seeded,
            aggregates,
            [_SLICE, *self._keys],
            [F.desc_nulls_last(_CARRIED), *self._order],
            last_row,
        )
        return scanned.filter(F.isnull(_CARRIED)).drop(_SLICE, _CARRIED)

    def _sliced(self) -> DataFrame:
        """Add each row's slice index by binary search: the number of its group's cut points at or before it.

        Generated code reads the cut point array in place. Drop that column before any step that copies rows.
        """
        initial_cols = {
            _GROUP: self._group_hash(),
            _POSITION: F.struct(*self._order),
            _SLICE: F.lit(0),
        }
        df = self.rows.withColumns(initial_cols).join(
            F.broadcast(self._cuts), _GROUP, "left"
        )
        slice_index = F.col(_SLICE)
        for bit in reversed(range(self._most_cuts.bit_length())):
            is_at_or_after_cut = F.get(
                _CUTS, slice_index.bitwiseOR(2**bit - 1)
            ) <= F.col(_POSITION)
            df = df.withColumn(
                _SLICE,
                slice_index.bitwiseOR(F.when(is_at_or_after_cut, 2**bit).otherwise(0)),
            )
        return df.drop(_GROUP, _POSITION)

    def _group_hash(self) -> Column:
        """Hash the group keys. Collisions are harmless: the colliding groups just share cut points."""
        return F.xxhash64(*self._keys).alias(_GROUP)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Compute each group's ``size`` and the named quantiles of ``value``, which must not be null.

    Quantile q of n sorted values is the value at rank ceil(q * n). Unlike ``percentile``, this
    never holds a group in memory, and duplicate values are pre-aggregated into counts.
    """
    # The subtotal row has a null value and sorts first, so the running max propagates the group size to every row.
    counts = df.groupingSets([[*keys, value], list(keys)], *keys, value).agg(
        F.count("*").alias("copies")
    )
    is_total = F.isnull(value)
    frequency = F.col("copies")
    ranked = OrderedGroups(counts, keys, [value]).through(
        size=running_max(F.when(is_total, frequency)),
        reached=running_sum(F.when(~is_total, frequency)),
    )

    def quantile_expr(q: Fraction) -> Column:
        return F.min(
            F.when(
                F.col("reached") * q.denominator >= F.col("size") * q.numerator,
                F.col(value),
            )
        )

    return ranked.groupBy(*keys, "size").agg(
        *(quantile_expr(q).alias(name) for name, q in quantiles.items())
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, sorted by ``order_by``, which must have no ties.

    Sorts and materializes eagerly because Spark resamples range boundaries each time a plan runs.
    """
    return materialize_with_row_numbers(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by), name, first=1
    )[0]


def materialize_with_row_numbers(
    df: DataFrame, name: str, first: int
) -> tuple[DataFrame, int]:
    """Materialize ``df``, add consecutive row numbers in partition order, and return it with its row count.

    Collects one count per partition to the driver and embeds the resulting offsets in the plan as a literal.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(2**_POSITION_BITS - 1)
    indexed = materialize(
        df.withColumns({_SLICE: F.spark_partition_id(), name: row_index})
    )

    sizes = dict(indexed.groupBy(_SLICE).count().collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=first,
        )
    )
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<long>"), _SLICE)
    return indexed.withColumn(name, F.col(name) + offset).drop(_SLICE), sum(
        sizes.values()
    )


def _apply_running_aggregates(
    df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    last_row: int,
) -> DataFrame:
    """Replace each column named in ``aggregates`` with its running aggregate from the start of the group."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, last_row)
    )
    return df.withColumns(
        {name: agg.aggregate(name).over(window) for name, agg in aggregates.items()}
    )
