"""Test the generic operators against brute-force implementations on skewed data."""

import math
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tallyweave.operators import allocation, graph, ordered, series, skew
from tests.support import in_order, to_sorted_rows, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def generate_skewed_key(rng: random.Random):
    return rng.choice(["hot", "hot", None, f"cold {rng.randrange(40)}"])


def get_max_partition_share(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize(
    "rows_per_slice, max_cuts", [(1, 1000), (10, 1000), (1, 12), (1000, 1000)]
)
def test_running_aggregates_are_independent_of_slice_boundaries(
    spark, monkeypatch, rows_per_slice, max_cuts
):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", rows_per_slice)
    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)
    rng = random.Random(2)
    rows = [
        (generate_skewed_key(rng), position, rng.choice([None, rng.randrange(-9, 9)]))
        for position in range(600)
    ]
    with settings(spark, {"spark.sql.shuffle.partitions": "13"}):
        df = spark.createDataFrame(rows, "key string, position int, x int")
        groups = ordered.OrderedGroups(df, ["key"], ["position"])
        totals_df = groups.through(total=ordered.running_sum(F.col("x")))
        last_values_df = groups.before(last=groups.last_of(F.col("x"))).select(
            "key", "position", "last.value"
        )
        actual = to_sorted_rows(totals_df, "key", "position", "total"), to_sorted_rows(
            last_values_df
        )

    seen, expected = defaultdict(list), ([], [])
    for key, position, x in rows:
        expected[1].append((key, position, seen[key][-1] if seen[key] else None))
        seen[key] += [] if x is None else [x]
        expected[0].append((key, position, sum(seen[key]) if seen[key] else None))
    assert actual == tuple(map(in_order, expected))


def test_single_group_is_distributed_across_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        groups = ordered.OrderedGroups(
            spark.range(20_000).withColumn("key", F.col("id") < 0), ["key"], ["id"]
        )
        assert (
            get_max_partition_share(
                groups.through(n=ordered.running_sum(F.lit(1))).filter("n = id + 1")
            )
            < 0.2
        )


def test_running_sum_handles_tens_of_thousands_of_slices(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 1)
    groups = ordered.OrderedGroups(
        spark.range(70_000).withColumn("key", F.col("id") < 0), ["key"], ["id"]
    )
    assert (
        groups.through(n=ordered.running_sum(F.lit(1))).filter("n = id + 1").count()
        == 70_000
    )


def test_exact_quantiles_match_nearest_rank(spark):
    rng = random.Random(9)
    values_by_key = defaultdict(list)
    rows = [
        (generate_skewed_key(rng), rng.choice([7, rng.randrange(-500, 500)]))
        for _ in range(800)
    ]
    for key, x in sorted(rows, key=lambda row: row[1]):
        values_by_key[key].append(x)
    quantiles = {"low": Fraction(1, 100), "third": Fraction(1, 3), "top": Fraction(1)}
    expected = [
        (key, len(xs), *(xs[math.ceil(q * len(xs)) - 1] for q in quantiles.values()))
        for key, xs in values_by_key.items()
    ]
    actual_df = ordered.exact_quantiles(
        spark.createDataFrame(rows, "key string, x int"), ["key"], "x", quantiles
    )
    assert to_sorted_rows(actual_df) == in_order(expected)


def test_rows_are_numbered_without_gaps(spark):
    numbered_df = ordered.number_rows(
        spark.range(0, 3000, 3).repartition(5), [F.desc("id")], "number"
    )
    assert to_sorted_rows(numbered_df) == [
        (value, 1000 - value // 3) for value in range(0, 3000, 3)
    ]


def test_row_numbers_and_running_totals_are_stable_after_shuffle_output_loss(spark):
    numbered_df = ordered.number_rows(
        spark.range(500).repartition(5).withColumn("key", F.col("id") < 0), ["id"], "n"
    )
    totals_df = ordered.OrderedGroups(numbered_df, ["key"], ["id"]).through(
        total=ordered.running_sum(F.col("n"))
    )
    actual_df = totals_df.select("n", "total")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for _ in range(2):
        assert sorted(actual_df.collect()) == [
            (n, n * (n + 1) // 2) for n in range(1, 501)
        ]
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    rng = random.Random(3)
    df = spark.createDataFrame(
        [(generate_skewed_key(rng), number) for number in range(500)],
        "key string, number int",
    )
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("cold 1", 4), ("unused", 5)]
    lookup_df = spark.createDataFrame(lookup_rows, "key string, x int")
    assert to_sorted_rows(
        skew.salted_join(df, lookup_df, ["key"], ["number"], how)
    ) == to_sorted_rows(df.join(lookup_df, "key", how))


def test_joins_distribute_hot_key_across_partitions(spark):
    lines_df = spark.range(4000).selectExpr(
        "concat('E', id < 0) AS entry_id", "int(id) AS line_number"
    )
    entries_df = skew.summarize_entries(lines_df, F.count("*").alias("lines"))
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        salted_df = skew.salted_join(
            lines_df, entries_df, ["entry_id"], ["line_number"]
        )
        for joined_df in (salted_df, skew.join_entries(lines_df, entries_df)):
            assert joined_df.filter("lines = 4000").count() == 4000
            assert get_max_partition_share(joined_df) < 0.2


def test_finds_missing_ranges_across_block_boundaries(spark):
    present = sorted(
        {0, 1, 5, 2**16 - 1, 2**16, 2**17 + 1, 2**32 - 1, 2**32 + 1, 2**48, 10**18 - 1}
    )
    numbers_df = spark.createDataFrame([(n,) for n in [*present, 5, None]], "n long")
    expected = [
        (low + 1, high - 1) for low, high in zip(present, present[1:]) if high - low > 1
    ]
    assert to_sorted_rows(series.find_missing_ranges(numbers_df, "n")) == expected


def test_missing_steps_are_filled_with_zero(spark):
    totals_df = spark.createDataFrame(
        [("a", 2, 5), ("a", 4, 7), (None, 0, 1)], "key string, step int, x int"
    )
    assert to_sorted_rows(
        series.fill_missing_steps(totals_df, ["key"], "step", last=4, first=1)
    ) == [
        *(("a", step, x) for step, x in [(1, 0), (2, 5), (3, 0), (4, 7)]),
        *((None, step, int(step == 0)) for step in range(5)),
    ]


def claims_and_funds(spark):
    rng = random.Random(4)
    rows = [
        (
            generate_skewed_key(rng),
            position,
            rng.random() < 0.5,
            Decimal(rng.randint(1, 4)),
        )
        for position in range(400)
    ]
    return rows, spark.createDataFrame(
        rows, "key string, position int, is_claim boolean, amount decimal(18,2)"
    )


def test_allocation_matches_unit_by_unit_fifo(spark):
    rows, items_df = claims_and_funds(spark)
    units = defaultdict(list)
    for key, position, is_claim, amount in rows:
        units[key, is_claim] += [position] * int(amount)
    expected = []
    for key in {row[0] for row in rows}:
        claims = units[key, True]
        pairs = zip(claims, units[key, False] + [None] * len(claims))
        expected += [(*pair, len(list(run))) for pair, run in groupby(pairs)]
    allocated_df = allocation.allocate_in_order(items_df, ["key"], ["position"])
    actual_df = allocated_df.select("claim.position", "fund.position", "applied")
    assert to_sorted_rows(actual_df.toDF("claim", "fund", "applied")) == in_order(
        expected
    )


def test_pairing_matches_lifo_stack(spark):
    rows, items_df = claims_and_funds(spark)
    unmatched_claims, expected = defaultdict(list), []
    for key, position, is_claim, _ in rows:
        if is_claim:
            unmatched_claims[key].append(position)
        elif unmatched_claims[key]:
            expected.append((unmatched_claims[key].pop(), position))
    actual_df = allocation.pair_with_latest(items_df, ["key"], ["position"]).select(
        "claim.position", "fund.position"
    )
    assert to_sorted_rows(actual_df.toDF("claim", "fund")) == in_order(expected)


def test_find_roots_matches_iterative_traversal(spark):
    rng = random.Random(5)
    parents = {node: node - 1 for node in range(1, 150)}
    parents |= {node: 149 for node in range(200, 300)}
    parents |= {node: rng.randrange(300, 420) for node in range(300, 400)}
    parents |= {500: 501, 501: 502, 502: 503, 503: 500, 504: 500, 505: 505}

    def find_root_and_depth(node):
        for depth in range(1, len(parents) + 1):
            node = parents[node]
            if node not in parents:
                return node, depth
        return None, None

    actual_df = graph.find_roots(
        spark.createDataFrame(list(parents.items()), "node int, parent int")
    )
    assert to_sorted_rows(actual_df) == in_order(
        (node, parent, *find_root_and_depth(node)) for node, parent in parents.items()
    )


def test_connected_components_match_naive_union_find(spark):
    rng = random.Random(6)
    path = rng.sample(range(1000), 120)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(2000, 2100)),
        (7000, 7000),
        (7001, None),
    ]
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(120)
    ]
    components = {}
    for a, b in edges:
        if b is not None and a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    actual_df = graph.connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert to_sorted_rows(actual_df) == in_order(
        (node, min(component)) for node, component in components.items()
    )
