"""Find root nodes and connected components in a logarithmic number of iterations.

Each iteration is materialized to truncate lineage, so losing an executor repeats at most one iteration.
Intermediate results are cleaned up afterwards. Joins are salted because a single node can be the parent
or neighbour of a large share of the graph.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.skew import salted_join
from tallyweave.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the root of each ``node`` by following ``parent`` pointers. Expects one row per node.

    Adds ``root`` and ``depth``, both null if the path leads into a cycle. Pointer jumping doubles the
    distance covered on each iteration. Any unresolved acyclic path has a node within one jump of its
    root, so if an iteration resolves no nodes, only cyclic paths remain.
    """
    return materialize_with_cleanup(
        parents.sparkSession, lambda: _walk_to_roots(parents)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with the smallest node ID in its ``component``.

    Each node takes its smallest neighbour with a lower ID as its parent. The resulting trees are contracted
    into their roots, and the edges between roots form the next, smaller graph. The number of connected
    nodes at least halves every two contractions. Self-loops are ignored.
    """
    return materialize_with_cleanup(edges.sparkSession, lambda: _contract_graph(edges))


def _walk_to_roots(parents: DataFrame) -> DataFrame:
    unresolved = materialize(
        parents.select(
            "node",
            "parent",
            F.col("parent").alias("root"),
            F.lit(1).cast("long").alias("depth"),
        )
    ).withColumn("finished", F.lit(False))
    resolved = []
    while True:
        all_nodes = reduce(DataFrame.unionByName, resolved, unresolved)
        ancestors = all_nodes.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "finished").alias("ahead"),
        )
        updated = salted_join(
            unresolved, ancestors, ["root"], spread_by=["node"], how="left"
        ).select(
            "node",
            "parent",
            F.coalesce("ahead.root", "root").alias("root"),
            (F.col("depth") + F.coalesce("ahead.depth", F.lit(0))).alias("depth"),
            F.coalesce("ahead.finished", F.lit(True)).alias("finished"),
        )
        materialized, metrics = materialize_with_metrics(
            updated, any=F.bool_or("finished"), all=F.bool_and("finished")
        )
        resolved.append(materialized.filter("finished"))
        unresolved = materialized.filter(~F.col("finished"))
        if metrics["all"] or not metrics["any"]:
            break
    cyclic = unresolved.select("node", "parent")
    return (
        reduce(DataFrame.unionByName, resolved)
        .drop("finished")
        .unionByName(cyclic, allowMissingColumns=True)
    )


def _contract_graph(input_edges: DataFrame) -> DataFrame:
    edges, has_edges = _materialize_edges(input_edges)
    contractions = []
    while has_edges:
        parents = edges.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("parent")
        )
        roots = find_roots(parents).select("node", F.col("root").alias("component"))
        contractions.append(roots)
        partly_relabeled = materialize(
            _relabel_nodes(edges, "b", roots, spread_by="a").distinct()
        )
        edges, has_edges = _materialize_edges(
            _relabel_nodes(partly_relabeled, "a", roots, spread_by="b")
        )

    labels = edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
    for i, roots in enumerate(reversed(contractions)):
        if i == 0:
            labels = roots
        else:
            labels = materialize(
                _relabel_nodes(
                    roots, "component", labels, spread_by="node"
                ).unionByName(labels)
            )
    root_labels = labels.select(
        F.col("component").alias("node"), "component"
    ).distinct()
    return labels.unionByName(root_labels)


def _materialize_edges(input_edges: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize the distinct edges, normalized to ``a < b``. Return them and whether any exist."""
    without_self_loops = input_edges.filter(F.col("a") != F.col("b"))
    edges = without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    materialized, metrics = materialize_with_metrics(edges, edges=F.count("*"))
    return materialized, metrics["edges"] > 0


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in ``column`` with its ``component`` from ``labels``, if it has one."""
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = salted_join(df, lookup, [column], [spread_by], "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
