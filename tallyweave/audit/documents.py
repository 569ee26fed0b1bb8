"""Graph analyses of source documents linked by references in line descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.bookkeeping import debit
from tallyweave.functions.money import total
from tallyweave.functions.text import (
    extract_document_refs,
    extract_first_document_ref,
    trim_whitespace,
)
from tallyweave.operators.graph import find_roots, connected_components
from tallyweave.operators.skew import salted_join
from tallyweave.sources.scratch import materialize


def resolve_document_chains(lines: DataFrame) -> DataFrame:
    """Resolve each document's parent and root document.

    The parent is the minimum of the first document references in its lines' descriptions. Chains can
    have any length; a chain that reaches a cycle has a null root.
    """
    parent_candidates = lines.select(
        trim_whitespace("document_reference").alias("node"),
        extract_first_document_ref("description").alias("parent"),
    )
    parents = (
        parent_candidates.filter(F.col("node") != F.col("parent"))
        .groupBy("node")
        .agg(F.min("parent").alias("parent"))
    )
    return find_roots(parents).select(
        F.col("node").alias("document_reference"),
        F.col("parent").alias("parent_document"),
        F.col("root").alias("root_document"),
        F.col("depth").cast("int"),
        F.isnull("root").alias("in_cycle"),
    )


def group_connected_documents(lines: DataFrame) -> DataFrame:
    """Group documents into connected components, each identified by its minimum document reference."""
    document_lines = lines.filter(F.isnotnull("document_reference")).withColumn(
        "node", trim_whitespace("document_reference")
    )
    other_refs = F.array_except(extract_document_refs("description"), F.array("node"))
    exploded_refs = document_lines.select(
        "node",
        debit().alias("debit_usd"),
        F.posexplode_outer(other_refs).alias("position", "cited"),
    )
    deduplicated_debit = F.when(
        F.coalesce("position", F.lit(0)) == 0, F.col("debit_usd")
    )
    edges = materialize(
        exploded_refs.groupBy("node", "cited").agg(
            total(deduplicated_debit).alias("debit_usd")
        )
    )

    node_components = connected_components(
        edges.select(F.col("node").alias("a"), F.col("cited").alias("b"))
    )
    node_debits = edges.groupBy("node").agg(total("debit_usd").alias("debit_usd"))
    component_stats = (
        node_components.join(node_debits, "node", "left")
        .groupBy("component")
        .agg(
            F.count("*").alias("group_size"),
            total("debit_usd").alias("group_debit_usd"),
        )
    )
    return salted_join(
        node_components, component_stats, ["component"], spread_by=["node"]
    ).select(
        F.col("node").alias("document_reference"),
        F.col("component").alias("group_id"),
        "group_size",
        "group_debit_usd",
    )
