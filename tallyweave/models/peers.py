"""Cluster cost centers into peer groups by their operating expense mix."""

from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.errors import ConvergenceError
from tallyweave.functions.bookkeeping import in_class, in_subclass, is_debit
from tallyweave.functions.money import total
from tallyweave.silver.catalogs import with_account_attributes
from tallyweave.sources import files, folders
from tallyweave.sources.scratch import materialize, scratch_scope

NUM_PEER_GROUPS = 5
MAX_ITERATIONS = 300
MAX_STARTS = 20

_COST_CENTER_KEY = ("entity_id", "cost_center_id")


def list_expense_subclasses(accounts: DataFrame) -> list[str]:
    """Return the sorted operating expense subclasses, which are the features of a spend profile."""
    return sorted(
        row.subclass
        for row in _expense_accounts(accounts).select("subclass").distinct().collect()
    )


def build_spend_profiles(
    lines: DataFrame, accounts: DataFrame, subclasses: list[str]
) -> DataFrame:
    """Compute ``spend_usd`` and its ``shares`` by subclass for each entity and cost center."""
    debit_lines = lines.filter(is_debit() & (F.col("amount_usd") > 0)).dropna(
        subset=list(_COST_CENTER_KEY)
    )
    total_spend = total("amount_usd")
    subtotals = [
        total(F.when(in_subclass(name), F.col("amount_usd"))) for name in subclasses
    ]
    shares = [subtotal.cast("double") / total_spend for subtotal in subtotals]
    return (
        with_account_attributes(debit_lines, _expense_accounts(accounts))
        .groupBy(*_COST_CENTER_KEY)
        .agg(
            total_spend.alias("spend_usd"),
            F.array(*shares).cast("array<double>").alias("shares"),
        )
    )


def assign_clusters(
    profiles: DataFrame, num_clusters: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Add a ``cluster_id`` column by running k-means until the assignments stop changing.

    A run that leaves a cluster empty or fails to converge is retried with a new seed, more
    initialization steps and more iterations. Raises ``ConvergenceError`` if every attempt fails.
    """
    k = profiles.select("shares").distinct().limit(num_clusters).count()
    if k < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector("shares"))
    kmeans = KMeans(k=k, predictionCol="cluster_id", tol=0.0)
    for attempt in range(MAX_STARTS):
        max_iter = MAX_ITERATIONS * (attempt + 1)
        model = (
            kmeans.setSeed(attempt)
            .setInitSteps(2 + attempt)
            .setMaxIter(max_iter)
            .fit(features_df)
        )
        if (
            model.summary.numIter < max_iter
            and sum(size > 0 for size in model.summary.clusterSizes) == k
        ):
            return model.transform(features_df).drop("features")
    raise ConvergenceError(
        f"none of {MAX_STARTS} starts of k-means settled on {k} peer groups"
    )


def cluster_cost_centers(
    lines: DataFrame,
    accounts: DataFrame,
    output_dir: str,
    num_clusters: int = NUM_PEER_GROUPS,
) -> DataFrame:
    """Write the peer group centroids, then write and return each cost center's cluster and distance to its centroid."""
    subclasses = list_expense_subclasses(accounts)
    feature_indices = range(len(subclasses))
    with scratch_scope(lines.sparkSession):
        clustered = assign_clusters(
            materialize(build_spend_profiles(lines, accounts, subclasses)), num_clusters
        )
        centroids = clustered.groupBy("cluster_id").agg(
            F.count("*").alias("cost_centers"),
            F.lit(subclasses).cast("array<string>").alias("subclasses"),
            F.array(*(F.avg(F.col("shares")[i]) for i in feature_indices))
            .cast("array<double>")
            .alias("mean_shares"),
        )
        stored_centroids = files.write_parquet(
            centroids, folders.join(output_dir, "peer_group_profiles")
        )
        squared_diffs = (
            (F.col("shares")[i] - F.col("mean_shares")[i]) ** 2 for i in feature_indices
        )
        members = clustered.join(F.broadcast(stored_centroids), "cluster_id").select(
            *_COST_CENTER_KEY,
            "spend_usd",
            "cluster_id",
            F.sqrt(reduce(add, squared_diffs, F.lit(0.0))).alias("distance"),
        )
        return files.write_parquet(
            members, folders.join(output_dir, "peer_group_members")
        )


def _expense_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.filter(in_class("EXPENSE") & F.isnotnull("subclass"))
