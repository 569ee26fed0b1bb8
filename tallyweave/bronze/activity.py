"""Compare the actual distribution of business events with the planned distribution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions.text import trim_whitespace
from tallyweave.operators.reshape import stack_records


def compare_event_shares_to_plan(
    events: DataFrame, entities: DataFrame, templates: DataFrame
) -> DataFrame:
    """Compare each entity's and event type's share of all events with its share of the planned weights.

    A large ``share_gap`` indicates a source that sends too few or too many events. Events with an
    unknown code are grouped under a null ``code``, so window partitions are bounded by catalog size.
    """
    keys = ["dimension", "code"]
    plan = _weights(entities, "entity", "entity_id").unionByName(
        _weights(templates, "event_type", "event_type")
    )
    codes = {
        "entity": trim_whitespace("entity_id"),
        "event_type": trim_whitespace("event_type"),
    }
    counts = (
        events.select("event_id", "entity_id", "event_type")
        .distinct()
        .select(
            stack_records(
                {"dimension": F.lit(dimension), "code": code}
                for dimension, code in codes.items()
            )
        )
        .groupBy(*keys)
        .count()
    )
    code_totals = (
        counts.join(plan, keys, "full")
        .groupBy("dimension", F.when(F.col("is_listed"), F.col("code")).alias("code"))
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("event_count"),
            F.max("weight").alias("weight"),
        )
    )
    dimension_window = Window.partitionBy("dimension")
    actual, planned = (
        F.try_divide(name, F.sum(name).over(dimension_window))
        for name in ("event_count", "weight")
    )
    shares = code_totals.select(
        *keys,
        "event_count",
        actual.alias("actual_share"),
        planned.alias("planned_share")
    )
    return shares.withColumn(
        "share_gap", F.col("actual_share") - F.col("planned_share")
    )


def _weights(catalog: DataFrame, dimension: str, code_col: str) -> DataFrame:
    return catalog.select(
        F.lit(dimension).alias("dimension"),
        trim_whitespace(code_col).alias("code"),
        "weight",
        F.lit(True).alias("is_listed"),
    )
