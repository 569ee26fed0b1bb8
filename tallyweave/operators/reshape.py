"""Reshaping helpers shared by several reports."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the given order, or null if there are none.

    Labels must not contain commas: they are concatenated and split because Spark's array filter has no codegen.
    """
    joined = F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )
    return F.split(F.nullif(joined, F.lit("")), ",")


def stack_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one row per record. All records must have the same column names."""
    structs = (
        F.struct(*(value.alias(name) for name, value in record.items()))
        for record in records
    )
    return F.inline(F.array(*structs))


def listed(spark: SparkSession, column: str, values: Iterable) -> DataFrame:
    """Create a single-column DataFrame of ``values``, such as the groups a report must include even without data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.array(*map(F.lit, values))).alias(column)
    )


def pad_required_groups(df: DataFrame, required_groups: DataFrame) -> DataFrame:
    """Append key-only rows so that a later aggregation includes every required group."""
    return df.unionByName(required_groups, allowMissingColumns=True)


def sort_report(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a small report (bounded by a catalog or the calendar) in one partition to avoid sampling and a shuffle."""
    return df.coalesce(1).sortWithinPartitions(*order_by)


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ, with ``surplus`` as the left count minus the right count."""
    signed = left.withColumn("surplus", F.lit(1)).unionByName(
        right.withColumn("surplus", F.lit(-1))
    )
    return (
        signed.groupBy(*left.columns)
        .agg(F.sum("surplus").alias("surplus"))
        .filter(F.col("surplus") != 0)
    )


def compute_row_digests(df: DataFrame) -> DataFrame:
    """Compute a SHA-256 ``digest`` per row of primitive columns, to compare wide rows without shuffling them.

    Values are length-prefixed, so the encoding is unambiguous even with nulls, empty strings and separators.
    """
    parts = []
    for name, data_type in df.dtypes:
        text = (F.unix_micros(name) if data_type == "timestamp" else F.col(name)).cast(
            "string"
        )
        parts += [F.coalesce(F.octet_length(text), F.lit(-1)).cast("string"), text]
    return df.select(F.unhex(F.sha2(F.concat_ws(":", *parts), 256)).alias("digest"))
