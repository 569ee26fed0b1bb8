"""Tables partitioned into ``year=/month=`` directories."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyweave.functions.dates import period_number
from tallyweave.sources import files, folders, partitions

PARTITION_COLUMNS = ("year", "month")


def partition_period() -> Column:
    """Return the period number of a row's partition. Filtering on it enables partition pruning."""
    return period_number(F.col("year"), F.col("month"))


def rebalance_by_month(rows: DataFrame) -> DataFrame:
    """Rebalance rows by month to avoid small files. Large months are split across tasks."""
    return rows.hint("rebalance", *PARTITION_COLUMNS)


def read_monthly(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, raising if an interrupted job left it incomplete."""
    folders.require_complete(spark, path)
    return files.read_parquet(spark, path, schema)


def write_monthly(
    rows: DataFrame,
    path: str,
    *,
    clustered: bool = False,
    table_format: str = "parquet",
    compression: str = "snappy"
) -> DataFrame:
    """Overwrite the whole table, including its schema, and return a DataFrame that reads it back.

    Set ``clustered`` to skip the shuffle when the rows come from another monthly table.
    ``table_format`` can be any typed format that the session has a data source for, such as orc or delta.
    """
    clustered_df = rows if clustered else rebalance_by_month(rows)
    options = {
        "partitionOverwriteMode": "static",
        "overwriteSchema": "true",
        "compression": compression,
    }
    clustered_df.write.save(
        path, table_format, "overwrite", list(PARTITION_COLUMNS), **options
    )
    folders.mark_complete(rows.sparkSession, path)
    return files.read_table(rows.sparkSession, path, rows.schema, table_format)


def replace_months(rows: DataFrame, path: str, periods: Collection[int]) -> None:
    """Overwrite the given periods of a Parquet table with the matching ``rows``, leaving other partitions untouched.

    The write doesn't shuffle. Call :func:`rebalance_by_month` first if the rows aren't already clustered by month.
    """
    if periods:
        months = [(period // 12, period % 12 + 1) for period in periods]
        filtered_df = rows.filter(partition_period().isin(sorted(periods)))
        partitions.replace(filtered_df, path, PARTITION_COLUMNS, months, clustered=True)
