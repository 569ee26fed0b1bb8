"""Job results and helpers for building and writing control reports."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.operators.reshape import listed, pad_required_groups, sort_report
from tallyweave.session import run_concurrently
from tallyweave.sources import files, folders


@dataclass(frozen=True)
class JobResult:
    """A job's main output table, read back from storage, and its control reports keyed by name."""

    rows: DataFrame
    reports: dict[str, DataFrame] = field(default_factory=dict)


def store_reports(folder: str, **reports: DataFrame) -> dict[str, DataFrame]:
    """Write each control report to ``<folder>/reports/<name>`` and return the reports read back from storage."""
    spark = next(iter(reports.values())).sparkSession
    reports_dir = folders.join(folder, "reports")
    writes = [
        partial(files.write_parquet, df, folders.join(reports_dir, name))
        for name, df in reports.items()
    ]
    return dict(zip(reports, run_concurrently(spark, *writes)))


def counts_as_row(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Build a single-row report from precomputed counts."""
    return spark.range(1, numPartitions=1).select(
        *(F.lit(n).cast("long").alias(name) for name, n in counts.items())
    )


def table_sizes(
    tables: Mapping[str, DataFrame],
    name_column: str = "table_name",
    summed: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the exact row count of each table, sorted by table name.

    For pre-aggregated tables, ``summed`` maps the table name to the row count column to sum.
    """
    weights = {name: F.col(column) for name, column in (summed or {}).items()}
    weighted_dfs = [
        table.select(
            F.lit(name).alias(name_column), weights.get(name, F.lit(1)).alias("rows")
        )
        for name, table in tables.items()
    ]
    combined = pad_required_groups(
        reduce(DataFrame.unionByName, weighted_dfs),
        listed(weighted_dfs[0].sparkSession, name_column, tables),
    )
    row_counts = combined.groupBy(name_column).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count")
    )
    return sort_report(row_counts, name_column)
