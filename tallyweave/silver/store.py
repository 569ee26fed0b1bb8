"""Storage paths, readers and writers for the cleansed layer."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tallyweave.sources import files, folders, logs, monthly
from tallyweave.sources.schemas import CATALOG_SCHEMAS, CLEANSED_LEDGER_SCHEMA


def ledger_path(cleansed_dir: str) -> str:
    """Return the path of the cleansed ledger, which is partitioned by year and month."""
    return folders.join(cleansed_dir, "general_ledger")


def dimension_path(cleansed_dir: str, catalog_name: str) -> str:
    """Return the path of a cleansed dimension table."""
    return folders.join(cleansed_dir, "dimensions", catalog_name)


def published_path(output_dir: str) -> str:
    """Return the path of the published ledger, which is partitioned by year and month."""
    return folders.join(output_dir, "published_ledger")


def rejected_lines_path(cleansed_dir: str) -> str:
    """Return the quarantine path for lines without a valid date."""
    return folders.join(cleansed_dir, "quarantine", "journal_lines")


def write_rejected(
    lines: DataFrame, cleansed_dir: str, key_ranges: Collection[int] | None = None
) -> None:
    """Overwrite the quarantine table, partitioned by entry number range, or only the given ``key_ranges``."""
    logs.write_key_ranges(
        lines, "entry_id", rejected_lines_path(cleansed_dir), key_ranges
    )


def require_ledger(spark: SparkSession, cleansed_dir: str) -> None:
    """Raise unless a load of the cleansed ledger has completed."""
    folders.require_complete(spark, ledger_path(cleansed_dir))


def read_ledger(spark: SparkSession, cleansed_dir: str) -> DataFrame:
    """Read the cleansed ledger, raising if its load did not complete."""
    return monthly.read_monthly(
        spark, ledger_path(cleansed_dir), CLEANSED_LEDGER_SCHEMA
    )


def write_dimension(df: DataFrame, cleansed_dir: str, catalog_name: str) -> DataFrame:
    """Overwrite a cleansed dimension table and return the rows read back from storage."""
    path = dimension_path(cleansed_dir, catalog_name)
    stored_dimension = files.write_parquet(df, path)
    folders.mark_complete(df.sparkSession, path)
    return stored_dimension


def read_dimension(
    spark: SparkSession, cleansed_dir: str, catalog_name: str
) -> DataFrame:
    """Read a cleansed dimension table, raising if its load did not complete."""
    path = dimension_path(cleansed_dir, catalog_name)
    folders.require_complete(spark, path)
    return files.read_parquet(spark, path, CATALOG_SCHEMAS[catalog_name])
