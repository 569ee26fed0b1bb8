"""Readers for the raw directory, which has one Parquet file or directory per table, named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.errors import MissingTableError
from tallyweave.operators.ordered import OrderedGroups, number_rows, running_sum
from tallyweave.operators.skew import salted_join
from tallyweave.sources import files, folders, footers
from tallyweave.sources.schemas import (
    CATALOG_SCHEMAS,
    JOURNAL_SCHEMA,
    LEDGER,
    TABLE_SCHEMAS,
)
from tallyweave.sources.scratch import materialize

# Low bits reserved for the row index when record_seq is derived from the file rank and row index.
_ROW_INDEX_BITS = 36


def table_path(raw_dir: str, table: str, file_format: str = "parquet") -> str:
    """Return the path of a table in a raw directory."""
    return folders.join(raw_dir, f"{table}.{file_format}")


def has_table(spark: SparkSession, raw_dir: str, table: str) -> bool:
    """Return whether a raw table exists as Parquet or CSV."""
    return any(
        folders.exists(spark, table_path(raw_dir, table, suffix))
        for suffix in ("parquet", "csv")
    )


def read_table(
    spark: SparkSession, raw_dir: str, table: str, *, verify: bool = False
) -> DataFrame:
    """Read a raw table with its declared schema. With ``verify``, raise if any file doesn't match that schema."""
    path = table_path(raw_dir, table)
    _require_path(spark, path)
    df = files.read_parquet(spark, path, TABLE_SCHEMAS[table])
    if verify:
        footers.verify_files(
            spark, path, TABLE_SCHEMAS[table], footers.list_files(df), exact_types=True
        )
    return df


def read_catalog(spark: SparkSession, raw_dir: str, catalog: str) -> DataFrame:
    """Read a master data table from ``<catalog>.csv``, falling back to ``<catalog>.parquet``."""
    csv_path = table_path(raw_dir, catalog, "csv")
    if folders.exists(spark, csv_path):
        return files.read_csv(spark, csv_path, CATALOG_SCHEMAS[catalog])
    return read_table(spark, raw_dir, catalog)


def read_journal(
    spark: SparkSession, raw_dir: str, *, exact_types: bool = True
) -> DataFrame:
    """Read the raw journal, raising if any file has a missing column or a type mismatch.

    A source with only the ledger columns has no write order. Versions are then derived from file path
    and row order, so deduplication keeps the last occurrence of a line in the last file.
    """
    path = table_path(raw_dir, "journal_lines")
    journal_df = read_table(spark, raw_dir, "journal_lines")
    file_paths = footers.list_files(journal_df)
    version_columns = set(JOURNAL_SCHEMA.names) - set(LEDGER.names)
    is_unversioned = (
        bool(file_paths)
        and version_columns.isdisjoint(footers.read_schema(spark, file_paths[0]).names)
        and version_columns.isdisjoint(read_with_merged_schema(spark, path).columns)
    )
    footers.verify_files(
        spark,
        path,
        LEDGER if is_unversioned else JOURNAL_SCHEMA,
        file_paths,
        exact_types=exact_types,
    )
    return (
        with_file_order_versions(spark.read.schema(LEDGER).parquet(path))
        if is_unversioned
        else journal_df
    )


def read_csv_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read unparsed CSV records from the ``journal_csv`` table, falling back to the directory's ``*.csv`` files.

    Each line of a file becomes one row. Large files are read and numbered in parallel.
    """
    if folders.exists(spark, table_path(input_dir, "journal_csv")):
        return read_table(spark, input_dir, "journal_csv", verify=True)
    _require_path(spark, input_dir)
    # Spark reports URI-encoded file names, where "+" is literal and must not be decoded as a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    records_df = spark.read.text(input_dir, pathGlobFilter="*.csv").select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("raw_text"),
    )
    numbered_df = OrderedGroups(
        records_df, ["file_name"], ["block", "position"]
    ).through(row_no=running_sum(F.lit(1)))
    row_id = F.xxhash64("file_name", "row_no").alias("row_id")
    return numbered_df.select(
        row_id, "file_name", F.col("row_no").cast("int"), "raw_text"
    )


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet, merging the schemas of all files."""
    _require_path(spark, path)
    return spark.read.option("mergeSchema", "true").parquet(path)


def with_file_order_versions(ledger_df: DataFrame) -> DataFrame:
    """Add ``record_seq`` (file and row order) and ``ingested_at`` (file modification time) to a direct Parquet scan."""
    with_metadata_df = ledger_df.select(
        "*",
        "_metadata.file_path",
        "_metadata.row_index",
        "_metadata.file_modification_time",
    )
    file_ranks_df = number_rows(
        with_metadata_df.select("file_path").distinct(), ["file_path"], "file_rank"
    )
    return salted_join(
        with_metadata_df,
        materialize(file_ranks_df),
        ["file_path"],
        spread_by=["row_index"],
    ).select(
        *ledger_df.columns,
        (F.shiftleft("file_rank", _ROW_INDEX_BITS) + F.col("row_index")).alias(
            "record_seq"
        ),
        F.col("file_modification_time").alias("ingested_at"),
    )


def _require_path(spark: SparkSession, path: str) -> None:
    if not folders.exists(spark, path):
        raise MissingTableError(f"there is no table at {path}")
