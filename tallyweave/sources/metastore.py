"""Register directories as external tables in the Spark catalog so that SQL and BI tools can query them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyweave.errors import ConfigurationError
from tallyweave.sources import files, folders


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a catalog schema if it doesn't exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(name)} LOCATION {_path_literal(spark, location)}"
    )


def require_available(
    spark: SparkSession, name: str, base_dir: str, repoint: bool = False
) -> None:
    """Raise unless ``name`` is unused or an external table under ``base_dir``. ``repoint`` allows any location."""
    details = _describe_table(spark, name)
    if details and details.get("Type") != "EXTERNAL":
        raise ConfigurationError(
            f"{name} exists and is not an external table; choose another name"
        )
    if details and not repoint:
        location, base_dir = (
            folders.qualify_path(spark, path)
            for path in (details["Location"], base_dir)
        )
        if not f"{location}/".startswith(f"{base_dir}/"):
            raise ConfigurationError(
                f"{name} is the table at {location}; choose another name, or ask to repoint it"
            )


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    *,
    table_format: str = "parquet",
    repoint: bool = False,
) -> DataFrame:
    """Register ``name`` as an external table at ``path`` and return it as a DataFrame.

    An existing table at that location is kept, or re-registered without touching data if its schema or format changed.
    A table located elsewhere is rejected unless ``repoint`` is set. Managed tables and views are always rejected.
    """
    require_available(spark, name, path, repoint)
    table = _quote_identifier(name)
    if spark.catalog.tableExists(table) and not _table_matches(
        spark, name, path, schema, table_format
    ):
        spark.sql(f"DROP TABLE {table}")
    columns_ddl = ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}"
        for field in schema
    )
    partition_ddl = (
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
        if partition_by
        else ""
    )
    storage_ddl = f"USING {_quote_identifier(table_format)} {partition_ddl} LOCATION {_path_literal(spark, path)}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) {storage_ddl}")
    if partition_by and table_format in files.PLAIN_FORMATS:
        spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def points_to(spark: SparkSession, name: str, path: str) -> bool:
    """Return whether ``name`` is a table located at ``path``."""
    location = _describe_table(spark, name).get("Location")
    return bool(location) and folders.qualify_path(
        spark, location
    ) == folders.qualify_path(spark, path)


def create_view(
    spark: SparkSession, name: str, expressions: Sequence[str], table: str
) -> DataFrame:
    """Create or replace a view that selects ``expressions`` from a registered table. No data is copied."""
    view = _quote_identifier(name)
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(expressions)} FROM {_quote_identifier(table)}"
    )
    return spark.table(view)


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    if not spark.catalog.tableExists(_quote_identifier(name)):
        return {}
    return {
        row.col_name: row.data_type
        for row in spark.sql(
            f"DESCRIBE TABLE EXTENDED {_quote_identifier(name)}"
        ).collect()
    }


def _table_matches(
    spark: SparkSession, name: str, path: str, schema: StructType, table_format: str
) -> bool:
    return (
        points_to(spark, name, path)
        and _describe_table(spark, name).get("Provider") == table_format
        and dict(spark.table(_quote_identifier(name)).dtypes)
        == {f.name: f.dataType.simpleString() for f in schema}
    )


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _path_literal(spark: SparkSession, path: str) -> str:
    return (
        "'"
        + folders.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )
