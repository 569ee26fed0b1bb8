"""Per-file schema validation for Parquet tables.

Spark reads a column missing from a file as nulls, and schema merging hides this if any other file has the column.
This module defaults each missing column to a *sentinel*: a value outside the footer min/max statistics of valid files.
Filtering on the sentinels lets predicate pushdown skip the valid files, on the executors and on any file system.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from tallyweave.errors import SchemaError
from tallyweave.sources import files, folders

_SENTINELS = {
    "string": "'\U0010ffff missing'",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "double": "-1.7e308D",
    "timestamp": "TIMESTAMP '9999-12-30 23:59:59.999Z'",
}
_MISSING_COLUMN_PATTERN = re.compile(
    r"\S+ departs from its declared schema: \w+ is missing"
)
_TYPE_MISMATCH_PATTERN = re.compile(
    r"reading file (\S+)\. Data type mismatches when reading Parquet column \[(\w+)\]"
)


def read_schema(spark: SparkSession, file_path: str) -> StructType:
    """Read a file's schema directly from its footer, without running a Spark job."""
    jvm, (fs, hadoop_path) = spark._jvm, folders.get_filesystem_and_path(
        spark, file_path
    )
    footer = jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter(
        fs.getConf(),
        hadoop_path,
        jvm.org.apache.parquet.format.converter.ParquetMetadataConverter.SKIP_ROW_GROUPS,
    )
    converter = jvm.org.apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter(
        spark._jsparkSession.sessionState().conf()
    )
    return StructType.fromDDL(
        converter.convert(footer.getFileMetaData().getSchema()).toDDL()
    )


def list_files(df: DataFrame) -> list[str]:
    """Return the sorted paths of a DataFrame's input files."""
    return sorted(map(folders.from_uri, df.inputFiles()))


def verify_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_paths: list[str],
    *,
    exact_types: bool,
) -> None:
    """Raise an error naming the file if any of a table's files has a missing column or a type mismatch.

    This takes one pass over the footers. Spark losslessly widens some types, such as float to double;
    ``exact_types`` rejects those too, at the cost of a second pass.
    """
    for file_path in file_paths[:1]:
        _verify_file(spark, file_path, schema)
    if len(file_paths) < 2:
        return
    if exact_types and not _merged_schema_matches(spark, [path], schema):
        while len(file_paths) > 1:
            mid = len(file_paths) // 2
            file_paths = (
                file_paths[mid:]
                if _merged_schema_matches(spark, file_paths[:mid], schema)
                else file_paths[:mid]
            )
        _verify_file(spark, file_paths[0], schema)

    df = spark.read.schema(with_sentinel_defaults(schema)).parquet(path)
    # Legacy files have no timestamp statistics. Scan timestamps separately to keep data skipping for other columns.
    field_groups = (
        [field for field in schema if _is_timestamp(field) == is_ts]
        for is_ts in (False, True)
    )
    predicates = (
        reduce(or_, map(_is_sentinel, group)) for group in field_groups if group
    )
    scans = [
        df.filter(predicate).select("_metadata.file_path") for predicate in predicates
    ]
    with as_schema_errors():
        for (candidate_uri,) in (
            reduce(DataFrame.union, scans).distinct().toLocalIterator()
        ):
            _verify_file(spark, folders.from_uri(candidate_uri), schema)


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a schema in which a column missing from a file defaults to its sentinel value."""
    return StructType(
        [
            StructField(
                f.name, f.dataType, metadata={"EXISTS_DEFAULT": _sentinel_sql(f)}
            )
            for f in schema
        ]
    )


def fail_on_sentinels(df: DataFrame) -> DataFrame:
    """Fail when a sentinel from :func:`with_sentinel_defaults` is evaluated, to catch files added after validation."""

    def validate_column(field: StructField) -> Column:
        message = F.lit(f" departs from its declared schema: {field.name} is missing")
        error_expr = F.raise_error(F.concat("_metadata.file_path", message))
        return (
            F.when(_is_sentinel(field), error_expr)
            .otherwise(F.col(field.name))
            .alias(field.name)
        )

    return df.select(*map(validate_column, df.schema))


@contextmanager
def as_schema_errors() -> Iterator[None]:
    """Re-raise a scan failure caused by a missing column or type mismatch as a SchemaError that names the file."""
    try:
        yield
    except SchemaError:
        raise
    except Exception as error:
        if missing := _MISSING_COLUMN_PATTERN.search(str(error)):
            raise SchemaError(missing[0]) from error
        if mismatch := _TYPE_MISMATCH_PATTERN.search(str(error)):
            raise SchemaError(
                f"{mismatch[1]} departs from its declared schema: {mismatch[2]} is retyped"
            ) from error
        raise


def _verify_file(spark: SparkSession, file_path: str, schema: StructType) -> None:
    files.require_schema(read_schema(spark, file_path), schema, file_path)


def _merged_schema_matches(
    spark: SparkSession, paths: list[str], schema: StructType
) -> bool:
    """Return whether the files' schemas merge without conflict and contain the expected columns and types."""
    try:
        files.require_schema(
            spark.read.option("mergeSchema", "true").parquet(*paths).schema,
            schema,
            paths[0],
        )
    except SchemaError:
        return False
    except Exception as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return False
    return True


def _is_timestamp(field: StructField) -> bool:
    return isinstance(field.dataType, TimestampType)


def _sentinel_sql(field: StructField) -> str:
    return _SENTINELS[field.dataType.simpleString()]


def _is_sentinel(field: StructField) -> Column:
    return F.col(field.name) == F.expr(_sentinel_sql(field))
