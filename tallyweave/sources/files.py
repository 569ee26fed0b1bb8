"""Parquet, CSV and JSON I/O with explicit schemas and no type inference."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampNTZType, TimestampType

from tallyweave.errors import SchemaError

# Typed formats that store a table as a plain directory of files, with no transaction log.
PLAIN_FORMATS = ("parquet", "orc", "avro")

# Codec for logs and frequently rewritten partitions.
HIGH_COMPRESSION_CODEC = "zstd"

# RFC 4180 quoting without whitespace trimming. A null is an empty field and an empty string is "".
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_STRICT_READ_OPTIONS = {
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "false",
}

# Multiline CSV files are not splittable across tasks, so cap their size.
_CSV_RECORDS_PER_FILE = 1_000_000


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.inline(F.lit(None).cast(f"array<{schema.simpleString()}>")))
        .limit(0)
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType, table_format: str
) -> DataFrame:
    """Read a table with its columns in schema order, including partition columns."""
    # Formats with a transaction log, such as Delta, reject a user-specified schema.
    df = spark.read.load(
        str(path), table_format, schema if table_format in PLAIN_FORMATS else None
    )
    return df if df.columns == schema.names else df.select(*schema.names)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return read_table(spark, path, schema, "parquet")


def write_parquet(rows: DataFrame, path: str, compression: str = "snappy") -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    rows.write.mode("overwrite").parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_compact(rows: DataFrame, path: str) -> DataFrame:
    """Rebalance before :func:`write_parquet` to avoid small files when writing a small subset of a large table."""
    return write_parquet(rows.hint("rebalance"), path)


def require_schema(found: StructType, expected: StructType, path: str) -> None:
    """Raise on a missing column or type mismatch, which Spark would read as nulls or fail on mid-job."""
    found_types = {field.name: field.dataType for field in found}
    mismatches = [
        (
            f"{field.name} is {found_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            if field.name in found_types
            else f"{field.name} is missing"
        )
        for field in expected
        if not _types_match(found_types.get(field.name), field.dataType)
    ]
    if mismatches:
        raise SchemaError(
            f"{path} departs from its declared schema: {'; '.join(mismatches)}"
        )


def _types_match(found: DataType | None, expected: DataType) -> bool:
    if isinstance(found, TimestampNTZType):
        return isinstance(expected, TimestampType)
    return found is not None and found.simpleString() == expected.simpleString()


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite a directory with UTF-8 CSV files with headers, preserving every value exactly."""
    options = {
        **_CSV_DIALECT,
        "lineSep": "\n",
        "maxRecordsPerFile": str(_CSV_RECORDS_PER_FILE),
    }
    rows.write.mode("overwrite").options(**options).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType, *, exact: bool = False
) -> DataFrame:
    """Read CSV with a header, failing on mismatched column names or malformed records.

    By default, any line ending is accepted and an empty field is null. With ``exact``, the output of
    :func:`write_csv` round-trips: ``""`` stays an empty string and carriage returns are preserved.
    """
    options = {**_CSV_DIALECT, **_STRICT_READ_OPTIONS}
    if exact:
        # Spark reads any field equal to nullValue as null, so use a string that never occurs in the data.
        options |= {"nullValue": uuid.uuid4().hex, "lineSep": "\n"}
    return spark.read.schema(schema).options(**options).csv(path)


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV as string columns, taking the column names from the header."""
    return spark.read.options(**_CSV_DIALECT, **_STRICT_READ_OPTIONS).csv(path)


def write_json(rows: DataFrame, path: str) -> None:
    """Overwrite a directory with JSON Lines files. Reading the part files in name order preserves any sort order."""
    rows.write.mode("overwrite").json(path, ignoreNullFields=False, encoding="UTF-8")
