"""Validate CSV drops from a secondary source, read as ``file_name``, ``row_no`` and ``raw_text`` records.

Each file has its own header, and both the columns and their order can vary between files.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from tallyweave.functions.records import has_valid_quoting, split_fields
from tallyweave.operators.skew import salted_join
from tallyweave.sources.schemas import LEDGER, LEDGER_COLUMNS

OK = "OK"

_HEADER_ROW = 1
_NUMBER_PATTERNS = {
    IntegerType(): r"\A-?\d+\z",
    DoubleType(): r"\A-?(\d+\.?\d*|\.\d+)\z",
}


def validate_records(records: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each record and populate the ledger columns for OK records.

    A file is accepted if its header contains each ledger column exactly once. An invalid record gets
    the first of BAD_HEADER, BAD_SHAPE and BAD_NUMBER that applies. Valid header rows are dropped.
    """
    header_names = F.col("names")
    expected_names = F.lit(list(LEDGER_COLUMNS))
    layouts = (
        _parse_headers(records)
        .filter(
            F.forall(
                expected_names,
                lambda name: F.size(_find_header_positions(header_names, name)) == 1,
            )
        )
        .select(
            "file_name",
            F.size(header_names).alias("field_count"),
            F.transform(
                expected_names,
                lambda name: F.array_position(header_names, name).cast("int"),
            ).alias("positions"),
        )
    )
    ordered_fields = F.transform(
        "positions", lambda position: F.try_element_at("fields", position)
    )
    parsed = (
        salted_join(records, layouts, ["file_name"], spread_by=["row_no"], how="left")
        .filter(F.isnull("positions") | (F.col("row_no") != _HEADER_ROW))
        .withColumn("fields", split_fields(F.col("raw_text")))
        .withColumn(
            "texts", F.transform(ordered_fields, lambda text: F.when(text != "", text))
        )
    )
    numeric_checks = (
        _is_null_or_numeric(_get_field(field.name), field.dataType)
        for field in LEDGER
        if field.dataType in _NUMBER_PATTERNS
    )
    status = (
        F.when(F.isnull("positions"), "BAD_HEADER")
        .when(
            (F.size("fields") != F.col("field_count"))
            | ~has_valid_quoting(F.col("raw_text")),
            "BAD_SHAPE",
        )
        .when(~reduce(and_, numeric_checks), "BAD_NUMBER")
        .otherwise(OK)
    )
    validated = parsed.withColumn("status", status).withColumn(
        "texts", F.when(F.col("status") == OK, F.col("texts"))
    )
    typed_columns = (
        _get_field(field.name).try_cast(field.dataType).alias(field.name)
        for field in LEDGER
    )
    return validated.select(*records.columns, "status", *typed_columns)


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Report the columns that are MISSING, EXTRA, REPEATED or MOVED in each file's header."""
    row_counts = records.groupBy("file_name").agg(
        F.count_if(F.col("row_no") != _HEADER_ROW).alias("affected_records")
    )
    headers = row_counts.join(_parse_headers(records), "file_name", "left")
    header_names = F.coalesce("names", F.array().cast("array<string>"))
    expected_names = F.lit(list(LEDGER_COLUMNS))
    column_name = F.col("column_name")
    column_positions = (
        headers.filter(header_names != expected_names)
        .withColumn(
            "column_name",
            F.explode(F.array_remove(F.array_union(expected_names, header_names), "")),
        )
        .withColumns(
            {
                "declared_position": F.nullif(
                    F.array_position(expected_names, column_name), F.lit(0)
                ).cast("int"),
                "found_at": _find_header_positions(header_names, column_name),
            }
        )
        .withColumn("actual_position", F.get("found_at", 0))
    )
    issue = (
        F.when(F.isnull("actual_position"), "MISSING")
        .when(F.isnull("declared_position"), "EXTRA")
        .when(F.size("found_at") > 1, "REPEATED")
        .when(F.col("actual_position") != F.col("declared_position"), "MOVED")
    )
    return column_positions.select(
        "file_name",
        "column_name",
        issue.alias("issue"),
        "declared_position",
        "actual_position",
        "affected_records",
    ).filter(F.isnotnull("issue"))


def _parse_headers(records: DataFrame) -> DataFrame:
    header_rows = records.filter(F.col("row_no") == _HEADER_ROW)
    return header_rows.select(
        "file_name", split_fields(F.col("raw_text")).alias("names")
    )


def _find_header_positions(header_names: Column, name: Column) -> Column:
    """Return all 1-based positions of a column name in a header."""
    return F.array_compact(
        F.transform(header_names, lambda field, index: F.when(field == name, index + 1))
    )


def _get_field(name: str) -> Column:
    """Return a record's string value for the given ledger column."""
    return F.get("texts", LEDGER_COLUMNS.index(name))


def _is_null_or_numeric(text: Column, data_type: IntegerType | DoubleType) -> Column:
    return text.isNull() | (
        text.rlike(_NUMBER_PATTERNS[data_type]) & text.try_cast(data_type).isNotNull()
    )
