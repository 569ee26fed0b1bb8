"""Test helpers for comparing results and inspecting job output."""

import json
import math
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tallyweave.accounting import cash
from tallyweave.equivalent_sql import SHARED_CTES, get_sql_statement
from tallyweave.operators import ordered, skew
from tallyweave.sources.schemas import TABLE_SCHEMAS


class SimulatedStop(Exception):
    """Raised by a test to simulate a crash in the middle of a job."""


def stop(*_arguments, **_options):
    raise SimulatedStop


@contextmanager
def settings(spark, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def large_plans(spark):
    """Force large-data code paths on small inputs: many slices, no automatic broadcast joins, salted keys."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with pytest.MonkeyPatch.context() as patch, settings(spark, conf):
        patch.setattr(ordered, "ROWS_PER_SLICE", 10)
        patch.setattr(skew, "ROWS_PER_SALT", 10)
        patch.setattr(skew, "LINES_PER_PART", 4)
        patch.setattr(cash, "WIDE_ENTRY", 1)
        yield


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()


def select(data_dir: str, statement: str) -> list[tuple]:
    """Return the sorted rows of a SQL statement, which may reference the shared CTEs for the cleansed tables."""
    return to_sorted_rows(run_sql(data_dir, f"WITH {SHARED_CTES} {statement}"))


def to_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return rows as a sorted list of tuples, with timestamps as naive UTC datetimes."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    values = (
        [table[name].to_pylist() for name in columns]
        if columns
        else [c.to_pylist() for c in table.columns]
    )
    return in_order(tuple(map(_normalize_value, row)) for row in zip(*values))


def in_order(rows) -> list[tuple]:
    """Sort rows with nulls last. Floats are excluded from the sort key because their last digits may differ."""
    return sorted(
        rows,
        key=lambda row: [
            (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
        ],
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for left, right in zip(actual, expected):
        assert all(map(_values_match, left, right)), f"{left} != {right}"
    assert len(actual) == len(expected)


def assert_matches_sql(result_df: DataFrame, query, data_dir: str) -> None:
    """Assert that the result matches the query's equivalent SQL, comparing only the columns the SQL selects."""
    expected = run_sql(data_dir, get_sql_statement(query))
    assert_same_rows(
        to_sorted_rows(result_df.select(*expected.column_names)),
        to_sorted_rows(expected),
    )


def list_data_files(directory: Path | str, pattern: str = "*.parquet") -> set[str]:
    """Recursively list the data files in a directory. Spark generates new file names on every write."""
    return {
        str(path.relative_to(directory))
        for path in Path(directory).rglob(pattern)
        if path.is_file()
    }


@contextmanager
def shuffled_bytes(spark):
    """Yield a list that, on exit, holds the block's total shuffle bytes written, read from a dedicated event log."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    total_bytes = []
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        context.addSparkListener(listener)
        try:
            yield total_bytes
            context.listenerBus().waitUntilEmpty(60_000)
        finally:
            context.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(log_dir, "events").read_bytes().splitlines())
        task_metrics = (
            event["Task Metrics"] for event in events if "Task Metrics" in event
        )
        total_bytes.append(
            sum(
                metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
                for metrics in task_metrics
            )
        )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
