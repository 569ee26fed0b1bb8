"""Data quality tests for the warehouse. Failures are counted per test, so one failing test never masks another."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.errors import AuditError
from tallyweave.functions.bookkeeping import (
    PUBLISHING_TOLERANCE,
    exceeds_tolerance,
    net,
)
from tallyweave.functions.money import MONEY_TYPE, total
from tallyweave.operators.reshape import listed, pad_required_groups, stack_records

_TEST_ID_COLUMNS = ("table_name", "column_name", "test_name")


@dataclass(frozen=True)
class TableChecks:
    """Columns of one table to test for uniqueness, nulls and debit/credit balance."""

    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    balanced: tuple[str, ...] = ()


def _keys(*columns: str) -> TableChecks:
    return TableChecks(unique=columns, not_null=columns)


WAREHOUSE_CHECKS = {
    "fct_ledger": TableChecks(
        unique=("ledger_line_key",),
        not_null=(
            "ledger_line_key",
            "date_key",
            "account_key",
            "entity_key",
            "amount_usd",
        ),
        balanced=("amount_usd",),
    ),
    "dim_accounts": _keys("account_key", "account_code"),
    "dim_entities": _keys("entity_key"),
    "dim_cost_centers": _keys("cost_center_key"),
    "dim_calendar": _keys("date_key"),
}


def run_checks(
    tables: Mapping[str, DataFrame],
    checks: Mapping[str, TableChecks] = WAREHOUSE_CHECKS,
) -> DataFrame:
    """Return one row per test with its ``failures`` count and ``passed`` flag.

    ``failures`` counts duplicated values for ``unique`` and null rows for ``not_null``; it is 1 or 0 for ``balanced``.
    """
    tests = _list_tests(checks)
    failures_df = _find_failures(tables, tests)
    grouped = pad_required_groups(
        failures_df, listed(failures_df.sparkSession, "test", range(len(tests)))
    ).groupBy("test")
    counts_df = grouped.agg(F.coalesce(F.sum("failures"), F.lit(0)).alias("failures"))
    return counts_df.select(
        *_test_id_exprs(tests), "failures", (F.col("failures") == 0).alias("passed")
    )


def get_failure_details(
    tables: Mapping[str, DataFrame],
    checks: Mapping[str, TableChecks] = WAREHOUSE_CHECKS,
) -> DataFrame:
    """Return one row per failure counted by :func:`run_checks`, for troubleshooting.

    ``finding`` holds the duplicated value, the first column of the row containing a null, or the imbalance.
    """
    tests = _list_tests(checks)
    findings = F.explode(F.array_repeat("finding", F.col("failures").cast("int")))
    return _find_failures(tables, tests).select(
        *_test_id_exprs(tests), findings.alias("finding")
    )


def build_status_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build a single-row summary of tests run, passed and failed, plus the ledger's balance status and currencies."""
    currencies_df = (
        tables["fct_ledger"]
        .select("currency_code")
        .filter(F.col("currency_code") != "")
        .distinct()
    )
    test_label = F.format_string("%s.%s:%s", *_TEST_ID_COLUMNS)
    return pad_required_groups(run_checks(tables), currencies_df).agg(
        F.count("passed").cast("int").alias("tests_run"),
        F.count_if("passed").cast("int").alias("tests_passed"),
        F.sort_array(F.collect_list(F.when(~F.col("passed"), test_label))).alias(
            "failed_tests"
        ),
        F.bool_and(F.when(F.col("test_name") == "balanced", F.col("passed"))).alias(
            "balanced"
        ),
        F.sort_array(F.collect_list("currency_code")).alias("currencies"),
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values in a column, with their ``row_count``."""
    counts_df = (
        df.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.filter(F.col("row_count") > 1)


def require_passed(results_df: DataFrame) -> None:
    """Raise ``AuditError`` listing every failed test if any :func:`run_checks` result failed."""
    failed_tests = [
        f"{row.test_name} on {row.table_name}.{row.column_name} ({row.failures})"
        for row in results_df.filter(~F.col("passed")).collect()
    ]
    if failed_tests:
        raise AuditError(f"warehouse tests failed: {', '.join(sorted(failed_tests))}")


def _list_tests(checks: Mapping[str, TableChecks]) -> list[tuple[str, str, str]]:
    """Flatten checks into (table, column, test type) tuples. Each test is identified by its list index."""
    return [
        (table, column, test_type)
        for table, table_checks in checks.items()
        for test_type, columns in asdict(table_checks).items()
        for column in columns
    ]


def _test_id_exprs(tests: list[tuple[str, str, str]]) -> list[Column]:
    return [
        F.get(F.lit(list(values)), "test").alias(name)
        for name, values in zip(_TEST_ID_COLUMNS, zip(*tests))
    ]


def _find_failures(
    tables: Mapping[str, DataFrame], tests: list[tuple[str, str, str]]
) -> DataFrame:
    """Return one row per failing ``test`` and ``finding``, with its ``failures`` count.

    Each table is scanned once, with every row emitting a record per applicable test. All records are then aggregated together.
    """

    def build_test_record(
        test_index: int, table: str, column: str, test_type: str
    ) -> dict[str, Column]:
        condition, value = {
            "unique": (F.isnotnull(column), F.col(column)),
            "not_null": (F.isnull(column), F.col(tables[table].columns[0])),
            "balanced": (F.lit(True), F.lit(None)),
        }[test_type]
        amount = (
            net(column) if test_type == "balanced" else F.lit(None).cast(MONEY_TYPE)
        )
        return {
            "test": F.when(condition, test_index),
            "value": F.when(condition, value.cast("string")),
            "net": amount,
        }

    record_dfs = [
        tables[name].select(
            stack_records(
                build_test_record(index, *test)
                for index, test in enumerate(tests)
                if test[0] == name
            )
        )
        for name in dict.fromkeys(table for table, _, _ in tests)
    ]
    grouped = (
        reduce(DataFrame.unionByName, record_dfs)
        .filter(F.isnotnull("test"))
        .groupBy("test", "value")
    )
    test_type = _test_id_exprs(tests)[-1]
    row_count = F.count("*")
    failure_count = (
        F.when(test_type == "unique", (row_count > 1).cast("long"))
        .when(
            test_type == "balanced",
            exceeds_tolerance(total("net"), PUBLISHING_TOLERANCE).cast("long"),
        )
        .otherwise(row_count)
    )
    finding = F.when(test_type == "balanced", total("net").cast("string")).otherwise(
        F.col("value")
    )
    return grouped.agg(
        finding.alias("finding"), failure_count.alias("failures")
    ).filter(F.col("failures") > 0)
