"""Master data checks: orphan keys in the ledger and dormant codes in the catalogs."""

from collections.abc import Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.dates import REPORTING_DATE, REPORTING_YEARS, FiscalYears
from tallyweave.functions.money import total
from tallyweave.operators.reshape import stack_records

# Each dimension's key column, which has the same name in the ledger and the catalog.
DIMENSION_CODE_COLUMNS = {
    "account": "account_code",
    "entity": "entity_id",
    "cost_center": "cost_center_id",
}

DORMANT_AFTER_DAYS = 90


def get_catalog_codes(
    accounts: DataFrame, entities: DataFrame, cost_centers: DataFrame
) -> DataFrame:
    """Union the three cleansed catalogs into ``(dimension, code)`` rows."""
    code_dfs = [
        catalog.select(
            F.lit(dimension).alias("dimension"), F.col(code_col).alias("code")
        )
        for catalog, (dimension, code_col) in zip(
            (accounts, entities, cost_centers), DIMENSION_CODE_COLUMNS.items()
        )
    ]
    return reduce(DataFrame.unionByName, code_dfs)


def find_orphan_keys(
    lines: DataFrame, catalog_codes: DataFrame, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Return the codes and dates with no matching dimension row. Report joins silently drop their lines."""
    entry_date = F.col("entry_date")
    is_out_of_range = ~years.cover(entry_date)
    calendar_orphan = {
        "dimension": F.when(is_out_of_range, "calendar"),
        "code": F.when(is_out_of_range, entry_date.cast("string")),
    }
    used_codes = (
        lines.select(
            stack_records([*_dimension_code_exprs(), calendar_orphan]), "amount_usd"
        )
        .filter(F.isnotnull("dimension"))
        .groupBy("dimension", "code")
        .agg(F.count("*").alias("line_count"), total("amount_usd").alias("amount_usd"))
    )
    return used_codes.join(
        catalog_codes, ["dimension", "code"], "left_anti"
    ).withColumnRenamed("code", "orphan_value")


def find_dormant_codes(
    lines: DataFrame,
    catalog_codes: DataFrame,
    as_of: date = REPORTING_DATE,
    max_idle_days: int = DORMANT_AFTER_DAYS,
) -> DataFrame:
    """Return the catalog codes that were never used or, at ``as_of``, had no posting for over ``max_idle_days``.

    These codes are candidates for blocking: they are unmonitored, so incorrect postings go unnoticed.
    A code with a posting dated after ``as_of`` is considered active and is excluded.
    """
    used_codes = (
        lines.select(stack_records(_dimension_code_exprs()), "entry_date")
        .groupBy("dimension", "code")
        .agg(
            F.count("*").alias("line_count"),
            F.max("entry_date").alias("last_posting_date"),
        )
    )
    usage = catalog_codes.join(used_codes, ["dimension", "code"], "left").withColumns(
        {
            "line_count": F.coalesce("line_count", F.lit(0)),
            "idle_days": F.datediff(F.lit(as_of), "last_posting_date"),
        }
    )
    is_dormant = F.isnull("idle_days") | (F.col("idle_days") > max_idle_days)
    return usage.filter(is_dormant).withColumn("as_of_date", F.lit(as_of))


def _dimension_code_exprs() -> list[Mapping[str, Column]]:
    return [
        {"dimension": F.lit(dimension), "code": F.col(code_col)}
        for dimension, code_col in DIMENSION_CODE_COLUMNS.items()
    ]
