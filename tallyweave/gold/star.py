"""The star schema as the reports see it, whether it is stored or still a plan."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.bookkeeping import net
from tallyweave.functions.dates import REPORTING_YEARS, FiscalYears
from tallyweave.functions.money import total
from tallyweave.gold import tables
from tallyweave.sources.scratch import materialize

REPORT_KEYS = ("date_key", "entity_key", "cost_center_key")


class StarSchema(ABC):
    """The ledger fact and its four dimensions."""

    @abstractmethod
    def table(self, name: str) -> DataFrame:
        """One of the five tables."""

    @abstractmethod
    def totals(self, *keys: str) -> DataFrame:
        """The fact's ``line_count`` and ``net_usd`` by ``account_key`` and each of some REPORT_KEYS in turn.

        On the rows for one key the other keys are null, and ``date_key`` is a month's first day.
        Reports join dimensions to these totals and not to the fact, so no join sees a hot account.
        """

    def tables(self) -> dict[str, DataFrame]:
        """All five tables by name."""
        return {name: self.table(name) for name in tables.SCHEMAS}


@dataclass(frozen=True)
class LazyStarSchema(StarSchema):
    """The star as plans over the cleansed ledger and catalogs, or over their staging views."""

    lines: DataFrame
    accounts: DataFrame
    entities: DataFrame
    cost_centers: DataFrame
    years: FiscalYears = REPORTING_YEARS

    def table(self, name: str) -> DataFrame:
        plans = {
            tables.FACT_TABLE: lambda: tables.build_ledger_fact(self.lines),
            tables.ACCOUNTS: lambda: tables.build_account_dimension(self.accounts),
            tables.ENTITIES: lambda: tables.build_entity_dimension(self.entities),
            tables.COST_CENTERS: lambda: tables.build_cost_center_dimension(
                self.cost_centers
            ),
            tables.CALENDAR: lambda: tables.build_calendar_dimension(
                self.lines.sparkSession, self.years
            ),
        }
        return plans[name]()

    def totals(self, *keys: str) -> DataFrame:
        """Lines are summed by their codes, so that keys are hashed once per group and not per line."""
        codes = [tables.SURROGATE_KEY_SOURCES.get(key, key) for key in keys]
        by_code = sum_by_account(self.lines, "account_code", codes, net())
        # The condition always holds. It keeps a later join's null check on a key from moving below the sum.
        hashed = {
            key: F.when(F.col("line_count") > 0, tables.surrogate_key(key))
            for key in ("account_key", *keys)
            if key in tables.SURROGATE_KEY_SOURCES
        }
        return by_code.withColumns(hashed).select(
            "account_key", *keys, "line_count", "net_usd"
        )


class PreaggregatedStarSchema(StarSchema):
    """Another star whose totals are computed in one scan and stored, for running many reports."""

    def __init__(self, star: StarSchema, keys: Sequence[str] = REPORT_KEYS):
        self._star = star
        self._totals = materialize(star.totals(*keys))

    def table(self, name: str) -> DataFrame:
        return self._star.table(name)

    def totals(self, *keys: str) -> DataFrame:
        return filter_totals_by_keys(self._totals, keys)


def filter_totals_by_keys(all_totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Of the totals by all REPORT_KEYS, the rows that have one of some keys. Others match no dimension."""
    return all_totals.dropna(how="all", subset=list(keys))


def sum_by_account(
    monthly_rows: DataFrame, account: str, keys: Sequence[str], net_usd: Column
) -> DataFrame:
    """The grouping of :meth:`Star.totals`, over rows that have a ``year`` and a ``month``."""
    rows = monthly_rows.withColumn(
        "date_key", F.col("year") * 10_000 + F.col("month") * 100 + 1
    )
    if len(keys) == 1:
        grouped = rows.groupBy(account, *keys)
    else:
        grouped = rows.groupingSets([[account, key] for key in keys], account, *keys)
    return grouped.agg(
        F.count("*").alias("line_count"), total(net_usd).alias("net_usd")
    )
