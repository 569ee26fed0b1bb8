"""Attribution of each entity's net income to pre-acquisition earnings, non-controlling interests and the group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyweave.accounting.income import filter_income_lines
from tallyweave.functions.bookkeeping import INCOME_CLASSES, in_class, net
from tallyweave.functions.dates import REPORTING_YEARS, FiscalYears, fiscal_year_label
from tallyweave.functions.money import TOTAL_TYPE, total

SHARE_TYPE = DecimalType(7, 6)


def attribute_income(
    lines: DataFrame,
    accounts: DataFrame,
    stakes: DataFrame,
    years: FiscalYears = REPORTING_YEARS,
) -> DataFrame:
    """Split each entity's yearly net income into pre-acquisition, non-controlling and group amounts.

    Income before ``acquired_on`` is pre-acquisition and is not part of group earnings. The remainder is allocated
    by ``ownership_share``, with any odd cent going to the group, so the three amounts sum exactly to net income.
    Entities missing from ``stakes`` are treated as wholly owned from inception, so the totals across all entities
    reconcile with the income statement.
    """
    daily_income = (
        filter_income_lines(lines, accounts.filter(in_class(*INCOME_CLASSES)), years)
        .groupBy("entity_id", "entry_date")
        .agg(total(-net()).alias("earned"))
    )
    share = (
        F.coalesce("ownership_share", F.lit(1))
        .cast(SHARE_TYPE)
        .alias("ownership_share")
    )
    yearly_income = (
        daily_income.join(stakes, "entity_id", "left")
        .groupBy(
            fiscal_year_label(F.year("entry_date")).alias("fiscal_year"),
            "entity_id",
            share,
        )
        .agg(
            total("earned").alias("net_income_usd"),
            total(
                F.when(F.col("entry_date") < F.col("acquired_on"), F.col("earned"))
            ).alias("pre_acquisition_usd"),
        )
    )
    post_acquisition_income = (
        F.col("net_income_usd") - F.col("pre_acquisition_usd")
    ).cast(TOTAL_TYPE)
    group_income = (post_acquisition_income * F.col("ownership_share")).cast(TOTAL_TYPE)
    return yearly_income.withColumns(
        {
            "outside_owners_usd": (post_acquisition_income - group_income).cast(
                TOTAL_TYPE
            ),
            "group_usd": group_income,
        }
    )
