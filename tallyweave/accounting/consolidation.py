"""Consolidated financial statements using the current-rate method.

Each entity's books are measured in its functional currency and translated to USD: assets and
liabilities at the closing rate, income at the monthly average rate, and equity at the historical
rate on the posting date. Intercompany balances and charges are eliminated. Differences are
reported on three separate lines instead of as a single balancing figure:

- TRANSLATION_RESERVE: the effect of translating equity and income at rates other than the closing rate
- INTERCOMPANY_DIFFERENCE: the mismatch between the two sides of intercompany accounts
- SUSPENSE: the amount by which the source ledger is itself out of balance
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.accounting.balances import EARNINGS
from tallyweave.accounting.cash import UNCLASSIFIED
from tallyweave.accounting.currency import with_latest_rate
from tallyweave.functions.bookkeeping import INCOME_CLASSES, has_side, in_class, net
from tallyweave.functions.dates import (
    REPORTING_YEARS,
    FiscalYears,
    fiscal_year_label,
    date_to_period,
)
from tallyweave.functions.money import (
    RATE_TYPE,
    REPORTING_CURRENCY,
    TOTAL_TYPE,
    from_usd,
    total,
    total_to_usd,
)
from tallyweave.operators.reshape import stack_records
from tallyweave.silver.catalogs import with_account_attributes

BALANCE_SHEET = "BALANCE_SHEET"
INCOME_STATEMENT = "INCOME_STATEMENT"
INTERCOMPANY_SUBCLASSES = ("INTERCOMPANY", "GROUP_CHARGES")
CREDIT_CLASSES = ("LIABILITY", "EQUITY", "REVENUE")

_LINE_ITEM_KEYS = ("financial_class", "line_item")
_STATEMENT_LINE_KEYS = ("year", "statement", *_LINE_ITEM_KEYS)


def build_consolidated_statements(
    lines: DataFrame,
    accounts: DataFrame,
    entities: DataFrame,
    rates: DataFrame,
    years: FiscalYears = REPORTING_YEARS,
) -> DataFrame:
    """Build the consolidated balance sheet and income statement for each fiscal year, by class and subclass.

    ``translated_usd``, ``eliminations_usd`` and their sum ``consolidated_usd`` are debit minus
    credit, so each sums to exactly 0 over a balance sheet. ``presented_usd`` is the consolidated
    amount with the conventional presentation sign for its class.
    """
    daily_totals = _convert_to_functional_currency(
        lines.filter(F.year("entry_date") <= years.last), accounts, entities, rates
    )
    statements = _eliminate_intercompany(
        _build_statement_lines(_translate_year_end_balances(daily_totals, rates, years))
    )
    consolidated = (F.col("translated_usd") + F.col("eliminations_usd")).cast(
        TOTAL_TYPE
    )
    presented = F.when(in_class(*CREDIT_CLASSES), -consolidated).otherwise(consolidated)
    return statements.select(
        fiscal_year_label(F.col("year")).alias("fiscal_year"),
        *_STATEMENT_LINE_KEYS[1:],
        "translated_usd",
        "eliminations_usd",
        consolidated.alias("consolidated_usd"),
        presented.alias("presented_usd"),
    )


def _convert_to_functional_currency(
    lines: DataFrame, accounts: DataFrame, entities: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute daily net amounts in each functional currency, with the rate effective on that date.

    Lines in other currencies are remeasured from their booked USD amounts. If the entity, its
    currency or the rate is unknown, the functional currency defaults to USD.
    """
    currencies = entities.select("entity_id", "currency")
    is_local = (F.col("currency_code") == F.col("currency")) & F.isnotnull(
        "amount_local"
    )
    daily_totals = (
        with_account_attributes(lines.filter(has_side()), accounts, "left")
        .join(currencies, "entity_id", "left")
        .groupBy(
            "currency",
            "entry_date",
            F.coalesce("financial_class", F.lit(UNCLASSIFIED)).alias("financial_class"),
            F.coalesce("subclass", F.lit(UNCLASSIFIED)).alias("line_item"),
        )
        .agg(
            total(F.when(is_local, net("amount_local"))).alias("local"),
            total(F.when(is_local, None).otherwise(net())).alias("foreign_usd"),
            total(net()).alias("booked_usd"),
        )
    )
    rate = F.col("rate_to_usd")
    functional_amount = F.col("local") + from_usd(
        F.col("foreign_usd").cast("decimal(24,2)"), rate
    )
    return with_latest_rate(daily_totals, rates, "entry_date", "currency").select(
        F.when(rate.isNull(), REPORTING_CURRENCY)
        .otherwise(F.col("currency"))
        .alias("currency"),
        "entry_date",
        *_LINE_ITEM_KEYS,
        F.when(rate.isNull(), F.col("booked_usd"))
        .otherwise(functional_amount)
        .cast(TOTAL_TYPE)
        .alias("functional"),
        F.coalesce(rate, F.lit(1.0)).alias("day_rate"),
    )


def _translate_year_end_balances(
    daily_totals: DataFrame, rates: DataFrame, years: FiscalYears
) -> DataFrame:
    """Translate each line item's cumulative balance per currency and year end at closing and historical rates."""
    average_rates = rates.groupBy(
        F.col("currency_code").alias("currency"),
        date_to_period("rate_date").alias("period"),
    ).agg(F.avg(F.col("rate_to_usd").cast(RATE_TYPE)).alias("mean_rate"))
    daily_rate = F.col("day_rate").cast(RATE_TYPE)
    historical_rate = F.when(
        _is_income(), F.coalesce("mean_rate", daily_rate)
    ).otherwise(daily_rate)
    year_end_balances = (
        daily_totals.withColumn("period", date_to_period("entry_date"))
        .join(average_rates, ["currency", "period"], "left")
        .withColumn("carried", total_to_usd(F.col("functional"), historical_rate))
        .withColumn("year", years.since(F.year("entry_date")))
        .groupBy("year", "currency", *_LINE_ITEM_KEYS)
        .agg(
            total("functional").alias("functional"),
            total("carried").alias("carried"),
            F.sum(F.when(F.year("entry_date") == F.col("year"), F.col("carried")))
            .cast(TOTAL_TYPE)
            .alias("this_year"),
        )
        .withColumn("closing_date", F.make_date("year", F.lit(12), F.lit(31)))
    )
    closing_rate_amount = total_to_usd(
        F.col("functional"), F.coalesce("rate_to_usd", F.lit(1.0))
    )
    return with_latest_rate(
        year_end_balances, rates, "closing_date", "currency"
    ).withColumn("at_closing", closing_rate_amount)


def _build_statement_lines(balances: DataFrame) -> DataFrame:
    """Explode each balance into the statement lines it contributes to. Its balance sheet amounts sum to zero."""
    closing_rate_amount = F.col("at_closing")
    uses_historical_rate = _is_income() | in_class("EQUITY")
    translated_amount = F.when(uses_historical_rate, F.col("carried")).otherwise(
        closing_rate_amount
    )
    key_cols = [F.col(name) for name in _LINE_ITEM_KEYS]
    records = [
        _part(BALANCE_SHEET, *key_cols, F.when(~_is_income(), translated_amount)),
        _part(INCOME_STATEMENT, *key_cols, F.when(_is_income(), F.col("this_year"))),
        _part(
            BALANCE_SHEET,
            F.lit("EQUITY"),
            F.lit(EARNINGS),
            F.when(_is_income(), translated_amount),
        ),
        _part(
            BALANCE_SHEET,
            F.lit("EQUITY"),
            F.lit("TRANSLATION_RESERVE"),
            closing_rate_amount - translated_amount,
        ),
        _part(
            BALANCE_SHEET, F.lit(UNCLASSIFIED), F.lit("SUSPENSE"), -closing_rate_amount
        ),
    ]
    return balances.select("year", stack_records(records)).filter(
        F.isnotnull("translated_usd")
    )


def _eliminate_intercompany(statement_lines: DataFrame) -> DataFrame:
    """Reverse intercompany lines and report any residual as INTERCOMPANY_DIFFERENCE."""
    amount = F.col("translated_usd")
    intercompany_amount = F.when(
        F.col("line_item").isin(*INTERCOMPANY_SUBCLASSES), amount
    )
    source_line = {
        **{name: F.col(name) for name in _LINE_ITEM_KEYS},
        "translated_usd": amount,
        "eliminations_usd": -intercompany_amount,
    }
    difference_line = {
        "financial_class": F.when(
            F.col("statement") == BALANCE_SHEET, "ASSET"
        ).otherwise("EXPENSE"),
        "line_item": F.lit("INTERCOMPANY_DIFFERENCE"),
        "translated_usd": F.lit(None).cast(TOTAL_TYPE),
        "eliminations_usd": intercompany_amount,
    }
    return (
        statement_lines.select(
            "year", "statement", stack_records([source_line, difference_line])
        )
        .filter(F.coalesce("translated_usd", "eliminations_usd").isNotNull())
        .groupBy(*_STATEMENT_LINE_KEYS)
        .agg(
            *(
                total(name).alias(name)
                for name in ("translated_usd", "eliminations_usd")
            )
        )
    )


def _part(
    statement: str, account_class: Column, line_item: Column, amount: Column
) -> dict[str, Column]:
    return {
        "statement": F.lit(statement),
        "financial_class": account_class,
        "line_item": line_item,
        "translated_usd": amount.cast(TOTAL_TYPE),
    }


def _is_income() -> Column:
    return in_class(*INCOME_CLASSES)
