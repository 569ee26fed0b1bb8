"""Star schema tables: one ledger fact table and four dimensions.

Surrogate keys are hashes of the natural keys. The fact table therefore needs no lookups, retains lines
whose codes are missing from the reference tables, and can be built independently of the dimensions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    TimestampType,
)

from tallyweave.functions import dates
from tallyweave.functions.bookkeeping import LINE_KEY, is_credit, is_debit, normal_sign
from tallyweave.functions.dates import REPORTING_YEARS, FiscalYears
from tallyweave.functions.money import MONEY_TYPE
from tallyweave.gold import staging
from tallyweave.sources.schemas import ACCOUNT_ATTRIBUTES, TEXT, schema_of

FACT_TABLE = "fct_ledger"
ACCOUNTS = "dim_accounts"
ENTITIES = "dim_entities"
COST_CENTERS = "dim_cost_centers"
CALENDAR = "dim_calendar"

# Maps each surrogate key to the natural key column it is hashed from.
SURROGATE_KEY_SOURCES = {
    "account_key": "account_code",
    "entity_key": "entity_id",
    "cost_center_key": "cost_center_id",
}

SCHEMAS = {
    FACT_TABLE: schema_of(
        ledger_line_key=TEXT,
        date_key=IntegerType(),
        account_key=TEXT,
        entity_key=TEXT,
        cost_center_key=TEXT,
        entry_id=TEXT,
        line_number=IntegerType(),
        entry_date=DateType(),
        entry_timestamp=TimestampType(),
        document_reference=TEXT,
        entry_type=TEXT,
        currency_code=TEXT,
        description=TEXT,
        amount_local=MONEY_TYPE,
        exchange_rate_to_usd=DoubleType(),
        amount_usd=MONEY_TYPE,
        debit_amount_usd=MONEY_TYPE,
        credit_amount_usd=MONEY_TYPE,
        net_debit_credit_usd=MONEY_TYPE,
    ),
    ACCOUNTS: schema_of(
        account_key=TEXT,
        account_code=TEXT,
        **dict.fromkeys(ACCOUNT_ATTRIBUTES, TEXT),
        normal_balance_multiplier=IntegerType(),
    ),
    ENTITIES: schema_of(
        entity_key=TEXT,
        entity_id=TEXT,
        entity_name=TEXT,
        country=TEXT,
        functional_currency=TEXT,
    ),
    COST_CENTERS: schema_of(
        cost_center_key=TEXT, cost_center_id=TEXT, cost_center_name=TEXT
    ),
    CALENDAR: schema_of(
        date_key=IntegerType(),
        full_date=DateType(),
        year=IntegerType(),
        month=IntegerType(),
        quarter=IntegerType(),
        month_name=TEXT,
        day_name=TEXT,
        day_of_week=IntegerType(),
        is_weekend=BooleanType(),
        fiscal_year=TEXT,
        fiscal_quarter=TEXT,
    ),
}


def surrogate_key(name: str) -> Column:
    """Compute a key in SURROGATE_KEY_SOURCES by hashing its natural key. A null natural key yields null."""
    return F.md5(SURROGATE_KEY_SOURCES[name]).alias(name)


def line_key() -> Column:
    """Compute the fact table's surrogate key from ``entry_id`` and ``line_number``."""
    return F.md5(F.concat("entry_id", F.lit("-"), F.col("line_number").cast("string")))


def build_ledger_fact(lines_df: DataFrame) -> DataFrame:
    """Build the fact table with one row per ledger line. The net measure treats every non-debit line as a credit."""
    amount = F.col("amount_usd")
    return staging.LEDGER.over(lines_df).select(
        line_key().alias("ledger_line_key"),
        dates.date_key("entry_date").alias("date_key"),
        *map(surrogate_key, SURROGATE_KEY_SOURCES),
        *LINE_KEY,
        "entry_date",
        "entry_timestamp",
        "document_reference",
        "entry_type",
        "currency_code",
        "description",
        "amount_local",
        "exchange_rate_to_usd",
        "amount_usd",
        F.when(is_debit(), amount).otherwise(0).alias("debit_amount_usd"),
        F.when(is_credit(), amount).otherwise(0).alias("credit_amount_usd"),
        F.when(is_debit(), amount).otherwise(-amount).alias("net_debit_credit_usd"),
    )


def build_account_dimension(accounts_df: DataFrame) -> DataFrame:
    """Build the account dimension, with a multiplier that converts net amounts to the account's normal balance sign."""
    multiplier = normal_sign().alias("normal_balance_multiplier")
    return staging.ACCOUNTS.over(accounts_df).select(
        surrogate_key("account_key"), "*", multiplier
    )


def build_entity_dimension(entities_df: DataFrame) -> DataFrame:
    """Build the legal entity dimension, with each entity's functional currency."""
    keyed_df = staging.ENTITIES_VIEW.over(entities_df).select(
        surrogate_key("entity_key"), "*"
    )
    return keyed_df.withColumnRenamed("currency", "functional_currency")


def build_cost_center_dimension(cost_centers_df: DataFrame) -> DataFrame:
    """Build the cost center dimension. Cost centers that share a name remain separate rows."""
    return staging.COST_CENTERS_VIEW.over(cost_centers_df).select(
        surrogate_key("cost_center_key"), "*"
    )


def build_calendar_dimension(
    spark: SparkSession, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Build the calendar dimension with one row per day in the given fiscal years."""
    days_df = spark.range((years.last_day - years.first_day).days + 1, numPartitions=1)
    return days_df.select(
        *_calendar_columns(F.date_add(F.lit(years.first_day), F.col("id").cast("int")))
    )


def build_posting_calendar(lines_df: DataFrame) -> DataFrame:
    """Build a calendar for every year with postings, with daily line counts.

    Lines are pre-aggregated by day, so at most 366 values are collected per year.
    """
    daily_counts_df = lines_df.groupBy("entry_date").agg(
        F.count("*").alias("line_count")
    )
    yearly_df = daily_counts_df.groupBy(
        F.trunc("entry_date", "year").alias("new_year")
    ).agg(
        F.map_from_entries(F.collect_list(F.struct("entry_date", "line_count"))).alias(
            "count_by_day"
        )
    )
    dates_in_year = F.sequence("new_year", F.last_day(F.add_months("new_year", 11)))
    date_col = F.col("day")
    line_count = F.coalesce(F.try_element_at("count_by_day", date_col), F.lit(0))
    days_df = yearly_df.withColumn("day", F.explode(dates_in_year))
    return days_df.select(*_calendar_columns(date_col), line_count.alias("line_count"))


def _calendar_columns(date_col: Column) -> list[Column]:
    """Return the calendar attribute columns for a date. ``day_of_week`` starts at 0 for Sunday."""
    attributes = {
        "date_key": dates.date_key(date_col),
        "full_date": date_col,
        "year": F.year(date_col),
        "month": F.month(date_col),
        "quarter": F.quarter(date_col),
        "month_name": F.date_format(date_col, "MMMM"),
        "day_name": dates.day_name(date_col),
        "day_of_week": F.dayofweek(date_col) - 1,
        "is_weekend": dates.is_weekend(date_col),
        "fiscal_year": dates.fiscal_year_label(F.year(date_col)),
        "fiscal_quarter": dates.fiscal_quarter_label(date_col),
    }
    return [expr.alias(name) for name, expr in attributes.items()]
