"""Schema definitions for the input tables and the cleansed ledger."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyweave.functions.money import MONEY_TYPE

TEXT = StringType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns. Spark ignores non-null constraints on files, so audits check for nulls."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of the schema, overriding the types of existing columns and appending new ones."""
    return schema_of(**{**{field.name: field.dataType for field in schema}, **columns})


LEDGER = schema_of(
    entry_id=TEXT,
    line_number=IntegerType(),
    entry_date=TEXT,
    entry_timestamp=TEXT,
    entity_id=TEXT,
    cost_center_id=TEXT,
    account_code=TEXT,
    account_name=TEXT,
    financial_statement=TEXT,
    financial_class=TEXT,
    entry_type=TEXT,
    currency_code=TEXT,
    amount_local=DoubleType(),
    exchange_rate_to_usd=DoubleType(),
    amount_usd=DoubleType(),
    document_reference=TEXT,
    description=TEXT,
)
LEDGER_COLUMNS = tuple(LEDGER.names)
REQUIRED_COLUMNS = tuple(name for name in LEDGER_COLUMNS if name != "description")

JOURNAL_SCHEMA = extend_schema(
    LEDGER, record_seq=LongType(), ingested_at=TimestampType()
)

CLEANSED_LEDGER_SCHEMA = extend_schema(
    JOURNAL_SCHEMA,
    entry_date=DateType(),
    entry_timestamp=TimestampType(),
    amount_local=MONEY_TYPE,
    amount_usd=MONEY_TYPE,
    year=IntegerType(),
    month=IntegerType(),
    quarter=IntegerType(),
    day_name=TEXT,
    is_weekend=BooleanType(),
)

ACCOUNT_ATTRIBUTES = (
    "account_name",
    "financial_statement",
    "financial_class",
    "subclass",
    "normal_balance",
)

CATALOG_SCHEMAS = {
    "chart_of_accounts": schema_of(
        account_code=TEXT, **dict.fromkeys(ACCOUNT_ATTRIBUTES, TEXT)
    ),
    "entities": schema_of(
        entity_id=TEXT,
        entity_name=TEXT,
        country=TEXT,
        currency=TEXT,
        weight=DoubleType(),
    ),
    "cost_centers": schema_of(cost_center_id=TEXT, cost_center_name=TEXT),
}

TABLE_SCHEMAS = {
    **CATALOG_SCHEMAS,
    "journal_lines": JOURNAL_SCHEMA,
    "journal_csv": schema_of(
        row_id=LongType(), file_name=TEXT, row_no=IntegerType(), raw_text=TEXT
    ),
    "business_events": schema_of(
        event_id=LongType(),
        event_ts=TimestampType(),
        entity_id=TEXT,
        event_type=TEXT,
        amount_usd=DoubleType(),
        document_no=TEXT,
        received_at=TimestampType(),
    ),
    "posting_templates": schema_of(
        event_type=TEXT,
        description_prefix=TEXT,
        cost_center_id=TEXT,
        weight=DoubleType(),
        amount_range_usd=schema_of(min_usd=LongType(), max_usd=LongType()),
        lines=ArrayType(
            schema_of(account_code=TEXT, entry_type=TEXT, ratio=DoubleType())
        ),
    ),
    "fx_rates": schema_of(
        rate_date=DateType(), currency_code=TEXT, rate_to_usd=DoubleType()
    ),
    "account_changes": schema_of(
        change_id=LongType(),
        account_code=TEXT,
        change_type=TEXT,
        effective_date=DateType(),
        **dict.fromkeys(ACCOUNT_ATTRIBUTES, TEXT),
    ),
    "budget_lines": schema_of(
        budget_item_id=LongType(),
        revision=IntegerType(),
        entity_id=TEXT,
        cost_center_id=TEXT,
        account_code=TEXT,
        budget_month=DateType(),
        amount_usd=DoubleType(),
    ),
    "entity_ownership": schema_of(
        entity_id=TEXT, acquired_on=DateType(), ownership_share=DoubleType()
    ),
}
