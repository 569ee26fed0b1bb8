"""Small raw tables for tests. All companies, accounts and amounts are fictional."""

from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyweave.sources.schemas import TABLE_SCHEMAS

BANK = "1.1.10.001"
TILL = "1.1.10.002"
CUSTOMERS = "1.1.20.001"
MACHINES = "1.2.10.001"
DUE_FROM = "1.1.50.001"
SUPPLIERS = "2.1.10.001"
DUE_TO = "2.1.50.001"
LOAN = "2.2.10.001"
CAPITAL = "3.1.10.001"
RETAINED = "3.2.10.001"
SALES = "4.1.10.001"
RECHARGED = "4.2.10.001"
MATERIALS = "5.1"
WAGES = "6.1.10.001"
RENT = "6.1.20.001"
TRAVEL = "6.1.20.001.7"
CHARGED = "6.5.10.001"
UNCLASSED = "6.9"
GOODS = "1.1.30.001"

ACCOUNTS = [
    (BANK, "Bank", "BALANCE_SHEET", "ASSET", "CASH", "DEBIT"),
    (f" {TILL}\t", "Till, front", "balance_sheet", "asset ", "cash", None),
    (CUSTOMERS, "Customers", "BALANCE_SHEET", "ASSET", "RECEIVABLES", "DEBIT"),
    (GOODS, "Goods", "BALANCE_SHEET", "ASSET", "INVENTORY", "DEBIT"),
    (MACHINES, 'Machines "heavy"', "BALANCE_SHEET", "ASSET", "FIXED_ASSETS", "CREDIT"),
    (DUE_FROM, "Due from group", "BALANCE_SHEET", "ASSET", "INTERCOMPANY", "DEBIT"),
    (SUPPLIERS, "Suppliers", "BALANCE_SHEET", "LIABILITY", "PAYABLES", "credit"),
    (DUE_TO, "Due to group", "BALANCE_SHEET", "LIABILITY", "INTERCOMPANY", "CREDIT"),
    (LOAN, None, "BALANCE_SHEET", "LIABILITY", "DEBT", "EITHER"),
    (CAPITAL, "Capital", "BALANCE_SHEET", "EQUITY", "SHARE_CAPITAL", "CREDIT"),
    (
        RETAINED,
        "Retained earnings",
        "BALANCE_SHEET",
        "EQUITY",
        "RETAINED_EARNINGS",
        "CREDIT",
    ),
    (SALES, "Sales", "INCOME_STATEMENT", "REVENUE", "PRODUCT_REVENUE", "CREDIT"),
    (RECHARGED, "Recharged", "INCOME_STATEMENT", "REVENUE", "GROUP_CHARGES", "CREDIT"),
    (MATERIALS, "Materials", "INCOME_STATEMENT", "COGS", None, "DEBIT"),
    (WAGES, "Wages", "INCOME_STATEMENT", "EXPENSE", "STAFF", "DEBIT"),
    (RENT, "Café rent", "INCOME_STATEMENT", "EXPENSE", "PREMISES", "DEBIT"),
    (TRAVEL, "Travel", None, "EXPENSE", "TRAVEL", "DEBIT"),
    (
        CHARGED,
        "Charged by group",
        "INCOME_STATEMENT",
        "EXPENSE",
        "GROUP_CHARGES",
        "DEBIT",
    ),
    (UNCLASSED, "Sundry", "INCOME_STATEMENT", None, "OTHER", "DEBIT"),
]
ENTITIES = [
    ("HOME", "Home Works, Ltd.", "Norland", "USD", 0.5),
    (" ABROAD", "Société Ailleurs", "Südmark", " eur", 0.3),
    ("TWIN", "Home Works, Ltd.", "Norland\t", "usd", None),
    ("FAR", None, None, "PES", 0.1),
    ("STATELESS", "Stateless", "Nowhere", None, 0.0),
]
COST_CENTERS = [
    ("OPS", "Operations"),
    ("OPS2 ", " Operations"),
    ("LAB", None),
    ("IDLE", "Señales"),
]
OWNERSHIP = [("HOME", date(2019, 1, 1), 1.0), ("ABROAD\t", date(2025, 3, 12), 0.625)]


def template(
    event_type: str,
    *accounts: str | None,
    usual: tuple | None = (10, 1000),
    weight=0.25,
) -> tuple:
    lines = [
        {"account_code": code, "entry_type": "DEBIT", "ratio": 1.0} for code in accounts
    ]
    amount_range = usual and dict(zip(("min_usd", "max_usd"), usual))
    return (
        event_type,
        f"{event_type.title()}, booked",
        "OPS",
        weight,
        amount_range,
        lines,
    )


TEMPLATES = [
    template("SALE", CUSTOMERS, SALES),
    template("RENT", RENT, TILL, usual=None, weight=None),
    template("STOCK", MATERIALS, SUPPLIERS, BANK, usual=(None, 50)),
    template("NAMELESS", BANK, LOAN),
    template("UNLISTED", "9.9", BANK),
    template("SHORT", BANK),
]


def generate_daily_rates() -> list[tuple]:
    """Generate daily FX rates from 2024 to mid-2026. Every eleventh day is missing, and PES starts late."""
    days = [
        (offset, date(2024, 1, 1) + timedelta(offset))
        for offset in range(900)
        if offset % 11 != 10
    ]
    return [
        *((day, "USD", 1.0) for _, day in days),
        *(
            (day, "EUR", round(1.05 + offset * 0.0001234567, 10))
            for offset, day in days
        ),
        *(
            (day, "PES", round(0.00025 - offset * 1e-7, 10))
            for offset, day in days
            if offset > 100
        ),
    ]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


RECORD_NUMBERS = count(1)


def line(
    entry_id: str,
    line_number: int,
    account: str | None,
    amount: float | None,
    **overrides,
) -> dict:
    """Build a valid journal line: a credit if the amount is negative, else a debit. Later calls get a higher record_seq."""
    account_row = next(
        (row for row in ACCOUNTS if row[0].strip() == account), (None,) * 4
    )
    entry_date = overrides.get("entry_date", "2025-03-12")
    return {
        "entry_id": entry_id,
        "line_number": line_number,
        "entry_date": entry_date,
        "entry_timestamp": f"{entry_date} 10:00:00",
        "entity_id": "HOME",
        "cost_center_id": "OPS",
        "account_code": account,
        **dict(
            zip(
                ("account_name", "financial_statement", "financial_class"),
                account_row[1:4],
            )
        ),
        "entry_type": "CREDIT" if amount is not None and amount < 0 else "DEBIT",
        "currency_code": "USD",
        "amount_local": amount and abs(amount),
        "exchange_rate_to_usd": 1.0,
        "amount_usd": amount and abs(amount),
        "document_reference": f"DOC-0-{entry_id}",
        "description": "Booked",
        "record_seq": next(RECORD_NUMBERS),
        "ingested_at": parse_utc("2025-03-12 11:00:00"),
        **overrides,
    }


def make_entry(
    entry_id: str, debit_account: str, credit_account: str, amount: float, **overrides
) -> list[dict]:
    """Build a balanced two-line journal entry."""
    return [
        line(entry_id, 1, debit_account, amount, **overrides),
        line(entry_id, 2, credit_account, -amount, **overrides),
    ]


def make_event(event_id: int, **overrides) -> dict:
    """Build a business event that is valid for posting."""
    return {
        "event_id": event_id,
        "event_ts": parse_utc("2025-03-12 10:00:00"),
        "entity_id": "ABROAD",
        "event_type": "SALE",
        "amount_usd": 100.0,
        "document_no": f"{event_id % 10**6:06d}",
        "received_at": parse_utc("2025-03-12 10:05:00"),
        **overrides,
    }


def make_arrow_table(table_name: str, rows: list) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_raw_tables(data_dir: Path, **rows_by_table: list) -> str:
    """Write all raw tables. Tables not passed in default to the master data above, or are otherwise empty."""
    master_data = {
        "chart_of_accounts": ACCOUNTS,
        "entities": ENTITIES,
        "cost_centers": COST_CENTERS,
        "posting_templates": TEMPLATES,
        "fx_rates": generate_daily_rates(),
        "entity_ownership": OWNERSHIP,
    }
    for table_name in TABLE_SCHEMAS:
        write_part_file(
            data_dir,
            table_name,
            rows_by_table.get(table_name, master_data.get(table_name, [])),
        )
    return str(data_dir)


def write_part_file(
    data_dir: Path | str, table_name: str, rows: list, part: int = 0
) -> None:
    """Write one Parquet part file of a raw table."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), table_dir / f"part-{part}.parquet"
    )
