"""Synthetic test tables, deliberately corrupted with the data quality issues that real data can have."""

import random
from datetime import date, timedelta

from tallyweave.sources.schemas import LEDGER_COLUMNS
from tests import tables as t

EDGE_CASE_VALUES = {
    "entry_date": [
        None,
        "",
        "2025-02-30",
        "2025-3-4",
        "2025-03-04 ",
        "2025-03-04\n",
        "04/03/2025",
        "0000-01-01",
    ]
    + [
        "2023-12-31",
        "2027-01-01",
        "2024-02-29",
        "2026-12-31",
        "1999-06-01",
        "2025-11-30",
        "2025-12-01",
    ],
    "entry_timestamp": [
        None,
        "",
        "2025-03-04 24:00:00",
        "2025-03-04T10:00:00",
        "2025-03-04 10:00:60",
        "2025-03-04",
    ]
    + ["2025-03-09 02:30:00", "2025-03-04 05:59:59", "2026-09-04 22:00:00"],
    "entity_id": [None, "", "home", " HOME\t", "GHOST", "TWIN", "STATELESS"],
    "cost_center_id": [None, "", "ops", "OPS2\n", "LAB"],
    "account_code": [None, "", "9.9", f"\t{t.BANK} ", t.UNCLASSED, t.TRAVEL, t.TILL],
    "account_name": [None, "", "bank", " Bank "],
    "financial_class": [None, "asset", "REVENUE"],
    "entry_type": [None, "", "DR", "MEMO", " debit", "Credit\t"],
    "currency_code": [None, "", "eur", "XXX", "PES"],
    "amount_local": [None, 0.0, -0.0, -5.0, 1.005, 2.675, float("nan"), 1e17],
    "amount_usd": [
        None,
        0.0,
        -12.345,
        0.125,
        0.004,
        1000.0,
        9.999,
        123456789.01,
        float("inf"),
        1e16,
    ],
    "exchange_rate_to_usd": [None, 0.0000595, 1.2345675],
    "document_reference": [None, "", " DOC-1-1\t", "doc-1-2", "DOC-0000-000000"],
    "description": [
        None,
        "",
        " \t\r\n",
        '  "quoted", back\\slash\r\nline 𝄞 名\t',
        "ref: DOC-1-1 and DOC-1-9, DOC-1-1",
    ],
}
BOOKINGS = [
    (t.CUSTOMERS, t.SALES),
    (t.BANK, t.CUSTOMERS),
    (t.MATERIALS, t.SUPPLIERS),
    (t.RENT, t.SUPPLIERS),
    (t.SUPPLIERS, t.BANK),
    (t.WAGES, t.TILL),
    (t.DUE_FROM, t.RECHARGED),
    (t.CHARGED, t.DUE_TO),
    (t.MACHINES, t.LOAN),
    (t.BANK, t.CAPITAL),
    (t.TILL, t.BANK),
]


def build() -> dict[str, list]:
    rng = random.Random(11)
    return {
        "journal_lines": journal(rng),
        "business_events": events(rng),
        "account_changes": account_changes(rng),
        "journal_csv": csv_records(),
        "budget_lines": budget_lines(rng),
    }


def journal(rng: random.Random) -> list[dict]:
    rows = [
        row
        for entry_number in range(1, 500)
        if entry_number % 37 > 1
        for row in _entry(rng, entry_number)
    ]
    rows += [
        t.line("GL-2025-900", line_number, t.WAGES, 10.0 + line_number % 3)
        for line_number in range(-2, 120)
    ]
    rows = [_corrupt_row(rng, row) if rng.random() < 0.25 else row for row in rows]

    # Add out-of-order corrections and resent duplicates. A third target a single line to create key skew.
    for row in rng.sample(rows, 240) + [rows[0]] * 120:
        ingested_at = row["ingested_at"] + timedelta(
            days=rng.choice([-40, 0, 0, 3, 30, 200]), seconds=rng.randrange(3)
        )
        resent_row = {
            **row,
            "record_seq": next(t.RECORD_NUMBERS),
            "ingested_at": min(ingested_at, t.parse_utc("2026-06-30")),
        }
        rows.append(_corrupt_row(rng, resent_row) if rng.random() < 0.7 else resent_row)
    rows += _special_cases()
    rows += rng.choices(rows, k=60) + [rows[5]] * 40
    rng.shuffle(rows)
    return rows


def _entry(rng: random.Random, entry_number: int) -> list[dict]:
    start_date, num_days = (
        (date(2025, 8, 1), 240) if entry_number % 5 else (date(2024, 1, 1), 960)
    )
    entry_date = start_date + timedelta(rng.randrange(num_days))
    entity, currency, rate = rng.choice(
        [("HOME", "USD", 1.0)] * 2 + [("ABROAD", "EUR", 1.1), ("FAR", "PES", 0.0002)]
    )
    amount = rng.choice(
        [100.0, 100.0, 250.5, 3000.0, round(rng.lognormvariate(5, 2), 2)]
    )
    document_number = entry_number // 2
    common_fields = {
        "entry_date": entry_date.isoformat(),
        "entity_id": entity,
        "cost_center_id": rng.choice(["OPS", "OPS", "OPS2", "LAB"]),
        "currency_code": currency,
        "amount_local": round(amount / rate, 2),
        "exchange_rate_to_usd": rate,
        "document_reference": f"DOC-1-{document_number}",
        "description": f"Booked / Client {'ABC'[entry_number % 3]} ref: DOC-1-{rng.choice([document_number, rng.randrange(250)])}",
        "ingested_at": max(
            t.parse_utc(entry_date.isoformat()), t.parse_utc("2025-07-15")
        )
        + timedelta(days=rng.choice([0, 0, 5, 40])),
    }
    return t.make_entry(
        f"GL-{entry_date.year}-{entry_number:08d}",
        *rng.choice(BOOKINGS),
        amount,
        **common_fields,
    )


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    overrides = {
        column: rng.choice(EDGE_CASE_VALUES[column])
        for column in rng.sample(sorted(EDGE_CASE_VALUES), rng.randint(1, 3))
    }
    return {
        **row,
        **overrides,
        "entry_id": rng.choice(["{}", " {}", "{}\t\n"]).format(row["entry_id"].strip()),
    }


def _special_cases() -> list[dict]:
    def make_referencing_entry(
        entry_id: str,
        document: str,
        referenced_document: str,
        amount: float = 5.0,
        **overrides,
    ) -> list[dict]:
        fields = {
            "document_reference": document,
            "description": f"ref: {referenced_document}",
            **overrides,
        }
        debit_account, credit_account = (
            (t.RENT, t.BANK) if amount > 0 else (t.BANK, t.RENT)
        )
        return t.make_entry(
            entry_id, debit_account, credit_account, abs(amount), **fields
        )

    def make_receivable_line(
        entry_id: str, amount: float, day: str, **overrides
    ) -> dict:
        return t.line(
            entry_id,
            1,
            t.CUSTOMERS,
            amount,
            entry_date=day,
            description="ref: DOC-7-1",
            **overrides,
        )

    october_close = t.parse_utc("2025-11-06")
    just_before_close = october_close - timedelta(microseconds=1)
    april_fields = {"entry_date": "2025-04-01"}
    edge_case_entry_ids = (
        "GL-2025-70000",
        "GL-2025-999999999999999999",
        "gl-2025-600",
        "GL-25-601",
    )
    rows = [
        *(
            row
            for i in range(40)
            for row in make_referencing_entry(
                f"CHAIN-{i}", f"DOC-2-{i + 1}", f"DOC-2-{i}"
            )
        ),
        *(
            row
            for i in range(3)
            for row in make_referencing_entry(
                f"CYCLE-{i}", f"DOC-3-{i}", f"DOC-3-{(i + 1) % 3}"
            )
        ),
        *make_referencing_entry("INTO-CYCLE", "DOC-3-9", "DOC-3-0"),
        *(
            row
            for i in range(30)
            for row in make_referencing_entry(
                f"UNDO-{i}", f"DOC-4-{i}", "DOC-5-1", -7.0, **april_fields
            )
        ),
        *make_referencing_entry("DONE-B", "DOC-5-1", "DOC-5-1", 7.0),
        *make_referencing_entry("DONE-A", "DOC-5-1", "", 7.0, entry_date="2025-04-30"),
        *make_referencing_entry("UNDO-NAMELESS", None, "DOC-5-1", -7.0),
        t.line("ONE-CENT", 1, t.RENT, 10.01),
        t.line("ONE-CENT", 2, t.BANK, -10.0),
        t.line("TWO-CENTS", 1, t.RENT, 10.02),
        t.line("TWO-CENTS", 2, t.BANK, -10.0),
        *t.make_entry(
            "AT-CLOSE",
            t.BANK,
            t.SALES,
            1.0,
            entry_date="2025-10-31",
            ingested_at=october_close,
        ),
        *t.make_entry(
            "IN-TIME",
            t.BANK,
            t.SALES,
            2.0,
            entry_date="2025-10-31",
            ingested_at=just_before_close,
        ),
        make_receivable_line(
            "INVOICE", 30.0, "2025-01-01", document_reference="DOC-7-1"
        ),
        *(
            make_receivable_line(f"PAID-{day}", -10.0, day)
            for day in ("2024-12-31", "2025-01-01", "2025-04-01", "2025-04-02")
        ),
        *(t.line(entry_id, 1, t.BANK, 1.0) for entry_id in edge_case_entry_ids),
        *t.make_entry("STOCKED", t.GOODS, t.SUPPLIERS, 70.0, entry_date="2023-12-31"),
    ]
    return [
        {**row, "ingested_at": max(row["ingested_at"], t.parse_utc("2025-07-01"))}
        for row in rows
    ]


def events(rng: random.Random) -> list[dict]:
    edge_case_values = {
        "event_ts": [
            None,
            t.parse_utc("2023-06-01"),
            t.parse_utc("2024-12-31 23:59:59"),
            t.parse_utc("2025-03-09 02:30:00"),
        ],
        "entity_id": [None, "home", " HOME\t", "STATELESS", "FAR"],
        "event_type": [None, "sale", " RENT ", "NAMELESS", "UNLISTED", "SHORT"],
        "amount_usd": [None, 0.0, -0.01, -250.55, 1e15, 10.0, 1000.0, 1000.01],
        "document_no": [None, ""],
    }
    rows = []
    for event_id in [*range(1, 300), 123456789012]:
        event_ts = t.parse_utc("2024-03-01") + timedelta(
            days=rng.choice([100, rng.randrange(900)])
        )
        row = t.make_event(
            event_id,
            event_ts=event_ts,
            received_at=event_ts
            + timedelta(hours=48, microseconds=rng.choice([-1, 0, 1])),
            entity_id=rng.choice(["HOME", "ABROAD", "FAR"]),
            event_type=rng.choice(["SALE", "RENT", "STOCK"]),
            amount_usd=round(rng.uniform(1, 1200), 2),
        )
        rows.append(
            {
                **row,
                **{
                    column: rng.choice(values)
                    for column, values in edge_case_values.items()
                    if rng.random() < 0.08
                },
            }
        )
    rows += rng.choices(rows, k=30) + [rows[0]] * 100
    rng.shuffle(rows)
    return rows


def account_changes(rng: random.Random) -> list[tuple]:
    states = [
        (None,) * 5,
        ("Café rent", "INCOME_STATEMENT", "EXPENSE", "PREMISES", "DEBIT"),
        (" Café rent", "income_statement", "expense", "premises\t", "debit"),
        ("Moved", "INCOME_STATEMENT", "COGS", None, "DEBIT"),
    ]
    rows = []
    for change_id in range(1, 60):
        is_delete = rng.random() < 0.3
        account_code = rng.choice(
            [t.RENT, f" {t.RENT}", t.MATERIALS, t.SALES, "9.9", "8.8"]
        )
        effective_date = date(2025, 6, 1) + timedelta(30 * rng.randrange(10))
        change_type, state = (
            ("DELETE", states[0]) if is_delete else ("UPSERT", rng.choice(states))
        )
        rows.append((change_id, account_code, change_type, effective_date, *state))
    return rows + rows[:9]


def budget_lines(rng: random.Random) -> list[tuple]:
    months = [
        None,
        *(date(2023, 12, 1) + timedelta(days) for days in range(0, 1170, 30)),
    ]
    column_choices = [
        ["HOME", "HOME", " ABROAD", "home", None],
        ["OPS", "OPS", "OPS\t", "LAB", "", None],
        [t.RENT, f" {t.RENT}", t.WAGES, t.TRAVEL, t.MATERIALS, "9.9", None],
        months,
        [None, 0.0, -40.0, 1.005, 250.0, 8000.0, float("nan"), 1e17],
    ]
    rows = [
        (item_id, revision, *map(rng.choice, column_choices))
        for item_id in range(400)
        for revision in range(1 + item_id % 3)
    ]
    return rows + rows[:20]


def csv_records() -> list[tuple]:
    header = ",".join(LEDGER_COLUMNS)
    valid_row = 'GL-1,1,2025-01-01,, HOME\t,OPS,1.1,"Till, ""front""",B,A,DEBIT,USD,-1.50,1,1.5,DOC-1-1,"a\\b 名"'
    edge_case_rows = [
        valid_row[:-1],
        valid_row[:-1] + '""',
        valid_row[:40],
        valid_row + ",extra",
        "",
        valid_row.replace(",1,2025", ",2147483648,2025"),
        valid_row.replace(",1,2025", ",1.0,2025"),
        valid_row.replace(",1,2025", ",,2025"),
        valid_row.replace("-1.50", '"1.204,50"'),
        valid_row.replace("-1.50", "n/a"),
        valid_row.replace("-1.50", "1e3"),
        valid_row.replace("-1.50", " 1"),
        valid_row.replace("-1.50", '""'),
        valid_row.replace("OPS", '5" pipe'),
        valid_row.replace("名", '""' * 3000),
    ]
    reordered_header = ",".join(
        [*LEDGER_COLUMNS[:12], *reversed(LEDGER_COLUMNS[12:15]), *LEDGER_COLUMNS[15:]]
    )
    files = {
        "plain.csv": [header, valid_row, *edge_case_rows, header, *[valid_row] * 60],
        "quoted_header.csv": [
            ",".join(f'"{column}"' for column in LEDGER_COLUMNS),
            valid_row,
        ],
        "swapped.csv": [reordered_header, valid_row],
        "wider.csv": [f"note,,{header},note", f"x,y,{valid_row},z", valid_row],
        "repeated.csv": [header + ",entity_id", valid_row + ",HOME"],
        "renamed.csv": [
            header.replace("amount_usd", "Amount_USD").replace(
                "entry_type", " entry_type"
            ),
            valid_row,
        ],
        "headless.csv": [valid_row, valid_row],
        "header_only.csv": [header],
    }
    records = [
        (file_name, row_no, text)
        for file_name, lines in files.items()
        for row_no, text in enumerate(lines, 1)
    ]
    records += [("no_first_row.csv", 2, header), ("no_first_row.csv", 3, valid_row)]
    return [(row_id, *record) for row_id, record in enumerate(records)]
