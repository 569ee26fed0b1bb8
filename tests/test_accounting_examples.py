from datetime import date

import pytest

from tallyweave.accounting import queries
from tests import tables as t
from tests.examples import Example, assert_matches_expected, posting, run_examples

BEFORE_CLOSE = t.parse_utc("2025-04-05 23:59:59.999999")
AT_CLOSE = t.parse_utc("2025-04-06 00:00:00")
EURO = {"currency_code": "EUR"}
RATES = {
    "fx_rates": [
        (date(2024, 3, 1), "EUR", 1.0),
        (date(2024, 3, 31), "EUR", 1.5),
        (date(2025, 3, 12), "EUR", 1.25),
    ]
}


def make_document_reference(number: int) -> dict:
    return {"description": f"ref: DOC-1-{number}"}


EXAMPLES = [
    Example(
        queries.trial_balance,
        [
            posting("A", t.BANK, 5.0, "2023-12-31"),
            posting("B", t.BANK, -2.0, "2024-02-29"),
        ]
        + [posting("C", t.BANK, 9.0, "2027-01-01")],
        [
            ("HOME", t.BANK, "2024-01", 5.0, 0.0, 0.0, 5.0),
            ("HOME", t.BANK, "2024-02", 5.0, 0.0, 2.0, 3.0),
            ("HOME", t.BANK, "2026-12", 3.0, 0.0, 0.0, 3.0),
        ],
        where="year_month NOT BETWEEN '2024-03' AND '2026-11'",
    ),
    Example(
        queries.balance_sheet,
        [
            *t.make_entry("A", t.RENT, t.BANK, 0.01, entry_date="2025-12-31"),
            posting("B", t.BANK, 7.0, "2026-01-01"),
        ],
        [
            ("FY2024", "EARNINGS", "EQUITY", None, 0.0, 0.0, False),
            ("FY2025", t.BANK, "ASSET", "CASH", -0.01, -0.01, True),
            ("FY2025", "EARNINGS", "EQUITY", None, 0.01, -0.01, True),
            ("FY2026", t.BANK, "ASSET", "CASH", 6.99, 6.99, False),
            ("FY2026", "EARNINGS", "EQUITY", None, 0.01, -0.01, True),
        ],
    ),
    Example(
        queries.account_running_balance,
        [posting("a", t.BANK, -1.0), posting("B", t.BANK, 4.0, entry_type="MEMO")]
        + [posting("z", t.BANK, 3.0, "2025-03-11")],
        [
            ("z", 1, t.BANK, "2025-03-11", 1, 3.0, 3.0),
            ("B", 1, t.BANK, "2025-03-12", 2, 0.0, 3.0),
            ("a", 1, t.BANK, "2025-03-12", 3, -1.0, 2.0),
        ],
    ),
    Example(
        queries.account_hierarchy_rollup,
        [
            posting("A", t.RENT, 5.0),
            posting("B", t.TRAVEL, -2.0),
            posting("C", "6.1.99", 1.0),
        ],
        [
            ("FY2025", "6", 1, None, 2, 2, 5.0, 2.0),
            ("FY2025", "6.1", 2, "6", 2, 2, 5.0, 2.0),
            ("FY2025", "6.1.20", 3, "6.1", 2, 2, 5.0, 2.0),
            ("FY2025", t.RENT, 4, "6.1.20", 2, 2, 5.0, 2.0),
            ("FY2025", t.TRAVEL, 5, t.RENT, 1, 1, 0.0, 2.0),
        ],
    ),
    Example(
        queries.pnl_cube,
        [
            posting("A", t.SALES, -10.0),
            posting("B", t.MATERIALS, 3.0, entity_id=None),
            posting("C", t.BANK, 7.0),
        ],
        [
            (5, None, "HOME", None, 10.0, 0.0, 0.0, 10.0),
            (5, None, None, None, 0.0, 3.0, 0.0, -3.0),
            (7, None, None, None, 10.0, 3.0, 0.0, 7.0),
        ],
        where="total_mask IN (5, 7)",
    ),
    Example(
        queries.pnl_period_comparison,
        [posting("A", t.SALES, -800.0, "2024-03-31"), posting("B", t.SALES, -801.0)]
        + [posting("C", t.RENT, 1.0, "2025-01-01")],
        [
            ("HOME", "2025-02", 0.0, 0.0, -1.0, 800.0, 0.0, None),
            ("HOME", "2025-03", 801.0, 801.0, 800.0, 801.0, 800.0, 0.13),
        ],
        where="year_month IN ('2025-02', '2025-03')",
    ),
    Example(
        queries.pnl_restatement,
        [
            posting("A", t.SALES, -10.0, ingested_at=BEFORE_CLOSE),
            posting("A", t.SALES, -12.0, ingested_at=AT_CLOSE),
        ]
        + [posting("B", t.RENT, 5.0, ingested_at=AT_CLOSE)],
        [
            ("2025-03", 10.0, 12.0, 10.0, 7.0, -3.0),
            ("2025-04", 0.0, 0.0, 0.0, 0.0, 0.0),
        ],
        where="year_month IN ('2025-03', '2025-04')",
    ),
    Example(
        queries.closed_period_adjustments,
        [
            posting("FIXED", t.RENT, 99.0, ingested_at=t.parse_utc("2025-09-01")),
            posting("FIXED", t.RENT, 10.0, ingested_at=BEFORE_CLOSE),
            posting("FIXED", t.RENT, 9.99, ingested_at=AT_CLOSE),
            posting("FIXED", t.RENT, 9.99, ingested_at=t.parse_utc("2025-07-01")),
            posting("MOVED", t.RENT, 4.0),
            posting(
                "MOVED",
                t.RENT,
                4.0,
                "2025-05-02",
                ingested_at=t.parse_utc("2025-06-05"),
            ),
            posting("LATE", t.RENT, 1.0, ingested_at=t.parse_utc("2027-01-06")),
        ],
        [
            ("2025-04", "2025-03", "FIXED", "HOME", "OPS", t.RENT, "CREDIT", 0.01),
            ("2025-05", "2025-03", "MOVED", "HOME", "OPS", t.RENT, "CREDIT", 4.0),
            ("2027-01", "2025-03", "LATE", "HOME", "OPS", t.RENT, "DEBIT", 1.0),
        ],
    ),
    Example(
        queries.pnl_point_in_time,
        [posting("A", t.RENT, 1.0, "2025-03-11"), posting("B", t.RENT, 20.0)]
        + [posting("C", t.RENT, 300.0, "2025-06-01")],
        [("FY2025", 0.0, 20.0, -20.0, 1.0, -21.0)],
        tables={
            "account_changes": [
                (
                    1,
                    t.RENT,
                    "UPSERT",
                    date(2025, 3, 12),
                    "Rent",
                    "income_statement",
                    "cogs",
                    None,
                    "DEBIT",
                ),
                (2, t.RENT, "DELETE", date(2025, 6, 1)),
            ]
        },
    ),
    Example(
        queries.top_expense_lines,
        [t.line("A", number, t.RENT, 5.0) for number in range(1, 12)]
        + [posting("B", t.WAGES, 45.0)],
        [
            ("FY2025", "OPS", 1, "B", 1, t.WAGES, 45.0, 0.45),
            ("FY2025", "OPS", 10, "A", 9, t.RENT, 5.0, 0.05),
        ],
        where="line_rank NOT BETWEEN 2 AND 9",
    ),
    Example(
        queries.budget_variance,
        [
            posting("A", t.RENT, 790.0),
            posting("B", t.WAGES, 4.0, entity_id=None),
            posting("C", t.WAGES, 5.0),
        ],
        [
            ("OPS", "2024-12", 0.0, 7.0, -7.0, -100.0, -7.0, 0.0),
            ("OPS", "2025-03", 799.0, 800.0, -1.0, -0.13, -1.0, 5.0),
            ("OPS", "2025-04", 0.0, 0.0, 0.0, None, -1.0, 0.0),
        ],
        tables={
            "budget_lines": [
                (1, 1, "HOME", "LAB", t.RENT, date(2025, 2, 1), 1.0),
                *[(1, 2, "HOME", " OPS", t.RENT, date(2025, 3, 31), 799.995)] * 2,
                (2, 1, None, "OPS", t.WAGES, date(2025, 3, 1), None),
                (3, 1, "HOME", "OPS", t.RENT, date(2024, 12, 1), 7.0),
                (4, 1, "HOME", "OPS", t.RENT, date(2025, 4, 1), 0.0),
            ]
        },
    ),
    Example(
        queries.net_income_attribution,
        [posting("A", t.SALES, -50.0, "2025-03-11", entity_id="ABROAD")]
        + [
            posting("B", t.SALES, -1.0, entity_id="ABROAD"),
            posting("C", t.RENT, 3.0, entity_id="TWIN"),
        ],
        [
            ("FY2025", "ABROAD", 0.625, 51.0, 50.0, 0.37, 0.63),
            ("FY2025", "TWIN", 1.0, -3.0, 0.0, 0.0, -3.0),
        ],
    ),
    Example(
        queries.year_end_close,
        [
            posting("A", t.SALES, -10.0),
            posting("B", t.RENT, 9.99),
            *t.make_entry("C", t.WAGES, t.WAGES, 4.0),
        ],
        [
            ("CLOSE-2025-HOME", 1, "2025-12-31", "HOME", t.SALES, "DEBIT", 10.0),
            ("CLOSE-2025-HOME", 2, "2025-12-31", "HOME", t.RENT, "CREDIT", 9.99),
            ("CLOSE-2025-HOME", 3, "2025-12-31", "HOME", t.RETAINED, "CREDIT", 0.01),
        ],
    ),
    Example(
        queries.daily_cash_position,
        [
            posting("A", t.BANK, 10.0, "2023-12-31"),
            posting("B", t.TILL, 30.0, "2024-01-02"),
        ],
        [
            ("HOME", "2024-01-02", 30.0, 0.0, 40.0, 25.0, 10.0),
            ("HOME", "2024-01-30", 0.0, 0.0, 40.0, 39.0, 10.0),
            ("HOME", "2024-01-31", 0.0, 0.0, 40.0, 40.0, 40.0),
        ],
        where="balance_date IN ('2024-01-02', '2024-01-30', '2024-01-31')",
    ),
    Example(
        queries.cash_flow_statement,
        [
            *t.make_entry("A", t.MACHINES, t.BANK, 8.0, entry_date="2025-03-31"),
            *t.make_entry("B", t.BANK, t.TILL, 1.0),
        ]
        + [
            *t.make_entry("C", t.BANK, t.LOAN, 5.0, entry_date="2025-04-01"),
            *t.make_entry("D", t.TILL, "9.9", 2.0),
        ]
        + t.make_entry("E", t.RENT, t.SUPPLIERS, 3.0),
        [
            ("Q1-2025", "FIXED_ASSETS", "INVESTING", -8.0, 1),
            ("Q1-2025", "UNCLASSIFIED", "OPERATING", 2.0, 1),
            ("Q2-2025", "DEBT", "FINANCING", 5.0, 1),
        ],
    ),
    Example(
        queries.account_flow_matrix,
        [
            *t.make_entry("A", t.RENT, t.BANK, 6.0),
            t.line("A", 3, t.WAGES, 2.0),
            posting("B", t.BANK, -1.0),
        ],
        [(t.BANK, t.RENT, 4.5, 1), (t.BANK, t.WAGES, 1.5, 1)],
    ),
    Example(
        queries.fx_convert_daily,
        [
            posting("A", t.BANK, 0.1, amount_usd=0.14, **EURO),
            posting("B", t.BANK, 0.1, amount_usd=0.11, **EURO),
        ]
        + [
            posting("C", t.BANK, None, **EURO),
            posting("D", t.BANK, 1.0, "2025-03-13", **EURO),
        ],
        [
            ("A", 1, "2025-03-12", "EUR", 0.1, 1.25, 0.13, 0.14, 0.01, "OK"),
            ("B", 1, "2025-03-12", "EUR", 0.1, 1.25, 0.13, 0.11, -0.02, "DIFFERENT"),
            ("C", 1, "2025-03-12", "EUR", None, 1.25, None, None, None, "NO_AMOUNT"),
            ("D", 1, "2025-03-13", "EUR", 1.0, None, None, 1.0, None, "NO_RATE"),
        ],
        tables=RATES,
    ),
    Example(
        queries.fx_convert_asof,
        [
            posting(day, t.BANK, 2.0, day, **EURO)
            for day in ("2024-02-29", "2024-03-30", "2024-03-31")
        ],
        [
            ("2024-02-29", 1, "2024-02-29", "EUR", None, None, None, None),
            ("2024-03-30", 1, "2024-03-30", "EUR", "2024-03-01", 29, 1.0, 2.0),
            ("2024-03-31", 1, "2024-03-31", "EUR", "2024-03-31", 0, 1.5, 3.0),
        ],
        tables=RATES,
    ),
    Example(
        queries.fx_revaluation,
        [
            posting("A", t.LOAN, -10.0, "2024-12-31", amount_usd=11.0, **EURO),
            posting("B", t.GOODS, 10.0, **EURO),
        ],
        [
            ("2024-12-31", "HOME", t.LOAN, "EUR", -10.0, -11.0, 1.5, -15.0, -4.0),
            ("2025-12-31", "HOME", t.LOAN, "EUR", -10.0, -11.0, 1.25, -12.5, -1.5),
            ("2026-12-31", "HOME", t.LOAN, "EUR", -10.0, -11.0, 1.25, -12.5, -1.5),
        ],
        tables=RATES,
    ),
    Example(
        queries.revenue_constant_currency,
        [
            posting("A", t.SALES, -8.0, amount_usd=9.0, **EURO),
            posting("B", t.SALES, -2.0, "2025-04-01", **EURO),
        ]
        + [posting("C", t.SALES, -3.0), posting("D", t.SALES, -4.0, "2024-12-31")],
        [
            ("2025-03", "EUR", 8.0, 9.0, 1.25, 10.0),
            ("2025-03", "USD", 3.0, 3.0, 1.0, 3.0),
            ("2025-04", "EUR", 2.0, 2.0, None, None),
        ],
        tables=RATES,
    ),
    Example(
        queries.receivables_aging,
        [
            *(
                posting(
                    "A", t.CUSTOMERS, 5.0, "2026-06-01", **make_document_reference(1)
                ),
                posting("B", t.CUSTOMERS, 5.0, "2026-06-02"),
            ),
            *(
                posting("C", t.CUSTOMERS, -1.0, "2026-07-31"),
                posting(
                    "D", t.CUSTOMERS, 2.0, "2026-08-01", **make_document_reference(2)
                ),
            ),
            posting(
                "E", t.CUSTOMERS, -4.99, "2026-08-31", **make_document_reference(1)
            ),
            posting("F", t.CUSTOMERS, -2.0, "2026-09-01", **make_document_reference(2)),
        ],
        [
            ("HOME", "USD", "DOC-1-1", "2026-06-01", 91, "91+", 0.01),
            ("HOME", "USD", "DOC-0-B", "2026-06-02", 90, "61-90", 5.0),
            ("HOME", "USD", "DOC-0-C", "2026-07-31", 31, "31-60", -1.0),
            ("HOME", "USD", "DOC-1-2", "2026-08-01", 30, "0-30", 2.0),
        ],
    ),
    Example(
        queries.payables_fifo_settlement,
        [
            posting("OLD", t.SUPPLIERS, -5.0, "2025-03-01"),
            posting("NEW", t.SUPPLIERS, -3.0, "2025-03-20"),
        ]
        + [posting("PAID", t.SUPPLIERS, 7.99)],
        [
            ("OLD", 1, "PAID", 1, "HOME", t.SUPPLIERS, "USD", 5.0, 11),
            ("NEW", 1, "PAID", 1, "HOME", t.SUPPLIERS, "USD", 2.99, -8),
            ("NEW", 1, None, None, "HOME", t.SUPPLIERS, "USD", 0.01, None),
        ],
    ),
    Example(
        queries.intercompany_reconciliation,
        [posting(entry_id, t.DUE_FROM, 10.0) for entry_id in "ABC"]
        + [
            t.line("A", 2, t.DUE_TO, -9.99, entity_id="TWIN"),
            t.line("B", 2, t.DUE_TO, -10.02, entity_id="TWIN"),
        ],
        [
            ("DOC-0-A", "HOME", "TWIN", 10.0, 9.99, 0.01, "MATCHED"),
            ("DOC-0-B", "HOME", "TWIN", 10.0, 10.02, -0.02, "DIFFERENT"),
            ("DOC-0-C", "HOME", None, 10.0, 0.0, 10.0, "ONE_SIDED"),
        ],
    ),
    Example(
        queries.working_capital_days,
        [
            *t.make_entry("A", t.CUSTOMERS, t.SALES, 90.0),
            *t.make_entry("B", t.BANK, t.CUSTOMERS, 60.0),
        ]
        + [
            *t.make_entry("C", t.GOODS, t.SUPPLIERS, 50.0),
            *t.make_entry("D", t.MATERIALS, t.GOODS, 45.0),
        ],
        [
            ("HOME", "Q1-2025", 30.0, 5.0, 50.0, 90.0, 45.0, 30.0, 10.0, 100.0, -60.0),
            ("HOME", "Q2-2025", 30.0, 5.0, 50.0, 0.0, 0.0, None, None, None, None),
        ],
        where="fiscal_quarter IN ('Q1-2025', 'Q2-2025')",
    ),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_examples(spark, tmp_path_factory, EXAMPLES)


@pytest.mark.parametrize("example", EXAMPLES, ids=str)
def test_query_returns_expected_rows(results, example):
    assert_matches_expected(results, example)
