import math

import pytest

from tallyweave.audit import queries
from tallyweave.bronze.queries import event_posting_precheck
from tallyweave.gold.queries import gold_quality_failures
from tallyweave.streaming.queries import stream_invoice_settlement
from tests import tables as t
from tests.examples import Example, assert_matches_expected, posting, run_examples

OFF_BY_CENTS = [
    *t.make_entry("EVEN", t.RENT, t.BANK, 1.0),
    *(posting("ONE", t.RENT, 10.0), t.line("ONE", 2, t.BANK, -10.01)),
    *(
        posting("TWO", t.RENT, 0.02, entity_id=None),
        t.line("TWO", 2, t.BANK, None, entry_type="memo"),
    ),
]


def document(number: int, *cited_numbers: int) -> dict:
    description = " and ".join(
        f"DOC-1-{cited_number}" for cited_number in cited_numbers
    )
    return posting(
        f"E{number}",
        t.RENT,
        1.0,
        document_reference=f"DOC-1-{number}",
        description=description,
    )


CITATIONS = [
    document(2, 1),
    document(3, 2, 9),
    document(4, 4),
    document(5, 6),
    document(6, 5),
]

EXAMPLES = [
    Example(
        queries.audit_ledger_totals, OFF_BY_CENTS, [(11.02, 11.01, 0.01, 3, 2, 1, True)]
    ),
    Example(
        queries.audit_entry_balances,
        OFF_BY_CENTS,
        [
            ("EVEN", 1.0, 1.0, 0.0, 2),
            ("ONE", 10.0, 10.01, -0.01, 2),
            ("TWO", 0.02, 0.0, 0.02, 2),
        ],
    ),
    Example(
        queries.audit_by_side,
        OFF_BY_CENTS,
        [("CREDIT", 11.01, 2), ("DEBIT", 11.02, 3), ("MEMO", None, 1)],
    ),
    Example(
        queries.audit_unbalanced_entries,
        OFF_BY_CENTS,
        [("ONE", 10.0, 10.01, -0.01, 2, False), ("TWO", 0.02, 0.0, 0.02, 2, True)],
    ),
    Example(
        queries.audit_entity_distribution,
        OFF_BY_CENTS,
        [("HOME", 5, 22.01), (None, 1, 0.02)],
    ),
    Example(
        queries.audit_period_balance,
        OFF_BY_CENTS,
        [
            ("MONTH", "HOME", "2025-03", 11.0, 11.01, -0.01, True),
            ("MONTH", None, "2025-03", 0.02, 0.0, 0.02, False),
            ("ENTITY", "HOME", None, 11.0, 11.01, -0.01, True),
            ("ENTITY", None, None, 0.02, 0.0, 0.02, False),
            ("LEDGER", None, None, 11.02, 11.01, 0.01, True),
        ],
    ),
    Example(
        gold_quality_failures,
        [posting("A", t.RENT, 10.02), posting("B", t.BANK, -10.0)],
        [("fct_ledger", "amount_usd", "balanced", "0.02")],
    ),
    Example(
        queries.dq_orphan_keys,
        [
            posting("A", None, 1.0, "2026-12-31", entity_id="home"),
            posting("B", "", -2.0, "2027-01-01"),
        ],
        [("account", None, 1, 1.0), ("account", "", 1, 2.0)]
        + [("calendar", "2027-01-01", 1, 2.0), ("entity", "home", 1, 1.0)],
    ),
    Example(
        queries.dq_dormant_codes,
        [
            posting(cost_center, t.RENT, 1.0, day, cost_center_id=cost_center)
            for cost_center, day in {
                "OPS": "2026-06-01",
                "OPS2": "2026-06-02",
                "LAB": "2026-09-15",
            }.items()
        ],
        [("cost_center", "IDLE", 0, None, None, "2026-08-31")]
        + [("cost_center", "OPS", 1, "2026-06-01", 91, "2026-08-31")],
        where="dimension = 'cost_center'",
    ),
    Example(
        queries.dq_line_rules,
        [
            t.line(
                "A", 1, t.BANK, 0.005, financial_class=" asset", currency_code="usd"
            ),
            t.line("A", 2, t.BANK, 0.004, entry_type="DR"),
            t.line(
                "A",
                3,
                t.BANK,
                1.0,
                account_name="bank",
                entry_timestamp="2025-03-12 24:00:00",
            ),
            t.line("A", 4, t.BANK, 1.0, entity_id="ABROAD"),
        ],
        [
            *(
                ("A", 2, "BAD_AMOUNT"),
                ("A", 2, "BAD_SIDE"),
                ("A", 3, "BAD_TIMESTAMP"),
                ("A", 3, "STALE_ACCOUNT"),
            ),
            *(("A", 4, "MIXED_ENTRY"), ("A", 4, "WRONG_CURRENCY")),
        ],
    ),
    Example(
        queries.dq_duplicate_keys,
        [
            posting(
                "A",
                t.BANK,
                1.0,
                record_seq=1,
                ingested_at=t.parse_utc("2025-03-12 11:00:01"),
            )
        ]
        + [
            posting(" A", t.BANK, 1.0, record_seq=2),
            posting("a", t.BANK, 1.0, record_seq=3),
        ]
        + [posting("B", t.BANK, 1.0, record_seq=4)] * 2,
        [
            ("A", 1, 2, 2, 2, "2025-03-12 11:00:00", "2025-03-12 11:00:01", True),
            ("B", 1, 2, 1, 4, "2025-03-12 11:00:00", "2025-03-12 11:00:00", False),
        ],
    ),
    Example(
        queries.audit_correction_trail,
        [
            posting("A", t.BANK, 1.0, record_seq=1),
            posting("A", f" {t.BANK}", 1.004, record_seq=2),
        ]
        + [posting("A", None, 1.0, amount_usd=1.005, record_seq=5)],
        [
            ("A", 1, 5, 2, "2025-03-12 11:00:00", "account_code", t.BANK, None),
            ("A", 1, 5, 2, "2025-03-12 11:00:00", "amount_usd", "1.00", "1.01"),
        ],
    ),
    Example(
        queries.layer_reconciliation,
        [posting("A", t.BANK, 1.0)] * 3
        + [
            posting("A", t.BANK, 2.0, "2025-02-30"),
            posting("B", None, 4.0, "2023-12-31"),
            posting("C", t.BANK, -8.0),
        ],
        [
            *(
                ("REPLAY", 2, 2.0),
                ("SUPERSEDED", 1, 1.0),
                ("BAD_DATE", 1, 2.0),
                ("OUTSIDE_CALENDAR", 1, 4.0),
            ),
            *(("UNKNOWN_ACCOUNT", 0, 0.0), ("REPORTED", 1, 8.0)),
        ],
    ),
    Example(
        queries.late_arrival_report,
        [
            posting(
                ingested_at,
                t.RENT,
                3.0,
                "2025-03-31",
                ingested_at=t.parse_utc(ingested_at),
            )
            for ingested_at in (
                "2025-03-30 12:00:00",
                "2025-04-05 23:59:59",
                "2025-04-06 00:00:00",
            )
        ],
        [("HOME", "2025-03", 3, 1, 3.0, 5, 6, 6)],
    ),
    Example(
        queries.entry_number_gaps,
        [
            posting(entry_id, t.BANK, 1.0)
            for entry_id in ("GL-2024-2", " GL-2025-0003", "gl-2025-4", "GL-2024-5")
        ]
        + [posting("GL-2026-70000", t.BANK, 1.0)],
        [(4, 4, 1), (6, 69_999, 69_994)],
    ),
    Example(
        queries.journal_risk_flags,
        [
            posting("CALM", t.RENT, 1000.01, entry_timestamp="2025-03-17 06:00:00"),
            posting("LATE", t.RENT, 2000.0, entry_timestamp="2025-03-18 21:59:59"),
            posting(
                "ODD",
                t.RENT,
                -1000.0,
                "2025-03-15",
                entry_timestamp="2025-03-15 22:00:00",
                description=" \t",
            ),
        ],
        [
            ("LATE", "2025-03-12", 2000.0, False, False, True, True, False, 2),
            ("ODD", "2025-03-15", 0.0, True, True, False, False, True, 3),
        ],
    ),
    Example(
        queries.duplicate_posting_suspects,
        [
            posting(entry_id, t.RENT, 5.0, f"2025-03-{day}")
            for entry_id, day in {"A": "01", "B": "08", "C": "16"}.items()
        ]
        + [posting("D", t.RENT, 5.01, "2025-03-16")],
        [("B", "HOME", t.RENT, "USD", 5.0, "2025-03-08", "A", 7)],
    ),
    Example(
        queries.reversal_matching,
        t.make_entry(
            "A",
            t.RENT,
            t.BANK,
            5.0,
            entry_date="2025-03-31",
            document_reference="DOC-1-1",
        )
        + t.make_entry(
            "B",
            t.BANK,
            t.RENT,
            5.0,
            entry_date="2025-04-01",
            description="ref: DOC-1-1",
        )
        + t.make_entry("C", t.BANK, t.RENT, 5.01, description="ref: DOC-1-1"),
        [("B", "A", 5.0, 1, True)],
    ),
    Example(
        queries.benford_first_digit,
        [
            posting("A", t.RENT, 10.0),
            posting("B", t.RENT, 9.99),
            posting("C", t.RENT, -90.0),
        ],
        [
            ("HOME", 1, 1, 1.0, math.log10(2), 2 * math.log10(5) / 9),
            ("HOME", 9, 0, 0.0, math.log10(10 / 9), 2 * math.log10(5) / 9),
        ],
        where="first_digit IN (1, 9)",
    ),
    Example(
        queries.amount_outliers,
        [
            t.line("A", number, t.RENT, amount)
            for number, amount in enumerate([*range(1, 19), 45.0, 45.01], 1)
        ]
        + [
            t.line("FEW", number, t.WAGES, amount)
            for number, amount in enumerate([1.0] * 18 + [999.0])
        ],
        [("A", 20, t.RENT, "DEBIT", 45.01, 5.0, 15.0, 45.0)],
    ),
    Example(
        queries.audit_monetary_sample,
        [
            posting("A", t.RENT, 0.5),
            posting("B", t.RENT, 0.99),
            posting("C", t.RENT, 98.51),
        ],
        [
            ("FY2025", "A", 1, 0.5, 0.5, 100.0, 1),
            ("FY2025", "C", 1, 98.51, 100.0, 100.0, 99),
        ],
    ),
    Example(
        queries.document_chain_roots,
        CITATIONS,
        [
            *(
                ("DOC-1-2", "DOC-1-1", "DOC-1-1", 1, False),
                ("DOC-1-3", "DOC-1-2", "DOC-1-1", 2, False),
            ),
            *(
                ("DOC-1-5", "DOC-1-6", None, None, True),
                ("DOC-1-6", "DOC-1-5", None, None, True),
            ),
        ],
    ),
    Example(
        queries.linked_document_groups,
        CITATIONS,
        [(f"DOC-1-{number}", "DOC-1-1", 4, 2.0) for number in (1, 2, 3, 9)]
        + [(f"DOC-1-{number}", "DOC-1-5", 2, 2.0) for number in (5, 6)],
    ),
    Example(
        queries.approx_amount_quantiles,
        [t.line("A", number, t.RENT, float(number)) for number in range(1, 101)]
        + [posting("B", t.RENT, -500.0)],
        [(t.RENT, 100, 1.0, 50.0, 90.0, 99.0, 100.0)],
    ),
    Example(
        queries.approx_distinct_documents,
        [
            posting("A", t.RENT, 1.0),
            t.line("A", 2, t.RENT, 1.0, entry_date="2025-04-01"),
            posting("B", t.RENT, 1.0),
        ],
        [
            (t.RENT, "2025-03", 2, 2),
            (t.RENT, "2025-04", 1, 1),
            (t.RENT, "2025", 3, 2),
            (t.RENT, "ALL", 3, 2),
        ],
    ),
    Example(
        queries.approx_frequent_amounts,
        [
            t.line("A", number, t.RENT, float(max(number, 3)))
            for number in range(1, 3001)
        ],
        [(3.0, 3, 3000)],
    ),
    Example(
        event_posting_precheck,
        [],
        [
            (1, "MISSING_VALUE", True),
            (1, "UNKNOWN_ENTITY", True),
            (3, "UNUSUAL_AMOUNT", False),
        ],
        tables={
            "business_events": [
                t.make_event(1, amount_usd=math.nan, entity_id="GHOST"),
                *(
                    t.make_event(2, amount_usd=1000.0),
                    t.make_event(3, amount_usd=1000.01),
                ),
            ]
        },
    ),
    Example(
        stream_invoice_settlement,
        [posting("BILL", t.CUSTOMERS, 10.0, "2025-01-01", document_reference="DOC-1-1")]
        + [
            posting(day, t.CUSTOMERS, amount, day, description="ref: DOC-1-1")
            for day, amount in {
                "2024-12-31": -1.0,
                "2025-04-01": -9.99,
                "2025-04-02": -0.01,
            }.items()
        ],
        [("DOC-1-1", "2025-01-01", 10.0, 1, 9.99, "2025-04-01", False)],
    ),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_examples(spark, tmp_path_factory, EXAMPLES)


@pytest.mark.parametrize("example", EXAMPLES, ids=str)
def test_query_returns_expected_rows(results, example):
    assert_matches_expected(results, example)
