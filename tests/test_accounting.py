from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import Row

from tallyweave.accounting import adjustments, closing, queries
from tallyweave.books import LedgerDataset
from tallyweave.errors import AuditError
from tallyweave.sources.releases import BlueGreenReleases
from tests import tables as t
from tests.support import assert_matches_sql


def get_statement_lines(statements: list[Row], year: str, statement: str) -> list[Row]:
    return [
        row
        for row in statements
        if (row.fiscal_year, row.statement) == (year, statement)
    ]


def test_consolidation_matches_worked_example(spark, tmp_path):
    eur_rates = {
        "2024-01-02": 1.0,
        "2024-06-03": 1.1,
        "2024-06-20": 1.3,
        "2024-12-30": 1.5,
        "2025-12-01": 2.0,
    }
    rates = [
        (date(2024, 1, 1), "USD", 1.0),
        *((date.fromisoformat(day), "EUR", rate) for day, rate in eur_rates.items()),
    ]
    foreign_entity = {"entity_id": "ABROAD", "currency_code": "EUR"}
    june = {"entry_date": "2024-06-10"}
    journal = [
        *t.make_entry(
            "CAPITAL",
            t.BANK,
            t.CAPITAL,
            1000.0,
            **foreign_entity,
            entry_date="2024-01-05"
        ),
        *t.make_entry("SALE", t.BANK, t.SALES, 200.0, **foreign_entity, **june),
        *t.make_entry(
            "RENT IN DOLLARS", t.RENT, t.BANK, 55.0, entity_id="ABROAD", **june
        ),
        *t.make_entry("CHARGE", t.DUE_FROM, t.RECHARGED, 110.0, **june),
        *t.make_entry("CHARGED", t.CHARGED, t.DUE_TO, 100.0, **foreign_entity, **june),
        t.line("STRAY", 1, "9.9", 7.0, entity_id="GHOST", **june),
    ]
    data_dir = t.write_raw_tables(tmp_path, journal_lines=journal, fx_rates=rates)
    statements = queries.consolidated_statements(spark, data_dir).collect()

    def get_nonzero_amounts(year: str, statement: str) -> dict[str, Decimal]:
        return {
            r.line_item: r.consolidated_usd
            for r in get_statement_lines(statements, year, statement)
            if r.consolidated_usd
        }

    # June's average rate is 1.2, and the rent is 50 EUR at the transaction-date rate of 1.1.
    assert get_nonzero_amounts("FY2024", "INCOME_STATEMENT") == {
        "PRODUCT_REVENUE": -240,
        "PREMISES": 60,
        "INTERCOMPANY_DIFFERENCE": 10,
    }
    # The translation reserve is 1,000 EUR of capital times (1.5 - 1.0) plus 50 EUR of profit times (1.5 - 1.2).
    assert get_nonzero_amounts("FY2024", "BALANCE_SHEET") == {
        "CASH": 1725,
        "INTERCOMPANY_DIFFERENCE": -40,
        "SHARE_CAPITAL": -1000,
        "EARNINGS": -170,
        "TRANSLATION_RESERVE": -515,
        "UNCLASSIFIED": 7,
        "SUSPENSE": -7,
    }
    assert get_nonzero_amounts("FY2025", "INCOME_STATEMENT") == {}
    assert (
        get_nonzero_amounts("FY2025", "BALANCE_SHEET")["TRANSLATION_RESERVE"] == -1040
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_consolidated_statements_balance_and_reconcile(spark, request, folder):
    rows = queries.consolidated_statements(
        spark, request.getfixturevalue(folder)
    ).collect()
    earnings = []
    for year in ("FY2024", "FY2025", "FY2026"):
        balance_sheet, income_statement = get_statement_lines(
            rows, year, "BALANCE_SHEET"
        ), get_statement_lines(rows, year, "INCOME_STATEMENT")
        assert sum(r.consolidated_usd for r in balance_sheet) == 0
        assert (
            sum(r.eliminations_usd for r in balance_sheet)
            == sum(r.eliminations_usd for r in income_statement)
            == 0
        )
        assert all(
            r.consolidated_usd == 0
            for r in balance_sheet + income_statement
            if r.line_item in ("INTERCOMPANY", "GROUP_CHARGES")
        )
        earnings.append(
            next(r.consolidated_usd for r in balance_sheet if r.line_item == "EARNINGS")
        )
        if len(earnings) > 1:
            assert earnings[-1] - earnings[-2] == sum(
                r.consolidated_usd for r in income_statement
            )


def test_closing_entries_replace_previous_release_only_if_balanced(
    spark, awkward_dir, tmp_path
):
    ledger = LedgerDataset(spark, awkward_dir)
    entries_df = closing.closing_entries(ledger.lines, ledger.accounts)
    for _ in range(3):
        closing.write_closing_entries(entries_df, str(tmp_path))
    with pytest.raises(AuditError):
        closing.write_closing_entries(
            entries_df.filter("line_number > 1"), str(tmp_path)
        )
    published_df = spark.read.parquet(
        BlueGreenReleases(spark, str(tmp_path / "closing_entries")).current() + "/lines"
    )
    assert_matches_sql(published_df, queries.year_end_close, awkward_dir)


def test_adjustments_replace_previous_release_only_if_reconciled_with_ledger(
    spark, awkward_dir, tmp_path, monkeypatch
):
    journal = LedgerDataset(spark, awkward_dir).journal
    original_adjusting_lines = adjustments.adjusting_lines
    published_df = adjustments.write_adjustments(journal, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        AuditError, match="miss the current ledger"
    ):
        patch.setattr(
            adjustments,
            "adjusting_lines",
            lambda versions: original_adjusting_lines(versions).limit(3),
        )
        adjustments.write_adjustments(journal, str(tmp_path))
    assert_matches_sql(published_df, queries.closed_period_adjustments, awkward_dir)
    assert (
        adjustments.write_adjustments(
            journal.filter("entry_id = 'none'"), str(tmp_path)
        ).collect()
        == []
    )
