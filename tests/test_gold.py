import json
from datetime import date
from pathlib import Path

import pytest

from tallyweave.books import LedgerDataset
from tallyweave.errors import AuditError
from tallyweave.gold import marts, quality, tables, warehouse
from tallyweave.gold.queries import fct_ledger, gold_quality_suite
from tallyweave.plans import gold, medallion, queries
from tallyweave.silver import ledger
from tests import tables as t
from tests.support import assert_matches_sql, list_data_files, to_sorted_rows, stop

pytestmark = pytest.mark.usefixtures("free_names")


def test_calendar_dimension_has_all_dates_and_attributes(spark):
    days = to_sorted_rows(tables.build_calendar_dimension(spark))
    assert len(days) == 1096
    assert days[-1][:5] == (20261231, date(2026, 12, 31), 2026, 12, 4)
    assert days[-1][5:] == ("December", "Thursday", 4, False, "FY2026", "Q4-2026")
    assert days[6][6:9] == ("Sunday", 0, True)


def test_tables_match_declared_schemas(spark, awkward_dir):
    actual = {
        name: df.schema.simpleString()
        for name, df in LedgerDataset(spark, awkward_dir).star.tables().items()
    }
    assert actual == {
        name: schema.simpleString() for name, schema in tables.SCHEMAS.items()
    }


def test_reports_use_materialized_totals_and_rebuild_invalidates_them(
    spark, awkward_dir, empty_dir, tmp_path
):
    source_star = LedgerDataset(spark, awkward_dir).star
    stored_star = warehouse.write_star_schema(
        source_star, str(tmp_path), with_totals=True
    )
    assert not any(
        "year=" in path for path in marts.income_statement(stored_star).inputFiles()
    )
    for report in (
        marts.income_statement,
        marts.cost_center_expense,
        marts.headline_figures,
    ):
        assert to_sorted_rows(report(stored_star)) == to_sorted_rows(
            report(source_star)
        )
    assert_matches_sql(stored_star.table(tables.FACT_TABLE), fct_ledger, awkward_dir)

    for _ in range(2):
        rebuilt_star = warehouse.write_star_schema(
            LedgerDataset(spark, empty_dir).star, str(tmp_path)
        )
    assert rebuilt_star.release_dir == stored_star.release_dir
    assert marts.income_statement(rebuilt_star).collect() == []


def test_fact_upsert_matches_full_rebuild_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    dataset = LedgerDataset(spark, awkward_dir)
    gold.upsert_fact(
        ledger.cleanse(ledger.known_before(dataset.journal, date(2026, 1, 1))),
        str(tmp_path),
    )
    changes_df = gold.upsert_fact(dataset.lines, str(tmp_path)).rows
    assert {change for (change,) in to_sorted_rows(changes_df, "change_type")} == {
        "INSERT",
        "UPDATE",
        "DELETE",
    }
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "fct_ledger")), fct_ledger, awkward_dir
    )
    files_before = list_data_files(tmp_path / "fct_ledger")
    assert gold.upsert_fact(dataset.lines, str(tmp_path)).rows.collect() == []
    assert list_data_files(tmp_path / "fct_ledger") == files_before


def test_upsert_removes_cross_partition_duplicates_after_interrupted_run(
    spark, tmp_path
):
    versions = [
        t.line("A", 1, t.BANK, 1.0, entry_date=f"2025-0{month}-01")
        for month in (1, 2, 3)
    ]
    january_df, february_df, march_df = (
        LedgerDataset(
            spark, t.write_raw_tables(tmp_path / row["entry_date"], journal_lines=[row])
        ).lines
        for row in versions
    )
    gold.upsert_fact(january_df.unionByName(february_df), str(tmp_path))
    gold.upsert_fact(march_df, str(tmp_path))
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "fct_ledger")), "entry_id", "month"
    ) == [("A", 3)]


def test_pipeline_writes_no_reports_if_quality_checks_fail(spark, tmp_path):
    centers_with_duplicate = [*t.COST_CENTERS, t.COST_CENTERS[0]]
    input_dir = t.write_raw_tables(
        tmp_path / "in",
        business_events=[t.make_event(1)],
        cost_centers=centers_with_duplicate,
    )
    output_dir = tmp_path / "out"
    with pytest.raises(AuditError, match="unique on dim_cost_centers"):
        medallion.run_all_layers(spark, input_dir, str(output_dir))
    assert not (output_dir / "income_statement").exists()

    t.write_part_file(input_dir, "cost_centers", t.COST_CENTERS)
    statement_df = medallion.run_all_layers(
        spark, input_dir, str(output_dir), restart=True
    ).rows
    assert to_sorted_rows(statement_df, "revenue_usd") == [(100,)]
