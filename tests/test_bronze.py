import csv
import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyweave.bronze import posting
from tallyweave.bronze.queries import bronze_schema_drift
from tallyweave.errors import AuditError, ConfigurationError, SchemaError
from tallyweave.gold.queries import gold_gross_margin
from tallyweave.plans import bronze
from tallyweave.plans.queries import bronze_csv_ingest
from tallyweave.sources import files
from tallyweave.sources.schemas import CATALOG_SCHEMAS, LEDGER, LEDGER_COLUMNS
from tests import awkward
from tests import tables as t
from tests.support import list_data_files, in_order, to_sorted_rows, settings

NUMERIC_COLUMN_TYPES = {
    "line_number": int,
    "amount_local": float,
    "exchange_rate_to_usd": float,
    "amount_usd": float,
}


def read_records_by_file(data_dir: str) -> dict[str, dict[int, tuple[int, str]]]:
    records_by_file = defaultdict(dict)
    for record in pq.read_table(Path(data_dir, "journal_csv.parquet")).to_pylist():
        records_by_file[record["file_name"]][record["row_no"]] = (
            record["row_id"],
            record["raw_text"],
        )
    return records_by_file


def parse_csv_fields(text: str) -> list[str] | None:
    try:
        return next(csv.reader([text], strict=True))
    except csv.Error:
        return None


def validate_record(header: list[str], text: str) -> tuple:
    null_values = [None] * len(LEDGER_COLUMNS)
    if any(header.count(name) != 1 for name in LEDGER_COLUMNS):
        return "BAD_HEADER", *null_values
    fields = parse_csv_fields(text)
    if fields is None or len(fields) != len(header):
        return "BAD_SHAPE", *null_values
    values = {name: fields[header.index(name)] or None for name in LEDGER_COLUMNS}
    for name, column_type in NUMERIC_COLUMN_TYPES.items():
        if values[name] is not None:
            well_formed = re.fullmatch(
                r"-?\d+" if column_type is int else r"-?(\d+\.?\d*|\.\d+)", values[name]
            )
            if not well_formed or (
                column_type is int and not -(2**31) <= int(values[name]) < 2**31
            ):
                return "BAD_NUMBER", *null_values
            values[name] = column_type(values[name])
    return "OK", *values.values()


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_csv_ingest_matches_python_csv_reader(spark, request, as_if_large, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for name, records in read_records_by_file(data_dir).items():
        header = (parse_csv_fields(records[1][1]) or []) if 1 in records else []
        rows = {
            row_no: (row_id, name, *validate_record(header, text))
            for row_no, (row_id, text) in records.items()
        }
        expected += [
            row for row_no, row in rows.items() if row_no != 1 or row[2] == "BAD_HEADER"
        ]
    assert to_sorted_rows(bronze_csv_ingest(spark, data_dir)) == in_order(expected)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_schema_drift_matches_python_csv_reader(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for file_name, records in read_records_by_file(data_dir).items():
        header = next(csv.reader([records[1][1]])) if 1 in records else []
        for name in {*header, *LEDGER_COLUMNS} - {""}:
            declared, actual = (
                names.index(name) + 1 if name in names else None
                for names in (LEDGER_COLUMNS, header)
            )
            issues = {
                "MISSING": not actual,
                "EXTRA": not declared,
                "REPEATED": header.count(name) > 1,
                "MOVED": declared != actual,
            }
            if issue := next(
                (issue for issue, applies in issues.items() if applies), None
            ):
                expected.append(
                    (
                        file_name,
                        name,
                        issue,
                        declared,
                        actual,
                        len(records.keys() - {1}),
                    )
                )
    assert to_sorted_rows(bronze_schema_drift(spark, data_dir)) == in_order(expected)


def test_incremental_ingest_adds_only_new_records(spark, awkward_dir, tmp_path):
    records = awkward.csv_records()
    first_batch_dir = t.write_raw_tables(tmp_path / "first", journal_csv=records[:30])
    for input_dir in (first_batch_dir, awkward_dir, awkward_dir):
        result = bronze.ingest_csv_drops(spark, input_dir, str(tmp_path / "out"))
    assert result.reports["records_added"].collect() == []
    full_load_df = bronze_csv_ingest(spark, awkward_dir)
    assert to_sorted_rows(result.rows, "row_id", "status") == to_sorted_rows(
        full_load_df, "row_id", "status"
    )
    quarantined = to_sorted_rows(
        result.rows.filter("zone = 'quarantine'"),
        "row_id",
        "file_name",
        "row_no",
        "raw_text",
    )
    assert quarantined and set(quarantined) <= set(records)


def test_csv_directory_ingest_matches_table_ingest(
    spark, awkward_dir, tmp_path, as_if_large
):
    files_with_header = {
        name: records
        for name, records in read_records_by_file(awkward_dir).items()
        if 1 in records
    }
    for name, records in files_with_header.items():
        lines = [text for _, (_, text) in sorted(records.items())]
        (tmp_path / f"drop+ {name}").write_bytes("\r\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        from_files_df = bronze.ingest_csv_drops(
            spark, str(tmp_path), str(tmp_path / "out")
        ).rows
    from_table_df = bronze.ingest_csv_drops(
        spark, awkward_dir, str(tmp_path / "expected")
    ).rows
    expected_df = from_table_df.filter(F.col("file_name").isin(*files_with_header))
    renamed_df = expected_df.withColumn(
        "file_name", F.concat(F.lit("drop+ "), "file_name")
    )
    assert to_sorted_rows(from_files_df.drop("row_id")) == to_sorted_rows(
        renamed_df.drop("row_id")
    )


def test_import_books_accepts_spanish_classes_and_column_aliases(spark, tmp_path):
    draft = t.make_entry("A", t.BANK, t.SALES, 1.0)
    corrected = t.make_entry("A", t.BANK, t.SALES, 80.0)
    journal = t.make_arrow_table(
        "journal_lines",
        [*draft, *corrected, *t.make_entry("B", t.MATERIALS, t.BANK, 20.0)],
    )
    ledger = journal.drop_columns(["record_seq", "ingested_at"]).rename_columns(
        {"entry_timestamp": "timestamp"}
    )
    pq.write_table(ledger, tmp_path / "diario.parquet")
    catalogs = {
        "chart_of_accounts": [
            "account_code,account_name,statement,financial_class,subclass,normal_balance",
            f'{t.SALES},"Ventas, netas",INCOME_STATEMENT, ingresos,,CREDIT',
            f"{t.MATERIALS},Materiales,INCOME_STATEMENT,COSTOS,,DEBIT",
        ],
        "entities": [
            "entity_id,entity_name,country,currency,weight",
            "HOME,Casa,Norland,USD,1",
        ],
        "cost_centers": ["cost_center_name,cost_center_id", "Operaciones,OPS"],
    }
    for name, records in catalogs.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(records))

    raw_dir = str(tmp_path / "raw")
    bronze.import_books(spark, str(tmp_path), "diario.parquet", raw_dir)
    assert to_sorted_rows(gold_gross_margin(spark, raw_dir)) == [("FY2025", 80, 60, 75)]
    (tmp_path / "cost_centers.csv").write_text("cost_center_id\nOPS")
    with pytest.raises(SchemaError, match="lacks the columns cost_center_name"):
        bronze.import_books(spark, str(tmp_path), "diario.parquet", raw_dir)


def test_posting_writes_all_outputs_and_overwrites_on_rerun(
    spark, awkward_dir, tmp_path
):
    raw_dir = str(tmp_path / "raw")
    bronze.post_ledger(spark, awkward_dir, raw_dir)
    invalid_events = [
        t.make_event(1, entity_id="GHOST", document_no=None),
        t.make_event(3, amount_usd=float("nan")),
    ]
    events = [t.make_event(2), *invalid_events] * 2
    result = bronze.post_ledger(
        spark, t.write_raw_tables(tmp_path / "in", business_events=events), raw_dir
    )

    assert to_sorted_rows(
        result.rows,
        "entry_id",
        "account_code",
        "entry_type",
        "amount_local",
        "amount_usd",
    ) == [
        ("GL-2025-00000001", t.CUSTOMERS, "DEBIT", 90.59, 100.0),
        ("GL-2025-00000001", t.SALES, "CREDIT", 90.59, 100.0),
    ]
    assert to_sorted_rows(
        files.read_csv(spark, f"{raw_dir}/journal_lines.csv", LEDGER)
    ) == to_sorted_rows(result.rows)
    assert to_sorted_rows(
        spark.read.parquet(f"{raw_dir}/quarantine/business_events"),
        "event_id",
        "reasons",
    ) == [
        (1, ("MISSING_VALUE", "UNKNOWN_ENTITY")),
        (3, ("MISSING_VALUE",)),
    ]
    assert to_sorted_rows(result.reports["entity_volumes"]) == [("ABROAD", 2, 200)]
    assert all(
        list_data_files(Path(raw_dir, f"{name}.csv"), "*.csv")
        for name in CATALOG_SCHEMAS
    )
    assert bronze.audit_raw_ledger(spark, raw_dir).rows.first().passed


def test_posting_writes_nothing_if_audit_fails(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_post = posting.post_in_order
    monkeypatch.setattr(
        posting,
        "post_in_order",
        lambda *args: original_post(*args).filter(F.col("record_seq") != 4),
    )
    with pytest.raises(AuditError, match="1 entries are unbalanced"):
        bronze.post_ledger(spark, awkward_dir, str(tmp_path / "raw"))
    assert not (tmp_path / "raw").exists()


def test_posting_rejects_same_input_and_output_dir(spark, awkward_dir):
    with pytest.raises(ConfigurationError):
        bronze.post_ledger(spark, awkward_dir, awkward_dir + "/")


def test_detects_schema_drift_in_csv_directory(spark, tmp_path):
    (tmp_path / "drop.csv").write_text(",".join(LEDGER_COLUMNS[:-1]) + "\n")
    (finding,) = bronze_schema_drift(spark, str(tmp_path)).collect()
    assert finding.file_name == "drop.csv" and "description" in str(finding)
