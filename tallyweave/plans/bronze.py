"""Jobs that write or audit the raw layer."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyweave.books import LedgerDataset
from tallyweave.bronze import drops, imports, integrity, posting
from tallyweave.errors import ConfigurationError
from tallyweave.outcome import JobResult, store_reports
from tallyweave.session import run_concurrently
from tallyweave.sources import files, folders, raw
from tallyweave.sources.batches import BatchStore
from tallyweave.sources.schemas import (
    CATALOG_SCHEMAS,
    JOURNAL_SCHEMA,
    LEDGER,
    LEDGER_COLUMNS,
    TABLE_SCHEMAS,
    TEXT,
    extend_schema,
)
from tallyweave.sources.scratch import materialize, scratch_scope

_CHECKED_RECORDS_SCHEMA = extend_schema(
    TABLE_SCHEMAS["journal_csv"],
    status=TEXT,
    **{field.name: field.dataType for field in LEDGER},
    zone=TEXT,
)


def post_ledger(spark: SparkSession, input_dir: str, raw_dir: str) -> JobResult:
    """Post business events as journal entries and overwrite the raw layer.

    Nothing is written unless the entries pass the integrity audit. The journal is written as
    Parquet and CSV, and the catalogs as CSV. Events that can't be posted are quarantined.
    """
    _require_distinct_dirs(spark, input_dir, raw_dir)
    events = posting.deduplicate_events(
        raw.read_table(spark, input_dir, "business_events", verify=True)
    )
    with scratch_scope(spark):
        numbered_events = posting.assign_entry_numbers(
            posting.enrich_events(events, LedgerDataset(spark, input_dir).posting_rules)
        )
        journal = posting.post_in_order(numbered_events)
        volumes = integrity.compute_audited_volumes(journal)
        quarantine_path = folders.join(raw_dir, "quarantine", "business_events")
        stored_journal, reports, *_ = run_concurrently(
            spark,
            partial(
                files.write_parquet, journal, raw.table_path(raw_dir, "journal_lines")
            ),
            partial(store_reports, raw_dir, entity_volumes=volumes),
            partial(
                files.write_csv,
                journal.select(*LEDGER_COLUMNS),
                raw.table_path(raw_dir, "journal_lines", "csv"),
            ),
            partial(
                files.write_parquet,
                posting.get_rejected_events(numbered_events),
                quarantine_path,
            ),
            partial(export_catalogs, spark, input_dir, raw_dir),
        )
    return JobResult(stored_journal.select(*LEDGER_COLUMNS), reports)


def import_books(
    spark: SparkSession, source_dir: str, ledger_name: str, raw_dir: str
) -> JobResult:
    """Import an external system's ledger and catalogs, overwriting the raw layer.

    ``source_dir`` contains the ledger as the Parquet file or directory ``ledger_name``, and the three
    catalogs as CSV. Lines are versioned in file order, so downstream deduplication keeps the last copy.
    """
    _require_distinct_dirs(spark, source_dir, raw_dir)
    ledger_path = folders.join(source_dir, ledger_name)
    versioned_lines = raw.with_file_order_versions(
        raw.read_with_merged_schema(spark, ledger_path)
    )
    journal = imports.conform_to_schema(versioned_lines, JOURNAL_SCHEMA, ledger_path)
    writes = [
        partial(files.write_parquet, journal, raw.table_path(raw_dir, "journal_lines"))
    ]
    for name, schema in CATALOG_SCHEMAS.items():
        path = raw.table_path(source_dir, name, "csv")
        catalog = imports.conform_to_schema(
            files.read_csv_as_text(spark, path), schema, path
        )
        writes.append(
            partial(files.write_csv, catalog, raw.table_path(raw_dir, name, "csv"))
        )
    stored_journal, *_ = run_concurrently(spark, *writes)
    return JobResult(stored_journal)


def export_catalogs(spark: SparkSession, input_dir: str, raw_dir: str) -> None:
    """Write the three master catalogs, unchanged, as CSV with a header row."""
    writes = [
        partial(
            files.write_csv,
            raw.read_catalog(spark, input_dir, name),
            raw.table_path(raw_dir, name, "csv"),
        )
        for name in CATALOG_SCHEMAS
    ]
    run_concurrently(spark, *writes)


def audit_raw_ledger(spark: SparkSession, raw_dir: str) -> JobResult:
    """Audit the raw journal, and raise unless it balances in total and per entry and has no nulls."""
    summary = materialize(
        integrity.summarize_integrity(raw.read_journal(spark, raw_dir))
    )
    integrity.require_integrity(summary.first())
    return JobResult(summary, {"integrity": summary})


def ingest_csv_drops(spark: SparkSession, input_dir: str, output_dir: str) -> JobResult:
    """Incrementally ingest new records from CSV drops, quarantining invalid ones.

    Each run appends one batch. Valid records go to ``zone=accepted``; the rest go to ``zone=quarantine``
    with their raw text and status. Records are keyed by file name and row number.
    """
    record_store = BatchStore(
        spark,
        folders.join(output_dir, "csv_records"),
        _CHECKED_RECORDS_SCHEMA,
        ["zone"],
    )
    join_keys = ["file_name", "row_no"]
    records = raw.read_csv_records(spark, input_dir)
    validated_records = drops.validate_records(
        records.join(record_store.read().select(*join_keys), join_keys, "left_anti")
    )
    is_valid = F.col("status") == drops.OK
    batch = validated_records.withColumns(
        {
            "zone": F.when(is_valid, "accepted").otherwise("quarantine"),
            "raw_text": F.when(~is_valid, F.col("raw_text")),
        }
    )
    appended_records = record_store.append(record_store.written.following(), batch)
    return JobResult(
        record_store.read(),
        {"records_added": appended_records.groupBy("status").count()},
    )


def export_ledger(spark: SparkSession, raw_dir: str, export_dir: str) -> JobResult:
    """Export the raw ledger as CSV and Parquet, and return control totals for both exports."""
    ledger = raw.read_journal(spark, raw_dir).select(*LEDGER_COLUMNS)
    csv_path, parquet_path = (
        folders.join(export_dir, f"ledger.{suffix}") for suffix in ("csv", "parquet")
    )
    run_concurrently(
        spark,
        partial(files.write_csv, ledger, csv_path),
        partial(files.write_parquet, ledger, parquet_path),
    )
    exports = {
        "csv": files.read_csv(spark, csv_path, LEDGER, exact=True),
        "parquet": files.read_parquet(spark, parquet_path, LEDGER),
    }
    csv_totals, parquet_totals = (
        integrity.control_figures(df).select(
            F.lit(file_format).alias("file_format"), "*"
        )
        for file_format, df in exports.items()
    )
    reports = store_reports(
        export_dir, control_figures=csv_totals.unionByName(parquet_totals)
    )
    return JobResult(reports["control_figures"], reports)


def _require_distinct_dirs(spark: SparkSession, input_dir: str, raw_dir: str) -> None:
    if folders.qualify_path(spark, input_dir) == folders.qualify_path(spark, raw_dir):
        raise ConfigurationError(
            "this job replaces the raw layer, so it can't write into its input folder"
        )
