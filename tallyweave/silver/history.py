"""Compact the journal to the versions needed for point-in-time queries from the retention horizon onward."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.errors import AuditError
from tallyweave.functions.dates import utc_midnight
from tallyweave.functions.text import trim_whitespace
from tallyweave.operators.ordered import RunningAggregate, OrderedGroups
from tallyweave.operators.reshape import diff_rows
from tallyweave.operators.versions import newest
from tallyweave.outcome import JobResult, store_reports, table_sizes
from tallyweave.session import run_concurrently
from tallyweave.sources import files, folders, raw
from tallyweave.sources.releases import BlueGreenReleases
from tallyweave.sources.scratch import materialize, scratch_scope

RETENTION_HORIZON = date(2026, 1, 1)


def with_superseded_at(journal: DataFrame) -> DataFrame:
    """Deduplicate versions and add ``superseded_at``, the earliest ingestion time of any higher version of the line.

    If versions arrive out of order, this can precede the version's own ``ingested_at``.
    """
    versions = newest(journal, ["record_seq"], "ingested_at").withColumns(
        {
            "_entry": trim_whitespace("entry_id"),
            "_newest_first": F.bitwise_not("record_seq"),
        }
    )
    versions_by_line = OrderedGroups(
        versions, ["_entry", "line_number"], ["_newest_first"]
    )
    return versions_by_line.before(
        superseded_at=RunningAggregate(F.min, F.col("ingested_at"))
    ).select(*journal.columns, "superseded_at")


def is_retained(horizon: date) -> Column:
    """Return a predicate for versions that are current at any time from the start of ``horizon`` (UTC) onward."""
    return F.coalesce(
        F.col("superseded_at") > F.greatest("ingested_at", utc_midnight(horizon)),
        F.lit(True),
    )


def write_compacted(
    journal: DataFrame, output_dir: str, horizon: date = RETENTION_HORIZON
) -> JobResult:
    """Write the retained versions with ``entry_id`` trimmed, and archive the rest with their raw values.

    The output uses the raw layer's layout, so any job can read it in place of the journal. The output and
    archive replace the previous release only if together they contain every version exactly once.
    """
    spark = journal.sparkSession
    with scratch_scope(spark), BlueGreenReleases(
        spark, folders.join(output_dir, "compacted_history")
    ).next() as release_dir:
        versions = materialize(with_superseded_at(journal))
        versions_to_retain = versions.filter(is_retained(horizon)).withColumn(
            "entry_id", trim_whitespace("entry_id")
        )
        retained_versions, archived_versions = run_concurrently(
            spark,
            partial(
                files.write_parquet,
                versions_to_retain,
                raw.table_path(release_dir, "journal_lines"),
            ),
            partial(
                files.write_compact,
                versions.filter(~is_retained(horizon)),
                folders.join(release_dir, "archive"),
            ),
        )
        stored_keys = retained_versions.unionByName(archived_versions).select(
            "record_seq"
        )
        if mismatch_count := diff_rows(
            journal.select("record_seq").distinct(), stored_keys
        ).count():
            raise AuditError(
                f"{mismatch_count} versions are not exactly once among the kept and the archived"
            )
        reports = store_reports(
            release_dir,
            versions=table_sizes(
                {"kept": retained_versions, "archived": archived_versions}, "outcome"
            ),
        )
    return JobResult(retained_versions, reports)
