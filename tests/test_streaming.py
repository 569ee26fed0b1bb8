"""Test that streaming jobs match batch results regardless of file order, failures and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyweave.errors import SchemaError
from tallyweave.silver import store
from tallyweave.sources import folders
from tallyweave.streaming import alerts, events, feeds, ledger, queries, settlements
from tallyweave.streaming.feeds import Pace
from tests import awkward
from tests import tables as t
from tests.support import assert_matches_sql, to_sorted_rows, select, stop

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

JOBS = {
    queries.stream_post_events: (events.post_events, "business_events"),
    queries.stream_event_volumes: (events.monitor_volumes, "business_events"),
    queries.stream_silver_upsert: (ledger.upsert_ledger, "journal_lines"),
    queries.stream_monthly_pnl: (ledger.maintain_income_statement, "journal_lines"),
    queries.stream_entry_balance: (alerts.watch_entry_balance, "journal_lines"),
    queries.stream_invoice_settlement: (settlements.settle_invoices, "journal_lines"),
}


@contextmanager
def stop_at_the_end(_spark):
    yield
    stop()


@pytest.mark.parametrize("query", JOBS, ids=lambda query: query.__name__)
def test_stream_matches_batch_with_out_of_order_files_and_restarts(
    spark, tmp_path, monkeypatch, query
):
    job, table_name = JOBS[query]
    rows = awkward.build()[table_name]
    raw_dir = t.write_raw_tables(tmp_path / "raw", **{table_name: rows[0::3]})
    output_dir = str(tmp_path / "out")
    assert_matches_sql(
        job(spark, raw_dir, output_dir, ONE_FILE_PER_BATCH), query, raw_dir
    )

    # Fail before any write is recorded in the commit log, then after all writes but before Spark commits the batch.
    t.write_part_file(raw_dir, table_name, rows[1::3], part=1)
    for target, attr_name, failing_stub in [
        (folders.Milestones, "record", stop),
        (feeds, "scratch_scope", stop_at_the_end),
    ]:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="SimulatedStop"
        ):
            patch.setattr(target, attr_name, failing_stub)
            job(spark, raw_dir, output_dir, ONE_FILE_PER_BATCH)

    t.write_part_file(raw_dir, table_name, rows[2::3] + rows[:50], part=2)
    assert_matches_sql(
        job(spark, raw_dir, output_dir, ONE_FILE_PER_BATCH), query, raw_dir
    )


def test_every_event_is_posted_or_quarantined_exactly_once(
    spark, awkward_dir, tmp_path
):
    posted_df = events.post_events(spark, awkward_dir, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "posted_events" / "quarantine"))
    unposted_sql = (
        "SELECT event_id FROM events_once EXCEPT SELECT event_id FROM posted_events"
    )
    assert to_sorted_rows(quarantine_df, "event_id") == select(
        awkward_dir, unposted_sql
    )
    assert posted_df.count() == 2 * len(
        select(awkward_dir, "SELECT event_id FROM posted_events")
    )


def test_processing_time_trigger_ingests_new_files_until_stopped(spark, tmp_path):
    raw_dir = t.write_raw_tables(tmp_path / "raw", business_events=[t.make_event(1)])
    t.write_part_file(
        tmp_path, "business_events", [t.make_event(1), t.make_event(2)], part=1
    )
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            events.monitor_volumes,
            spark,
            raw_dir,
            str(tmp_path / "out"),
            Pace(every="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for stream in spark.streams.active:
            try:
                stream.processAllAvailable()
                part_file = "business_events.parquet/part-1.parquet"
                (tmp_path / part_file).rename(tmp_path / "raw" / part_file)
                stream.processAllAvailable()
            finally:
                stream.stop()
    assert to_sorted_rows(future.result(), "on_time_events", "on_time_usd") == [
        (2, 200)
    ]


def test_stream_accepts_empty_source_but_rejects_missing_version_column(
    spark, tmp_path
):
    source_dir = tmp_path / "raw" / "journal_lines.parquet"
    source_dir.mkdir(parents=True)
    raw_dir = str(source_dir.parent)
    output_dir = str(tmp_path / "out")
    assert ledger.upsert_ledger(spark, raw_dir, output_dir).collect() == []
    table = t.make_arrow_table("journal_lines", t.make_entry("A", t.BANK, t.SALES, 1.0))
    pq.write_table(table.drop_columns(["record_seq"]), source_dir / "part-0.parquet")
    with pytest.raises(SchemaError, match="record_seq is missing"):
        ledger.upsert_ledger(spark, raw_dir, output_dir)


def test_schema_is_validated_for_files_arriving_after_stream_creation(spark, tmp_path):
    raw_dir = t.write_raw_tables(tmp_path / "raw")
    processed_batch_ids = []
    source = feeds.read_table_stream(spark, raw_dir, "journal_lines", Pace())
    table = t.make_arrow_table("journal_lines", t.make_entry("A", t.BANK, t.SALES, 1.0))
    pq.write_table(
        table.drop_columns(["amount_usd"]),
        f"{raw_dir}/journal_lines.parquet/late.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="late.parquet departs from its declared schema: amount_usd is missing",
    ):
        feeds.consume_stream(
            source,
            lambda _, batch_id: processed_batch_ids.append(batch_id),
            str(tmp_path / "checkpoint"),
            Pace(),
        )
    assert processed_batch_ids == []


def test_correction_removes_line_from_quarantine(spark, tmp_path):
    raw_dir = t.write_raw_tables(
        tmp_path / "raw", journal_lines=[t.line("A", 1, t.BANK, 1.0, entry_date="soon")]
    )
    assert ledger.upsert_ledger(spark, raw_dir, str(tmp_path)).collect() == []
    assert to_sorted_rows(
        spark.read.parquet(store.rejected_lines_path(tmp_path)), "entry_date"
    ) == [("soon",)]
    t.write_part_file(raw_dir, "journal_lines", [t.line("A", 1, t.BANK, 1.0)], part=1)
    assert ledger.upsert_ledger(spark, raw_dir, str(tmp_path)).count() == 1
    assert spark.read.parquet(store.rejected_lines_path(tmp_path)).collect() == []
