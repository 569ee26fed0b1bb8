"""Test that shuffle volume stays low for jobs that retain full journal lines."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallyweave.books import LedgerDataset
from tallyweave.errors import AuditError
from tallyweave.gold import changes
from tallyweave.gold.tables import build_ledger_fact
from tallyweave.operators import sieve
from tallyweave.operators.reshape import compute_row_digests
from tallyweave.operators.versions import newest, newest_in_place
from tallyweave.plans import gold, queries
from tallyweave.streaming.queries import stream_silver_upsert
from tests import tables as t
from tests.support import assert_matches_sql, to_sorted_rows, settings, shuffled_bytes

pytestmark = pytest.mark.usefixtures("as_if_large")

ENTRIES, TEXT_BYTES = 200, 2_000
LEDGER_BYTES = 2 * ENTRIES * TEXT_BYTES


@pytest.fixture
def journal() -> list[dict]:
    """Return one month of journal lines with synthetic random descriptions that defeat shuffle compression."""
    rng = random.Random(3)
    ingested_at = t.parse_utc("2025-03-31")
    entries = (
        t.make_entry(f"GL-{i}", t.BANK, t.SALES, 5.0, ingested_at=ingested_at)
        for i in range(ENTRIES)
    )
    return [
        {**line, "description": rng.randbytes(TEXT_BYTES // 2).hex()}
        for entry in entries
        for line in entry
    ]


def make_correction_entry() -> list[dict]:
    return t.make_entry(
        "GL-7", t.BANK, t.SALES, 6.0, ingested_at=t.parse_utc("2026-02-01")
    )


@pytest.mark.parametrize("words", [1, 8, sieve.MAX_WORDS])
def test_deduplication_keeps_latest_versions_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    versions = [
        *((i % 400, i) for i in range(500)),
        (None, 1),
        (None, 2),
        (399, 399),
        (398, None),
    ]
    df = spark.createDataFrame(versions, "key int, version int")
    assert to_sorted_rows(newest_in_place(df, ["key"], "version")) == to_sorted_rows(
        newest(df, ["key"], "version")
    )


def test_fact_upsert_shuffles_only_for_writes_and_change_detection(
    spark, journal, tmp_path
):
    raw_dir = t.write_raw_tables(
        tmp_path, journal_lines=[*journal, *make_correction_entry()]
    )
    with shuffled_bytes(spark) as shuffle_volume:
        actual_df = queries.fct_ledger_upsert(spark, raw_dir)
    assert_matches_sql(actual_df, queries.fct_ledger_upsert, raw_dir)
    assert 0 < shuffle_volume[0] < 3.6 * LEDGER_BYTES


@pytest.mark.parametrize("key", ["other", None])
def test_mismatched_surrogate_key_is_detected_as_update(spark, tmp_path, key):
    fact_df = build_ledger_fact(
        LedgerDataset(
            spark,
            t.write_raw_tables(tmp_path, journal_lines=make_correction_entry()[:1]),
        ).lines
    )
    changes_df = changes.detect_fact_changes(
        fact_df.withColumn(changes.FACT_KEY, F.lit(key).cast("string")), fact_df
    )
    assert to_sorted_rows(
        changes_df.select("change_type", f"old.{changes.FACT_KEY}")
    ) == [("UPDATE", key)]


def test_upsert_raises_on_duplicate_key_in_target(spark, tmp_path):
    lines_df = LedgerDataset(
        spark,
        t.write_raw_tables(tmp_path / "raw", journal_lines=make_correction_entry()),
    ).lines
    gold.upsert_fact(
        lines_df.unionByName(lines_df.filter("line_number = 1")), str(tmp_path)
    )
    with pytest.raises(AuditError, match="1 values of ledger_line_key"):
        gold.upsert_fact(lines_df, str(tmp_path))


def test_streaming_upsert_shuffles_new_lines_once(spark, journal, tmp_path):
    raw_dir = t.write_raw_tables(
        tmp_path, journal_lines=[*journal, journal[0], *make_correction_entry()]
    )
    with shuffled_bytes(spark) as shuffle_volume:
        lines_df = stream_silver_upsert(spark, raw_dir)
    assert_matches_sql(lines_df, stream_silver_upsert, raw_dir)
    assert 0 < shuffle_volume[0] < 1.5 * LEDGER_BYTES


def test_near_duplicate_rows_have_distinct_digests(spark):
    texts = [None, "", " ", ":", "-1", "0:", "a", "a:", ":a"]
    # Cover timestamps one microsecond apart and two that share a wall-clock time when daylight saving time ends.
    epoch_micros = [
        None,
        1_761_438_600_000_000,
        1_761_438_600_000_001,
        1_761_442_200_000_000,
    ]
    rows = list(product(texts, texts, epoch_micros))
    df = spark.createDataFrame(rows * 2, "one string, other string, at long")
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert compute_row_digests(
            df.withColumn("at", F.timestamp_micros("at"))
        ).distinct().count() == len(rows)
