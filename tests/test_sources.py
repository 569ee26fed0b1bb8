import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyweave.books import LedgerDataset
from tallyweave.errors import ConfigurationError, MissingTableError, SchemaError
from tallyweave.functions.dates import period_number
from tallyweave.silver.ledger import cleanse
from tallyweave.sources import (
    files,
    folders,
    metastore,
    monthly,
    partitions,
    raw,
    scratch,
)
from tallyweave.sources.releases import BlueGreenReleases
from tallyweave.streaming.ledger import upsert_ledger
from tests import tables as t
from tests.support import (
    SimulatedStop,
    list_data_files,
    in_order,
    to_sorted_rows,
    settings,
    stop,
)

VERSIONED_SCHEMA = "key string, version int, year int, month int"


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rng = random.Random(7)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "é",
        "𝄞",
        "null",
        "\\N",
        "a",
    ]
    texts = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(2000)),
    ]
    floats = [None, 0.1 + 0.2, 1e-7]
    rows = [
        (text, number, rng.choice(texts), rng.choice(floats), text)
        for number, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "first string, number int, middle string, x double, last string"
    )
    files.write_csv(df, str(tmp_path / "out"))
    assert to_sorted_rows(
        files.read_csv(spark, str(tmp_path / "out"), df.schema, exact=True)
    ) == in_order(rows)


def test_read_catalog_handles_crlf_line_endings(spark, tmp_path):
    csv_text = 'cost_center_id,cost_center_name\r\n007,"Señal, ""a"""\r\n8,\r\n'
    (tmp_path / "cost_centers.csv").write_bytes(csv_text.encode())
    assert to_sorted_rows(raw.read_catalog(spark, str(tmp_path), "cost_centers")) == [
        ("007", 'Señal, "a"'),
        ("8", None),
    ]


def test_missing_column_or_type_mismatch_raises_schema_error(spark, tmp_path):
    table = t.make_arrow_table(
        "journal_lines", t.make_entry("A", t.BANK, t.SALES, 1.0)
    ).drop_columns(["entity_id", "amount_usd"])
    pq.write_table(
        table.append_column("amount_usd", pa.array(["1", "1"])),
        tmp_path / "journal_lines.parquet",
    )
    with pytest.raises(
        SchemaError, match="entity_id is missing; amount_usd is string, not double"
    ):
        raw.read_journal(spark, str(tmp_path))
    with pytest.raises(SchemaError):
        LedgerDataset(spark, str(tmp_path)).lines.count()


def test_deduplication_keeps_last_row_in_file_order_without_version_columns(
    spark, tmp_path
):
    table_dir = tmp_path / "raw files" / "journal_lines.parquet"
    table_dir.mkdir(parents=True)
    rows_by_file = {
        "a": [("X", 1.0), ("Y", 2.0), ("Y", 3.0), ("X", 4.0)],
        "b": [("X", 5.0)],
    }
    for name, rows in rows_by_file.items():
        table = t.make_arrow_table(
            "journal_lines",
            [t.line(entry_id, 1, t.BANK, amount) for entry_id, amount in rows],
        )
        pq.write_table(
            table.drop_columns(["record_seq", "ingested_at"]),
            table_dir / f"{name}.parquet",
        )
    lines_df = cleanse(raw.read_journal(spark, str(table_dir.parent)))
    assert to_sorted_rows(lines_df, "entry_id", "amount_usd") == [("X", 5), ("Y", 3)]


def test_failed_release_keeps_previous_release_active(spark, tmp_path):
    releases = BlueGreenReleases(spark, str(tmp_path))
    with pytest.raises(MissingTableError):
        releases.current()
    for row_count in (1, 2, 3):
        with releases.next() as release_dir:
            files.write_parquet(spark.range(row_count), release_dir)
    with pytest.raises(SimulatedStop), releases.next() as release_dir:
        files.write_parquet(spark.range(9), release_dir)
        stop()
    assert spark.read.parquet(releases.current()).count() == 3


def test_replace_months_clears_target_partitions_without_new_rows(spark, tmp_path):
    path = str(tmp_path / "table")
    df = spark.createDataFrame(
        [("a", 1, 2025, 1), ("b", 1, 2025, 2), ("c", 1, 2025, 3)], VERSIONED_SCHEMA
    )
    monthly.write_monthly(df, path)
    march_files = list_data_files(Path(path, "year=2025/month=3"))
    updates_df = df.filter("key != 'a'").withColumn("version", F.lit(2))
    monthly.replace_months(
        updates_df, path, [period_number(2025, month) for month in (1, 2, 6)]
    )
    assert to_sorted_rows(monthly.read_monthly(spark, path, df.schema)) == [
        ("b", 2, 2025, 2),
        ("c", 1, 2025, 3),
    ]
    assert list_data_files(Path(path, "year=2025/month=3")) == march_files
    assert not Path(path, "year=2025/month=6").exists()

    monthly.replace_months(df.filter("key = 'none'"), path, [period_number(2025, 2)])
    assert to_sorted_rows(monthly.read_monthly(spark, path, df.schema)) == [
        ("c", 1, 2025, 3)
    ]


def test_unsorted_writes_restores_session_config(spark):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    with pytest.raises(SimulatedStop), partitions.unsorted_writes(spark):
        assert int(spark.conf.get(config_key)) > 1
        stop()
    assert spark.conf.get(config_key) == "0"
    with settings(spark, {config_key: "3"}):
        with partitions.unsorted_writes(spark):
            assert spark.conf.get(config_key) == "3"
        assert spark.conf.get(config_key) == "3"


def test_commit_log_returns_next_id_after_each_commit(spark, tmp_path):
    commit_log = folders.Milestones(spark, str(tmp_path))
    for commit_id in range(20):
        assert commit_log.following() == commit_id
        commit_log.record(commit_id)


def test_changing_table_location_requires_repoint_and_rejects_managed_tables(
    spark, tmp_path
):
    first_path, second_path = (
        str(tmp_path / name) for name in ("first", "it's second")
    )
    stored_df, _ = (
        files.write_parquet(spark.range(row_count), path)
        for row_count, path in [(1, first_path), (2, second_path)]
    )
    metastore.register_table(spark, "registered", first_path, stored_df.schema)
    with pytest.raises(ConfigurationError, match="repoint"):
        metastore.register_table(spark, "registered", second_path, stored_df.schema)
    assert spark.table("registered").count() == 1
    assert (
        metastore.register_table(
            spark, "registered", second_path, stored_df.schema, repoint=True
        ).count()
        == 2
    )
    assert (
        metastore.register_table(
            spark, "registered", second_path, stored_df.schema
        ).count()
        == 2
    )
    assert list_data_files(tmp_path / "first")

    spark.range(5).write.saveAsTable("managed")
    with pytest.raises(ConfigurationError):
        metastore.register_table(
            spark, "managed", first_path, stored_df.schema, repoint=True
        )
    assert spark.table("managed").count() == 5


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    unscoped_df = scratch.materialize(spark.range(2))
    with scratch.scratch_scope(spark):
        scoped_file = Path(
            scratch.materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not scoped_file.exists()
    assert unscoped_df.count() == 2


def test_cluster_without_checkpoint_dir_raises_configuration_error():
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(fake_spark)
