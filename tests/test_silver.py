from pathlib import Path

import pytest

from tallyweave.books import LedgerDataset
from tallyweave.plans import accounts, queries
from tallyweave.silver import history
from tallyweave.silver.accounts import current_accounts
from tallyweave.sources import files
from tests import awkward
from tests import tables as t
from tests.support import (
    SimulatedStop,
    assert_matches_sql,
    to_sorted_rows,
    select,
    stop,
)

LINE_COLUMNS = ("entry_id", "line_number", "entry_date", "record_seq")


def get_partition_dirs(file_names: set[str]) -> set[str]:
    return {Path(name).parent.as_posix() for name in file_names}


def test_account_upsert_handles_out_of_order_changes_and_recovers_from_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    changes = sorted(awkward.build()["account_changes"], key=lambda change: change[0])
    earlier_dir = t.write_raw_tables(tmp_path / "earlier", account_changes=changes[:30])
    later_dir = t.write_raw_tables(tmp_path / "later", account_changes=changes[30:])
    output_dir = str(tmp_path / "out")
    initial_df = accounts.upsert_accounts(spark, later_dir, output_dir).rows
    with monkeypatch.context() as patch, pytest.raises(SimulatedStop):
        original_write = files.write_parquet
        patch.setattr(
            files,
            "write_parquet",
            lambda df, path: stop(original_write(df.limit(1), path)),
        )
        accounts.upsert_accounts(spark, earlier_dir, output_dir)
    dataset = LedgerDataset(spark, later_dir)
    assert to_sorted_rows(initial_df) == to_sorted_rows(
        current_accounts(dataset.accounts, dataset.account_changes)
    )
    for _ in range(2):
        current_df = accounts.upsert_accounts(spark, earlier_dir, output_dir).rows
        assert_matches_sql(current_df, queries.account_catalog_upsert, awkward_dir)


def test_store_account_history_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(3):
        history_df = accounts.store_account_history(
            spark, awkward_dir, str(tmp_path)
        ).rows
        assert_matches_sql(history_df, queries.account_history, awkward_dir)
