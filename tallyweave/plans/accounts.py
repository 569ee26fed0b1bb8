"""Jobs that sync the account dimension and its history with the change feed."""

from functools import partial

from pyspark.sql import SparkSession

from tallyweave.books import LedgerDataset
from tallyweave.outcome import JobResult
from tallyweave.session import run_concurrently
from tallyweave.silver import accounts
from tallyweave.sources import files, folders
from tallyweave.sources.releases import BlueGreenReleases


def upsert_accounts(spark: SparkSession, raw_dir: str, output_dir: str) -> JobResult:
    """Apply the change feed to the stored account dimension.

    The latest change per account, including deletes, is stored alongside the dimension, so the
    feed may be incremental, replay old changes, or arrive out of order.
    """
    dataset = LedgerDataset(spark, raw_dir)
    releases = BlueGreenReleases(spark, folders.join(output_dir, "current_accounts"))
    changes = dataset.account_changes
    if releases.count():
        previous_changes = files.read_parquet(
            spark, folders.join(releases.current(), "deciding_changes"), changes.schema
        )
        changes = changes.unionByName(previous_changes)
    with releases.next() as release_dir:
        tables = {
            "accounts": accounts.current_accounts(dataset.accounts, changes),
            "deciding_changes": accounts.deciding_changes(changes),
        }
        dimension, _ = run_concurrently(
            spark,
            *(
                partial(files.write_parquet, df, folders.join(release_dir, name))
                for name, df in tables.items()
            )
        )
    return JobResult(dimension)


def store_account_history(
    spark: SparkSession, raw_dir: str, output_dir: str
) -> JobResult:
    """Write the version history of every account. It is fully rebuilt because changes can be backdated."""
    dataset = LedgerDataset(spark, raw_dir)
    with BlueGreenReleases(
        spark, folders.join(output_dir, "account_history")
    ).next() as release_dir:
        history = accounts.account_history(dataset.accounts, dataset.account_changes)
        return JobResult(
            files.write_parquet(history, folders.join(release_dir, "versions"))
        )
