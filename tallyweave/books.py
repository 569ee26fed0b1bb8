"""Access to the tables in a data directory, cleansed on read."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from tallyweave.bronze.posting import PostingRules
from tallyweave.functions.dates import REPORTING_YEARS, FiscalYears
from tallyweave.gold.star import LazyStarSchema, StarSchema
from tallyweave.silver import catalogs, ledger, store
from tallyweave.sources import folders, raw


@dataclass(frozen=True, eq=False)
class LedgerDataset:
    """Lazy DataFrames over a raw or cleansed data directory.

    Lines and catalogs are derived from the raw tables whenever those exist, so they reflect every
    source file even if an earlier load wrote to the same directory. To read a load's output instead
    and avoid the deduplication shuffle, pass its directory as ``cleansed_dir``.

    Reports that need only part of the ledger can set ``only_accounts``, a filter on the chart of
    accounts. ``lines`` then contains only the lines for those accounts, which is cheaper to compute.
    """

    spark: SparkSession
    folder: str
    only_accounts: Column | None = None
    cleansed_dir: str | None = None
    years: FiscalYears = REPORTING_YEARS

    def raw(self, table: str) -> DataFrame:
        """Read a raw table without cleansing it."""
        return raw.read_table(self.spark, self.folder, table)

    @cached_property
    def journal(self) -> DataFrame:
        """The raw journal, with every version of each line. Raises if a column is missing or has the wrong type."""
        return raw.read_journal(self.spark, self.folder, exact_types=False)

    @cached_property
    def lines(self) -> DataFrame:
        """The cleansed ledger: the latest version of each line, if its date is valid."""
        accounts = (
            None
            if self.only_accounts is None
            else self.accounts.filter(self.only_accounts)
        )
        if cleansed_dir := self._stored_in(
            "journal_lines", store.ledger_path(self.folder)
        ):
            stored_lines = store.read_ledger(self.spark, cleansed_dir)
            return (
                stored_lines
                if accounts is None
                else stored_lines.join(accounts, "account_code", "left_semi")
            )
        return (
            ledger.cleanse(self.journal)
            if accounts is None
            else ledger.cleanse_accounts(self.journal, accounts)
        )

    @cached_property
    def accounts(self) -> DataFrame:
        """The cleansed chart of accounts."""
        return self._catalog("chart_of_accounts")

    @cached_property
    def entities(self) -> DataFrame:
        """The cleansed catalog of legal entities."""
        return self._catalog("entities")

    @cached_property
    def cost_centers(self) -> DataFrame:
        """The cleansed catalog of cost centers."""
        return self._catalog("cost_centers")

    @cached_property
    def account_changes(self) -> DataFrame:
        """The cleansed feed of changes not yet applied to the chart of accounts."""
        return catalogs.cleanse_catalog(self.raw("account_changes"))

    @cached_property
    def rates(self) -> DataFrame:
        """The published daily exchange rates."""
        return self.raw("fx_rates")

    @cached_property
    def posting_rules(self) -> PostingRules:
        """The master data for posting business events."""
        return PostingRules(
            self.entities, self.raw("posting_templates"), self.accounts, self.rates
        )

    @cached_property
    def star(self) -> StarSchema:
        """A lazy, unmaterialized star schema over these tables, with a calendar covering ``years``."""
        return LazyStarSchema(
            self.lines, self.accounts, self.entities, self.cost_centers, self.years
        )

    def _catalog(self, name: str) -> DataFrame:
        if cleansed_dir := self._stored_in(
            name, store.dimension_path(self.folder, name)
        ):
            return store.read_dimension(self.spark, cleansed_dir, name)
        return catalogs.cleanse_catalog(raw.read_catalog(self.spark, self.folder, name))

    def _stored_in(self, table: str, cleansed_path: str) -> str | None:
        """Return ``cleansed_dir`` if set, ``folder`` if it has only the cleansed table, or None otherwise."""
        if self.cleansed_dir or raw.has_table(self.spark, self.folder, table):
            return self.cleansed_dir
        return self.folder if folders.exists(self.spark, cleansed_path) else None
