"""Star schema persistence. All five tables are published atomically, so readers never see a mix of two builds."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from tallyweave.errors import MissingTableError
from tallyweave.functions.money import TOTAL_TYPE
from tallyweave.gold.star import (
    REPORT_KEYS,
    StarSchema,
    sum_by_account,
    filter_totals_by_keys,
)
from tallyweave.gold.tables import FACT_TABLE, SURROGATE_KEY_SOURCES, SCHEMAS
from tallyweave.session import run_concurrently
from tallyweave.sources import files, folders, metastore, monthly
from tallyweave.sources.releases import BlueGreenReleases
from tallyweave.sources.schemas import TEXT, extend_schema, schema_of

STORED_SCHEMAS = {
    **SCHEMAS,
    FACT_TABLE: extend_schema(
        SCHEMAS[FACT_TABLE], year=IntegerType(), month=IntegerType()
    ),
}

_TOTALS_SCHEMA = schema_of(
    **dict.fromkeys(SURROGATE_KEY_SOURCES, TEXT),
    date_key=IntegerType(),
    line_count=LongType(),
    net_usd=TOTAL_TYPE,
)


@dataclass(frozen=True)
class StoredStarSchema(StarSchema):
    """Star schema backed by the Parquet tables of one warehouse release."""

    spark: SparkSession
    release_dir: str

    def path(self, name: str) -> str:
        """Return the directory of the named table."""
        return folders.join(self.release_dir, name)

    def table(self, name: str) -> DataFrame:
        return files.read_parquet(self.spark, self.path(name), STORED_SCHEMAS[name])

    def totals(self, *keys: str) -> DataFrame:
        """Read this release's precomputed totals if available, otherwise aggregate the fact table."""
        if folders.is_complete(self.spark, self._totals_path()):
            return filter_totals_by_keys(
                files.read_parquet(self.spark, self._totals_path(), _TOTALS_SCHEMA),
                keys,
            )
        # Unlike the fact table's net measure, this ignores lines that are neither debit nor credit.
        net_usd = F.col("debit_amount_usd") - F.col("credit_amount_usd")
        return sum_by_account(self.table(FACT_TABLE), "account_key", keys, net_usd)

    def store_totals(self) -> None:
        """Precompute and write totals for all reports, making their runtime independent of the fact table's size."""
        files.write_parquet(self.totals(*REPORT_KEYS), self._totals_path())
        folders.mark_complete(self.spark, self._totals_path())

    @contextmanager
    def changing_fact(self) -> Iterator[None]:
        """Invalidate any stored totals so reports read the fact table during an update, then recompute them."""
        had_totals = folders.exists(self.spark, self._totals_path())
        if had_totals:
            files.write_parquet(
                files.empty_dataframe(self.spark, _TOTALS_SCHEMA), self._totals_path()
            )
        yield
        if had_totals:
            self.store_totals()

    def _totals_path(self) -> str:
        """Return a hidden path inside the fact table's directory, so the totals are deleted along with the table."""
        return folders.join(self.path(FACT_TABLE), "_summaries", "totals")


def with_partition_columns(fact_df: DataFrame) -> DataFrame:
    """Add the ``year`` and ``month`` partition columns, which enable partition pruning for loads and filters."""
    return fact_df.withColumns(
        {"year": F.year("entry_date"), "month": F.month("entry_date")}
    )


def write_star_schema(
    star: StarSchema,
    warehouse_dir: str,
    *,
    clustered: bool = False,
    with_totals: bool = False,
) -> StoredStarSchema:
    """Write a new warehouse release. Set ``clustered`` if the ledger lines come from a table partitioned by month."""
    dimensions = star.tables()
    fact_df = with_partition_columns(dimensions.pop(FACT_TABLE))
    spark = fact_df.sparkSession
    with BlueGreenReleases(spark, warehouse_dir).next() as release_dir:
        stored_star = StoredStarSchema(spark, release_dir)
        run_concurrently(
            spark,
            partial(
                monthly.write_monthly,
                fact_df,
                stored_star.path(FACT_TABLE),
                clustered=clustered,
            ),
            *(
                partial(files.write_parquet, df, stored_star.path(name))
                for name, df in dimensions.items()
            ),
        )
        if with_totals:
            stored_star.store_totals()
    return stored_star


def is_built(spark: SparkSession, warehouse_dir: str) -> bool:
    """Return whether at least one warehouse build has completed."""
    return BlueGreenReleases(spark, warehouse_dir).count() > 0


def load_star_schema(spark: SparkSession, warehouse_dir: str) -> StoredStarSchema:
    """Load the current warehouse release for reading."""
    if not is_built(spark, warehouse_dir):
        raise MissingTableError(
            f"there is no warehouse at {warehouse_dir}; build it first"
        )
    return StoredStarSchema(spark, BlueGreenReleases(spark, warehouse_dir).current())


def register_star(
    spark: SparkSession, warehouse_dir: str, schema: str, repoint: bool = False
) -> None:
    """Register the current release's tables in a catalog schema. Replacing another warehouse's entries requires ``repoint``."""
    stored_star = load_star_schema(spark, warehouse_dir)
    metastore.create_schema(
        spark, schema, folders.join(warehouse_dir, "_schemas", schema)
    )
    validate_catalog_registration(spark, warehouse_dir, schema, repoint)
    for name, table_schema in STORED_SCHEMAS.items():
        partition_by = monthly.PARTITION_COLUMNS if name == FACT_TABLE else ()
        metastore.register_table(
            spark,
            f"{schema}.{name}",
            stored_star.path(name),
            table_schema,
            partition_by,
            repoint=True,
        )


def validate_catalog_registration(
    spark: SparkSession, warehouse_dir: str, schema: str, repoint: bool = False
) -> None:
    """Raise an error if this warehouse cannot register its tables in the given catalog schema."""
    for name in STORED_SCHEMAS:
        metastore.require_available(spark, f"{schema}.{name}", warehouse_dir, repoint)
