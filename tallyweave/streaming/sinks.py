"""Idempotent streaming sinks that apply each micro-batch exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from tallyweave.sources import files, folders
from tallyweave.sources.releases import BlueGreenReleases
from tallyweave.sources.schemas import extend_schema
from tallyweave.sources.scratch import materialize
from tallyweave.sources.upserts import UpsertTable


class TotalsSink:
    """Running totals by key, fully rewritten on each batch since the keys (periods and codes) have low cardinality.

    Release n includes all batches up to n, so a replayed batch is detected and skipped.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]
    ):
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self._releases = BlueGreenReleases(spark, path)

    def add(
        self,
        batch_id: int,
        deltas_df: DataFrame,
        publish: Callable[[DataFrame, str], None] | None = None,
    ) -> None:
        """Apply signed deltas. ``publish`` receives the new totals and can write extra tables to the same release."""
        if batch_id < self._releases.count():
            return
        measures = [field for field in self.schema if field.name not in self.keys]
        sum_exprs = (
            F.coalesce(F.sum(field.name), F.lit(0))
            .cast(field.dataType)
            .alias(field.name)
            for field in measures
        )
        updated_df = (
            self.read().unionByName(deltas_df).groupBy(*self.keys).agg(*sum_exprs)
        )
        with self._releases.next() as release_dir:
            stored_df = files.write_parquet(
                updated_df, folders.join(release_dir, "totals")
            )
            if publish:
                publish(stored_df, release_dir)

    def read(
        self, table: str = "totals", schema: StructType | None = None
    ) -> DataFrame:
        """Read the totals or a table published with them. The result is empty before the first batch."""
        schema = schema or self.schema
        if not self._releases.count():
            return files.empty_dataframe(self.spark, schema)
        return files.read_parquet(
            self.spark, folders.join(self._releases.current(), table), schema
        )


class UpsertSink:
    """A table keyed by the schema's first column and partitioned by the year and month of ``partition_date``.

    Each batch rewrites only the partitions of the keys it recomputes. A key with a null date has no result.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_date: Column
    ):
        self.schema, self._day = schema, partition_date
        storage_schema = extend_schema(
            schema, as_of_batch=LongType(), year=IntegerType(), month=IntegerType()
        )
        self._table = UpsertTable(
            spark, path, storage_schema, schema.names[:1], "as_of_batch"
        )

    def update(self, batch_id: int, results_df: DataFrame) -> None:
        """Upsert recomputed results. Keys with neither a previous nor a current result are not stored."""
        metadata_cols = {
            "as_of_batch": F.lit(batch_id).cast("long"),
            "year": F.year(self._day),
            "month": F.month(self._day),
        }
        self._table.upsert(
            batch_id,
            materialize(results_df.withColumns(metadata_cols)),
            starts_key=F.isnotnull("year"),
        )

    def read(self) -> DataFrame:
        """Return the current results, or an empty DataFrame before the first batch."""
        return self._table.read().select(*self.schema.names)
