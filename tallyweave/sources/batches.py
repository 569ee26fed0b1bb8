"""Append-only tables with exactly-once writes per batch ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyweave.sources import files, folders


class BatchStore:
    """A table with one Parquet directory per batch. Readers see only committed batches."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = base_dir
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.written = folders.Milestones(spark, folders.join(base_dir, "_written"))

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if batch_id not in self.written:
            writer = df.select(*self.schema.names).write.mode("overwrite")
            writer = writer.option("partitionOverwriteMode", "static").partitionBy(
                *self.partition_by
            )
            writer.parquet(self._path(batch_id), compression="snappy")
            self.written.record(batch_id)
        return self.read([batch_id])

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        batch_ids = range(self.written.following()) if batch_ids is None else batch_ids
        if not batch_ids:
            return files.empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.folder)
        return reader.parquet(*map(self._path, batch_ids)).drop("batch")

    def _path(self, batch_id: int) -> str:
        return folders.join(self.folder, f"batch={batch_id}")
