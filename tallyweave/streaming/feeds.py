"""Read a raw table as a stream and process it with a micro-batch handler."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyweave.sources import folders, footers, raw
from tallyweave.sources.schemas import TABLE_SCHEMAS
from tallyweave.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class Pace:
    """Streaming trigger settings. If ``every`` is unset, the query processes the available files and stops."""

    files_per_batch: int = 1_000
    every: str | None = None


def read_table_stream(
    spark: SparkSession, raw_dir: str, table: str, pace: Pace
) -> DataFrame:
    """Read a raw table as a stream, enforcing its declared schema on both existing and new files."""
    raw.read_table(spark, raw_dir, table, verify=True)
    path = raw.table_path(raw_dir, table)
    if folders.is_file(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob.
        path = folders.join(raw_dir, f"{{{table}.parquet}}")
    reader = spark.readStream.schema(
        footers.with_sentinel_defaults(TABLE_SCHEMAS[table])
    )
    return footers.fail_on_sentinels(
        reader.option("maxFilesPerTrigger", pace.files_per_batch).parquet(path)
    )


def consume_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    pace: Pace,
) -> None:
    """Run ``batch_handler`` on each micro-batch until the query terminates.

    After a restart, Spark replays the uncommitted batch with the same batch ID and rows. Handlers
    key their writes by batch ID, which gives exactly-once semantics. They receive a materialized
    copy of the batch, so its files are read and parsed only once and the planner knows its size.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            batch_handler(materialize(batch_df, read_with=spark), batch_id)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option("checkpointLocation", checkpoint_dir).start()
    try:
        with footers.as_schema_errors():
            query.awaitTermination()
    finally:
        query.stop()
