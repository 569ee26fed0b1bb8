"""Streaming jobs that post business events to the ledger and monitor event volumes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, LongType

from tallyweave.books import LedgerDataset
from tallyweave.bronze import posting
from tallyweave.functions.dates import utc_date
from tallyweave.functions.money import MONEY_TYPE, TOTAL_TYPE, to_cents
from tallyweave.functions.text import trim_whitespace
from tallyweave.session import run_concurrently
from tallyweave.sources import folders
from tallyweave.sources.batches import BatchStore
from tallyweave.sources.schemas import (
    JOURNAL_SCHEMA,
    TABLE_SCHEMAS,
    TEXT,
    extend_schema,
    schema_of,
)
from tallyweave.sources.upserts import VersionLog
from tallyweave.streaming.feeds import Pace, consume_stream, read_table_stream
from tallyweave.streaming.sinks import TotalsSink

LATE_AFTER_HOURS = 48

_POSTED_SCHEMA = extend_schema(
    JOURNAL_SCHEMA,
    entry_date=DateType(),
    amount_local=MONEY_TYPE,
    amount_usd=MONEY_TYPE,
)
_UNPOSTABLE_SCHEMA = extend_schema(
    TABLE_SCHEMAS["business_events"], reasons=ArrayType(TEXT)
)
_VOLUMES_SCHEMA = schema_of(
    entity_id=TEXT,
    event_date=DateType(),
    on_time_events=LongType(),
    on_time_usd=TOTAL_TYPE,
    late_events=LongType(),
    late_usd=TOTAL_TYPE,
)


def post_events(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Post or quarantine each event exactly once, and return the ledger. Entries are numbered by event ID.

    Both lines of an entry are written to the same batch directory, which is committed atomically.
    Master data is reloaded for every micro-batch, so new rates take effect without a restart.
    """
    base_dir = folders.join(output_dir, "posted_events")
    ledger_store = BatchStore(spark, folders.join(base_dir, "ledger"), _POSTED_SCHEMA)
    quarantine_store = BatchStore(
        spark, folders.join(base_dir, "quarantine"), _UNPOSTABLE_SCHEMA
    )
    staging_dir = folders.join(base_dir, "screened")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = posting.enrich_events(
            _deduplicate_events(batch_df, batch_id, base_dir),
            LedgerDataset(spark, input_dir).posting_rules,
        )
        # Stage the enriched events first so that retries are idempotent even if the master data has changed.
        staged_df = BatchStore(spark, staging_dir, enriched_df.schema).append(
            batch_id, enriched_df
        )
        run_concurrently(
            spark,
            partial(ledger_store.append, batch_id, posting.post_by_event_id(staged_df)),
            partial(
                quarantine_store.append,
                batch_id,
                posting.get_rejected_events(staged_df),
            ),
        )

    consume_stream(
        read_table_stream(spark, input_dir, "business_events", pace),
        process_batch,
        folders.join(base_dir, "_checkpoint"),
        pace,
    )
    return ledger_store.read()


def monitor_volumes(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain and return daily event counts and amounts per entity, split into on-time and late events."""
    base_dir = folders.join(output_dir, "event_volumes")
    volumes_sink = TotalsSink(
        spark, base_dir, _VOLUMES_SCHEMA, ["entity_id", "event_date"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        volumes_sink.add(
            batch_id,
            compute_volume_deltas(_deduplicate_events(batch_df, batch_id, base_dir)),
        )

    stream_df = read_table_stream(spark, input_dir, "business_events", pace).filter(
        F.isnotnull("event_ts")
    )
    consume_stream(
        stream_df.drop("event_type", "document_no"),
        process_batch,
        folders.join(base_dir, "_checkpoint"),
        pace,
    )
    return volumes_sink.read()


def compute_volume_deltas(events_df: DataFrame) -> DataFrame:
    """Compute each event's contribution to the volume totals for its entity and UTC date."""
    is_late = (
        F.unix_micros("received_at") - F.unix_micros("event_ts")
        > LATE_AFTER_HOURS * 3600 * 10**6
    )
    amount = to_cents(F.col("amount_usd"))
    return events_df.select(
        trim_whitespace("entity_id").alias("entity_id"),
        utc_date("event_ts").alias("event_date"),
        (~is_late).cast("long").alias("on_time_events"),
        F.when(~is_late, amount).alias("on_time_usd"),
        is_late.cast("long").alias("late_events"),
        F.when(is_late, amount).alias("late_usd"),
    )


def _deduplicate_events(batch_df: DataFrame, batch_id: int, base_dir: str) -> DataFrame:
    """Deduplicate events within and across batches. The state holds only event IDs and never expires."""
    events_df = batch_df.withColumn("version", F.lit(0))
    seen_ids_log = VersionLog(
        batch_df.sparkSession,
        folders.join(base_dir, "seen"),
        events_df.schema,
        ["event_id"],
        "version",
    )
    return seen_ids_log.append(batch_id, events_df).select(*batch_df.columns)
