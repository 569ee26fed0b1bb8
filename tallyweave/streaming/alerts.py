"""Streaming alerts for unbalanced journal entries, updated as lines and corrections arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tallyweave.functions.bookkeeping import (
    LINE_KEY,
    PUBLISHING_TOLERANCE,
    exceeds_tolerance,
    net,
)
from tallyweave.functions.dates import utc_date
from tallyweave.functions.money import TOTAL_TYPE, total
from tallyweave.operators.ordered import OrderedGroups, running_max, running_sum
from tallyweave.operators.skew import salted_join
from tallyweave.silver.ledger import conform
from tallyweave.sources import folders
from tallyweave.sources.logs import PART, PartitionedLog, key_range
from tallyweave.sources.schemas import TEXT, schema_of
from tallyweave.streaming.feeds import Pace, consume_stream, read_table_stream
from tallyweave.streaming.sinks import UpsertSink

_ALERT_SCHEMA = schema_of(
    entry_id=TEXT,
    first_unbalanced_at=TimestampType(),
    resolved_at=TimestampType(),
    final_difference_usd=TOTAL_TYPE,
)


def watch_entry_balance(
    spark: SparkSession, raw_dir: str, output_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain and return a table of the entries that have ever been unbalanced.

    A late-arriving file can contain rows with earlier ingestion times, which changes an entry's history.
    Each micro-batch therefore replays the full history of the affected entries only.
    The history is range-partitioned by entry number, so only the affected partitions are read.
    """
    base_dir = folders.join(output_dir, "balance_alerts")
    stream_df = get_delivered_versions(
        read_table_stream(spark, raw_dir, "journal_lines", pace)
    )
    history_log = PartitionedLog(
        spark,
        folders.join(base_dir, "history"),
        stream_df.schema,
        lambda df: df.distinct(),
    )
    alerts_sink = UpsertSink(
        spark,
        folders.join(base_dir, "alerts"),
        _ALERT_SCHEMA,
        utc_date("first_unbalanced_at"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        key_ranges = history_log.append(
            batch_df.distinct().withColumn(PART, key_range("entry_id"))
        )
        affected_ids_df = batch_df.select("entry_id").distinct()
        versions_df = salted_join(
            history_log.read(key_ranges),
            affected_ids_df,
            ["entry_id"],
            ["record_seq"],
            "left_semi",
        )
        alerts_sink.update(batch_id, compute_balance_history(versions_df))

    consume_stream(
        stream_df, process_batch, folders.join(base_dir, "_checkpoint"), pace
    )
    return alerts_sink.read()


def get_delivered_versions(journal_df: DataFrame) -> DataFrame:
    """Return every delivered line version with its net amount, regardless of entry date."""
    return conform(journal_df).select(
        *LINE_KEY,
        "record_seq",
        "ingested_at",
        F.coalesce(net(), F.lit(0)).alias("net_usd")
    )


def compute_balance_history(versions_df: DataFrame) -> DataFrame:
    """Compute when each entry first became unbalanced, when it was last resolved, and its current net amount.

    A version with a higher ``record_seq`` than all earlier arrivals of its line contributes a delta: its net
    amount minus that of the version it supersedes. The running sum of the deltas is the entry's balance.
    """
    deduplicated_df = versions_df.groupBy(*LINE_KEY, "ingested_at").agg(
        F.max("record_seq").alias("record_seq"),
        F.max_by("net_usd", "record_seq").alias("net_usd"),
    )
    with_previous_df = OrderedGroups(deduplicated_df, LINE_KEY, ["ingested_at"]).before(
        known=running_max(F.struct("record_seq", "net_usd"))
    )
    delta = F.when(F.isnull("known"), F.col("net_usd")).when(
        F.col("record_seq") > F.col("known.record_seq"),
        F.col("net_usd") - F.col("known.net_usd"),
    )
    deltas_df = with_previous_df.groupBy("entry_id", "ingested_at").agg(
        total(delta).alias("shift")
    )
    balances_df = OrderedGroups(deltas_df, ["entry_id"], ["ingested_at"]).through(
        balance=running_sum(F.col("shift"))
    )

    is_unbalanced = exceeds_tolerance("balance", PUBLISHING_TOLERANCE)
    was_unbalanced = exceeds_tolerance(
        F.col("balance") - F.col("shift"), PUBLISHING_TOLERANCE
    )
    final_balance = total("shift")
    last_resolved_at = F.max(
        F.when(was_unbalanced & ~is_unbalanced, F.col("ingested_at"))
    )
    return balances_df.groupBy("entry_id").agg(
        F.min(F.when(is_unbalanced, F.col("ingested_at"))).alias("first_unbalanced_at"),
        F.when(
            ~exceeds_tolerance(final_balance, PUBLISHING_TOLERANCE), last_resolved_at
        ).alias("resolved_at"),
        final_balance.alias("final_difference_usd"),
    )
