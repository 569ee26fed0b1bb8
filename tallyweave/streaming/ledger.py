"""Streaming jobs that maintain the cleansed ledger and a live income statement from the raw journal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from tallyweave.books import LedgerDataset
from tallyweave.functions.bookkeeping import (
    LINE_KEY,
    income_totals,
    net,
    net_income,
    on_income_statement,
)
from tallyweave.functions.dates import (
    REPORTING_YEARS,
    FiscalYears,
    period_label,
    date_to_period,
)
from tallyweave.functions.money import TOTAL_TYPE
from tallyweave.silver.catalogs import with_account_attributes
from tallyweave.silver.incremental import IncrementalLedger
from tallyweave.silver.ledger import conform
from tallyweave.sources import files, folders
from tallyweave.sources.schemas import TEXT, schema_of
from tallyweave.sources.upserts import VersionLog
from tallyweave.streaming.feeds import Pace, consume_stream, read_table_stream
from tallyweave.streaming.sinks import TotalsSink

_ACTIVITY_KEY = ("period", "entity_id", "account_code")
_ACTIVITY_SCHEMA = schema_of(
    period=IntegerType(),
    entity_id=TEXT,
    account_code=TEXT,
    line_count=LongType(),
    net_usd=TOTAL_TYPE,
)


def upsert_ledger(
    spark: SparkSession, raw_dir: str, cleansed_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Upsert raw journal lines into the cleansed ledger and its quarantine, and return the ledger."""
    journal_stream = read_table_stream(spark, raw_dir, "journal_lines", pace)
    ledger = IncrementalLedger(spark, cleansed_dir)
    ledger.adopt_full_load()

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.merge(batch_df, str(batch_id))

    consume_stream(
        journal_stream, merge_batch, folders.join(cleansed_dir, "_checkpoint"), pace
    )
    return ledger.read()


def maintain_income_statement(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    pace: Pace = Pace(),
    years: FiscalYears = REPORTING_YEARS,
) -> DataFrame:
    """Maintain a monthly income statement per entity, with corrections superseding earlier line versions.

    Each batch adds its new versions to the per-account totals and retracts the superseded ones.
    Accounts are classified only when the statement is written, so it reflects the current account catalog.
    """
    income_dir = folders.join(output_dir, "monthly_income")
    postings_stream = conform(
        read_table_stream(spark, raw_dir, "journal_lines", pace)
    ).select(
        *LINE_KEY,
        "record_seq",
        F.when(years.cover(F.col("entry_date")), date_to_period("entry_date")).alias(
            "period"
        ),
        "entity_id",
        "account_code",
        net().alias("net_usd"),
    )
    version_log = VersionLog(
        spark,
        folders.join(income_dir, "versions"),
        postings_stream.schema,
        LINE_KEY,
        "record_seq",
        [*_ACTIVITY_KEY, "net_usd"],
    )
    activity_sink = TotalsSink(spark, income_dir, _ACTIVITY_SCHEMA, _ACTIVITY_KEY)

    def build_statement(totals_df: DataFrame) -> DataFrame:
        return _monthly_statement(totals_df, LedgerDataset(spark, raw_dir).accounts)

    def publish_statement(totals_df: DataFrame, release_dir: str) -> None:
        files.write_parquet(
            build_statement(totals_df), folders.join(release_dir, "statement")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        signed_df = version_log.signed(version_log.append(batch_id, batch_df)).filter(
            F.isnotnull("period")
        )
        sign = F.col("sign")
        deltas_df = signed_df.select(
            *_ACTIVITY_KEY,
            sign.alias("line_count"),
            (F.col("net_usd") * sign).alias("net_usd"),
        )
        activity_sink.add(batch_id, deltas_df, publish_statement)

    consume_stream(
        postings_stream, process_batch, folders.join(income_dir, "_checkpoint"), pace
    )
    return activity_sink.read("statement", build_statement(activity_sink.read()).schema)


def _monthly_statement(activity_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    monthly_df = (
        with_account_attributes(
            activity_df.filter(F.col("line_count") > 0),
            accounts_df.filter(on_income_statement()),
        )
        .groupBy("entity_id", period_label(F.col("period")).alias("year_month"))
        .agg(F.sum("line_count").alias("line_count"), *income_totals(F.col("net_usd")))
    )
    return monthly_df.withColumn("net_income_usd", net_income())
