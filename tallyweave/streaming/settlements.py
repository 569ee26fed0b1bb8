"""Match streaming receipts to invoices, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType

from tallyweave.books import LedgerDataset
from tallyweave.functions.bookkeeping import LINE_KEY, is_credit, is_debit
from tallyweave.functions.money import TOTAL_TYPE, total
from tallyweave.functions.text import extract_first_document_ref, trim_whitespace
from tallyweave.operators.reshape import pad_required_groups
from tallyweave.operators.skew import salted_join
from tallyweave.silver.ledger import conform
from tallyweave.sources import folders
from tallyweave.sources.logs import key_range
from tallyweave.sources.schemas import TEXT, schema_of
from tallyweave.sources.scratch import materialize
from tallyweave.sources.upserts import FiledVersions, VersionLog
from tallyweave.streaming.feeds import Pace, consume_stream, read_table_stream
from tallyweave.streaming.sinks import UpsertSink

COLLECTION_DAYS = 90

_ITEM_COLUMNS = ("document_reference", "is_invoice", "entry_date", "amount_local")
_SETTLEMENT_SCHEMA = schema_of(
    document_reference=TEXT,
    invoice_date=DateType(),
    billed_local=TOTAL_TYPE,
    receipt_lines=LongType(),
    collected_local=TOTAL_TYPE,
    last_receipt_date=DateType(),
    settled=BooleanType(),
)


def settle_invoices(
    spark: SparkSession, raw_dir: str, output_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Maintain and return a table of invoices with the amount collected on each within 90 days.

    All line keys are indexed, because a correction can move a line into or out of receivables.
    Only receivables go to the item store, partitioned by document number range. Each batch reads the
    partitions of the documents it adds lines to or retracts lines from, and recomputes only those documents.
    """
    settlements_dir = folders.join(output_dir, "invoice_settlements")
    settlements_sink = UpsertSink(
        spark,
        folders.join(settlements_dir, "invoices"),
        _SETTLEMENT_SCHEMA,
        F.col("invoice_date"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        items_df = _receivable_items(batch_df, LedgerDataset(spark, raw_dir).accounts)
        version_log = VersionLog(
            spark,
            folders.join(settlements_dir, "versions"),
            items_df.schema,
            LINE_KEY,
            "record_seq",
            _ITEM_COLUMNS,
        )
        document_ref = F.col("document_reference")
        item_store = FiledVersions(
            version_log,
            folders.join(settlements_dir, "items"),
            F.when(document_ref.isNotNull(), key_range(document_ref)),
        )
        changes = version_log.append(batch_id, items_df)
        changed_docs_df = (
            version_log.signed(changes).select(document_ref).dropna().distinct()
        )
        candidate_items_df = materialize(item_store.in_force(item_store.add(changes)))
        affected_items_df = salted_join(
            candidate_items_df,
            changed_docs_df,
            ["document_reference"],
            LINE_KEY,
            "left_semi",
        )
        settlements_sink.update(
            batch_id,
            _settlement_status(pad_required_groups(affected_items_df, changed_docs_df)),
        )

    document_ref = F.when(is_debit(), trim_whitespace("document_reference")).when(
        is_credit(), extract_first_document_ref("description")
    )
    journal_stream = conform(
        read_table_stream(spark, raw_dir, "journal_lines", pace)
    ).select(
        *LINE_KEY,
        "record_seq",
        "account_code",
        document_ref.alias("document"),
        is_debit().alias("is_invoice"),
        "entry_date",
        "amount_local",
    )
    consume_stream(
        journal_stream,
        process_batch,
        folders.join(settlements_dir, "_checkpoint"),
        pace,
    )
    return settlements_sink.read()


def _receivable_items(versions_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Return every line version with a reference to the invoice it bills or pays, or null if it does neither."""
    receivable_accounts_df = accounts_df.filter(
        F.col("subclass") == "RECEIVABLES"
    ).select("account_code", "subclass")
    is_dated_receivable = F.isnotnull("subclass") & F.isnotnull("entry_date")
    return versions_df.join(receivable_accounts_df, "account_code", "left").select(
        *LINE_KEY,
        "record_seq",
        F.when(is_dated_receivable, F.col("document")).alias("document_reference"),
        *_ITEM_COLUMNS[1:],
    )


def _settlement_status(items_df: DataFrame) -> DataFrame:
    """Return one settlement row per document, with a null ``invoice_date`` if no invoice line remains.

    Lines are pre-aggregated by day, so each document's window partition is bounded by the number of dates.
    """
    daily_df = items_df.groupBy(*_ITEM_COLUMNS[:3]).agg(
        F.count("*").alias("lines"), total("amount_local").alias("amount")
    )
    is_invoice = F.col("is_invoice")
    entry_date = F.col("entry_date")
    invoice_date = F.min(F.when(is_invoice, entry_date)).over(
        Window.partitionBy("document_reference")
    )
    is_receipt = ~is_invoice & F.datediff(entry_date, "invoice_date").between(
        0, COLLECTION_DAYS
    )
    documents_df = (
        daily_df.withColumn("invoice_date", invoice_date)
        .groupBy("document_reference", "invoice_date")
        .agg(
            total(F.when(is_invoice, F.col("amount"))).alias("billed_local"),
            F.sum(F.when(is_receipt, F.col("lines")).otherwise(0)).alias(
                "receipt_lines"
            ),
            total(F.when(is_receipt, F.col("amount"))).alias("collected_local"),
            F.max(F.when(is_receipt, entry_date)).alias("last_receipt_date"),
        )
    )
    return documents_df.withColumn(
        "settled", F.col("collected_local") >= F.col("billed_local")
    )
