"""Prior-period adjustments: late-arriving changes to closed months are posted to the month open at ingestion."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.errors import AuditError
from tallyweave.functions.bookkeeping import CREDIT, DEBIT, LINE_KEY, net
from tallyweave.functions.dates import first_open_period, period_label, date_to_period
from tallyweave.functions.money import total
from tallyweave.operators.reshape import stack_records
from tallyweave.operators.versions import newest
from tallyweave.silver.ledger import cleanse, conform
from tallyweave.sources import files, folders
from tallyweave.sources.releases import BlueGreenReleases
from tallyweave.sources.scratch import materialize, scratch_scope

_CODE_COLUMNS = ("entry_id", "entity_id", "cost_center_id", "account_code")
_GROUP_KEYS = ("original_month", *_CODE_COLUMNS)


def get_versions_at_period_close(journal: DataFrame) -> DataFrame:
    """Return the line versions that have a valid entry date and are effective at one or more period closes.

    Each version is effective for the closes of periods in ``[since, until)``. Only a line's latest version between
    two closes matters, so each window partition holds at most one row per period.
    """
    versions = conform(journal).withColumn("since", first_open_period("ingested_at"))
    line_window = Window.partitionBy(*LINE_KEY).orderBy("since")
    return (
        newest(versions, [*LINE_KEY, "since"], "record_seq")
        .withColumn(
            "outranks", F.col("record_seq") == F.max("record_seq").over(line_window)
        )
        .filter("outranks")
        .withColumns(
            {
                "until": F.lead("since").over(line_window),
                "period": date_to_period("entry_date"),
                "net_usd": net(),
            }
        )
        .filter(F.isnotnull("period"))
        .select(
            period_label(F.col("period")).alias("original_month"),
            *_CODE_COLUMNS,
            "period",
            "since",
            "until",
            "net_usd",
        )
    )


def adjusting_lines(versions: DataFrame) -> DataFrame:
    """Build an adjusting line for each close that changes an entry's net amount on an account in a closed month."""
    amount = F.col("net_usd")
    deltas = [
        {"posting": F.col("since"), "change": amount},
        {"posting": F.col("until"), "change": -amount},
    ]
    return (
        versions.select(*_GROUP_KEYS, "period", stack_records(deltas))
        .filter(F.col("posting") > F.col("period"))
        .groupBy(period_label(F.col("posting")).alias("posting_month"), *_GROUP_KEYS)
        .agg(
            F.when(total("change") > 0, DEBIT).otherwise(CREDIT).alias("entry_type"),
            F.abs(total("change")).alias("amount_usd"),
        )
        .filter(F.col("amount_usd") > 0)
    )


def write_adjustments(journal: DataFrame, output_dir: str) -> DataFrame:
    """Write the adjusting lines partitioned by posting month and return the stored data.

    The previous release is replaced only if the closed amounts plus adjustments reconcile with the current ledger.
    """
    spark = journal.sparkSession
    with scratch_scope(spark), BlueGreenReleases(
        spark, folders.join(output_dir, "adjustments")
    ).next() as release_dir:
        versions = materialize(get_versions_at_period_close(journal))
        lines = adjusting_lines(versions)
        writer = lines.hint("rebalance", "posting_month").write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(release_dir, "overwrite", "posting_month", "snappy")
        stored = files.read_parquet(spark, release_dir, lines.schema)
        if gap_count := _find_reconciliation_gaps(
            versions, stored, cleanse(journal)
        ).count():
            raise AuditError(
                f"closed figures and adjustments miss the current ledger in {gap_count} places"
            )
    return stored


def _find_reconciliation_gaps(
    versions: DataFrame, adjustments: DataFrame, current_ledger: DataFrame
) -> DataFrame:
    period = F.col("period")
    versions_at_close = versions.filter(
        (F.col("since") <= period) & (F.isnull("until") | (period < F.col("until")))
    )
    amounts = (
        versions_at_close.select(*_GROUP_KEYS, "net_usd")
        .union(adjustments.select(*_GROUP_KEYS, net()))
        .union(
            current_ledger.select(
                period_label(date_to_period("entry_date")), *_CODE_COLUMNS, -net()
            )
        )
    )
    return (
        amounts.groupBy(*_GROUP_KEYS)
        .agg(total("net_usd").alias("gap"))
        .filter(F.col("gap") != 0)
    )
