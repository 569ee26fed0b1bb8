"""Journal ingestion audits: duplicates, corrections, late arrivals and sequence gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.functions import dates
from tallyweave.functions.bookkeeping import LINE_KEY, debit
from tallyweave.functions.dates import REPORTING_YEARS, FiscalYears
from tallyweave.functions.money import total
from tallyweave.functions.text import trim_whitespace
from tallyweave.operators.ordered import OrderedGroups
from tallyweave.operators.reshape import listed, pad_required_groups, stack_records
from tallyweave.operators.series import find_missing_ranges
from tallyweave.silver.ledger import conform

TRACKED_FIELDS = (
    "entry_date",
    "entity_id",
    "cost_center_id",
    "account_code",
    "entry_type",
    "currency_code",
    "amount_local",
    "amount_usd",
)
OUTCOMES = (
    "REPLAY",
    "SUPERSEDED",
    "BAD_DATE",
    "OUTSIDE_CALENDAR",
    "UNKNOWN_ACCOUNT",
    "REPORTED",
)
ENTRY_ID_PATTERN = r"\AGL-[0-9]{4}-([0-9]{1,18})\z"


def find_duplicate_keys(journal: DataFrame) -> DataFrame:
    """Return the line keys ingested more than once, distinguishing replays from new versions."""
    key_stats = (
        conform(journal)
        .groupBy(*LINE_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("record_seq").alias("version_count"),
            F.max("record_seq").alias("kept_record_seq"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            (F.max("ingested_at") > F.max_by("ingested_at", "record_seq")).alias(
                "out_of_order"
            ),
        )
    )
    return key_stats.filter(F.col("row_count") > 1)


def build_correction_audit_trail(journal: DataFrame) -> DataFrame:
    """Return the field-level changes between consecutive versions of each line. Dates keep their raw values.

    Replays need no deduplication shuffle: each is identical to the preceding row, so it produces no changes.
    """
    fields = {name: F.col(name) for name in TRACKED_FIELDS} | {
        "entry_date": F.col("delivered_date")
    }
    versions = conform(
        journal.withColumn("delivered_date", F.col("entry_date"))
    ).select(
        *LINE_KEY,
        "record_seq",
        "ingested_at",
        F.monotonically_increasing_id().alias("copy"),
        *(value.alias(name) for name, value in fields.items()),
    )
    history = OrderedGroups(versions, LINE_KEY, ["record_seq", "copy"])
    tracked_values = F.struct(*TRACKED_FIELDS)
    corrections = history.before(previous=history.last_of(tracked_values)).filter(
        F.col("previous.value") != tracked_values
    )
    field_records = stack_records(
        {
            "field_name": F.lit(name),
            "old_value": F.col(f"previous.value.{name}").cast("string"),
            "new_value": F.col(name).cast("string"),
        }
        for name in TRACKED_FIELDS
    )
    return corrections.select(
        *LINE_KEY,
        "record_seq",
        F.col("previous.record_seq").alias("previous_record_seq"),
        "ingested_at",
        field_records,
    ).filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def reconcile_layers(
    journal: DataFrame, accounts: DataFrame, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Reconcile the raw journal to the reports, returning the row count and amount per processing outcome."""
    outcome_index = (
        F.when(F.isnull("entry_date"), OUTCOMES.index("BAD_DATE"))
        .when(~years.cover(F.col("entry_date")), OUTCOMES.index("OUTSIDE_CALENDAR"))
        .when(F.isnull("is_listed"), OUTCOMES.index("UNKNOWN_ACCOUNT"))
        .otherwise(OUTCOMES.index("REPORTED"))
    )
    amount = F.col("amount_usd")
    versions = (
        conform(journal)
        .join(
            accounts.select("account_code", F.lit(True).alias("is_listed")),
            "account_code",
            "left",
        )
        .groupBy(
            *LINE_KEY,
            "record_seq",
            outcome_index.alias("fate"),
            F.coalesce(amount, F.lit(0)).alias("amount_usd"),
        )
        .agg((F.count("*") - 1).alias("replays"))
    )
    key_stats = versions.groupBy(*LINE_KEY).agg(
        F.sum("replays").alias("replays"),
        total(amount * F.col("replays")).alias("replayed_usd"),
        F.count("*").alias("versions"),
        total(amount).alias("versions_usd"),
        F.max_by("fate", "record_seq").alias("fate"),
        F.max_by(amount, "record_seq").alias("kept_usd"),
    )
    outcome_exprs = [
        (F.lit(OUTCOMES.index("REPLAY")), F.col("replays"), F.col("replayed_usd")),
        (
            F.lit(OUTCOMES.index("SUPERSEDED")),
            F.col("versions") - 1,
            F.col("versions_usd") - F.col("kept_usd"),
        ),
        (F.col("fate"), F.lit(1), F.col("kept_usd")),
    ]
    outcomes = key_stats.select(
        stack_records(
            dict(zip(("fate", "row_count", "amount_usd"), exprs))
            for exprs in outcome_exprs
        )
    )
    totals = (
        pad_required_groups(
            outcomes, listed(journal.sparkSession, "fate", range(len(OUTCOMES)))
        )
        .groupBy("fate")
        .agg(
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
            total(amount).alias("amount_usd"),
        )
    )
    return totals.select(
        F.get(F.lit(list(OUTCOMES)), "fate").alias("outcome"), "row_count", "amount_usd"
    )


def summarize_late_arrivals(lines: DataFrame) -> DataFrame:
    """Summarize ingestion lag and the lines that arrived after period close, per entity and month.

    Percentiles are exact. They come from a histogram of lag days, so no window runs over individual lines.
    """
    group_keys = ["entity_id", "period"]
    period = dates.date_to_period("entry_date")
    is_late = dates.first_open_period("ingested_at") > period
    histogram = lines.groupBy(
        "entity_id",
        period.alias("period"),
        F.datediff(dates.utc_date("ingested_at"), "entry_date").alias("lag"),
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(is_late).alias("late_lines"),
        total(F.when(is_late, debit())).alias("late_usd"),
    )
    group_window = Window.partitionBy(*group_keys)
    cumulative_histogram = histogram.withColumns(
        {
            "reached": F.sum("lines").over(group_window.orderBy("lag")),
            "all_lines": F.sum("lines").over(group_window),
        }
    )

    def lag_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("all_lines") * percent, F.col("lag"))
        )

    report = cumulative_histogram.groupBy(*group_keys).agg(
        F.sum("lines").alias("line_count"),
        F.sum("late_lines").alias("late_lines"),
        total("late_usd").alias("late_usd"),
        lag_percentile(50).alias("median_lag_days"),
        lag_percentile(95).alias("p95_lag_days"),
        F.max("lag").alias("max_lag_days"),
    )
    return report.withColumn(
        "period", dates.period_label(F.col("period"))
    ).withColumnRenamed("period", "year_month")


def find_entry_number_gaps(journal: DataFrame) -> DataFrame:
    """Return the ranges of missing entry numbers. All years and entities share a single sequence."""
    entry_number = F.regexp_extract(
        trim_whitespace("entry_id"), ENTRY_ID_PATTERN, 1
    ).try_cast("long")
    gaps = find_missing_ranges(journal.select(entry_number.alias("number")), "number")
    return gaps.withColumn(
        "missing_count", F.col("last_missing") - F.col("first_missing") + 1
    )
