"""Load statistics for the cleansed ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.bookkeeping import LINE_KEY, debit_credit_totals
from tallyweave.functions.dates import date_to_period, period_year
from tallyweave.silver.ledger import conform


def compute_load_statistics(journal: DataFrame) -> DataFrame:
    """Return a single-row summary of what loading the journal would produce, using one shuffle of keys and dates."""
    line_stats = (
        conform(journal)
        .groupBy(*LINE_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.max_by(date_to_period("entry_date"), "record_seq").alias("period"),
        )
    )
    period_stats = line_stats.groupBy("period").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("lines")
    )
    is_valid = F.isnotnull("period")
    counts = {
        "raw_rows": F.col("copies"),
        "distinct_lines": F.col("lines"),
        "duplicates_removed": F.col("copies") - F.col("lines"),
        "rejected_lines": F.when(~is_valid, F.col("lines")),
        "loaded_lines": F.when(is_valid, F.col("lines")),
    }
    years = F.sort_array(F.collect_set(period_year(F.col("period"))))
    return period_stats.agg(
        *(
            F.coalesce(F.sum(count), F.lit(0)).alias(name)
            for name, count in counts.items()
        ),
        F.size(years).alias("year_count"),
        years.alias("years"),
        F.count("period").cast("int").alias("partition_count"),
    )


def count_lines_per_quarter(lines: DataFrame) -> DataFrame:
    """Count lines per year and quarter. Quarters with no lines are omitted."""
    return lines.groupBy("year", "quarter").agg(F.count("*").alias("line_count"))


def compute_monthly_totals(lines: DataFrame) -> DataFrame:
    """Compute the line count and debit and credit totals for each monthly partition."""
    return lines.groupBy("year", "month").agg(
        F.count("*").alias("line_count"), *debit_credit_totals()
    )
