"""Year-end closing entries that transfer each entity's net income to retained earnings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.accounting.income import filter_income_lines
from tallyweave.audit.balance import unbalanced_entries
from tallyweave.errors import AuditError
from tallyweave.functions.bookkeeping import CREDIT, DEBIT, net
from tallyweave.functions.dates import REPORTING_YEARS, FiscalYears
from tallyweave.functions.money import TOTAL_TYPE, total
from tallyweave.operators.reshape import stack_records
from tallyweave.sources import files, folders
from tallyweave.sources.releases import BlueGreenReleases


def closing_entries(
    lines: DataFrame, accounts: DataFrame, years: FiscalYears = REPORTING_YEARS
) -> DataFrame:
    """Build one closing entry per entity and year: a line that zeroes each income account, then a balancing line.

    The balancing line posts net income to the lowest account code in subclass RETAINED_EARNINGS. An entry has
    at most one line per catalog account, which bounds the window partition size.
    """
    net_balances = (
        filter_income_lines(lines.filter(F.isnotnull("entity_id")), accounts, years)
        .groupBy("entity_id", F.year("entry_date").alias("posted"), "account_code")
        .agg(total(net()).alias("net_usd"))
        .filter(F.col("net_usd") != 0)
    )
    entry_window = Window.partitionBy("entity_id", "posted").orderBy("account_code")
    retained_earnings_account = (
        accounts.filter(F.col("subclass") == "RETAINED_EARNINGS")
        .agg(F.min("account_code"))
        .scalar()
    )
    numbered = net_balances.withColumns(
        {
            "position": F.row_number().over(entry_window),
            "result_usd": F.when(
                F.lead("account_code").over(entry_window).isNull(),
                F.sum("net_usd").over(entry_window),
            ),
            "retained_earnings": retained_earnings_account,
        }
    )
    closing_line = {
        "line_number": F.col("position"),
        "account": F.col("account_code"),
        "booked": -F.col("net_usd"),
    }
    balancing_line = {
        "line_number": F.col("position") + 1,
        "account": F.col("retained_earnings"),
        "booked": F.col("result_usd").cast(TOTAL_TYPE),
    }
    postings = numbered.select(
        "entity_id", "posted", stack_records([closing_line, balancing_line])
    ).filter(F.col("booked") != 0)
    return postings.select(
        F.concat_ws(
            "-", F.lit("CLOSE"), F.col("posted").cast("string"), "entity_id"
        ).alias("entry_id"),
        "line_number",
        F.make_date("posted", F.lit(12), F.lit(31)).alias("entry_date"),
        "entity_id",
        F.col("account").alias("account_code"),
        F.when(F.col("booked") > 0, DEBIT).otherwise(CREDIT).alias("entry_type"),
        F.abs("booked").alias("amount_usd"),
    )


def write_closing_entries(entries: DataFrame, output_dir: str) -> DataFrame:
    """Write closing entries separately from the ledger, replacing the previous release only if they all balance."""
    with BlueGreenReleases(
        entries.sparkSession, folders.join(output_dir, "closing_entries")
    ).next() as release_dir:
        stored = files.write_parquet(entries, folders.join(release_dir, "lines"))
        if unbalanced_count := unbalanced_entries(stored).count():
            raise AuditError(f"{unbalanced_count} closing entries don't balance")
    return stored
