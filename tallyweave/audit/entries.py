"""Journal entry tests: risk indicators, suspected duplicate costs and reversals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions import dates
from tallyweave.functions.bookkeeping import (
    COST_CLASSES,
    debit,
    in_class,
    is_debit,
    net,
)
from tallyweave.functions.money import total
from tallyweave.functions.text import (
    extract_first_document_ref,
    is_blank,
    trim_whitespace,
)
from tallyweave.operators.ordered import OrderedGroups, running_max
from tallyweave.operators.skew import salted_join
from tallyweave.silver.catalogs import with_account_attributes
from tallyweave.sources.scratch import materialize

# Office hours in UTC: start inclusive, end exclusive.
OFFICE_HOURS = (6, 22)
BACKDATING_DAYS = 5
ROUND_AMOUNT_USD = 1_000


def flag_risky_entries(lines: DataFrame) -> DataFrame:
    """Return the entries with any common audit risk indicator. Header fields come from each entry's first line."""
    header_fields = {
        "entry_date": F.col("entry_date"),
        "keyed_at": F.col("entry_timestamp"),
        "unexplained": F.coalesce(is_blank("description"), F.lit(True)),
    }
    entries = lines.groupBy("entry_id").agg(
        *(
            F.min_by(value, "line_number").alias(name)
            for name, value in header_fields.items()
        ),
        total(debit()).alias("debit_usd"),
    )
    hour, (start_hour, end_hour) = dates.utc_hour("keyed_at"), OFFICE_HOURS
    risk_conditions = {
        "on_weekend": dates.is_weekend("entry_date"),
        "at_night": (hour < start_hour) | (hour >= end_hour),
        "backdated": F.datediff(dates.utc_date("keyed_at"), "entry_date")
        > BACKDATING_DAYS,
        "round_amount": (F.col("debit_usd") > 0)
        & (F.col("debit_usd") % ROUND_AMOUNT_USD == 0),
        "no_description": F.col("unexplained"),
    }
    flags = (
        F.coalesce(condition, F.lit(False)).alias(name)
        for name, condition in risk_conditions.items()
    )
    flag_count = sum(F.col(name).cast("int") for name in risk_conditions)
    entries_with_flags = entries.select(
        "entry_id", "entry_date", "debit_usd", *flags
    ).withColumn("flag_count", flag_count)
    return entries_with_flags.filter(F.col("flag_count") > 0)


def find_suspected_duplicates(
    lines: DataFrame, accounts: DataFrame, within_days: int = 7
) -> DataFrame:
    """Return costs matching another entry's entity, account, currency and amount, at most ``within_days`` apart.

    Each entry is compared only with the previous match, which avoids a join explosion on common amounts.
    """
    match_keys = ["entity_id", "account_code", "currency_code", "amount_local"]
    costs = (
        with_account_attributes(lines, accounts.filter(in_class(*COST_CLASSES)))
        .filter(
            is_debit()
            & (F.col("amount_local") > 0)
            & F.isnotnull("entity_id")
            & F.isnotnull("currency_code")
        )
        .groupBy("entry_id", *match_keys)
        .agg(F.min("entry_date").alias("entry_date"))
    )
    ordered_costs = OrderedGroups(costs, match_keys, ["entry_date", "entry_id"])
    return (
        ordered_costs.before(previous=running_max(F.struct("entry_date", "entry_id")))
        .select(
            *costs.columns,
            F.col("previous.entry_id").alias("previous_entry_id"),
            F.datediff("entry_date", "previous.entry_date").alias("days_apart"),
        )
        .filter(F.col("days_apart") <= within_days)
    )


def find_reversals(lines: DataFrame) -> DataFrame:
    """Return the entries that reference another entry's document and exactly negate its net on every account.

    Per-account net amounts are compared using an order-independent 128-bit hash, which avoids collecting
    an entry's lines into a single value. If several originals match, the lowest entry ID is used.
    """
    header = F.struct(
        "line_number",
        "entry_date",
        trim_whitespace("document_reference").alias("document"),
        extract_first_document_ref("description").alias("cited"),
    )
    account_nets = lines.groupBy("entry_id", "account_code").agg(
        F.min(header).alias("heading"), total(net()).alias("net_usd")
    )
    net_usd = F.col("net_usd")
    entries = materialize(
        account_nets.groupBy("entry_id")
        .agg(
            F.min("heading").alias("heading"),
            _hash_account_nets(net_usd).alias("footprint"),
            _hash_account_nets(-net_usd).alias("flipped"),
            total(F.when(net_usd > 0, net_usd)).alias("amount_usd"),
            F.bool_or(net_usd != 0).alias("moves_money"),
        )
        .filter("moves_money")
        .select("entry_id", "heading.*", "footprint", "flipped", "amount_usd")
    )
    originals = entries.groupBy(
        F.col("document").alias("cited"), F.col("footprint").alias("flipped")
    ).agg(F.min(F.struct("entry_id", "entry_date")).alias("original"))
    reversal_candidates = entries.filter(
        F.isnotnull("cited") & ~F.col("cited").eqNullSafe(F.col("document"))
    )
    return salted_join(
        reversal_candidates, originals, ["cited", "flipped"], spread_by=["entry_id"]
    ).select(
        F.col("entry_id").alias("reversal_entry_id"),
        F.col("original.entry_id").alias("original_entry_id"),
        "amount_usd",
        F.datediff("entry_date", "original.entry_date").alias("days_between"),
        (
            dates.date_to_period("entry_date")
            != dates.date_to_period("original.entry_date")
        ).alias("crosses_month"),
    )


def _hash_account_nets(net_usd: Column) -> Column:
    """Return an aggregate expression that hashes an entry's accounts and their nonzero net amounts."""
    # xxhash64 ignores nulls, so include a null flag to distinguish a null account code from all others.
    hash_inputs = (F.isnull("account_code"), "account_code", net_usd)
    hash_parts = [
        F.bit_xor(F.when(net_usd != 0, F.xxhash64(F.lit(seed), *hash_inputs)))
        for seed in (1, 2)
    ]
    return F.struct(
        *(part.alias(f"half_{index}") for index, part in enumerate(hash_parts))
    )
