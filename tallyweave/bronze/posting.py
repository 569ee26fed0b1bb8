"""Transform business events into balanced two-line journal entries."""

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.bookkeeping import CREDIT, DEBIT
from tallyweave.functions.dates import utc_date, utc_text
from tallyweave.functions.money import RATE_TYPE, from_usd, to_cents, to_usd
from tallyweave.functions.text import trim_whitespace, zero_pad
from tallyweave.operators.ordered import number_rows
from tallyweave.operators.reshape import labels_where
from tallyweave.operators.skew import fits_broadcast
from tallyweave.sources.schemas import JOURNAL_SCHEMA, TABLE_SCHEMAS

EVENT_COLUMNS = tuple(TABLE_SCHEMAS["business_events"].names)

# A template's first line is the debit and its second the credit.
_SIDES = (DEBIT, CREDIT)
_ACCOUNT_COLUMNS = (
    "account_code",
    "account_name",
    "financial_statement",
    "financial_class",
)
_WARNING = "UNUSUAL_AMOUNT"


@dataclass(frozen=True)
class PostingRules:
    """Master data that determines how an event is posted. Expects cleansed catalogs."""

    entities: DataFrame
    templates: DataFrame
    accounts: DataFrame
    rates: DataFrame

    @cached_property
    def bookings(self) -> DataFrame:
        """Each ``template`` joined to its debit and credit accounts. Unknown or incomplete accounts are null."""
        valid_accounts = self.accounts.dropna(subset=list(_ACCOUNT_COLUMNS))
        joined = self.templates
        for index, side in enumerate(_SIDES):
            account_lookup = valid_accounts.select(
                F.struct(*_ACCOUNT_COLUMNS).alias(f"{side}_account")
            )
            account_code = trim_whitespace(F.get("lines", index)["account_code"])
            joined = joined.join(
                account_lookup,
                account_code == F.col(f"{side}_account.account_code"),
                "left",
            )
        joined = joined.select(
            trim_whitespace("event_type").alias("template"),
            "description_prefix",
            trim_whitespace("cost_center_id").alias("cost_center_id"),
            "amount_range_usd",
            *(f"{side}_account" for side in _SIDES),
        )
        # Broadcast explicitly: the planner estimates a join's size as the product of its inputs,
        # but this result has only one row per template.
        return (
            F.broadcast(joined)
            if fits_broadcast(self.templates) and fits_broadcast(self.accounts)
            else joined
        )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep one row per ``event_id``. Rows that share an ID are replays of the same event."""
    return events.dropDuplicates(["event_id"])


def enrich_events(events: DataFrame, rules: PostingRules) -> DataFrame:
    """Join events, including replays, to the master data needed for posting. Unmatched lookups yield nulls."""
    entities = rules.entities.select(
        F.col("entity_id").alias("entity"), F.col("currency").alias("currency_code")
    )
    rates = rules.rates.withColumnRenamed("rate_date", "event_date").withColumn(
        "exact_rate", F.col("rate_to_usd").try_cast(RATE_TYPE)
    )
    return (
        events.withColumns(
            {
                "event_date": utc_date("event_ts"),
                "agreed_usd": to_cents(F.col("amount_usd")),
            }
        )
        .join(entities, trim_whitespace("entity_id") == F.col("entity"), "left")
        .join(
            rules.bookings, trim_whitespace("event_type") == F.col("template"), "left"
        )
        .join(rates, ["event_date", "currency_code"], "left")
        .withColumn("amount_local", from_usd(F.col("agreed_usd"), F.col("exact_rate")))
        .withColumn("posted_usd", to_usd(F.col("amount_local"), F.col("exact_rate")))
        .drop("exact_rate")
    )


def find_event_issues(enriched: DataFrame) -> DataFrame:
    """Return one row per event and issue. An unusual amount is a warning; all other issues block posting."""
    amount = F.col("amount_usd")
    expected_range = F.col("amount_range_usd")
    is_out_of_range = ~F.isnan(amount) & (
        (amount < expected_range["min_usd"]) | (amount > expected_range["max_usd"])
    )
    conditions = {**_blocking_conditions(), _WARNING: is_out_of_range}
    issues = enriched.select(
        "event_id", F.explode(labels_where(conditions)).alias("problem")
    ).distinct()
    return issues.withColumn("blocks_posting", F.col("problem") != _WARNING)


def get_rejected_events(enriched: DataFrame) -> DataFrame:
    """Return events that can't be posted, with their source columns and ``reasons``. Expects deduplicated input."""
    return enriched.filter(_is_blocked()).select(
        *EVENT_COLUMNS, labels_where(_blocking_conditions()).alias("reasons")
    )


def post_by_event_id(enriched: DataFrame) -> DataFrame:
    """Build typed journal lines from deduplicated events, using ``event_id`` as the entry number."""
    return _build_entry_lines(enriched.filter(~_is_blocked()), "event_id")


def assign_entry_numbers(enriched: DataFrame) -> DataFrame:
    """Materialize deduplicated events with an ``entry_number``. Valid events come first, ordered by event time."""
    return number_rows(
        enriched, [_is_blocked(), "event_ts", "event_id"], "entry_number"
    )


def post_in_order(numbered: DataFrame) -> DataFrame:
    """Build the raw journal for the valid events from :func:`assign_entry_numbers`, numbered from 1 without gaps."""
    lines = _build_entry_lines(numbered.filter(~_is_blocked()), "entry_number")
    raw_types = {
        name: JOURNAL_SCHEMA[name].dataType
        for name in ("entry_date", "amount_local", "amount_usd")
    }
    return lines.withColumns(
        {name: F.col(name).cast(raw_type) for name, raw_type in raw_types.items()}
    )


def _build_entry_lines(valid_events: DataFrame, entry_number_col: str) -> DataFrame:
    """Explode each event into a debit line and a credit line, with typed dates and amounts."""
    year = zero_pad(F.year("event_date"), 4)
    document_reference = F.concat(
        F.lit("DOC-"), F.date_format("event_date", "yyMM"), F.lit("-"), "document_no"
    )
    entries = valid_events.withColumns(
        {
            "entry_id": F.concat(
                F.lit("GL-"), year, F.lit("-"), zero_pad(F.col(entry_number_col), 8)
            ),
            "entry_timestamp": utc_text("event_ts"),
            "document_reference": document_reference,
        }
    )
    lines = entries.withColumn("line_number", F.explode(F.array(F.lit(1), F.lit(2))))
    is_debit_line = F.col("line_number") == 1
    account = F.when(is_debit_line, F.col(f"{DEBIT}_account")).otherwise(
        F.col(f"{CREDIT}_account")
    )
    derived_columns = {
        "entry_date": F.col("event_date"),
        "entity_id": F.col("entity"),
        **{name: account[name] for name in _ACCOUNT_COLUMNS},
        "entry_type": F.when(is_debit_line, DEBIT).otherwise(CREDIT),
        "exchange_rate_to_usd": F.col("rate_to_usd"),
        "amount_usd": F.col("posted_usd"),
        "description": F.concat(
            "description_prefix", F.lit(" ref: "), "document_reference"
        ),
        "record_seq": (F.col(entry_number_col) - 1) * len(_SIDES)
        + F.col("line_number"),
        "ingested_at": F.col("received_at"),
    }
    return lines.withColumns(derived_columns).select(*JOURNAL_SCHEMA.names)


def _blocking_conditions() -> dict[str, Column]:
    def any_null(*names: str) -> Column:
        return reduce(or_, (F.isnull(name) for name in names))

    # Treat an amount that is NaN or too large to post as missing.
    is_invalid_amount = F.isnotnull("rate_to_usd") & any_null("posted_usd")
    return {
        "MISSING_VALUE": any_null("event_ts", "agreed_usd", "document_no")
        | is_invalid_amount,
        "UNKNOWN_ENTITY": any_null("entity"),
        "UNKNOWN_TEMPLATE": any_null("template"),
        "BAD_ACCOUNT": ~any_null("template")
        & any_null(*(f"{side}_account" for side in _SIDES)),
        "NO_RATE": ~any_null("entity", "event_ts") & any_null("rate_to_usd"),
    }


def _is_blocked() -> Column:
    return reduce(or_, _blocking_conditions().values())
