"""Score journal entries for anomalies and rank them for review, highest score first.

Each entry is compared with the ledger's own distribution on four components. Every score is the
excess surprisal over a baseline, in nats, so the four can be summed and compared:

- accounts: rarity of its combination of main debit and main credit account
- amount: deviation of its amount from other entries on its main account
- timing: joint rarity of its time of day, weekend flag and posting lag
- wording: rarity of the words in all its descriptions for that kind of entry
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions import dates
from tallyweave.functions.bookkeeping import (
    LINE_KEY,
    credit,
    debit,
    is_credit,
    is_debit,
)
from tallyweave.functions.money import total
from tallyweave.functions.text import words
from tallyweave.operators.ordered import number_rows
from tallyweave.operators.reshape import stack_records
from tallyweave.operators.skew import salted_join
from tallyweave.silver.catalogs import with_account_attributes
from tallyweave.sources.scratch import materialize

SCORE_COMPONENTS = ("accounts", "amount", "timing", "wording")

# Smooth the variance of log amounts with this many pseudo-observations of unit variance, so that
# small differences don't look extreme on accounts with little history or a fixed tariff.
PRIOR_ENTRIES = 10

# Log amounts are modeled with Student's t. Under a normal distribution, one extreme outlier would
# outweigh an entry's accounts, timing and wording scores combined.
DEGREES_OF_FREEDOM = 8

_LINE_FEATURE_COLUMNS = (
    *LINE_KEY,
    *(
        "entry_date",
        "entry_timestamp",
        "entity_id",
        "account_code",
        "entry_type",
        "amount_usd",
        "description",
    ),
)
_OUTPUT_FEATURE_COLUMNS = (
    "entry_id",
    "entry_date",
    "entity_id",
    "debit_account",
    "credit_account",
    "amount_usd",
)


def build_entry_features(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Build one feature row per entry, with the date from its first line and accounts from its largest lines."""

    def get_largest_line(side_filter: Column) -> Column:
        return F.max(
            F.when(
                side_filter,
                F.struct(F.abs("amount_usd").alias("size"), "account_code", "subclass"),
            )
        )

    entries = (
        with_account_attributes(lines, accounts, "left")
        .groupBy("entry_id")
        .agg(
            F.min(
                F.struct("line_number", "entry_date", "entry_timestamp", "entity_id")
            ).alias("first"),
            get_largest_line(is_debit()).alias("debited"),
            get_largest_line(is_credit()).alias("credited"),
            F.greatest(F.abs(total(debit())), F.abs(total(credit()))).alias(
                "amount_usd"
            ),
        )
    )
    entry_timestamp = F.col("first.entry_timestamp")
    entry_date = F.col("first.entry_date")
    lag_days = F.datediff(dates.utc_date(entry_timestamp), entry_date)
    hour_bucket = F.floor(dates.utc_hour(entry_timestamp) / 6)
    lag_bucket = F.signum(lag_days) * F.ceil(F.log2(F.abs(lag_days) + 1))
    return entries.select(
        "entry_id",
        entry_date.alias("entry_date"),
        "first.entity_id",
        F.col("debited.account_code").alias("debit_account"),
        F.col("credited.account_code").alias("credit_account"),
        "amount_usd",
        F.xxhash64("debited.subclass", F.lit("to"), "credited.subclass").alias("kind"),
        F.xxhash64(hour_bucket, dates.is_weekend(entry_date), lag_bucket).alias(
            "moment"
        ),
    )


def score_anomalies(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each entry with its four component scores, their sum, ``main_reason`` and a 1-based ``review_rank``."""
    lines = materialize(lines.select(*_LINE_FEATURE_COLUMNS))
    entries = materialize(build_entry_features(lines, accounts))
    global_context = F.lit(0).cast("long")
    categorical_features = {
        "accounts": (
            global_context,
            F.xxhash64("debit_account", F.lit("to"), "credit_account"),
        ),
        "timing": (global_context, F.col("moment")),
    }
    surprisals = materialize(_compute_excess_surprisal(entries, categorical_features))
    amount_stats = materialize(_compute_log_amount_stats(entries))

    scored = entries.join(_score_wording(lines, entries), "entry_id").withColumn(
        "size_group", _amount_group_key()
    )
    scored = salted_join(scored, amount_stats, ["size_group"], ["entry_id"])
    squared_z_score = (_log_amount() - F.col("mean")) ** 2 / F.col("variance")
    scored = scored.withColumn(
        "amount_score", F.greatest(_tail_surprisal(squared_z_score), F.lit(0.0))
    )
    for component, (context, value) in categorical_features.items():
        score = F.col("surprise").alias(f"{component}_score")
        lookup = surprisals.filter(F.col("respect") == component).select("habit", score)
        scored = salted_join(
            scored.withColumn("habit", F.xxhash64(context, value)),
            lookup,
            ["habit"],
            ["entry_id"],
        )

    # Floating-point sums vary in their last digits between runs; rounding keeps the ranks stable.
    scores = {
        component: F.round(f"{component}_score", 6) for component in SCORE_COMPONENTS
    }
    top_component = F.greatest(
        *(
            F.struct(score.alias("score"), F.lit(component).alias("respect"))
            for component, score in scores.items()
        )
    )
    review_queue = scored.select(
        *_OUTPUT_FEATURE_COLUMNS,
        *(score.alias(f"{component}_score") for component, score in scores.items()),
        F.round(sum(scores.values()), 6).alias("anomaly_score"),
        F.when(top_component["score"] > 0, F.upper(top_component["respect"])).alias(
            "main_reason"
        ),
    )
    return number_rows(
        review_queue, [F.desc("anomaly_score"), "entry_id"], "review_rank"
    )


def _compute_excess_surprisal(
    entries: DataFrame, features: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Compute each feature value's surprisal above the mean for its context, clipped at zero."""
    observations = stack_records(
        {"respect": F.lit(component), "context": context, "value": value}
        for component, (context, value) in features.items()
    )
    counts = (
        entries.select(observations)
        .groupBy("respect", "context", "value")
        .agg(F.count("*").alias("seen"))
    )
    mean_log_count = F.sum(F.col("seen") * F.log("seen")) / F.sum("seen")
    baselines = counts.groupBy("respect", "context").agg(
        mean_log_count.alias("typical")
    )
    return salted_join(counts, baselines, ["respect", "context"], ["value"]).select(
        "respect",
        F.xxhash64("context", "value").alias("habit"),
        F.greatest(F.col("typical") - F.log("seen"), F.lit(0.0)).alias("surprise"),
    )


def _score_wording(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute each entry's ``wording_score`` from its distinct words. A line without words contributes a null word.

    Word rarities combine sublinearly, so ten rare words score more than one, but not ten times as much. The mean score
    for that kind of entry is subtracted to discount expected rare words, such as customer names.
    """
    entry_words = lines.select(
        "entry_id", F.explode_outer(words(F.col("description"))).alias("word")
    ).distinct()
    entry_words = materialize(
        salted_join(
            entry_words, entries.select("entry_id", "kind"), ["entry_id"], ["word"]
        )
    )
    kind = F.col("kind")
    word_hash = F.xxhash64("word")
    surprisals = materialize(
        _compute_excess_surprisal(entry_words, {"wording": (kind, word_hash)})
    )
    raw_scores = materialize(
        salted_join(
            entry_words.withColumn("habit", F.xxhash64(kind, word_hash)),
            surprisals,
            ["habit"],
            ["entry_id"],
        )
        .groupBy("entry_id", "kind")
        .agg(F.log1p(F.sum(F.expm1("surprise"))).alias("surprise"))
    )
    baselines = raw_scores.groupBy("kind").agg(F.avg("surprise").alias("usual"))
    excess_score = F.greatest(F.col("surprise") - F.col("usual"), F.lit(0.0)).alias(
        "wording_score"
    )
    return salted_join(raw_scores, baselines, ["kind"], ["entry_id"]).select(
        "entry_id", excess_score
    )


def _compute_log_amount_stats(entries: DataFrame) -> DataFrame:
    sum_of_squares = F.var_pop(_log_amount()) * F.count("*")
    return entries.groupBy(_amount_group_key().alias("size_group")).agg(
        F.avg(_log_amount()).alias("mean"),
        ((sum_of_squares + PRIOR_ENTRIES) / (F.count("*") + PRIOR_ENTRIES)).alias(
            "variance"
        ),
    )


def _tail_surprisal(squared_z_score: Column) -> Column:
    """Return the Student's t surprisal of a deviation, relative to that of one standard deviation."""
    ratio = (DEGREES_OF_FREEDOM + squared_z_score) / (DEGREES_OF_FREEDOM + 1)
    return F.log(ratio) * (DEGREES_OF_FREEDOM + 1) / 2


def _amount_group_key() -> Column:
    return F.xxhash64(F.coalesce("debit_account", "credit_account"))


def _log_amount() -> Column:
    return F.log1p(F.col("amount_usd").cast("double"))
