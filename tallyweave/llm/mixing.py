"""Temperature sampling: weight sources by a power of their token shares, using only built-in functions.

An exponent of 1 preserves the corpus distribution, and 0 weights all sources equally. As the exponent goes from 1 to 0,
the entropy of the weights and the epoch count of the smallest source both increase monotonically, so either target can
be found by bisection.
"""

import math
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.llm.staging import run_staged
from tallyweave.llm.words import word_count
from tallyweave.operators.skew import salted_join
from tallyweave.sources.scratch import materialize

DOCUMENTS_PER_SHARD = 256

# Past this cap, shards grow in size rather than in number, which keeps both windows in _sample_documents small.
MAX_SHARDS = 2**18

_BISECTION_ITERATIONS = 50


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for source mixing.

    ``flattening`` sets the target entropy of the weights by interpolating between the entropy of the corpus (0) and
    that of uniform weights (1). Flattening is reduced if a source would otherwise be repeated more than ``max_epochs``
    times. ``budget`` is the number of tokens to sample; it defaults to the corpus size and is capped at ``max_epochs``
    times that size. The output is split into blocks of about ``block_tokens`` tokens.
    """

    flattening: float = 0.9
    max_epochs: float = 4.0
    budget: int | None = None
    block_tokens: int = 250_000
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 <= self.flattening <= 1
            or min(self.max_epochs, self.block_tokens) <= 0
            or (self.budget or 0) < 0
        ):
            raise ValueError(
                "flattening lies between 0 and 1, and the epochs, block size and budget are positive"
            )


def choose_exponent(
    size_histogram: Mapping[int, int], budget: float, mixture: MixtureConfig
) -> float:
    """Return the exponent closest to 1 that reaches the target entropy, or the epoch limit if that comes first."""

    def entropy(exponent: float) -> float:
        norm = _normalization_constant(size_histogram, exponent)
        weights = (
            (tokens**exponent / norm, n_sources)
            for tokens, n_sources in size_histogram.items()
        )
        return -math.fsum(
            n_sources * weight * math.log(weight) for weight, n_sources in weights
        )

    def peak_epochs(exponent: float) -> float:
        return (
            budget
            * min(size_histogram) ** (exponent - 1)
            / _normalization_constant(size_histogram, exponent)
        )

    if len(size_histogram) < 2:
        return 1.0
    target = entropy(1) + mixture.flattening * (entropy(0) - entropy(1))
    return _find_min_exponent(
        lambda exponent: entropy(exponent) <= target
        and peak_epochs(exponent) <= mixture.max_epochs
    )


def mix_sources(docs: DataFrame, mixture: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Sample documents so that each ``source`` gets its weighted share of the budget, measured in words of ``text``.

    Each source is sampled in epochs, reshuffled every time, until its quota is met to within half a document. No
    document repeats until all documents in its source have been sampled. Every output block takes the same fraction
    of each quota, so the weights hold throughout a training run.

    Each sample is the document's row with these columns added or replaced: ``n_tokens``, ``source_weight``,
    ``epoch`` (0-based), ``block`` (0-based) and ``position`` (1-based, within the shuffled block).

    A null source is treated as its own source. Rows without words are never sampled. Rows with the same ``doc_id``,
    source and text are sampled together and share a position. The result depends on the seed, not on partitioning.
    """
    doc_key = F.struct(
        F.col("doc_id"), F.col("source"), F.xxhash64("text").alias("content")
    )

    def compute_schedule() -> DataFrame:
        counts = docs.select(
            doc_key.alias("identity"), word_count("text").alias("n_tokens")
        )
        unique_docs = counts.groupBy("identity").agg(
            F.max("n_tokens").alias("n_tokens"), F.sum("n_tokens").alias("tokens")
        )
        return _build_schedule(
            materialize(unique_docs.filter(F.col("tokens") > 0)), mixture
        )

    tmp_col = f"draw_{uuid.uuid4().hex}"
    schedule = run_staged(docs.sparkSession, compute_schedule)
    sampled = docs.join(
        schedule.select(F.struct("*").alias(tmp_col)),
        doc_key == F.col(tmp_col)["identity"],
    )
    return sampled.withColumns(
        {name: F.col(tmp_col)[name] for name in schedule.drop("identity").columns}
    ).drop(tmp_col)


def _build_schedule(unique_docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    unique_docs = unique_docs.withColumn("origin", F.struct("identity.source"))
    source_stats = materialize(
        unique_docs.groupBy("origin").agg(
            F.sum("tokens").alias("supply"), F.count("*").alias("units")
        )
    )
    # Safe to collect: T tokens yield fewer than sqrt(2T) distinct source sizes, regardless of the number of sources.
    size_histogram = dict(source_stats.groupBy("supply").count().collect())
    total_tokens = sum(tokens * count for tokens, count in size_histogram.items())
    budget = min(
        total_tokens if mixture.budget is None else mixture.budget,
        total_tokens * mixture.max_epochs,
    )
    exponent = choose_exponent(size_histogram, budget, mixture)

    weight = F.pow("supply", exponent) / (
        _normalization_constant(size_histogram, exponent) or 1
    )
    n_shards = F.least(F.ceil(F.col("units") / DOCUMENTS_PER_SHARD), F.lit(MAX_SHARDS))
    quotas = source_stats.withColumns(
        {"source_weight": weight, "quota": weight * budget, "shards": n_shards}
    )
    sampled = _sample_documents(
        salted_join(unique_docs, quotas, ["origin"], spread_by=["identity"]),
        mixture.seed,
    )

    block = F.floor(
        F.col("midpoint") / F.col("quota") * math.ceil(budget / mixture.block_tokens)
    )
    block_window = Window.partitionBy("block").orderBy(
        _seeded_hash(mixture.seed, "block", "epoch", "identity"), "identity"
    )
    return sampled.withColumn("block", block).select(
        "identity",
        "n_tokens",
        "source_weight",
        "epoch",
        "block",
        F.row_number().over(block_window).alias("position"),
    )


def _sample_documents(unique_docs: DataFrame, seed: int) -> DataFrame:
    """Sample documents up to each quota, adding each sample's ``midpoint`` offset in its source's token stream.

    Each epoch permutes a source's shards and the documents within each shard, so no task has to sort a whole source.
    """

    def token_offset(partition_cols: list[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            _seeded_hash(seed, *partition_cols, order_col), order_col
        )
        return F.sum("tokens").over(window) - F.col("tokens")

    epochs = F.sequence(F.lit(0), F.floor(F.col("quota") / F.col("supply")).cast("int"))
    sharded = materialize(
        unique_docs.withColumn(
            "shard", F.pmod(_seeded_hash(seed, "identity"), "shards")
        )
    )
    candidates = sharded.withColumn("epoch", F.explode(epochs))
    shard_keys = ["origin", "epoch", "shard"]
    shard_totals = candidates.groupBy(*shard_keys).agg(F.sum("tokens").alias("tokens"))
    shard_starts = shard_totals.select(
        *shard_keys, token_offset(["origin", "epoch"], "shard").alias("shard_start")
    )
    start = (
        F.col("epoch") * F.col("supply")
        + F.col("shard_start")
        + token_offset(shard_keys, "identity")
    )
    with_midpoints = candidates.join(shard_starts, shard_keys).withColumn(
        "midpoint", start + F.col("tokens") / 2
    )
    return with_midpoints.filter(F.col("midpoint") < F.col("quota"))


def _seeded_hash(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def _normalization_constant(
    size_histogram: Mapping[int, int], exponent: float
) -> float:
    return math.fsum(
        n_sources * tokens**exponent for tokens, n_sources in size_histogram.items()
    )


def _find_min_exponent(predicate: Callable[[float], bool]) -> float:
    """Bisect for the smallest exponent that satisfies a monotonic predicate. Return 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_ITERATIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
