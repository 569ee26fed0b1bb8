"""Logistic context mixing: estimate the cost in bits of a byte, given the preceding bytes.

A *step* is a distinct (context, byte) pair. It has a *context* (a hash of the word prefix), its *recent* bytes
(ending with the byte itself) and a *weight* (its frequency in the training data). Each of its eight bits is predicted

- from the exact counts of its context, which are stored in a Spark table and grow with the corpus, and
- from the last 1 to ORDERS bytes, whose counts share one fixed-size hash table.

A gate selects a weight set based on the exact context's count, the predictions are summed as log-odds, and an adaptive
probability map (APM) refines the sum. The weights and APM are trained online on all steps: each shard processes its
steps in mini-batches, predicting each batch before updating on it, and the shards' parameters are averaged.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.arrays import factorize, mark_run_starts
from tallyweave.llm.blocks import (
    Arrays,
    Blocks,
    BlockEntries,
    Occurrences,
    build_block_entries,
)
from tallyweave.llm.hashing import mix64
from tallyweave.llm.parcels import PARCEL_SCHEMA, RecordBuckets, Records

# Maps pieces to their distinct steps, as rows of (context, recent bytes), and the occurrences of those steps.
StepEncoder = Callable[[pa.Array], tuple[np.ndarray, Occurrences]]

ORDERS = 4
TABLE_SLOTS = 2**21
BATCHES_PER_SHARD = 200
LEARNING_RATE = 0.08

_PRIOR = np.float32(0.05)
_NUM_INPUTS = 2 * (ORDERS + 1)
_NUM_CONFIDENCE_LEVELS = 12
_NUM_GATES = 4 * _NUM_CONFIDENCE_LEVELS
# The APM has a knot at each integer log-odds value from -_LAST_KNOT to _LAST_KNOT.
_LAST_KNOT = 12
_NUM_KNOTS = 2 * _LAST_KNOT + 2
_STEP_BATCH_SIZE = 2_048


class _BitBatch(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    values: np.ndarray
    weights: np.ndarray


def compute_step_costs(
    pieces: Blocks, encode_steps: StepEncoder, shards: int
) -> DataFrame:
    """Train on blocks of ``piece`` and ``weight``, and return parcels that route each step's cost back to its block.

    The model depends on the pieces with nonzero weight and on the number of ``shards``, but not on block boundaries.
    """
    block_buckets = pieces.buckets
    shard_buckets = RecordBuckets(shards)

    def route_steps(
        block_id: int, arrays: Arrays, buckets: RecordBuckets, min_weight: int
    ) -> pa.Table:
        steps, occurrences = encode_steps(arrays["piece"])
        weights = occurrences.per_slot(arrays["weight"].to_numpy())
        entries = build_block_entries(block_id, weights, steps).take(
            weights >= min_weight
        )
        return buckets.send(entries, entries.payload[:, 0])

    def count_recent_bytes(_block_id: int, arrays: Arrays) -> pa.Table:
        steps, occurrences = encode_steps(arrays["piece"])
        recent, inverse = np.unique(steps[:, 1].view(np.int64), return_inverse=True)
        counts = np.bincount(
            inverse, occurrences.per_slot(arrays["weight"].to_numpy() > 0)
        ).astype(np.int64)
        return pa.table({"recent": recent, "count": counts})

    short_contexts = pieces.visit(count_recent_bytes, "recent long, count long")
    broadcast_counts = short_contexts.sparkSession.sparkContext.broadcast(
        _count_hashed_contexts(short_contexts)
    )

    def train_shard(_shard_id: int, records: Records) -> Iterator[pa.Table]:
        shard = _Shard(BlockEntries(*records), broadcast_counts.value)
        mixer = _Mixer()
        order = np.argsort(mix64(shard.contexts + shard.recent))
        for batch in filter(len, np.array_split(order, BATCHES_PER_SHARD)):
            mixer.learn(shard.bits(batch, leave_out=True))
        counts = np.repeat(mixer.seen, mixer.parameters.shape[1])
        yield pa.table(
            {
                "cell": np.arange(len(counts)),
                "value": mixer.parameters.ravel(),
                "evidence": counts,
            }
        )

    training_steps = pieces.visit(
        partial(route_steps, buckets=shard_buckets, min_weight=1), PARCEL_SCHEMA
    )
    shard_params = shard_buckets.receive(
        training_steps, train_shard, "cell long, value float, evidence long"
    )
    weighted_mean = F.sum(F.col("value").cast("double") * F.col("evidence")) / F.sum(
        "evidence"
    )
    mean_params = (
        shard_params.filter(F.col("evidence") > 0)
        .groupBy("cell")
        .agg(weighted_mean.alias("value"))
        .toArrow()
    )
    model = _Mixer()
    model.parameters.flat[mean_params["cell"].to_numpy()] = mean_params[
        "value"
    ].to_numpy()

    def score_shard(_shard_id: int, records: Records) -> Iterator[pa.Table]:
        entries = BlockEntries(*records)
        shard = _Shard(entries, broadcast_counts.value)
        batches = np.array_split(
            np.arange(len(shard.recent)),
            math.ceil(len(shard.recent) / _STEP_BATCH_SIZE),
        )
        costs = np.concatenate(
            [
                model.cost(shard.bits(batch)).reshape(-1, 8).sum(axis=1)
                for batch in batches
            ]
        )
        packed_costs = costs.astype(float).view(np.uint64)
        yield entries._replace(
            payload=packed_costs[shard.step_of_entry, None]
        ).sent_back(block_buckets)

    by_context = RecordBuckets(block_buckets.count)
    return by_context.receive(
        pieces.visit(
            partial(route_steps, buckets=by_context, min_weight=0), PARCEL_SCHEMA
        ),
        score_shard,
    )


def _count_hashed_contexts(short_contexts: DataFrame) -> np.ndarray:
    """Count the zero and one bits that follow each short context.

    Each word is counted once regardless of its frequency. Short contexts matter when the exact context is unseen, and
    unseen words resemble rare words more than frequent ones.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * TABLE_SLOTS, np.int64)
        for batch in batches:
            recent = batch["recent"].to_numpy()
            cells = 2 * _compute_slots(recent) + _unpack_bits(recent)
            np.add.at(
                counts,
                cells.ravel(),
                np.broadcast_to(
                    batch["count"].to_numpy()[:, None], cells.shape
                ).ravel(),
            )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_cells.astype(np.int32), "count": counts[nonzero_cells]}
        )

    context_counts = short_contexts.groupBy("recent").agg(F.sum("count").alias("count"))
    partial_counts = context_counts.mapInArrow(count_partition, "cell int, count long")
    cells = (
        partial_counts.groupBy("cell")
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    table = np.zeros((TABLE_SLOTS, 2), np.float32)
    table.flat[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    return table


def _unpack_bits(recent: np.ndarray) -> np.ndarray:
    return (recent[:, None] >> np.arange(7, -1, -1)) & 1


def _compute_slots(recent: np.ndarray) -> np.ndarray:
    """Return table slots by order, step and bit. A context's slots are contiguous, indexed by the byte's bit prefix."""
    bit_prefixes = (recent[:, None] & 0xFF | 0x100) >> np.arange(8, 0, -1)
    markers = 256 ** np.arange(1, ORDERS + 1)[:, None]
    contexts = mix64((recent >> 8) % markers + markers).view(np.int64)
    return (contexts[:, :, None] + bit_prefixes) & (TABLE_SLOTS - 1)


class _Shard:
    """The distinct steps in a set of entries, which must include every step for each of their contexts."""

    def __init__(self, entries: BlockEntries, table: np.ndarray):
        contexts, recent = entries.payload.view(np.int64).T
        keys = factorize(contexts).astype(np.int64) << 8 | recent & 0xFF
        keys, first_rows, self.step_of_entry = np.unique(
            keys, return_index=True, return_inverse=True
        )
        self.contexts = contexts[first_rows]
        self.recent = recent[first_rows]
        self._table = table
        self._weights = np.bincount(self.step_of_entry, entries.weight).astype(np.int64)
        # Column k holds the total weight of the steps that share this step's context and first k bits.
        self._agreeing = np.empty((len(keys), 9), np.int64)
        for k in range(9):
            is_start = mark_run_starts(keys >> (8 - k))
            self._agreeing[:, k] = np.add.reduceat(
                self._weights, np.flatnonzero(is_start)
            )[np.cumsum(is_start) - 1]

    def bits(self, rows: np.ndarray, leave_out: bool = False) -> _BitBatch:
        """Build per-bit mixer inputs for the given steps. With ``leave_out``, use leave-one-out counts."""
        recent = self.recent[rows]
        weights = self._weights[rows]
        prefix_counts = self._agreeing[rows]
        values = _unpack_bits(recent)
        slots = _compute_slots(recent)
        matches, mismatches = (
            np.empty((ORDERS + 1, len(rows), 8), np.float32) for _ in range(2)
        )
        matches[0], mismatches[0] = (
            prefix_counts[:, 1:] - leave_out,
            prefix_counts[:, :-1] - prefix_counts[:, 1:],
        )
        matches[1:], mismatches[1:] = self._table.take(
            2 * slots + values
        ), self._table.take(2 * slots + 1 - values)
        if leave_out:
            matches[1:] -= (weights == 1)[:, None]

        totals = matches + mismatches
        signs = (2 * values - 1).astype(np.float32)
        log_odds = np.log((matches + _PRIOR) / (mismatches + _PRIOR))
        margin = (matches - mismatches) / (totals + 1)
        inputs = (np.concatenate([log_odds, margin]) * signs).reshape(_NUM_INPUTS, -1)
        confidence = np.minimum(np.frexp(totals[0])[1], _NUM_CONFIDENCE_LEVELS - 1)
        is_deterministic = np.minimum(matches[0], mismatches[0]) == 0
        is_word_start = (recent >> 8 & 0xFF == ord(" "))[:, None]
        gates = 4 * confidence + 2 * is_deterministic + is_word_start
        return _BitBatch(inputs, gates.ravel(), values.ravel(), np.repeat(weights, 8))


class _Mixer:
    """Gated logistic mixer. Each gate stores its input weights, followed by the APM correction at each knot."""

    def __init__(self):
        self.parameters = np.zeros((_NUM_GATES, _NUM_INPUTS + _NUM_KNOTS), np.float32)
        exact_weight = 1 - 0.6 ** (np.arange(_NUM_GATES) // 4)
        self.parameters[:, 0], self.parameters[:, 1 : ORDERS + 1] = (
            exact_weight,
            ((1 - exact_weight) / ORDERS)[:, None],
        )
        self.seen = np.zeros(_NUM_GATES, np.int64)
        self._squares = np.full(self.parameters.shape, 0.01)

    def cost(self, bits: _BitBatch) -> np.ndarray:
        """Return the base-2 log loss of each bit."""
        log_odds = self._predict(bits)[0]
        return (
            np.logaddexp(0, np.where(bits.values, -log_odds, log_odds)) / math.log(2)
        ).astype(np.float32)

    def learn(self, bits: _BitBatch) -> None:
        """Apply one AdaGrad update to minimize the mean cost per gate."""
        log_odds, knots, fraction = self._predict(bits)
        errors = (bits.values - (1 + np.tanh(log_odds / 2)) / 2) * bits.weights
        size = self.parameters.size
        gradient = np.bincount(knots, errors * (1 - fraction), size) + np.bincount(
            knots + 1, errors * fraction, size
        )
        gradient = gradient.reshape(self.parameters.shape)
        for index, values in enumerate(bits.inputs):
            gradient[:, index] = np.bincount(bits.gates, errors * values, _NUM_GATES)
        # Dampen the update for gates with few samples in the batch.
        count = np.bincount(bits.gates, minlength=_NUM_GATES)
        gradient *= (
            count
            / (count + 32)
            / np.maximum(np.bincount(bits.gates, bits.weights, _NUM_GATES), 1)
        )[:, None]
        self._squares += gradient**2
        self.parameters += LEARNING_RATE * gradient / np.sqrt(self._squares)
        self.seen += count

    def _predict(self, bits: _BitBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the refined log-odds of a 1 bit, the index of the lower APM knot, and the interpolation fraction."""
        mixed = np.einsum(
            "ib,bi->b",
            bits.inputs,
            self.parameters[:, :_NUM_INPUTS].take(bits.gates, axis=0),
        )
        fraction, lower_knot = np.modf(
            np.clip(mixed, -_LAST_KNOT, _LAST_KNOT) + _LAST_KNOT
        )
        knots = (
            bits.gates * self.parameters.shape[1]
            + _NUM_INPUTS
            + lower_knot.astype(np.int64)
        )
        correction = (
            self.parameters.take(knots) * (1 - fraction)
            + self.parameters.take(knots + 1) * fraction
        )
        return mixed + correction, knots, fraction
