"""Rows stored in numbered blocks, so that corpus-wide values can be joined back without a row per occurrence.

Each block dictionary-encodes its items, giving each distinct item a numbered *slot*. Only these *entries* are shuffled
to their item's bucket and returned with its values. Even the most frequent item therefore has only one entry per
block, and no table is broadcast.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.arrays import split_by_weight
from tallyweave.llm.parcels import RecordBuckets, Records, unpack_records
from tallyweave.operators.ordered import materialize_with_row_numbers

Arrays = dict[str, pa.Array]


class BlockEntries(NamedTuple):
    """A view of records that represent block items rather than text positions."""

    slot: np.ndarray
    block: np.ndarray
    weight: np.ndarray
    payload: np.ndarray | pa.Array

    def records(self) -> Records:
        """Convert the entries to ``Records`` for shuffling."""
        return Records(*self)

    def sent_back(self, block_buckets: RecordBuckets) -> pa.Table:
        """Pack the entries into parcels that route each one back to its source block."""
        return block_buckets.send(self.records(), self.block)

    def by_slot(self, values: np.ndarray) -> np.ndarray:
        """Scatter one block's per-entry values into an array indexed by slot, with 0 for slots without an entry."""
        slot_values = np.zeros(self.slot.max(initial=-1) + 1, values.dtype)
        slot_values[self.slot] = values
        return slot_values


def build_block_entries(
    block_id: int, weights: np.ndarray, payload: np.ndarray | pa.Array
) -> Records:
    """Build a block's entries from the weight and payload of each slot."""
    return BlockEntries(
        np.arange(len(weights)), np.full(len(weights), block_id), weights, payload
    ).records()


class Occurrences(NamedTuple):
    """The row index and slot of each item occurrence in a block."""

    rows: np.ndarray
    slots: np.ndarray

    def per_slot(self, row_values: np.ndarray) -> np.ndarray:
        """Sum per-row integer values over the occurrences of each item."""
        return np.bincount(self.slots, row_values.astype(float)[self.rows]).astype(
            np.int64
        )


def as_arrays(rows: pa.Table) -> Arrays:
    """Return a table's columns as contiguous arrays, keyed by name."""
    return {name: rows[name].combine_chunks() for name in rows.column_names}


class Blocks:
    """Blocks of consecutive rows with about ``size`` bytes of ``content_col``, stored as the arrays from ``encode``."""

    def __init__(
        self,
        rows: DataFrame,
        content_col: str,
        size: int,
        encode: Callable[[pa.Table], Arrays] = as_arrays,
    ):
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _rebatch(batches, content_col, size):
                yield pa.record_batch({"arrays": [_serialize(encode(block))]})

        self._stored, count = materialize_with_row_numbers(
            rows.mapInArrow(serialize_blocks, "arrays binary"), "block", first=0
        )
        self.buckets = RecordBuckets(max(1, count))

    def visit(self, func: Callable[[int, Arrays], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block's id and arrays."""

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, arrays in zip(batch["block"], batch["arrays"]):
                    yield from func(block_id.as_py(), _deserialize(arrays)).to_batches()

        return self._stored.mapInArrow(map_partition, schema)

    def revisit(
        self, parcel_dfs: list[DataFrame], func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup by block and apply ``func`` to the block's arrays and its entries from each of ``parcel_dfs``."""
        num_kinds = len(parcel_dfs)

        def process_cogroup(block: pa.Table, parcels: pa.Table) -> pa.Table:
            by_kind = (
                parcels.filter(pc.equal(parcels["kind"], kind))
                for kind in range(num_kinds)
            )
            return func(
                _deserialize(block["arrays"][0]),
                *(BlockEntries(*unpack_records(table)) for table in by_kind)
            )

        tagged_dfs = (
            self.buckets.relayed(df).withColumn("kind", F.lit(kind))
            for kind, df in enumerate(parcel_dfs)
        )
        grouped_parcels = reduce(DataFrame.union, tagged_dfs).groupBy("address")
        return (
            self._stored.groupBy("block")
            .cogroup(grouped_parcels)
            .applyInArrow(process_cogroup, schema)
        )


def _rebatch(
    batches: Iterator[pa.RecordBatch], content_col: str, size: int
) -> Iterator[pa.Table]:
    pending, pending_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch[content_col]).to_numpy() + 1
        for rows in split_by_weight(sizes, size // 8):
            pending.append(batch[rows])
            pending_bytes += int(sizes[rows].sum())
            if pending_bytes >= size:
                yield pa.Table.from_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def _serialize(arrays: Arrays) -> bytes:
    row = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, row.schema, options=options) as writer:
        writer.write_batch(row)
    return sink.getvalue().to_pybytes()


def _deserialize(serialized: pa.Scalar) -> Arrays:
    row = pa.ipc.open_stream(
        serialized.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {name: row[name].values for name in row.schema.names}
