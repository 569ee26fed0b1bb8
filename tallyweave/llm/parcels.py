"""Shuffle small per-word or per-suffix records without the overhead of one Spark row per record.

Each task packs its records for a bucket into one compressed row, called a *parcel*, and Spark groups the parcels by
bucket. This reduces a window's hash and source location from about 40 bytes to 10. Callers derive the bucket count
from their input size, so that each bucket fits in memory at any scale.
"""

import math
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyweave.llm.arrays import sizes_to_offsets, mark_run_starts
from tallyweave.llm.hashing import mix64

PARCEL_SCHEMA = "address long, size long, width long, origins binary, payload binary"
IS_RESOLVED = "address < 0"

# Above this bucket count, each parcel would hold too few records, so a two-stage shuffle is used.
MAX_FAN_OUT = 4_096

# Sentinel width for variable-length byte string payloads.
_STRING_PAYLOAD_WIDTH = -1

# Positions are always below this limit, which leaves their upper 32 bits free to store a distance.
MAX_POSITIONS_PER_TEXT = 2**32


class Records(NamedTuple):
    """A columnar batch of text positions, each with a payload: a row of a 64-bit integer matrix, or a byte string."""

    doc_id: np.ndarray
    edition: np.ndarray
    place: np.ndarray
    payload: np.ndarray | pa.Array

    def take(self, rows: np.ndarray) -> "Records":
        """Select records by boolean mask or row indices."""
        rows = np.flatnonzero(rows) if rows.dtype == bool else rows
        return self._make(
            (
                field.take(rows)
                if isinstance(field, pa.Array)
                else field.take(rows, axis=0)
            )
            for field in self
        )

    def bare(self) -> "Records":
        """Return the records with an empty payload."""
        return self._replace(payload=np.empty((len(self.place), 0), np.uint64))

    def with_distances(self, distances: np.ndarray) -> "Records":
        """Pack each record's distance to a related position in the same text into the upper bits of ``place``."""
        return self._replace(place=self.place + distances * MAX_POSITIONS_PER_TEXT)

    def without_distances(self) -> tuple["Records", np.ndarray]:
        """Invert :meth:`with_distances`, returning the records and their distances (0 where none was packed)."""
        distances, positions = np.divmod(self.place, MAX_POSITIONS_PER_TEXT)
        return self._replace(place=positions), distances


# Maps records to two masks: those already resolved, and those that must be forwarded to their bucket.
RecordMarker = Callable[[Records], tuple[np.ndarray, np.ndarray]]


def build_records(
    block: pa.Table, rows: np.ndarray, positions: np.ndarray, payload: np.ndarray
) -> Records:
    """Build records for positions in the given rows of a block of texts."""
    return Records(
        block["doc_id"].to_numpy()[rows],
        block["edition"].to_numpy()[rows],
        positions,
        payload,
    )


class RecordBuckets:
    """Partitions records into ``count`` buckets. Resolved records pass through the same shuffle in separate groups."""

    def __init__(self, count: int):
        self.count = count
        self._per_relay = math.isqrt(count) if count > MAX_FAN_OUT else 1

    def send(self, records: Records, keys: np.ndarray) -> pa.Table:
        """Pack records into parcels, routing each record to bucket ``key % count``."""
        buckets = (keys % self.count).astype(np.int64)
        if self._per_relay == 1:
            return _pack_records(records, buckets, buckets)
        return _pack_records(
            records,
            buckets,
            buckets - buckets % self._per_relay + _salt(records) % self._per_relay,
        )

    def send_by_document(self, records: Records) -> pa.Table:
        """Pack records into parcels, routing all records of a document to the same bucket."""
        return self.send(
            records, mix64(records.doc_id) ^ records.edition.astype(np.uint64)
        )

    def send_settled(self, records: Records) -> pa.Table:
        """Pack resolved records, which need no grouping with other records, into a single parcel."""
        bucket = np.full(len(records.place), -1 - _salt(records) % self.count)
        return _pack_records(records, bucket, bucket)

    def receive(
        self,
        parcels: DataFrame,
        reducer: Callable[[int, Records], Iterable[pa.Table]],
        schema: str = PARCEL_SCHEMA,
        settled: Callable[[Records], pa.Table] | None = None,
        on_the_way: RecordMarker | None = None,
    ) -> DataFrame:
        """Shuffle parcels, then apply ``reducer`` to each bucket's id and records, and ``settled`` to resolved records."""

        def process_group(group: pa.Table) -> pa.Table:
            bucket = group["address"][0].as_py()
            return (
                settled(unpack_records(group))
                if bucket < 0
                else pa.concat_tables(reducer(bucket, unpack_records(group)))
            )

        return (
            self.relayed(parcels, on_the_way)
            .groupBy("address")
            .applyInArrow(process_group, schema)
        )

    def relayed(
        self, parcels: DataFrame, on_the_way: RecordMarker | None = None
    ) -> DataFrame:
        """Apply the intermediate shuffle stage, if needed, so that each parcel's ``address`` is its final bucket.

        If ``on_the_way`` resolves records in this stage, a bucket receives a hot key once per intermediate group
        instead of once per sender, which reduces the count to roughly its square root.
        """

        def reroute_group(group: pa.Table) -> pa.Table:
            records, buckets = _unpack_with_buckets(group)
            if on_the_way is None or buckets[0] < 0:
                return _pack_records(records, buckets, buckets)
            is_resolved, should_forward = on_the_way(records)
            forwarded = _pack_records(
                records.take(should_forward),
                buckets[should_forward],
                buckets[should_forward],
            )
            return pa.concat_tables(
                [forwarded, self.send_settled(records.bare().take(is_resolved))]
            )

        return (
            parcels
            if self._per_relay == 1
            else parcels.groupBy("address").applyInArrow(reroute_group, PARCEL_SCHEMA)
        )


def unpack_records(parcels: pa.Table) -> Records:
    """Deserialize the records from parcels that share a payload type."""
    return _unpack_with_buckets(parcels)[0]


def _salt(records: Records) -> int:
    """Compute an order-independent salt for a batch of records.

    A retried task may receive its records in a different order and must still route them to the same address.
    """
    return int(mix64(records.doc_id.sum(keepdims=True) + records.place.sum())[0])


def _pack_records(
    records: Records, buckets: np.ndarray, addresses: np.ndarray
) -> pa.Table:
    """Serialize records into one row per address. Delta-encoded ids and byte planes help ``origins`` compress."""
    # Downcast where possible, since NumPy uses radix sort for small integer types.
    order = np.argsort(
        addresses.astype(np.int16 if addresses.max(initial=0) < 2**15 else np.int32),
        kind="stable",
    )
    records, bucket_offsets, addresses = (
        records.take(order),
        (buckets - addresses).take(order),
        addresses.take(order),
    )
    starts = np.flatnonzero(mark_run_starts(addresses))
    ends = np.append(starts, len(order))[1:]
    bounds = list(zip(starts.tolist(), ends.tolist()))

    id_deltas = np.diff(records.doc_id, prepend=0)
    id_deltas[starts] = records.doc_id[starts]
    planes = [
        _to_byte_planes(column)
        for column in (id_deltas, records.edition, records.place, bucket_offsets)
    ]
    header = bytes(map(len, planes))
    origins = np.ascontiguousarray(np.vstack(planes))
    width = (
        _STRING_PAYLOAD_WIDTH
        if isinstance(records.payload, pa.Array)
        else records.payload.shape[1]
    )
    return pa.table(
        {
            "address": addresses[starts].astype(np.int64),
            "size": ends - starts,
            "width": np.full(len(starts), width),
            "origins": pa.array(
                [header + _compress(origins[:, a:b].tobytes()) for a, b in bounds],
                pa.binary(),
            ),
            "payload": pa.array(
                [_serialize_payload(records.payload[a:b], width) for a, b in bounds],
                pa.binary(),
            ),
        }
    )


def _unpack_with_buckets(parcels: pa.Table) -> tuple[Records, np.ndarray]:
    """Deserialize parcels, returning the records and each record's bucket id."""
    offsets = sizes_to_offsets(parcels["size"].to_numpy()).tolist()
    columns = np.zeros((4, offsets[-1]), np.int64)
    payloads = []
    column_bytes = columns.view(np.uint8).reshape(*columns.shape, 8)
    for start, end, parcel in zip(offsets, offsets[1:], parcels.to_pylist()):
        header = parcel["origins"][: len(columns)]
        compressed = parcel["origins"][len(columns) :]
        planes = iter(
            np.frombuffer(_decompress(compressed), np.uint8).reshape(-1, end - start)
        )
        for column, n_planes in enumerate(header):
            for byte_index in range(n_planes):
                column_bytes[column, start:end, byte_index] = next(planes)
        np.cumsum(columns[0, start:end], out=columns[0, start:end])
        columns[-1, start:end] += parcel["address"]
        payloads.append(
            _deserialize_payload(parcel["payload"], end - start, parcel["width"])
        )
    if not payloads:
        return Records(*columns[:-1], None).bare(), columns[-1]
    concat = pa.concat_arrays if isinstance(payloads[0], pa.Array) else np.concatenate
    return Records(*columns[:-1], concat(payloads)), columns[-1]


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Split integers into byte planes, least significant first, dropping the all-zero high planes."""
    values = np.ascontiguousarray(values, np.int64).view(np.uint64)
    return (
        values.view(np.uint8)
        .reshape(-1, 8)
        .T[: math.ceil(int(values.max(initial=0)).bit_length() / 8)]
        .copy()
    )


def _serialize_payload(payload: np.ndarray | pa.Array, width: int) -> bytes:
    if width == _STRING_PAYLOAD_WIDTH:
        _, offsets_buffer, data = payload.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int32, len(payload) + 1, 4 * payload.offset
        )
        return _compress(
            np.diff(offsets).tobytes() + data[offsets[0] : offsets[-1]].to_pybytes()
        )
    # A single 64-bit value is usually a hash, which is incompressible.
    return _compress(payload.tobytes()) if width > 1 else payload.tobytes()


def _deserialize_payload(
    serialized: bytes, size: int, width: int
) -> np.ndarray | pa.Array:
    if width == _STRING_PAYLOAD_WIDTH:
        data = _decompress(serialized)
        offsets = sizes_to_offsets(np.frombuffer(data, np.int32, size)).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            size,
            [None, pa.py_buffer(offsets), pa.py_buffer(data[4 * size :])],
        )
    return np.frombuffer(
        _decompress(serialized) if width > 1 else serialized, np.uint64
    ).reshape(size, width)


def _compress(data: bytes) -> bytes:
    return len(data).to_bytes(4, "little") + pa.compress(data, "zstd", asbytes=True)


def _decompress(compressed: bytes) -> bytes:
    return pa.decompress(
        compressed[4:], int.from_bytes(compressed[:4], "little"), "zstd", asbytes=True
    )
