"""Intersection sizes between the sets of two blocks, computed per fragment and then summed per pair."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.arrays import factorize

_MEMBER_COLUMNS = ["set", "size", "copies"]
_MEMBERS_TYPE = "array<struct<set: long, size: long, copies: long>>"
_MAX_CELLS_PER_BATCH = 2**20


def find_links_in_tiles(segments: DataFrame, threshold: Fraction) -> DataFrame:
    """Link the sets in each tile (a ``block`` and its ``partner``) whose Jaccard similarity meets ``threshold``.

    A segment holds the ``ranks`` of one ``set`` in one ``fragment``. Returns one row per tile and linked set, with
    the smallest set id in its connected component within the tile (``neighbour``) and the number of documents it
    is directly linked to (``links``).
    """

    def build_tile_links(partials: pa.Table) -> pa.Table:
        return _build_links(partials, threshold)

    tiled = segments.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    return (
        tiled.groupBy("low", "high", "fragment")
        .applyInArrow(
            _count_fragment_overlaps,
            f"low long, high long, left {_MEMBERS_TYPE}, right {_MEMBERS_TYPE}, counts binary",
        )
        .groupBy("low", "high")
        .applyInArrow(build_tile_links, "set long, neighbour long, links long")
    )


def _count_fragment_overlaps(segments: pa.Table) -> pa.Table:
    """Return one row with a fragment's overlap matrix, the product of the left and right incidence matrices."""
    low = segments["low"][0].as_py()
    high = segments["high"][0].as_py()
    blocks = segments["block"].to_numpy()
    is_left, is_right = blocks == low, blocks == high
    rows = pc.list_parent_indices(segments["ranks"]).to_numpy()
    columns = factorize(pc.list_flatten(segments["ranks"]).to_numpy())
    is_shared = np.bincount(columns) > 1
    rows = rows[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]

    counts = np.zeros((is_left.sum(), is_right.sum()), np.int32)
    batch_size = max(1, _MAX_CELLS_PER_BATCH // len(segments))
    for start in range(0, is_shared.sum(), batch_size):
        in_batch = (start <= columns) & (columns < start + batch_size)
        incidence = np.zeros(
            (len(segments), min(batch_size, is_shared.sum() - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        counts += (incidence[is_left] @ incidence[is_right].T).astype(np.int32)

    def collect_members(mask: np.ndarray) -> pa.Array:
        structs = pa.StructArray.from_arrays(
            [segments[name].to_numpy()[mask] for name in _MEMBER_COLUMNS],
            _MEMBER_COLUMNS,
        )
        return pa.ListArray.from_arrays([0, len(structs)], structs)

    members_by_side = {
        "left": collect_members(is_left),
        "right": collect_members(is_right),
    }
    return pa.table(
        {"low": [low], "high": [high], **members_by_side, "counts": [counts.tobytes()]}
    )


def _build_links(partials: pa.Table, threshold: Fraction) -> pa.Table:
    members = pa.concat_arrays(
        [pc.list_flatten(partials[side]).combine_chunks() for side in ("left", "right")]
    )
    set_ids, first_indices = np.unique(
        members.field("set").to_numpy(), return_index=True
    )
    sizes, copies = (
        members.field(name).to_numpy()[first_indices] for name in ("size", "copies")
    )

    overlaps = np.zeros((len(set_ids), len(set_ids)), np.int64)
    for left, right, counts in zip(
        partials["left"], partials["right"], partials["counts"]
    ):
        rows, columns = (
            np.searchsorted(set_ids, side.values.field("set").to_numpy())
            for side in (left, right)
        )
        overlaps[np.ix_(rows, columns)] += np.frombuffer(
            counts.as_py(), np.int32
        ).reshape(len(rows), len(columns))
    adjacency = (
        overlaps * threshold.denominator
        >= (sizes[:, None] + sizes - overlaps) * threshold.numerator
    )
    adjacency |= adjacency.T
    np.fill_diagonal(adjacency, False)

    has_link = adjacency.any(axis=1)
    neighbours = set_ids[_label_components(adjacency)]
    return pa.table(
        {
            "set": set_ids[has_link],
            "neighbour": neighbours[has_link],
            "links": (adjacency @ copies)[has_link],
        }
    )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
