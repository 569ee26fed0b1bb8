"""Find duplicate fingerprints across a corpus and report their positions per document.

Each block first resolves its own duplicates and shuffles only the first occurrence of each fingerprint. A passage
found in a third of all documents therefore reaches its bucket once per block, not once per document. When there are
enough blocks to require a two-stage shuffle, the intermediate stage deduplicates again. A window repeated within the
same text (an *echo*) bypasses the buckets and inherits the result of its first occurrence.

A second, independent hash selects the bucket. Fingerprints are only compared within a bucket, and bucket size is
constant, so the false positive probability stays near 2**-45 per fingerprint regardless of corpus size.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyweave.llm.arrays import (
    to_list_array,
    factorize,
    mark_first_in_group,
    min_by_group,
    mark_run_starts,
)
from tallyweave.llm.corpus import KEY_SCHEMA, Corpus, map_blocks
from tallyweave.llm.hashing import mix64
from tallyweave.llm.parcels import (
    PARCEL_SCHEMA,
    MAX_POSITIONS_PER_TEXT,
    RecordBuckets,
    RecordMarker,
    Records,
)
from tallyweave.llm.staging import with_deterministic_order

# Maps a block of texts to records with a fingerprint payload, plus each record's second hash (the bucket key).
FingerprintFunction = Callable[[pa.Table], tuple[Records, np.ndarray]]


def has_earlier_duplicate(records: Records) -> np.ndarray:
    """Return a mask of the records whose payload also appears in a record with a smaller ``doc_id``."""
    return records.doc_id > min_by_group(factorize(records.payload), records.doc_id)


def find_previously_seen_positions(
    corpus: Corpus, fingerprint_fn: FingerprintFunction
) -> DataFrame:
    """Return each document's positions whose fingerprint occurs under a smaller ``doc_id``, as sorted array ``found``."""

    def mark(records: Records) -> tuple[np.ndarray, np.ndarray]:
        is_duplicate = has_earlier_duplicate(records)
        return is_duplicate, ~is_duplicate

    return _find_marked_positions(corpus, fingerprint_fn, mark, leaves_echoes=True)


def find_duplicate_positions(
    corpus: Corpus, fingerprint_fn: FingerprintFunction
) -> DataFrame:
    """Return each document's positions whose fingerprint is not unique in the corpus, as sorted array ``found``."""

    def mark(records: Records) -> tuple[np.ndarray, np.ndarray]:
        group_ids = factorize(records.payload)
        return np.bincount(group_ids)[group_ids] > 1, mark_first_in_group(group_ids)

    return _find_marked_positions(corpus, fingerprint_fn, mark, leaves_echoes=False)


def _find_marked_positions(
    corpus: Corpus,
    fingerprint_fn: FingerprintFunction,
    mark: RecordMarker,
    *,
    leaves_echoes: bool,
) -> DataFrame:
    """Collect the positions flagged by ``mark`` for each document.

    ``mark`` returns two masks: the records to report, and those that represent their fingerprint outside the block.
    Set ``leaves_echoes`` if the second mask can select the same fingerprint more than once in one text.
    """
    buckets = RecordBuckets(corpus.blocks())

    def process_block(block: pa.Table) -> Iterator[pa.Table]:
        records, keys = fingerprint_fn(block)
        is_duplicate, is_candidate = mark(records)
        yield buckets.send_settled(records.bare().take(is_duplicate))
        candidates = records.take(is_candidate)
        keys = keys[is_candidate]
        if (
            leaves_echoes
            and (distances := _first_occurrence_distances(candidates)).any()
        ):
            yield buckets.send_settled(
                candidates.bare().with_distances(distances).take(distances > 0)
            )
            candidates = candidates.take(distances == 0)
            keys = keys[distances == 0]
        yield buckets.send(candidates, keys)

    def process_bucket(_bucket: int, records: Records) -> Iterator[pa.Table]:
        yield buckets.send_by_document(records.bare().take(mark(records)[0]))

    parcels = map_blocks(
        with_deterministic_order(corpus.numbered_texts()), process_block, PARCEL_SCHEMA
    )
    doc_parcels = buckets.receive(
        parcels, process_bucket, settled=buckets.send_by_document, on_the_way=mark
    )
    return buckets.receive(
        doc_parcels, _collect_positions_by_document, f"{KEY_SCHEMA}, found array<long>"
    )


def _first_occurrence_distances(records: Records) -> np.ndarray:
    """Return each record's distance from its fingerprint's first occurrence in the same text.

    Records must be sorted by position.
    """
    doc_keys = mix64(records.doc_id) ^ records.edition.astype(np.uint64)
    group_ids = factorize(records.payload[:, 0] ^ doc_keys)
    return records.place - records.place[mark_first_in_group(group_ids)][group_ids]


def _collect_positions_by_document(
    _bucket: int, records: Records
) -> Iterator[pa.Table]:
    records, distances = records.without_distances()
    order = np.lexsort((records.place, records.edition, records.doc_id))
    ordered = records.take(order)
    position_keys = (
        np.cumsum(mark_run_starts(ordered.doc_id, ordered.edition))
        * MAX_POSITIONS_PER_TEXT
        + ordered.place
    )
    # A repeat within a text counts only if its first occurrence was reported. All other records reference themselves.
    lookup_keys = position_keys - distances[order]
    is_reported = (
        position_keys[np.searchsorted(position_keys, lookup_keys)] == lookup_keys
    )
    doc_id, edition, positions, _ = ordered.take(
        is_reported & mark_run_starts(position_keys)
    )
    is_doc_start = mark_run_starts(doc_id, edition)
    yield pa.table(
        {
            "doc_id": doc_id[is_doc_start],
            "edition": edition[is_doc_start],
            "found": to_list_array(is_doc_start, positions),
        }
    )
