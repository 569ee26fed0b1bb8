"""Unit tests for the array operations that run inside executor tasks. No Spark session is needed."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweave.llm import parcels
from tallyweave.llm.anchors import AnchoredSuffixes
from tallyweave.llm.arrays import factorize
from tallyweave.llm.hashing import BASES, rabin_karp, mix64
from tallyweave.llm.parcels import RecordBuckets, Records
from tallyweave.llm.suffix_sorting import SuffixArray, multikey_quicksort
from tallyweave.llm.words import PLAIN_WORD_PATTERN, Words
from tests.llm import brute_force

thorough_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
short_token_lists = st.lists(st.integers(1, 3), max_size=40)


@thorough_settings
@given(st.lists(st.none() | st.text("aZÉ9_ \t\n\x0b\x1c\x00\u00a0𝄞"), max_size=5))
def test_tokenization_matches_reference(texts):
    column = pa.array(texts, pa.string())
    whitespace_words = Words(column)
    normalized_words = Words(column, PLAIN_WORD_PATTERN, lower=True)
    for reference_tokenizer, words in [
        (brute_force.spaced_words, whitespace_words),
        (brute_force.plain_words, normalized_words),
    ]:
        actual = [word.decode() for word in words.strings().to_pylist()]
        assert [
            tuple(actual[start:end])
            for start, end in zip(words.offsets, words.offsets[1:])
        ] == list(map(reference_tokenizer, texts))


def test_word_hashes_match_only_for_equal_words_of_any_length():
    distinct_words = [
        f"{'a' * length}{last_char}" for length in range(80) for last_char in "b\x00"
    ]
    hashes = (
        Words(pa.array([" ".join(distinct_words), "\n".join(distinct_words)]))
        .hashes()
        .reshape(2, -1)
    )
    assert (hashes[0] == hashes[1]).all() and len(set(hashes[0])) == len(distinct_words)


@thorough_settings
@given(short_token_lists, st.integers(1, 6))
def test_rolling_hash_is_position_independent(tokens, width):
    windows = brute_force.sliding_windows(tuple(tokens), width)
    starts = np.arange(len(windows))
    hashes = rabin_karp(
        mix64(np.array(tokens, int)), starts, starts + width, BASES[0]
    ).tolist()
    assert len(set(hashes)) == len(set(windows)) == len(set(zip(hashes, windows)))


@thorough_settings
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 2**64 - 1])] * 3)))
def test_multikey_quicksort_sorts_lexicographically(rows):
    order = multikey_quicksort(np.array(rows, np.uint64).reshape(-1, 3))
    assert sorted(order) == list(range(len(rows))) and [
        rows[index] for index in order
    ] == sorted(rows)


@thorough_settings
@given(
    st.lists(st.integers(0, 3), max_size=60),
    short_token_lists.filter(len),
    st.integers(1, 5),
)
def test_suffix_array_finds_all_maximal_matches(doc_tokens, item_tokens, window):
    min_length = min(window, len(item_tokens))
    starts = np.arange(len(item_tokens) - min_length + 1) + 1
    index = SuffixArray(np.array([0, *doc_tokens, 0]), depth=len(item_tokens))
    actual = index.maximal_matches(
        np.array([-1, *item_tokens, -1]), starts, np.full(len(starts), min_length)
    ) - [1, 1, 0]
    assert sorted(map(tuple, actual.tolist())) == brute_force.maximal_matches(
        tuple(doc_tokens), tuple(item_tokens), window
    )


@thorough_settings
@given(
    st.text("ab", min_size=1, max_size=60),
    st.lists(st.text("abc", max_size=30), min_size=4, max_size=4),
)
def test_duplicate_substrings_share_anchor_regardless_of_context(substring, contexts):
    layout = AnchoredSuffixes(len(substring))
    texts = [
        contexts[0] + substring + contexts[1],
        contexts[2] + substring + contexts[3],
    ]
    anchors, keys = layout.core_hashes(
        pa.table({"doc_id": [0, 2], "edition": [0, 0], "text": texts})
    )
    anchors_by_doc = {0: set(), 2: set()}
    for doc_id, position, (fingerprint,), key in zip(
        anchors.doc_id, anchors.place, anchors.payload, keys
    ):
        if 0 <= (offset := position - len(contexts[doc_id])) <= layout.reach:
            anchors_by_doc[doc_id].add((offset, fingerprint, key))
    assert anchors_by_doc[0] & anchors_by_doc[2]


def test_record_routing_is_independent_of_input_order():
    indices = np.arange(500)
    buckets = RecordBuckets(100_000)
    records = Records(indices // 7, indices % 2, indices, mix64(indices)[:, None])
    for send in (buckets.send_settled, buckets.send_by_document):
        forward, backward = (
            send(records.take(order)).select(["address", "size"])
            for order in (indices, indices[::-1])
        )
        assert forward == backward


@thorough_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1), st.integers(0, 3))
def test_record_packing_round_trips(doc_ids, width):
    indices = np.arange(len(doc_ids))
    records = Records(
        np.array(doc_ids), -indices, indices, mix64(indices[:, None] + np.arange(width))
    )
    unpacked, buckets = parcels._unpack_with_buckets(
        RecordBuckets(3).send(records, indices)
    )
    assert (buckets == unpacked.place % 3).all()
    assert all(map(np.array_equal, unpacked.take(np.argsort(unpacked.place)), records))


@thorough_settings
@given(st.lists(st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1)))
def test_factorize_assigns_codes_in_order_of_first_appearance(values):
    distinct_values = list(dict.fromkeys(values))
    assert factorize(np.array(values, np.int64)).tolist() == list(
        map(distinct_values.index, values)
    )
