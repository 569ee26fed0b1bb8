"""Brute-force reference implementations of the operators in pure Python."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby


def lowercase_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def spaced_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall("[^ \t\n\x0b\x0c\r]+", text or ""))


def plain_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall("[0-9a-z\x80-\U0010ffff]+", lowercase_ascii(text)))


def sliding_windows(tokens, width: int) -> list:
    return [tokens[start : start + width] for start in range(len(tokens) - width + 1)]


def covered_positions(sequences: list[tuple], width: int) -> list[set[int]]:
    """For each (id, tokens), return the positions covered by a window that also occurs in a sequence with a smaller ID."""
    min_doc_id_by_window = {}
    for doc_id, tokens in sorted(row for row in sequences if row[0] is not None):
        for window in sliding_windows(tokens, width):
            min_doc_id_by_window.setdefault(window, doc_id)
    return [
        {
            start + offset
            for start, window in enumerate(sliding_windows(tokens, width))
            if doc_id is not None and min_doc_id_by_window[window] < doc_id
            for offset in range(width)
        }
        for doc_id, tokens in sequences
    ]


def as_spans(places: set[int]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for _, run in groupby(enumerate(sorted(places)), lambda pair: pair[1] - pair[0])
    )
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def jaccard_links(rows: list[tuple], width: int, threshold: str) -> dict[tuple, tuple]:
    """Return the shingle count, similarity graph degree and connected component ID of each distinct (id, text)."""
    shingles = {}
    for doc_id, text in rows:
        words = spaced_words(lowercase_ascii(text))
        shingles[doc_id, text] = (
            set(sliding_windows(words, min(width, len(words)))) if words else set()
        )
    components = {row: {row} for row in shingles}
    degrees = Counter()
    for left, right in combinations(
        [row for row in shingles if row[0] is not None and shingles[row]], 2
    ):
        if Fraction(
            len(shingles[left] & shingles[right]), len(shingles[left] | shingles[right])
        ) >= Fraction(threshold):
            degrees.update([left, right])
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        row: (
            len(shingles[row]),
            degrees[row],
            min(doc_id for doc_id, _ in components[row]),
        )
        for row in shingles
    }


def maximal_matches(
    doc_tokens: tuple, item_tokens: tuple, window: int
) -> list[tuple[int, int, int]]:
    """Return (document start, item start, length) for each match that cannot be extended."""
    matches = []
    for doc_start in range(len(doc_tokens)):
        for item_start in range(len(item_tokens)):
            if doc_tokens[doc_start] == item_tokens[item_start] and not (
                doc_start
                and item_start
                and doc_tokens[doc_start - 1] == item_tokens[item_start - 1]
            ):
                pairs = list(zip(doc_tokens[doc_start:], item_tokens[item_start:]))
                length = next(
                    (offset for offset, (a, b) in enumerate(pairs) if a != b),
                    len(pairs),
                )
                if length >= min(window, len(item_tokens)):
                    matches.append((doc_start, item_start, length))
    return matches
