"""Detect license notices with a positional index of their rarest words, using only built-in Spark functions.

A first pass computes the document frequency of each word in the notices. Each notice is then indexed by its two
mandatory words with the highest inverse document frequency (IDF). Wherever a document contains an indexed word, the
postings give a candidate start position. Only positions supported by both of a notice's indexed words are verified.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm.words import (
    PLAIN_WORD_PATTERN,
    evaluate_once,
    lower_ascii,
    total,
    extract_words,
)

INDEXED_WORDS = 2


@dataclass(frozen=True)
class Notice:
    """A notice template for the license ``label``. Key phrases in square brackets are mandatory."""

    label: str
    wording: str

    def words(self) -> list[tuple[str, bool]]:
        """Return ``(word, is_mandatory)`` pairs in text order."""
        parts = re.split(r"[\[\]]", self.wording.encode().lower().decode())
        return [
            (word, index % 2 == 1)
            for index, part in enumerate(parts)
            for word in re.findall(PLAIN_WORD_PATTERN, part)
        ]


# Short phrases that identify the three most common licenses.
BASE_NOTICES = (
    Notice("mit", "[under the MIT license]"),
    Notice("apache-2", "[Apache License, Version 2]"),
    Notice("cc-by-nc", "[CC BY-NC]"),
)

# Names, SPDX tags and opening words of widely used licenses.
NOTICES = (
    *BASE_NOTICES,
    Notice("mit", "[SPDX-License-Identifier: MIT]"),
    Notice(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software",
    ),
    Notice("apache-2", "[SPDX-License-Identifier: Apache-2].0"),
    Notice("gpl-2", "under the [GNU General Public License, version 2]"),
    Notice(
        "gpl-2",
        "[GNU General Public License] as published by the Free Software Foundation; either [version 2]",
    ),
    Notice("gpl-3", "under the [GNU General Public License, version 3]"),
    Notice(
        "gpl-3",
        "[GNU General Public License] as published by the Free Software Foundation, either [version 3]",
    ),
    Notice("lgpl", "the [GNU Lesser General Public License]"),
    Notice("agpl", "the [GNU Affero General Public License]"),
    Notice("mpl-2", "subject to the terms of the [Mozilla Public License], v. [2].0"),
    Notice(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are permitted",
    ),
    Notice(
        "isc",
        "[Permission to use, copy, modify], and/or [distribute this software for any purpose]",
    ),
    Notice(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Notice("cc-by", "[CC BY 4.0]"),
    Notice("cc-by-sa", "[CC BY-SA]"),
    Notice("cc0", "[CC0 1.0] Universal"),
    Notice("proprietary", "[All rights reserved]"),
)

_TERMS_SCHEMA = (
    "array<struct<word: string, offset: int, mandatory: boolean, idf: double>>"
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, min_score: float = 0.5
) -> DataFrame:
    """Find every position in each row's ``text`` where a notice's key phrases occur at their expected offsets.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. Adds or replaces the
    struct column ``licenses``, which holds ``n_words`` and ``matches``, sorted by start and notice. Each match has:

    - ``start``: the zero-based position of the notice's first mandatory word;
    - ``notice`` and ``label``: the notice's index in ``notices`` and its license label;
    - ``score``: the matched fraction of the notice's total IDF, at least ``min_score``; 1 for a verbatim copy.

    Matches may overlap. Null texts are treated as empty. Duplicate rows each count toward document frequencies.
    """
    tokenized_notices = [notice.words() for notice in notices]
    if not tokenized_notices or not all(
        any(is_mandatory for _, is_mandatory in tokens) for tokens in tokenized_notices
    ):
        raise ValueError(
            "there must be notices, each with a key phrase in square brackets"
        )
    idf = _compute_idf(
        docs, {word for tokens in tokenized_notices for word, _ in tokens}
    )
    terms_by_notice = [
        [
            {
                "word": word,
                "offset": offset,
                "mandatory": is_mandatory,
                "idf": idf[word],
            }
            for offset, (word, is_mandatory) in enumerate(tokens)
        ]
        for tokens in tokenized_notices
    ]
    terms_literal = _nested_literal(terms_by_notice, f"array<{_TERMS_SCHEMA}>")
    labels = F.lit([notice.label for notice in notices])

    def scan_words(words: Column) -> Column:
        def build_match(candidate: Column) -> Column:
            notice_id = F.pmod(candidate, F.lit(len(notices))).cast("int")
            notice_start = F.floor(candidate / len(notices)).cast("int")
            start, score = _verify_candidate(
                words, notice_start, terms_literal[notice_id]
            )
            fields = {
                "start": start,
                "notice": notice_id,
                "label": labels[notice_id],
                "score": score,
            }
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        matches = F.filter(
            F.transform(_find_candidates(words, terms_by_notice), build_match),
            lambda match: match["score"] >= min_score,
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.sort_array(matches).alias("matches"),
        )

    return docs.withColumn("licenses", evaluate_once(_words(), scan_words))


def _words() -> Column:
    return extract_words(lower_ascii(F.col("text")), PLAIN_WORD_PATTERN)


def _compute_idf(docs: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute each word's smoothed IDF. An empty-string sentinel added to every document gives the document count."""
    doc_terms = F.array_distinct(
        F.filter(_words(), lambda word: word.isin(sorted(vocabulary)))
    )
    doc_frequencies = dict(
        docs.select(F.explode(F.array_append(doc_terms, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: math.log1p(
            (doc_frequencies.get("", 0) + 1) / (doc_frequencies.get(word, 0) + 1)
        )
        for word in vocabulary
    }


def _find_candidates(words: Column, terms_by_notice: list[list[dict]]) -> Column:
    """Return positions where all of a notice's indexed words match, as ``notice_start * num_notices + notice_id``."""
    postings = [defaultdict(list) for _ in range(INDEXED_WORDS)]
    for notice_id, terms in enumerate(terms_by_notice):
        rarest_terms = sorted(
            (term for term in terms if term["mandatory"]), key=lambda term: -term["idf"]
        )
        for index, term in zip(postings, rarest_terms * INDEXED_WORDS):
            index[term["word"]].append(
                notice_id - term["offset"] * len(terms_by_notice)
            )

    def lookup_candidates(positions: Column, index: dict[str, list[int]]) -> Column:
        def lookup_position(position: Column) -> Column:
            entries = F.coalesce(
                _nested_literal(index, "map<string, array<long>>")[words[position]],
                F.array(),
            )
            return F.transform(
                entries,
                lambda entry: entry + position.cast("long") * len(terms_by_notice),
            )

        return F.flatten(F.transform(positions, lookup_position))

    indexed_words = sorted({word for index in postings for word in index})
    indexed_positions = F.array_compact(
        F.transform(
            words, lambda word, position: F.when(word.isin(indexed_words), position)
        )
    )
    return evaluate_once(
        indexed_positions,
        lambda positions: reduce(
            F.array_intersect,
            (lookup_candidates(positions, index) for index in postings),
        ),
    )


def _verify_candidate(
    words: Column, notice_start: Column, terms: Column
) -> tuple[Column, Column]:
    """Return the position of a candidate's first key phrase and its score, which is null if a key phrase is missing."""

    def term_matches(term: Column) -> Column:
        return F.get(words, notice_start + term["offset"]).eqNullSafe(term["word"])

    mandatory_terms = F.filter(terms, lambda term: term["mandatory"])
    score = total(F.filter(terms, term_matches)["idf"], "double") / total(
        terms["idf"], "double"
    )
    return (notice_start + mandatory_terms[0]["offset"]).cast("long"), F.when(
        F.forall(mandatory_terms, term_matches), score
    )


def _nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from JSON, which Spark parses once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
