"""Small synthetic corpora for tests, including deliberate edge cases."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "É é ǅ İ \u212a",
    "a\x00b \x00",
    "名前\u00a0です 𝄞",
    "\n\nline\r\nline\x0b\x0c",
]

# Synthetic languages, each with its own syllables for generating words.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "the", "ing"],
    "bb": ["sch", "ung", "ei", "rz", "ö", "keit"],
    "cc": ["eau", "qué", "ou", "ç", "ment", "è"],
}


def generate_words(rng: random.Random, size: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(size)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1), "bb"
        )
    return words


def generate_corpus(seed: int, size: int = 160) -> list[tuple[int | None, str | None]]:
    """Generate exact and near duplicates, shared passages, repetitive and edge-case texts, and null, extreme and duplicate IDs."""
    rng = random.Random(seed)
    shared_passage = generate_words(rng, 70, "cc")
    word_lists = []
    for _ in range(size):
        draw = rng.random()
        if word_lists and draw < 0.5:
            words = apply_random_edits(
                rng, rng.choice(word_lists), rng.choice([0, 1, 1, 2, 3, 8])
            )
        elif draw < 0.7:
            words = (
                generate_words(rng, rng.randint(0, 9))
                + shared_passage[rng.randint(0, 9) :]
                + generate_words(rng, rng.randint(0, 9))
            )
        elif draw < 0.75:
            words = ["la", "lo"][: rng.randint(1, 2)] * rng.randint(1, 90)
        else:
            words = generate_words(rng, rng.choice([1, 2, 3, 12, 60, 150]))
        word_lists.append(words)
    long_word = "w" * 300
    texts = [rng.choice("   \n\t").join(words) for words in word_lists]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        texts[0].upper(),
        long_word,
        long_word,
        long_word + "x",
    ]
    rows = list(
        zip([-(2**63), 2**63 - 1, *rng.sample(range(-50, 10_000), len(texts))], texts)
    )
    return [
        *rows,
        *rows[:6],
        (rows[7][0], rows[9][1]),
        (None, rows[3][1]),
        (None, rows[3][1]),
        (None, None),
    ]


def make_dataframe(
    spark: SparkSession, rows: list[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame with the given columns, defaulting to ``doc_id`` and ``text``."""
    schema = pa.schema(columns or {"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)
