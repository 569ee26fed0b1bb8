"""Language identification with a string kernel.

Uses the presence-based blended spectrum kernel: the number of byte n-grams, up to a maximum length, that two texts
have in common, normalized so that self-similarity is 1. A one-vs-rest kernel ridge regression is fitted for each
language. The Nystroem approximation restricts the models to the span of a few landmark texts, so training only needs
sums that can be computed independently per partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyweave.llm.hashing import BASES, sliding_uint64_view
from tallyweave.llm.words import encode_utf8, text_or_empty
from tallyweave.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 15

_LETTER_PATTERN = r"\p{L}"
_TEXT_BATCH_SIZE = 64
# Inverse softmax temperature for the regression outputs. A margin of 0.3 makes a language about ten times as likely.
_SHARPNESS = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """The trained ``languages``, each with a ``weights`` column that is a linear combination of landmark features."""

    languages: tuple[str, ...]
    weights: np.ndarray


def train_language_model(
    docs: DataFrame, sample_size: int = 8_000, landmarks: int = 256, ridge: float = 0.1
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text`` on up to ``sample_size`` distinct texts, split evenly by language.

    Sampling is based on a hash of the text, so it is independent of row order and partitioning. Rows with no label or
    no letters are ignored. Each language needs a landmark, so if there are more languages than ``landmarks``, only
    the most frequent are used. If there are no usable rows, the model has no languages.
    """
    if not 1 <= landmarks <= sample_size:
        raise ValueError(
            "the landmarks are part of the sample, and there must be at least one"
        )
    labeled_docs = docs.select("lang", "text").filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN)
    )
    language_counts = labeled_docs.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text")).alias("texts")
    )
    top_language_counts = dict(
        language_counts.orderBy(F.desc("texts"), "lang").limit(landmarks).collect()
    )
    if not top_language_counts:
        return LanguageModel((), np.zeros((2**FEATURE_BITS, 0), np.float32))

    languages = tuple(sorted(top_language_counts))
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            _sample_per_language(
                labeled_docs, top_language_counts, sample_size // len(languages)
            )
        )
        basis = _pack_landmark_ngrams(
            sample.filter(F.col("number") <= landmarks // len(languages))
        )
        kernel_sums = _compute_kernel_sums(sample, basis, languages)
    features = _normalize_features(np.unpackbits(basis, axis=1))
    gram = kernel_sums[:, : len(basis)]
    targets = kernel_sums[:, len(basis) :]
    coefficients = np.linalg.lstsq(
        gram + ridge * (features @ features.T), targets, rcond=1e-10
    )[0]
    return LanguageModel(languages, features.T @ coefficients.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language using its full ``text`` as the only input.

    Adds or replaces ``lang_pred`` and ``lang_score`` (0 to 1). The result is ``und`` with a score of 0 if the text is
    null or has no letters, or if the model has no languages. Ties are broken by taking the first language
    in alphabetical order.
    """
    prediction = _predict_language(docs, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "lang_score": prediction["score"]}
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows, unchanged, for which :func:`identify_languages` finds a language scoring at least ``min_score``."""
    return docs.filter(
        _predict_language(docs, model)["score"] >= max(min_score, np.finfo(float).tiny)
    )


def _sample_per_language(
    labeled_docs: DataFrame, language_counts: dict[str, int], max_per_language: int
) -> DataFrame:
    """Sample the texts with the lowest hashes per language, after prefiltering to slightly more than are needed."""
    rates = {
        lang: (1.25 * max_per_language + 100) / count
        for lang, count in language_counts.items()
    }
    rate = F.map_from_arrays(F.lit(list(rates)), F.lit(list(rates.values())))[
        F.col("lang")
    ]
    hash_fraction = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(hash_fraction))
    return (
        labeled_docs.filter(hash_fraction < rate)
        .distinct()
        .withColumn("number", row_number)
        .filter(F.col("number") <= max_per_language)
    )


def _pack_landmark_ngrams(landmarks: DataFrame) -> np.ndarray:
    """Collect the landmarks' n-grams as packed bit vectors whose size is independent of text length."""

    @F.arrow_udf("binary")
    def pack_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                np.packbits(row).tobytes()
                for presence in _hash_ngrams(texts)
                for row in presence
            ],
            pa.binary(),
        )

    rows = landmarks.select(pack_ngrams("text")).collect()
    return np.unique([np.frombuffer(bits, np.uint8) for (bits,) in rows], axis=0)


def _compute_kernel_sums(
    sample: DataFrame, basis: np.ndarray, languages: tuple[str, ...]
) -> np.ndarray:
    """Compute [K'K | K'Y], where K is the sample-by-landmark kernel matrix and Y holds the one-hot language labels."""
    basis_broadcast = sample.sparkSession.sparkContext.broadcast(basis)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            landmark_features = _normalize_features(
                np.unpackbits(basis_broadcast.value, axis=1)
            )
            kernel = np.vstack(
                [
                    _normalize_features(presence) @ landmark_features.T
                    for presence in _hash_ngrams(batch["text"])
                ]
            ).astype(float)
            one_hot_labels = np.eye(len(languages))[
                pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            ]
            partial_sums = kernel.T @ np.hstack([kernel, one_hot_labels])
            yield pa.record_batch(
                {"cell": np.arange(partial_sums.size), "value": partial_sums.ravel()}
            )

    repartitioned = sample.repartition(
        sample.sparkSession.sparkContext.defaultParallelism
    )
    cell_sums = (
        repartitioned.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("sum"))
    )
    return cell_sums.toArrow().sort_by("cell")["sum"].to_numpy().reshape(len(basis), -1)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    weights_broadcast = docs.sparkSession.sparkContext.broadcast(model.weights)
    labels = [*model.languages, UNDETERMINED]

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        outputs = np.vstack(
            [
                _normalize_features(presence) @ weights_broadcast.value
                for presence in _hash_ngrams(texts)
            ]
        ).astype(float)
        scores = 1 / np.exp(
            _SHARPNESS * (outputs - outputs.max(axis=1, keepdims=True))
        ).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        langs = pa.array(labels).take(
            np.where(has_letter, outputs.argmax(axis=1), len(labels) - 1)
        )
        return pa.StructArray.from_arrays(
            [langs, np.where(has_letter, scores, 0)], ["lang", "score"]
        )

    return predict(text_or_empty("text"))


def _hash_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a boolean presence matrix of hashed n-grams for each batch of lowercased texts."""
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        batch = encode_utf8(pc.utf8_lower(texts[start : start + _TEXT_BATCH_SIZE]))
        presence = np.zeros((len(batch), 2**FEATURE_BITS), bool)
        for row, text in zip(presence, batch):
            chunks = sliding_uint64_view(b" " + text + b" " * 8).copy()
            for length in range(1, MAX_NGRAM_LENGTH + 1):
                ngrams = chunks[: max(0, len(chunks) - length + 1)] & np.uint64(
                    2 ** (8 * length) - 1
                )
                row[
                    (
                        (ngrams * np.uint64(BASES[0])) >> np.uint64(64 - FEATURE_BITS)
                    ).view(np.int64)
                ] = True
        yield presence


def _normalize_features(presence: np.ndarray) -> np.ndarray:
    features = presence.astype(np.float32)
    features *= 1 / np.sqrt(features.sum(axis=1, keepdims=True))
    return features
