"""Queries that run each corpus operator on a full table in a data directory and return per-document metrics and hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.llm import (
    decontamination,
    jaccard,
    language,
    licenses,
    lm_scoring,
    mixing,
    quality,
    substring_dedup,
    suffix_dedup,
)
from tallyweave.llm.words import (
    PLAIN_WORD_PATTERN,
    text_or_empty,
    word_count,
    extract_words,
)
from tallyweave.sources import folders


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory: ``documents``, ``benchmark`` or ``conversations``."""
    return spark.read.parquet(folders.join(data_dir, f"{name}.parquet"))


def assign_fold(n_folds: int) -> Column:
    """Assign each document to a deterministic fold by hashing its id, for use in holdout splits."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    components = jaccard.link_similar(
        read_table(spark, data_dir, "documents"), words=3, threshold=0.9
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 50-word sequences that occur in an earlier document."""
    deduplicated = substring_dedup.find_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id", "n_removed", extract_words("kept_text").alias("kept")
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampling schedule for a corpus-sized training run with flattened source weights."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select(
        "doc_id", "source", "n_tokens", "source_weight", "epoch", "block", "position"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on six of seven folds, alongside a unigram baseline."""
    held_out = assign_fold(7).eqNullSafe(2)
    return lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), training=~held_out
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_log10").alias("base_score"),
        F.col("model_log10").alias("score"),
        "bits_per_byte",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses, and locate the phrases that name the three most common licenses."""

    def format_labels(matches_col: str) -> Column:
        return F.concat_ws(",", F.sort_array(F.array_distinct(f"{matches_col}.label")))

    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "licenses.*"
    )
    base_notice_ids = [
        licenses.NOTICES.index(notice) for notice in licenses.BASE_NOTICES
    ]
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match["notice"].isin(base_notice_ids))
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules on each document; ``base_failed`` flags those that are too short or repetitive."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_rules = F.lit([quality.TOO_SHORT.name, quality.REPETITIVE.name])
    return quality.assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(f"quality.measures.{name}" for name in metric_names),
        F.arrays_overlap("quality.failed", base_rules).alias("base_failed"),
        "quality.kept",
        F.concat_ws(",", "quality.failed").alias("failed_rules"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, and hash the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    docs_with_counts = docs.withColumn(
        "n_words", word_count("text", PLAIN_WORD_PATTERN)
    )
    return decontamination.find_contamination(
        docs_with_counts, benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce("longest_match.length", F.lit(0)).alias("longest_match"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing the 50-byte sequences that occur in an earlier document."""
    return suffix_dedup.find_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=50
    ).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = assign_fold(5).eqNullSafe(0)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )
