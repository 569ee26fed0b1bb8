"""Build a training corpus through language filtering, deduplication, decontamination and source mixing.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, including any extra ones. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweave.llm import decontamination, jaccard, language, mixing, substring_dedup
from tallyweave.llm.queries import read_table
from tallyweave.llm.words import NON_WHITESPACE_PATTERN
from tallyweave.sources import folders
from tallyweave.sources.scratch import create_scratch_dir, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents that clearly match no language.

    Documents whose text is null or contains no letters are dropped. A null label does not cause a document to be
    dropped unless all labels are null.
    """
    return language.filter_by_language_score(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at a Jaccard similarity threshold of 0.8 over five-word shingles.

    Keeps the first document of each cluster and one copy of duplicate rows. Documents with no id or no words are
    not clustered and are retained.
    """
    return jaccard.drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that also occur in a document with a lower id, and recompute ``n_chars`` if present.

    Documents with no remaining words are dropped.
    """
    deduplicated = substring_dedup.remove_repeated_passages(docs, window=50).filter(
        F.col("text").rlike(NON_WHITESPACE_PATTERN)
    )
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents with smoothed source weights, using the remaining token count as the token budget.

    Returns one row per sample, with its position in the mix.
    """
    return mixing.mix_sources(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = create_scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(folders.join(checkpoint_dir, name))
        docs = spark.read.parquet(folders.join(checkpoint_dir, name))
    return docs
