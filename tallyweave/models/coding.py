"""Predict a line's cost account from its description, entity, cost center and amount.

The model is multinomial naive Bayes over hashed terms. Training is one aggregation of term counts
per account, and the model's size depends only on the account catalog.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.functions.bookkeeping import COST_CLASSES, LINE_KEY, in_class, is_debit
from tallyweave.functions.text import words
from tallyweave.outcome import JobResult, store_reports
from tallyweave.silver.catalogs import with_account_attributes
from tallyweave.sources import files, folders
from tallyweave.sources.scratch import materialize, scratch_scope

HOLDOUT_START_DATE = date(2026, 1, 1)

NUM_HASH_FEATURES = 2**14
SMOOTHING = 0.02


def build_cost_examples(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the debit lines on cost accounts, with the model's input features in ``terms``."""
    cost_lines = with_account_attributes(
        lines.filter(is_debit()), accounts.filter(in_class(*COST_CLASSES))
    )
    tokenized = cost_lines.withColumn(
        "words", words(F.coalesce("description", F.lit("")))
    )
    return tokenized.select(
        *LINE_KEY, "entry_date", "account_code", _line_terms().alias("terms")
    )


def _line_terms() -> Column:
    """Build a line's terms from its unigrams, bigrams, entity, cost center and amount magnitude, dropping nulls."""
    attributes = {
        "entity": F.col("entity_id"),
        "center": F.col("cost_center_id"),
        "size": F.floor(F.log2(F.abs("amount_usd") + 1)).cast("string"),
    }
    attribute_terms = F.array(
        *(F.concat(F.lit(f"{name}="), value) for name, value in attributes.items())
    )
    bigrams = F.transform(
        "words",
        lambda word, index: F.concat(word, F.lit(" "), F.get("words", index + 1)),
    )
    return F.array_compact(F.concat("words", bigrams, attribute_terms))


def train(examples: DataFrame, model_dir: str) -> None:
    """Fit the model and save it, overwriting any existing model. Requires at least one example."""
    label_indexer = StringIndexer(inputCol="account_code", outputCol="label").fit(
        examples
    )
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=SMOOTHING),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_account",
            labels=label_indexer.labels,
        ),
    ]
    Pipeline(stages=stages).fit(
        label_indexer.transform(examples)
    ).write().overwrite().save(model_dir)


def predict_accounts(examples: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_account`` and its probability as ``confidence``, using the saved model."""
    scored = PipelineModel.load(model_dir).transform(examples)
    confidence = F.array_max(vector_to_array("probability")).alias("confidence")
    return scored.select(*examples.columns, "predicted_account", confidence)


def train_and_evaluate(
    lines: DataFrame,
    accounts: DataFrame,
    output_dir: str,
    holdout_start_date: date = HOLDOUT_START_DATE,
) -> JobResult:
    """Train on lines before ``holdout_start_date`` and evaluate on lines from that date onward.

    Reports accuracy alongside a majority-class baseline. If the training set is empty, the
    predictions are null.
    """
    model_dir = folders.join(output_dir, "account_coding_model")
    is_training = F.col("entry_date") < F.lit(holdout_start_date)
    with scratch_scope(lines.sparkSession):
        examples = materialize(build_cost_examples(lines, accounts))
        training = examples.filter(is_training)
        holdout = examples.filter(~is_training)
        majority_class = (
            training.groupBy("account_code")
            .count()
            .orderBy(F.desc("count"), "account_code")
            .first()
        )
        if majority_class:
            train(training, model_dir)
            scored = predict_accounts(holdout, model_dir)
        else:
            null_predictions = {
                "predicted_account": F.lit(None).cast("string"),
                "confidence": F.lit(None).cast("double"),
            }
            scored = holdout.withColumns(null_predictions)
        predictions = files.write_parquet(
            scored.drop("entry_date", "terms"),
            folders.join(output_dir, "account_suggestions"),
        )

    def compute_accuracy(predicted_account: Column) -> Column:
        return F.avg((F.col("account_code") == predicted_account).cast("double"))

    accuracy = predictions.agg(
        F.count("*").alias("held_out_lines"),
        compute_accuracy(F.col("predicted_account")).alias("accuracy"),
        compute_accuracy(F.lit(majority_class and majority_class.account_code)).alias(
            "baseline_accuracy"
        ),
    )
    return JobResult(
        predictions, store_reports(output_dir, account_coding_accuracy=accuracy)
    )
