"""Heuristic quality rules: a table of thresholds compiled into a single projection of built-in functions."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyweave.llm import spans
from tallyweave.llm.words import (
    NON_WHITESPACE_PATTERN,
    evaluate_once,
    text_or_empty,
    extract_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

# Common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for on with as was be by this are from have
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als
    de la le les et un une du en que qui dans pour est au sur
    el los las y del se por con una su para es al lo
""".split()


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a metric, or on its ratio to the metric named by ``per``.

    A ratio with a zero denominator evaluates to 0. See :func:`measures` for the metric names.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, metrics: Column) -> Column:
        """Return a boolean column that is true where the metrics struct violates this rule."""
        value = metrics[self.measure]
        if self.per:
            value = F.coalesce(F.try_divide(value, metrics[self.per]), F.lit(0.0))
        return F.coalesce(
            (value < F.lit(self.least)) | (value > F.lit(self.most)), F.lit(False)
        )


TOO_SHORT = QualityRule("too_short", "n_words", least=50)
REPETITIVE = QualityRule("repetitive", "n_repeat_words", per="n_words", most=0.5)

RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule("word_length", "word_chars", per="n_words", least=3, most=12),
    QualityRule("symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("capitals", "n_capitals", per="word_chars", most=0.5),
    QualityRule("stop_words", "n_stop_words", per="n_words", least=0.03),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("cut_off_lines", "n_cut_off_lines", per="n_lines", most=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Evaluate the quality rules on each row's ``text``, without a shuffle or UDF.

    Adds or replaces the struct column ``quality``. It contains the ``measures``, the names of the ``failed`` rules
    in rule order, and ``kept``, which is true if no rule failed. Null text is treated as empty, so all its metrics
    are 0.
    """

    def evaluate_rules(metrics: Column) -> Column:
        violations = F.array(
            *(F.when(rule.is_broken(metrics), rule.name) for rule in rules)
        ).cast("array<string>")
        return evaluate_once(
            F.array_compact(violations),
            lambda failed: F.struct(
                metrics.alias("measures"),
                failed.alias("failed"),
                (F.size(failed) == 0).alias("kept"),
            ),
        )

    return docs.withColumn(
        "quality",
        evaluate_once(measures(text_or_empty("text"), stop_words), evaluate_rules),
    )


def measures(text: Column, stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Compute a struct of text metrics. Words are split on ASCII whitespace, and blank lines are ignored.

    - ``n_words``; ``word_chars`` (code points in words); ``n_stop_words`` (lowercase or capitalised);
    - ``n_repeat_words``: words covered by an n-gram of REPEAT_WINDOW words that occurs more than once in the text;
    - ``n_symbols``: characters matching SYMBOL_PATTERN; ``n_capitals``: uppercase letters;
    - ``n_lines``; ``n_dup_lines`` (duplicates of an earlier line); ``n_bullet_lines``; ``n_cut_off_lines`` (lines
      ending in an ellipsis).
    """
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def compute_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin(*"-*•")
                )
            ),
            "n_cut_off_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
    )
    return evaluate_once(
        extract_words(text),
        lambda words: evaluate_once(
            non_blank_lines, lambda lines: compute_metrics(words, lines)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent, so this is O(n log n)."""

    def build_ngram(start: Column) -> Column:
        ngram = F.concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return F.struct(ngram.alias("run"), start.alias("start"))

    def find_duplicate_starts(ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram["run"] == F.get(ngrams, index - 1)["run"]) | (
                ngram["run"] == F.get(ngrams, index + 1)["run"]
            )

        return F.sort_array(F.filter(ngrams, has_duplicate)["start"])

    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), build_ngram)
    )
    repeated = evaluate_once(
        evaluate_once(sorted_ngrams, find_duplicate_starts),
        lambda starts: spans.merge_windows(starts, REPEAT_WINDOW),
    )
    return F.when(F.size(words) > REPEAT_WINDOW, spans.covered(repeated)).otherwise(0)
