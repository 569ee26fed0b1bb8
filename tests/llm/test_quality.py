import random
import re
from collections import Counter

from tallyweave.llm import quality
from tests.llm import brute_force
from tests.llm.samples import make_dataframe, generate_words, generate_corpus


def test_quality_metrics_match_brute_force(spark):
    rows = [
        *generate_corpus(8),
        (1, "a # b\n\n \na # b\na # b\r\n<|>"),
        (2, "a a a"),
        (3, "a a a a"),
    ]
    for row in quality.assess_quality(make_dataframe(spark, rows)).collect():
        words = brute_force.spaced_words(row.text)
        metrics = row.quality.measures
        lines = [
            line
            for line in (row.text or "").split("\n")
            if brute_force.spaced_words(line)
        ]
        trigrams = brute_force.sliding_windows(words, 3)
        counts = Counter(trigrams)
        repeated_positions = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
        assert (metrics.n_words, metrics.word_chars) == (
            len(words),
            sum(map(len, words)),
        )
        assert (metrics.n_lines, metrics.n_dup_lines) == (
            len(lines),
            len(lines) - len(set(lines)),
        )
        assert metrics.n_symbols == len(re.findall("[#*$%&|<>]", row.text or ""))
        assert metrics.n_repeat_words == len(repeated_positions)


def test_each_rule_flags_only_its_target_defect(spark):
    # Synthetic prose with one defect injected per variant.
    words = [
        word if i % 5 else "the"
        for i, word in enumerate(generate_words(random.Random(8), 100))
    ]
    lines = [" ".join(words[start : start + 10]) for start in range(0, 100, 10)]
    failing_texts = {
        "too_short": " ".join(words[:49]),
        "repetitive": " ".join(words * 2),
        "word_length": " ".join(word if word == "the" else word * 4 for word in words),
        "symbols": " ".join(words) + "#" * 11,
        "capitals": " ".join(word if word == "the" else word.upper() for word in words),
        "stop_words": " ".join(
            word for word in words if word not in quality.STOP_WORDS
        ),
        "duplicate_lines": "\n".join(f"{line}\nmenu\nmenu" for line in lines),
        "bullet_lines": "\n".join(f" - {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}..." for line in lines),
    }
    boundary_texts = [" ".join(words[:50]), " ".join(words) + "#" * 10]
    docs = make_dataframe(
        spark, [(None, text) for text in [*failing_texts.values(), *boundary_texts]]
    )
    results = {
        row.text: (row.quality.failed, row.quality.kept)
        for row in quality.assess_quality(docs).collect()
    }
    assert list(failing_texts) == [rule.name for rule in quality.RULES]
    assert [results[text] for text in failing_texts.values()] == [
        ([name], False) for name in failing_texts
    ]
    assert [results[text] for text in boundary_texts] == [([], True)] * 2


def test_rules_and_stop_words_are_configurable(spark):
    rules = [quality.QualityRule("plain", "n_stop_words", per="n_words", least=0.5)]
    result_df = quality.assess_quality(
        make_dataframe(spark, [(1, "Och x"), (2, "the x"), (3, None)]),
        rules,
        stop_words=["och"],
    )
    assert {row.doc_id: row.quality.kept for row in result_df.collect()} == {
        1: True,
        2: False,
        3: False,
    }
