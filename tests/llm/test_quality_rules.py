"""Tests for quality rules: metrics against brute force, and the label model on simulated votes of known accuracy."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from millrace.llm.quality_rules import (
    LABELING_RULES,
    LabelingRule,
    fit_label_model,
    apply_quality_rules,
)
from millrace.llm.queries import quality_verdicts
from millrace.sources.tables import load_table
from tests.llm.corpora import junk, edge_case_documents, prose, words
from tests.support import assert_rows


def compute_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(corpus):
    rng = random.Random(0)
    rows = [*edge_case_documents(), *[(i, junk(rng, 80)) for i in range(12)]]
    result_df = apply_quality_rules(corpus(rows))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert_rows(
        result_df.select(*columns),
        [(doc_id, *compute_quality_metrics(text)) for doc_id, text in rows],
    )
    assert result_df.where("kept AND base_failed OR kept IS NULL").isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_rejects_documents_without_words(corpus, rows):
    assert [row.kept for row in apply_quality_rules(corpus(rows)).collect()] == [
        False
    ] * len(rows)


def test_label_model_recovers_accuracies_without_labels(table):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    true_labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
        * (rng.random((20_000, 5)) < 0.8)
    )
    votes_df = table(
        [(1, *row) for row in votes.tolist()],
        "n_words int, a int, b int, c int, d int, e int",
    )
    model = fit_label_model(
        votes_df,
        [LabelingRule(f"by_{name}", f"{name} = 1", f"{name} = -1") for name in "abcde"],
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracies, abs=0.03)


def test_noisy_rule_is_outvoted(corpus):
    rng = random.Random(0)
    rows = [(i, (prose if i < 150 else junk)(rng, 80 + i)) for i in range(200)]
    noisy_rule = LabelingRule(
        "whim", good="word_chars % 3 > 0", bad="word_chars % 3 = 0"
    )
    result_df = apply_quality_rules(corpus(rows), [*LABELING_RULES, noisy_rule])
    assert_rows(result_df.select("doc_id", "kept"), [(i, i < 150) for i in range(200)])


def test_keeps_all_documents_in_clean_corpus(corpus):
    rng = random.Random(0)
    assert (
        apply_quality_rules(corpus([(i, prose(rng, 60 + i)) for i in range(100)]))
        .where("kept")
        .count()
        == 100
    )


def test_query_predictions_match_labels(spark, training_dir):
    result_df = quality_verdicts(spark, training_dir).join(
        load_table(spark, training_dir, "labels"), "doc_id"
    )
    assert (
        result_df.where("NOT base_failed")
        .selectExpr("avg(int(kept = (quality = 1)))")
        .first()[0]
        > 0.98
    )
