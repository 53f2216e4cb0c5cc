"""Tests for the quality classifier: FTRL updates against the published formulas, and held-out accuracy."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.quality_classifier import (
    FtrlOptimizer,
    fit_quality_model,
    with_quality_scores,
)
from millrace.llm.queries import quality_scores
from millrace.sources.tables import load_table
from tests.llm.corpora import junk, edge_case_documents, prose

LABEL_SCHEMA = "doc_id bigint, quality int"


def test_ftrl_updates_match_published_algorithm():
    rng = np.random.default_rng(0)
    optimizer = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.3, l2=0.1)
    state = np.zeros((2, 10))
    z = [0.0] * 10
    n = [0.0] * 10
    for _ in range(200):
        features, values, label = (
            rng.choice(10, 4, replace=False),
            rng.random(4),
            int(rng.integers(2)),
        )
        optimizer.update(state, features, values, label)
        w = [
            (
                0
                if abs(z[i]) <= 0.3
                else (math.copysign(0.3, z[i]) - z[i]) / (2.1 + 2 * n[i] ** 0.5)
            )
            for i in features
        ]
        error = 1 / (1 + math.exp(-np.dot(w, values))) - label
        for i, weight, value in zip(features, w, values):
            gradient = error * value
            z[i] += (
                gradient
                - 2 * (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) * weight
            )
            n[i] += gradient**2
    assert state == pytest.approx(np.array([z, n]))


def test_model_learns_bigram_word_order(corpus, table):
    rng = random.Random(0)
    rows = [
        (i, f"{prose(rng, 6)} {'dog bites' if i % 2 else 'bites dog'} {prose(rng, 6)}")
        for i in range(600)
    ]
    model = fit_quality_model(
        corpus(rows), table([(i, i % 2) for i in range(500)], LABEL_SCHEMA)
    )
    held_out_rows = with_quality_scores(corpus(rows[500:]), model).collect()
    assert np.mean([row.predicted == row.doc_id % 2 for row in held_out_rows]) > 0.95


def test_training_is_deterministic_and_edge_case_scores_match_reference(corpus, table):
    rng = random.Random(0)
    rows = [
        *edge_case_documents(),
        *[(i, (junk, prose)[i % 2](rng, 80)) for i in range(60)],
    ]
    edge_case_labels = [
        (1001, 0),
        (1007, 1),
        (1009, 1),
        (1009, 0),
        (1010, 1),
        (None, 1),
        (1004, None),
        (1005, 7),
        (5555, 1),
    ]
    labels_df = table(
        [*[(i, i % 2) for i in range(60)], *edge_case_labels], LABEL_SCHEMA
    )
    model = fit_quality_model(corpus(rows), labels_df)
    assert np.array_equal(
        model.weights,
        fit_quality_model(corpus(rows[::-1]).repartition(7), labels_df).weights,
    )
    scored_rows = with_quality_scores(corpus(rows), model).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        features, values, _ = model.ngrams.vectors(pa.array([row.text or ""]))
        assert row.score == pytest.approx(
            1 / (1 + math.exp(-model.weights[features] @ values)), abs=1e-4
        )


def test_empty_tables(corpus, table):
    model = fit_quality_model(corpus([]), table([], LABEL_SCHEMA))
    assert with_quality_scores(corpus([]), model).collect() == []
    assert [
        row.score
        for row in with_quality_scores(
            corpus([(1, "text"), (2, None)]), model
        ).collect()
    ] == [0.5, 0.5]


def test_held_out_recall_is_high_for_both_classes(spark, training_dir):
    rows = (
        quality_scores(spark, training_dir)
        .join(load_table(spark, training_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            > 0.9
        )
