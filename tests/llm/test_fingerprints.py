"""Test that fingerprint collision rates match the weighted Jaccard similarity."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.llm import fingerprints as module
from millrace.llm.fingerprints import compute_fingerprints, fingerprint_similarity
from tests.llm.corpora import edge_case_documents, prose
from tests.support import assert_rows, get_physical_plan


def test_collision_rate_matches_weighted_jaccard(corpus):
    cases = [
        ({"a": 1}, {"a": 2}),
        ({"a": 40, "b": 1}, {"a": 5, "b": 9}),
        ({"a": 3, "b": 3, "c": 1}, {"a": 3, "b": 2, "d": 1}),
        (dict.fromkeys(range(300), 1), dict.fromkeys(range(150, 450), 2)),
        ({"a": 2}, {"b": 2}),
    ]
    rows = [
        (
            case,
            trial,
            side,
            " ".join(f"{word}-{trial}" for word in Counter(weights).elements()),
        )
        for case, pair in enumerate(cases)
        for trial in range(400)
        for side, weights in enumerate(pair)
    ]
    fingerprints_df = compute_fingerprints(
        corpus(rows, "kind int, trial int, side int, text string"),
        ["kind", "trial", "side"],
    )
    pairs_df = fingerprints_df.groupBy("kind", "trial").agg(
        fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint")).alias("rate")
    )
    rates = [rate for _, rate in sorted(pairs_df.groupBy("kind").avg("rate").collect())]
    expected = [
        (Counter(a) & Counter(b)).total() / (Counter(a) | Counter(b)).total()
        for a, b in cases
    ]
    assert rates == pytest.approx(expected, abs=0.015)


def test_pruning_does_not_change_fingerprints(corpus, monkeypatch):
    rng = random.Random(0)
    docs_df = corpus([(i, prose(rng, 50 * i)) for i in range(40)])
    pruned = compute_fingerprints(docs_df, samples=16).collect()
    monkeypatch.setattr(module, "CEILING_WORDS", 0)
    assert_rows(compute_fingerprints(docs_df, samples=16), pruned)


def test_pruning_keeps_a_candidate_for_every_sample(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "repeat(concat('a', id, ' b', id, ' '), 10) AS text"
    )
    assert_rows(
        compute_fingerprints(docs_df).groupBy(F.length("fingerprint")).count(),
        [(256, 40_000)],
    )


def test_edge_case_documents_get_one_fingerprint_each(corpus):
    fingerprints_df = compute_fingerprints(
        corpus([*edge_case_documents(), (1, "b a\na"), (2, " a a b")]), samples=16
    )
    rows = fingerprints_df.collect()
    by_id = dict(rows)
    assert len(rows) == len(set(edge_case_documents())) + 2 and {
        len(row.fingerprint) for row in rows
    } == {128}
    assert by_id[1001] == by_id[1002] == by_id[1003] != by_id[1004] != by_id[1005]
    assert by_id[1] == by_id[2] and (None, by_id[1009]) in rows
    assert "Python" not in get_physical_plan(
        fingerprints_df
    ) and "Arrow" not in get_physical_plan(fingerprints_df)


def test_handles_empty_input_and_null_fingerprints(spark, corpus):
    assert compute_fingerprints(corpus([]), samples=4).collect() == []
    assert (
        spark.range(1)
        .select(fingerprint_similarity(F.lit("0" * 8), F.lit(None)))
        .first()[0]
        is None
    )
