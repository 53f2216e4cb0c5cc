"""Tests for source mixing: targets against iterative redistribution, and the guarantees of pivotal rounding."""

import random
from collections import Counter

import pytest

from millrace.llm.mixing import (
    cycling_weights,
    mix_sources,
    weights_by_source,
    with_copy_counts,
)
from millrace.llm.queries import source_mix
from tests.llm.corpora import edge_case_documents, words
from tests.support import assert_rows, get_physical_plan

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(rows):
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sizes[row.source] += len(words(row.text))
        sampled_sizes[row.source] += row.size * row.copies
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = redistributed_targets(sizes)
    for row in rows:
        assert (row.size, row.source_size) == (len(words(row.text)), sizes[row.source])
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
        assert (
            abs(sampled_sizes[row.source] - row.target)
            <= max_doc_sizes[row.source] / 2 + 1e-6
        )


def skewed_rows():
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "￿", "", None], [60, 10, 1, 8, 3, 4, 2, 12], k=1000
    )
    rows = [
        (i, "w " * rng.randrange(1, 30), source) for i, source in enumerate(sources)
    ]
    return [*rows, (2000, "", "wordless")]


def test_every_source_meets_target_with_small_fan_in(corpus, no_broadcasts):
    assert_meets_targets(
        with_copy_counts(
            corpus(skewed_rows(), SOURCE_DOCUMENT_SCHEMA),
            cycling_weights(1, 2, 3),
            fan_in=4,
        ).collect()
    )


def test_edge_case_mix_is_independent_of_row_order_and_partitioning(corpus):
    rows = [*skewed_rows(), *[(*row, "hot") for row in edge_case_documents()]]
    copy_counts = with_copy_counts(
        corpus(rows, SOURCE_DOCUMENT_SCHEMA), cycling_weights(1, 2, 3)
    ).collect()
    assert len(copy_counts) == len(rows)
    assert_meets_targets(copy_counts)
    docs_df = corpus(rows[::-1], SOURCE_DOCUMENT_SCHEMA).repartition(5)
    mixed_df = mix_sources(docs_df, cycling_weights(1, 2, 3))
    assert mixed_df.dtypes == docs_df.dtypes
    expected = [
        (row.doc_id, row.text, "extra")
        for row in copy_counts
        for _ in range(row.copies)
    ]
    assert_rows(mixed_df.select("doc_id", "text", "copies"), expected)


def test_sampling_rate_is_independent_of_document_length(corpus):
    rows = [
        (i, "w " * (1, 20)[i % 2], "kept" if i < 6000 else "unlisted")
        for i in range(8000)
    ]
    copy_counts_df = with_copy_counts(
        corpus(rows, SOURCE_DOCUMENT_SCHEMA),
        weights_by_source({"kept": 2}),
        share=0.225,
    )
    sampling_rates = (
        copy_counts_df.groupBy("source", "size")
        .avg("copies")
        .orderBy("source")
        .collect()
    )
    assert [row[2] for row in sampling_rates] == pytest.approx(
        [0.3, 0.3, 0, 0], abs=0.025
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_corpus_without_words_returns_empty_mix(corpus, rows):
    assert (
        mix_sources(
            corpus(rows, SOURCE_DOCUMENT_SCHEMA), cycling_weights(1, 2, 3)
        ).collect()
        == []
    )


def test_query_preserves_total_word_count_without_python_udfs(spark, training_dir):
    mixed_df = source_mix(spark, training_dir)
    assert mixed_df.selectExpr("sum(taken) / sum(size)").first()[0] == pytest.approx(
        1, abs=0.02
    )
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "Arrow" not in get_physical_plan(mixed_df)
