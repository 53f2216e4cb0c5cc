"""Tests for substring deduplication against a brute-force reference."""

import random
from itertools import groupby

import pytest

from millrace.llm import sql
from millrace.llm.queries import repeated_passages
from millrace.llm.rows import doc_id_or_surrogate
from millrace.llm.substring_dedup import deduplicate_substrings
from tests.llm.corpora import edge_case_documents, prose, words
from tests.support import assert_matches_sql, assert_rows


def brute_force(rows, width):
    def extract_ngrams(text):
        tokens = words(text)
        return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in extract_ngrams(text):
            min_doc_ids[ngram] = min(min_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in rows:
        removed = {
            i + j
            for i, ngram in enumerate(extract_ngrams(text))
            if min_doc_ids[ngram] < doc_id
            for j in range(width)
        }
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words(text))), removed.__contains__
            )
            if is_removed
        ]
        kept_text = " ".join(
            word for i, word in enumerate(words(text)) if i not in removed
        )
        yield doc_id, [(run[0], run[-1] + 1) for run in runs], len(words(text)), len(
            removed
        ), kept_text


def assert_matches_brute_force(docs_df, width):
    result_df = deduplicate_substrings(docs_df, width).select(
        doc_id_or_surrogate(), "removed", "n_words", "n_removed", "kept_text"
    )
    assert_rows(
        result_df,
        brute_force(docs_df.select(doc_id_or_surrogate(), "text").collect(), width),
    )


def documents_with_shared_passages():
    """Return documents with up to three shared passages each. One passage appears in most documents."""
    rng = random.Random(0)
    passages = [prose(rng, n) for n in (60, 12, 13, 14, 30)]
    return [
        (
            i,
            " ".join(
                f"{prose(rng, rng.randrange(3))} {passage}"
                for passage in rng.choices(passages, [9, 1, 1, 1, 1], k=3)
            ),
        )
        for i in range(150)
    ]


def test_deduplication_matches_brute_force_on_edge_cases(corpus):
    assert_matches_brute_force(
        corpus([*documents_with_shared_passages(), *edge_case_documents()]), 13
    )


@pytest.mark.parametrize("width", [1, 13])
def test_matches_brute_force_with_many_blocks_and_shuffles(
    corpus, many_shuffles, no_broadcasts, width
):
    assert_matches_brute_force(
        corpus([*documents_with_shared_passages(), *edge_case_documents()]), width
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short"), (3, "too short")]])
def test_removes_nothing_from_documents_shorter_than_window(corpus, rows):
    assert_matches_brute_force(corpus(rows), 13)


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        repeated_passages(spark, data_dir), sql.REPEATED_PASSAGES, data_dir
    )
