"""Test the Jaccard similarity join and its building blocks against brute-force implementations."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm import jaccard_join, voronoi
from millrace.llm.arrays import binary_column
from millrace.llm.components import connected_components
from millrace.llm.jaccard_join import (
    shingle_sets,
    with_near_duplicate_clusters,
    without_near_duplicates,
)
from millrace.llm.queries import similar_document_groups
from millrace.llm.rows import doc_id_or_surrogate
from millrace.sources.tables import load_table
from tests.llm.corpora import replace_random_words, edge_case_documents, prose, words
from tests.support import assert_rows, data_folder

RESULT_COLUMNS = ["n_shingles", "component_id", "n_links"]


def shingles(text, width):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def links_among(texts, width, percent):
    pairs = combinations(enumerate(shingles(text, width) for text in texts), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))
    ]


def smallest_reached(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(rows, width, percent):
    edges = links_among([text for _, text in rows], width, percent)
    component_ids = smallest_reached((rows[i][0], rows[j][0]) for i, j in edges)
    return [
        (
            doc_id,
            len(shingles(text, width)),
            component_ids.get(doc_id, doc_id),
            sum(i in edge for edge in edges),
        )
        for i, (doc_id, text) in enumerate(rows)
    ]


def near_duplicate_documents():
    """Generate a chain of overlapping texts, a dense cluster, exact duplicates and pairs near the threshold."""
    rng = random.Random(0)
    chain_tokens = words(prose(rng, 400))
    base_text = prose(rng, 150)
    chain = [" ".join(chain_tokens[start : start + 100]) for start in range(0, 280, 4)]
    variants = [
        replace_random_words(rng, base_text, rng.randrange(1, 5)) for _ in range(50)
    ]
    at_threshold = [
        " ".join(f"{prefix}{i}" for i in range(n))
        for prefix, n in (("p", 23), ("p", 20), ("q", 23), ("q", 19))
    ]
    texts = [*chain, *variants, *[base_text] * 60, *at_threshold]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_clusters_match_brute_force_on_edge_cases(corpus):
    docs_df = corpus([*near_duplicate_documents(), *edge_case_documents()])
    clustered_df = with_near_duplicate_clusters(docs_df, width=4, percent=85)
    assert_rows(
        clustered_df.select(doc_id_or_surrogate(), *RESULT_COLUMNS),
        brute_force(docs_df.select(doc_id_or_surrogate(), "text").collect(), 4, 85),
    )
    assert set(clustered_df.columns) == {*docs_df.columns, *RESULT_COLUMNS}


def test_clusters_match_brute_force_with_oversized_regions(corpus, many_shuffles):
    rows = near_duplicate_documents()
    clustered_df = with_near_duplicate_clusters(
        corpus(rows), width=4, percent=85, region_bytes=30_000
    )
    assert_rows(
        clustered_df.select("doc_id", *RESULT_COLUMNS), brute_force(rows, 4, 85)
    )


@pytest.fixture
def shuffled_sets(monkeypatch):
    """Record how many sets each shuffle sends to the comparison tasks, with rounds sized to simulate a large corpus."""
    counts = []
    original_join_regions = jaccard_join._join_regions

    def count_and_join_regions(members_df, percent):
        counts.append(members_df.count())
        return original_join_regions(members_df, percent)

    monkeypatch.setattr(jaccard_join, "_join_regions", count_and_join_regions)
    monkeypatch.setattr(jaccard_join, "REGION_BYTES", 1_000)
    return counts


def test_avoids_all_pairs_comparison_for_texts_quoting_same_source(
    corpus, shuffled_sets
):
    source = [f"s{i}" for i in range(600)]
    bodies = [[f"t{n}w{i}" for i in range(60)] for n in range(150)]
    quoting_docs = [
        [*body, *source[4 * n : 4 * n + 4]] for n, body in enumerate(bodies)
    ]
    revised_docs = [[*body, f"end{n}"] for n, body in enumerate(bodies)]
    rows = list(
        enumerate(
            " ".join(tokens)
            for tokens in [source, *bodies, *quoting_docs, *revised_docs]
        )
    )
    clustered_df = with_near_duplicate_clusters(
        corpus(rows), width=4, percent=85, region_bytes=100_000
    )
    assert_rows(
        clustered_df.select("doc_id", *RESULT_COLUMNS), brute_force(rows, 4, 85)
    )
    assert sum(shuffled_sets) < 10 * len(rows)


def test_dense_cluster_is_shuffled_in_bounded_rounds(corpus, shuffled_sets):
    body = " ".join(f"w{i}" for i in range(60))
    rows = [(n, f"{body} end{n}") for n in range(400)]
    clustered_df = with_near_duplicate_clusters(
        corpus(rows), width=4, percent=85, region_bytes=150_000
    )
    assert_rows(
        clustered_df.select("doc_id", *RESULT_COLUMNS),
        [(n, 58, 0, 399) for n in range(400)],
    )
    assert max(shuffled_sets) < 2 * len(rows)


@pytest.mark.parametrize("percent", [50, 85, 95, 100])
def test_recursive_partitioning_finds_each_similar_pair_once(monkeypatch, percent):
    monkeypatch.setattr(voronoi, "MATRIX_SIDE", 50)
    texts = [text for _, text in near_duplicate_documents()]
    sets = voronoi.ShingleSets(
        binary_column(*shingle_sets(4, pa.array(texts))).to_pylist()
    )
    region = voronoi.Region.of(np.full(len(texts), voronoi.BOTH))
    similar_pairs = [
        tuple(sorted(pair))
        for batch in voronoi.find_similar_pairs(sets, region, percent)
        for pair in zip(*batch)
    ]
    assert sorted(similar_pairs) == links_among(texts, 4, percent)
    assert (
        percent == 50
        or sum(cell.pairs for cell in region.cells(sets, percent)) < 0.6 * region.pairs
    )


def test_deduplication_keeps_one_document_per_cluster(corpus):
    rng = random.Random(0)
    text = prose(rng, 200)
    other_text = prose(rng, 90)
    null_id_text = prose(rng, 40)
    expected = [
        (3, replace_random_words(rng, text, 1)),
        (5, other_text),
        (6, None),
        (7, ""),
        (None, null_id_text),
    ]
    docs_df = corpus([*expected, (4, text), (9, text), (5, other_text), (None, text)])
    deduplicated_df = without_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_has_no_edges(corpus, rows):
    assert_rows(
        with_near_duplicate_clusters(corpus(rows)).select(*RESULT_COLUMNS),
        [(0, doc_id, 0) for doc_id, _ in rows],
    )


def test_connected_components_on_path_and_star_graphs(table):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(999, leaf) for leaf in range(200, 300)],
        (400, 401),
        (401, 400),
    ]
    components_df = connected_components(
        table([*edges, (500, 500)], "a bigint, b bigint"), links_per_task=60
    )
    assert_rows(components_df, smallest_reached(edges).items())


def test_similar_document_groups_matches_brute_force(spark):
    input_dir = data_folder("sf0.001")
    rows = load_table(spark, input_dir, "documents").select("doc_id", "text").collect()
    assert_rows(similar_document_groups(spark, input_dir), brute_force(rows, 4, 85))
