"""Tests for shortest paths on a small graph with parallel edges, a cycle, a self-loop and an isolated vertex."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.operators.graph import Graph

EDGES = ["ab", "ab", "ac", "bd", "cd", "cd", "cd", "da", "de", "ee", "bc", "xe"]


@pytest.fixture(scope="module")
def graph(table):
    return Graph.from_edges(
        table([(v,) for v in "abcdexy"], "id string"),
        table(EDGES, "src string, dst string"),
    )


def collect_paths(graph, sources, targets=None, **options):
    paths_df = graph.shortest_paths(
        F.col("id").isin(*sources), targets and F.col("id").isin(*targets), **options
    )
    return sorted(("".join(row["path"]), row["n_walks"]) for row in paths_df.collect())


def test_returns_each_tied_shortest_path_once(graph, no_broadcasts, monkeypatch):
    monkeypatch.setattr("millrace.operators.graph.HOPS_PER_CHECKPOINT", 2)
    assert collect_paths(graph, "a") == [
        ("ab", 2),
        ("abd", 2),
        ("abde", 2),
        ("ac", 1),
        ("acd", 3),
        ("acde", 3),
    ]


def test_max_hops_excludes_distant_targets(graph):
    assert collect_paths(graph, "a", "ce", max_hops=2) == [("ac", 1)]


def test_nearest_option_returns_only_closest_targets(graph):
    assert collect_paths(graph, "a", "de", nearest=True) == [("abd", 2), ("acd", 3)]


def test_multi_source_paths_start_at_closest_source(graph):
    assert collect_paths(graph, "cx", "ey") == [("xe", 1)]


def test_unknown_or_isolated_source_returns_no_paths(graph):
    assert collect_paths(graph, "q") == collect_paths(graph, "y") == []


def test_zero_max_hops_returns_no_paths(graph):
    assert collect_paths(graph, "a", max_hops=0) == []


def test_shortest_paths_match_reference_bfs_on_random_graph(table):
    rng = random.Random(3)
    vertices = "abcdefghijklmnopqrstuvwxyz"
    edges = Counter(
        vertices[i] + vertices[(i + rng.randint(-2, 5)) % 26]
        for i in range(26)
        for _ in range(4)
    )
    expected, frontier, visited = [], [("a", 1)], {"a"}
    while frontier:
        candidates = [
            (src, dst, n) for (src, dst), n in edges.items() if dst not in visited
        ]
        frontier = [
            (path + dst, walks * n)
            for path, walks in frontier
            for src, dst, n in candidates
            if src == path[-1]
        ]
        visited |= {path[-1] for path, _ in frontier}
        expected += frontier
    ring_graph = Graph.from_edges(
        table(vertices, "id string"), table(edges.elements(), "src string, dst string")
    )
    assert len(expected[-1][0]) > 6 and collect_paths(ring_graph, "a") == sorted(
        expected
    )


def test_search_stops_early_at_nearest_target(spark):
    def count_spark_jobs(length):
        chain = Graph.from_edges(
            spark.range(length + 1),
            spark.range(length).selectExpr("id AS src", "id + 1 AS dst"),
        )
        scheduler = spark.sparkContext._jsc.sc().dagScheduler()
        jobs_before = scheduler.numTotalJobs()
        (row,) = chain.shortest_paths(
            F.col("id") == 0, F.col("id") >= 2, nearest=True
        ).collect()
        assert row["path"] == [0, 1, 2]
        return scheduler.numTotalJobs() - jobs_before

    assert count_spark_jobs(40) <= count_spark_jobs(3)
