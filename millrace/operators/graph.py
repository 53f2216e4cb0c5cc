"""Directed multigraphs represented as two DataFrames.

Parallel edges are aggregated into one weighted edge (a link) up front, so the cost of graph operations
does not depend on edge multiplicity.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import (
    can_broadcast,
    join_lookup,
    join_role_playing_dimension,
)
from millrace.operators.materialize import Snapshot, checkpoint, snapshot

# Number of hops between checkpoints, which truncate the lineage of iterative algorithms.
HOPS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class Graph:
    """A directed multigraph.

    ``vertices`` has a unique ``id``. ``links`` has one row per (``src``, ``dst``) pair, with the number of
    parallel edges in ``n_edges``.
    """

    vertices: DataFrame
    links: DataFrame

    @classmethod
    def from_edges(cls, vertices: DataFrame, edges: DataFrame) -> "Graph":
        """Build a graph from an edge list with one row per edge."""
        return cls(
            vertices, edges.groupBy("src", "dst").agg(F.count("*").alias("n_edges"))
        )

    def degrees(self) -> DataFrame:
        """Return ``in_degree`` and ``out_degree`` for each non-isolated vertex, with null in place of zero."""
        n = F.col("n_edges")
        null = F.lit(None).cast("bigint")
        endpoints = F.stack(F.lit(2), "dst", n, null, "src", null, n).alias(
            "id", "arriving", "leaving"
        )
        return (
            self.links.select(endpoints)
            .groupBy("id")
            .agg(
                F.sum("arriving").alias("in_degree"),
                F.sum("leaving").alias("out_degree"),
            )
        )

    def shortest_paths(
        self,
        start: Column,
        goal: Column | None = None,
        max_hops: int | None = None,
        nearest: bool = False,
    ) -> DataFrame:
        """Return all shortest paths, by hop count, from the start vertices to each goal vertex outside that set.

        ``start`` and ``goal`` are vertex predicates; if ``goal`` is omitted, every vertex is a goal. With
        ``nearest``, only the closest goals are returned. Each row has the vertex ids in ``path``, the final
        vertex in ``dst``, and the number of ways to traverse the path over parallel edges in ``n_walks``.

        A breadth-first search finds the links of each hop, stopping at the first goal if ``nearest`` is set.
        Paths are then reconstructed backwards from the goals, so only those in the result are enumerated.
        """
        links = checkpoint(self.links.select("src", "dst", "n_edges"))
        goals = (
            None
            if goal is None
            else snapshot(self.vertices.where(goal).select(F.col("id").alias("dst")))
        )
        layers, goal_links = [], []
        for layer in islice(
            _bfs_layers(self.vertices.where(start).select("id"), links), max_hops
        ):
            layers.append(layer)
            goal_links.append(
                layer.frame
                if goals is None
                else join_lookup(layer.frame, goals, "dst", "semi")
            )
            if nearest and not goal_links[-1].isEmpty():
                break
        paths = (
            _reconstruct_paths(layers, goal_links)
            if layers
            else _edges_to_paths(links.limit(0))
        )
        return paths.drop("front")


def _bfs_layers(sources: DataFrame, links: DataFrame) -> Iterator[Snapshot]:
    """Yield the links from the BFS frontier to unvisited vertices, one layer per hop.

    Only the frontier is expanded. Visited vertices are just an anti-join lookup, so a hop needs no shuffle
    as long as they can be broadcast.
    """
    frontier = visited = snapshot(sources)
    for hop in count(1):
        outgoing = join_lookup(links, frontier.renamed(["src"]), "src", "semi")
        layer = snapshot(join_lookup(outgoing, visited.renamed(["dst"]), "dst", "anti"))
        if not layer.rows:
            return
        yield layer
        # Duplicates do not affect semi or anti joins, so only pay for the deduplication shuffle on large layers.
        neighbors = layer.frame.select("dst")
        frontier = (
            replace(layer, frame=neighbors)
            if can_broadcast(layer)
            else snapshot(neighbors.distinct())
        )
        visited = visited.union(frontier)
        if hop % HOPS_PER_CHECKPOINT == 0:
            visited = snapshot(visited.frame.distinct())


def _reconstruct_paths(
    layers: Sequence[Snapshot], goal_links: Sequence[DataFrame]
) -> DataFrame:
    """Build paths by prepending one layer at a time. ``goal_links`` has each layer's links that end at a goal.

    Reconstruction starts at the furthest goals and adds closer ones when it reaches their layer. All paths
    therefore complete in the same iteration, and none goes through an unnecessary join.
    """
    paths = _edges_to_paths(goal_links[-1])
    for step, (layer, layer_goal_links) in enumerate(
        zip(layers[-2::-1], goal_links[-2::-1]), 1
    ):
        if step % HOPS_PER_CHECKPOINT == 0:
            # Paths fan out within their partition, so also rebalance to limit skew.
            paths = checkpoint(paths.hint("rebalance"))
        extended_paths = join_lookup(
            paths, layer.renamed(["src", "front", "n_edges"]), "front"
        ).selectExpr(
            "dst",
            "src AS front",
            "concat(array(src), path) AS path",
            "n_walks * n_edges AS n_walks",
        )
        paths = extended_paths.union(_edges_to_paths(layer_goal_links))
    return paths


def _edges_to_paths(links: DataFrame) -> DataFrame:
    return links.selectExpr(
        "dst", "src AS front", "array(src, dst) AS path", "double(n_edges) AS n_walks"
    )
