"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Edges are never collected to the driver. Each step computes a per-node minimum with map-side aggregation and joins it
back, salting hot keys, so components can be arbitrarily skewed. Between steps, each task contracts its bounded
partition of edges into stars, which eliminates most iterations.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import join_lookup
from millrace.operators.materialize import Snapshot, checkpoint, snapshot

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-isolated ``doc_id`` with its ``component_id``, the minimum ID in its component.

    ``edges`` must have two ID columns. Edge direction, duplicate edges and self-loops are ignored.
    """
    while True:
        edges = checkpoint(
            _contract_locally(snapshot(_canonicalize_edges(edges)), links_per_task)
        )
        symmetric_edges = edges.union(edges.select("other", "node"))
        nodes = symmetric_edges.groupBy("node").agg(
            F.least("node", F.min("other")).alias("smallest"),
            F.max("other").alias("largest"),
            F.count("*").alias("degree"),
        )
        # Convergence check: in a star forest, a node with a smaller neighbour has no other neighbours.
        node_stats = snapshot(
            nodes, unsettled=F.count_if(F.col("smallest") < F.least("node", "largest"))
        )
        if not node_stats.totals["unsettled"]:
            return node_stats.frame.select(
                F.col("node").alias("doc_id"), F.col("smallest").alias("component_id")
            )
        reversed_edges = edges.toDF("other", "node")
        large_stars = join_lookup(
            reversed_edges, node_stats, "node", weight="degree"
        ).select("other", "smallest")
        edges = _small_star(checkpoint(large_stars.toDF("node", "other")))


def union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Update ``roots`` (initially 0, 1, 2, ...) in place so each node points to the lowest index in its component."""
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _contract_locally(edges: Snapshot, links_per_task: int) -> DataFrame:
    """Connect each node to the smallest node reachable in its partition. Hash on both endpoints to avoid skew."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if edge_arrays := [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]:
            ids, endpoint_indices = np.unique(
                np.hstack(edge_arrays).ravel(), return_inverse=True
            )
            roots = np.arange(len(ids))
            union_find(roots, *endpoint_indices.reshape(2, -1))
            yield pa.record_batch({"node": ids, "other": ids[roots]}).filter(
                ids != ids[roots]
            )

    n_partitions = edges.rows // links_per_task + 1
    partitioned_edges = edges.frame.repartitionById(
        n_partitions, F.pmod(F.hash("node", "other"), n_partitions)
    )
    return partitioned_edges.mapInArrow(contract_partition, "node bigint, other bigint")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    node_stats = snapshot(
        edges.groupBy("node").agg(
            F.min("other").alias("smallest"), F.count("*").alias("degree")
        )
    )
    rewired_edges = join_lookup(edges, node_stats, "node", weight="degree").select(
        "other", "smallest"
    )
    return _canonicalize_edges(
        rewired_edges.union(node_stats.frame.select("node", "smallest"))
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger ID (``node``) to the smaller (``other``), and deduplicate."""
    pairs = edges.toDF("one", "two").where(F.col("one") != F.col("two"))
    return pairs.select(
        F.greatest("one", "two").alias("node"), F.least("one", "two").alias("other")
    ).distinct()
