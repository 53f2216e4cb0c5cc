"""Exact Jaccard similarity self-join of documents on their word shingles, implemented as a metric-space join.

Documents are partitioned into Voronoi regions around pivots, and those near a boundary are replicated into windows
derived from the triangle inequality. Regions are partitioned recursively: by Spark while a region is too large for a
task, then within the task (see ``voronoi``). Matching pairs (links) are never materialized as rows: each region emits
spanning star edges and a link count per member.

Unrelated texts are all at distance 1 from each other, so pivots cannot partition a whole corpus. The initial regions
therefore come from prefix filtering: two matching sets must share one of their rarest shingles (Chaudhuri et al.,
2006), so no link can cross these regions. Identical sets are deduplicated before the join.

In a large corpus, phrases shared by chance merge unrelated clusters into one region, and a single cluster may contain
very many near-duplicates. Pivots cannot split either case, so such regions are compared in tiles of bounded size. A
set is replicated only to tiles where it may have a match, and tiles are shuffled in batches (waves) to limit the
replicas on disk at once. Work on a cluster is distributed, but remains quadratic in its size, like its link count.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    binary_column,
    list_column,
    counts_to_offsets,
    counts_to_parent_indices,
    spans,
    run_start_mask,
    segment_sums,
)
from millrace.llm.components import connected_components
from millrace.llm.rows import (
    join_results,
    content_hash,
    select_keyed_texts,
    doc_id_or_surrogate,
    checkpoint_and_release_shuffle,
    temp_column_name,
)
from millrace.llm.shared_keys import CountedBlock, count_keys
from millrace.llm.voronoi import (
    BOTH,
    LEFT,
    MAX_REMAINING_SHARE,
    PIVOTS,
    RIGHT,
    ShingleSets,
    join_region,
)
from millrace.llm.words import Words, blocks, span_hashes
from millrace.operators.joins import join_lookup
from millrace.operators.materialize import Snapshot, checkpoint, snapshot

# Maximum size of a region joined in a single task, and the fixed overhead counted for each member.
REGION_BYTES = 16 * 2**20
MEMBER_BYTES = 2048

# Groups of related sets smaller than this fraction of a region share tiles with other groups.
POOLED_SHARE = 1 / 8

# The wave size is the total size of all sets or this many full regions per core, whichever is larger.
REGIONS_PER_CORE = 2

_ROW = ["doc_id", "content_hash"]
_MEMBER = ["region", "side", "digest", "doc_id", "copies", "shingles", "anchors"]


def with_near_duplicate_clusters(
    docs: DataFrame, width: int = 5, percent: int = 80, region_bytes: int = REGION_BYTES
) -> DataFrame:
    """Cluster near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``n_links``.

    Each document is represented by its distinct shingles of ``width`` words after ASCII lowercasing; a shorter text is
    a single shingle. Shingles are compared by 64-bit hash. Two rows are linked if their Jaccard similarity is at least
    ``percent`` / 100. ``n_links`` counts the other rows linked to a row, and ``component_id`` is the smallest id in its
    connected component, including its own. ``region_bytes`` bounds task memory and does not affect the result.

    Null or empty texts have no shingles and no links. Duplicate rows link to each other, and rows with the same id
    belong to the same component. Rows with a null id are identified by ``rows.doc_id_or_surrogate``.
    """
    return join_results(
        docs, _cluster_near_duplicates(docs, width, percent, region_bytes)
    )


def without_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each ``with_near_duplicate_clusters`` cluster.

    All columns are preserved. Rows with the same id and text are deduplicated to one row. Documents without words
    belong to no cluster, so they are all kept.
    """
    clusters = _cluster_near_duplicates(docs, width, percent, REGION_BYTES)
    id_col = temp_column_name()
    hash_col = temp_column_name()
    rank_col = temp_column_name()
    canonical_keys = (
        clusters.where(F.col("doc_id") == F.col("component_id"))
        .select(*_ROW)
        .toDF(id_col, hash_col)
    )
    canonical_docs = docs.withColumns(
        {id_col: doc_id_or_surrogate(), hash_col: content_hash()}
    ).join(canonical_keys, [id_col, hash_col], "semi")
    tiebreaker = F.to_json(
        F.struct(
            *[
                F.col(f"`{name.replace('`', '``')}`")
                for name in docs.drop("text").columns
            ]
        )
    )
    ranked = canonical_docs.withColumn(
        rank_col,
        F.row_number().over(Window.partitionBy(id_col, hash_col).orderBy(tiebreaker)),
    )
    return ranked.where(F.col(rank_col) == 1).drop(id_col, hash_col, rank_col)


def _cluster_near_duplicates(
    docs: DataFrame, width: int, percent: int, region_bytes: int
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle has at least one word, and the similarity is a percentage above 0"
        )
    texts = select_keyed_texts(docs)
    schema = (
        "doc_id bigint, content_hash bigint, n_shingles bigint, anchors array<bigint>"
    )
    raw_profiles = count_keys(
        texts, partial(shingle_sets, width), partial(_find_anchors, percent), schema
    )
    profiles = checkpoint_and_release_shuffle(raw_profiles.dropDuplicates(_ROW))
    candidate_sets = checkpoint_and_release_shuffle(
        _build_candidate_sets(texts, profiles, width)
    )

    distinct_sets = candidate_sets.groupBy("region", "digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("shingles").alias("shingles"),
        F.first("anchors").alias("anchors"),
    )
    members = checkpoint_and_release_shuffle(
        distinct_sets.withColumn("side", F.lit(BOTH)).select(*_MEMBER)
    )
    waves = _partition_regions(members, percent, region_bytes)
    near_matches = reduce(
        DataFrame.union,
        [
            checkpoint_and_release_shuffle(_join_regions(wave, percent))
            for wave in waves
        ],
    )

    exact_matches = members.selectExpr(
        "digest", "doc_id", "doc_id AS root_id", "copies - 1 AS n_links", "copies"
    )
    set_stats = (
        exact_matches.unionByName(near_matches, allowMissingColumns=True)
        .groupBy("digest")
        .agg(
            F.min("root_id").alias("root_id"),
            F.sum("n_links").alias("n_links"),
            F.max("copies").alias("copies"),
        )
    )
    doc_links = checkpoint(
        join_lookup(
            candidate_sets.select(*_ROW, "digest").distinct(),
            set_stats,
            "digest",
            weight="copies",
        )
    )
    components = connected_components(
        doc_links.select("doc_id", "root_id").union(
            near_matches.select("doc_id", "root_id")
        )
    )
    return (
        profiles.join(doc_links, _ROW, "left")
        .join(components, "doc_id", "left")
        .select(
            *_ROW,
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            "n_links",
        )
        .fillna(0, "n_links")
    )


def shingle_sets(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the hash count per text."""
    words = Words.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = spans(counts_to_offsets(words.counts)[:-1], counts)
    hashes = span_hashes(words.hashes(), starts, starts + np.repeat(widths, counts))
    for doc_hashes in np.split(hashes, counts_to_offsets(counts)[1:-1]):
        doc_hashes.sort()
    is_first = run_start_mask(hashes, counts_to_parent_indices(counts))
    return hashes[is_first], segment_sums(is_first, counts)


def _find_anchors(percent: int, block: CountedBlock) -> pa.Table:
    """Compute each row's blocking keys (``anchors``) by prefix filtering. Linked rows share at least one anchor.

    For each shingle in a row's prefix that also occurs in other rows, the anchor is the id of the first document
    containing it. A set of n shingles shares at least ``percent`` percent of them with any match. So under any global
    ordering, here by document frequency and then by first document id, the first shingle they share is among the first
    ``n - ceil(n * percent / 100) + 1`` of both sets.
    """
    n_shared = segment_sums(block.holders > 1, block.counts)
    prefix_lengths = np.clip(
        n_shared + (-percent * block.counts) // 100 + 1, 0, n_shared
    )
    row_indices = counts_to_parent_indices(block.counts)
    positions = np.flatnonzero((block.holders > 1) & (prefix_lengths > 0)[row_indices])
    positions = positions[
        np.lexsort(
            (
                block.first_ids[positions],
                block.holders[positions],
                row_indices[positions],
            )
        )
    ]
    positions = positions[
        spans(
            counts_to_offsets(np.where(prefix_lengths > 0, n_shared, 0))[:-1],
            prefix_lengths,
        )
    ]
    positions = positions[
        np.lexsort((block.first_ids[positions], row_indices[positions]))
    ]
    positions = positions[
        run_start_mask(row_indices[positions], block.first_ids[positions])
    ]
    anchors = list_column(
        block.first_ids[positions],
        np.bincount(row_indices[positions], minlength=len(block.counts)),
    )
    columns = [block.doc_ids, block.content_hashes, block.counts, anchors]
    return pa.table(columns, [*_ROW, "n_shingles", "anchors"])


def _build_candidate_sets(
    texts: DataFrame, profiles: DataFrame, width: int
) -> DataFrame:
    """Return the rows that have ``anchors``, with their ``shingles``, the shingles' ``digest`` and a ``region``.

    The initial region is the row's connected component in the graph of documents and their anchors.
    """

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            shingles = binary_column(*shingle_sets(width, block["text"]))
            yield block.select([*_ROW, "anchors", "region"]).append_column(
                "shingles", shingles
            )

    components = connected_components(profiles.select("doc_id", F.explode("anchors")))
    candidates = profiles.where(F.size("anchors") > 0).join(
        components, "doc_id", "left"
    )
    candidate_texts = texts.join(
        candidates.select(
            *_ROW, "anchors", F.coalesce("component_id", "doc_id").alias("region")
        ),
        _ROW,
    )
    schema = "doc_id bigint, content_hash bigint, anchors array<bigint>, region bigint, shingles binary"
    candidate_sets = candidate_texts.mapInArrow(compute_shingles, schema)
    return candidate_sets.withColumns(
        {"region": F.col("region").cast("string"), "digest": F.unhex(F.md5("shingles"))}
    )


def _partition_regions(
    members: DataFrame, percent: int, region_bytes: int
) -> Iterator[DataFrame]:
    """Partition regions level by level until each fits in a task, yielding waves of complete regions.

    A region is identified by its path of cells. Pivot partitioning replicates sets and every level is materialized, so
    a level's cells must fit in one wave. A region whose cells would exceed its share of that budget is tiled instead.
    """
    small_regions, wave_bytes = [], None
    while True:
        total_bytes = F.sum(_member_bytes()).alias("bytes")
        region_stats = members.groupBy("region").agg(
            total_bytes, F.count("*").alias("n"), _pair_count().alias("pairs")
        )
        region_stats = region_stats.withColumn(
            "lanes", F.ceil(F.col("bytes") / region_bytes).cast("int")
        )
        large_regions = snapshot(
            region_stats.where(F.col("lanes") > 1), bytes=F.sum("bytes")
        )
        if not large_regions.rows:
            yield reduce(DataFrame.union, small_regions, members)
            return
        wave_bytes = wave_bytes or _compute_wave_bytes(members)
        small_regions.append(
            join_lookup(members, large_regions, "region", "anti", weight="n")
        )
        assigned = checkpoint_and_release_shuffle(
            _partition_by_pivots(
                members, large_regions.where(F.col("pairs") > 0), percent
            )
        )

        split_stats = (
            _replicate_to_cells(assigned)
            .groupBy("parent", "region")
            .agg(_pair_count().alias("pairs"), total_bytes)
        )
        split_stats = split_stats.groupBy(F.col("parent").alias("region")).agg(
            F.sum("pairs").alias("remaining"), F.sum("bytes").alias("cell_bytes")
        )
        with_stats = join_lookup(assigned, split_stats, "region")
        within_budget = (
            F.col("cell_bytes") / wave_bytes
            <= F.col("bytes") / large_regions.totals["bytes"]
        )
        should_split = within_budget & (
            F.col("remaining") <= MAX_REMAINING_SHARE * F.col("pairs")
        )

        yield from _tile_regions(
            with_stats.where(~should_split).select(*_MEMBER, "lanes"),
            region_bytes,
            wave_bytes,
        )
        members = _replicate_to_cells(with_stats.where(should_split)).select(*_MEMBER)


def _member_bytes() -> Column:
    return F.octet_length("shingles").cast("bigint") + MEMBER_BYTES


def _compute_wave_bytes(members: DataFrame) -> int:
    cores = members.sparkSession.sparkContext.defaultParallelism
    return max(
        members.agg(F.sum(_member_bytes())).first()[0],
        REGIONS_PER_CORE * cores * REGION_BYTES,
    )


def _tile_regions(
    members: DataFrame, region_bytes: int, wave_bytes: int
) -> Iterator[DataFrame]:
    """Tile the regions that pivots cannot split, yielding their cells in waves of about ``wave_bytes``."""
    metadata = snapshot(
        members.select(
            "region", "digest", "anchors", "lanes", _member_bytes().alias("bytes")
        )
    )
    if not metadata.rows:
        return
    assignments = snapshot(
        _partition_by_anchors(metadata.frame, region_bytes),
        bytes=F.sum(F.col("bytes") * F.size("windows")),
    )
    cells = _replicate_to_cells(
        members.join(assignments.frame, ["region", "digest"])
    ).select(*_MEMBER)
    n_waves = math.ceil(assignments.totals["bytes"] / wave_bytes)
    for wave in range(n_waves):
        yield cells.where(F.pmod(F.xxhash64("region"), n_waves) == wave)


def _partition_by_anchors(metadata: DataFrame, region_bytes: int) -> DataFrame:
    """Assign each member a ``home`` partition of about half ``region_bytes``, and its ``windows``.

    The windows are the partitions containing any of the member's anchors. Linked members share an anchor, so each has
    the other's home among its windows, however homes are assigned. To limit replication, members are grouped by their
    most frequent anchor, and each group is spread over only as many partitions as its size requires.
    """
    member_cols = ["region", "digest", "lanes", "bytes"]
    member_anchors = metadata.select(*member_cols, F.explode("anchors").alias("anchor"))
    member_anchors = member_anchors.withColumn(
        "anchor", F.concat_ws(":", "region", "anchor")
    )
    anchor_counts = member_anchors.groupBy("anchor").agg(F.count("*").alias("n"))
    top_anchor = F.max_by("anchor", F.struct("n", "anchor")).alias("group")
    grouped = checkpoint(
        join_lookup(member_anchors, anchor_counts, "anchor", weight="n")
        .groupBy(*member_cols)
        .agg(top_anchor)
    )

    group_stats = grouped.groupBy("group").agg(
        (F.sum("bytes") / region_bytes).alias("share"), F.count("*").alias("n")
    )
    pooled_partition = F.pmod(F.xxhash64("group"), 2 * F.col("lanes"))
    dedicated_partition = F.xxhash64(
        "group", F.pmod(F.xxhash64("digest", "region"), F.ceil(2 * F.col("share")))
    )
    home = (
        F.when(F.col("share") < POOLED_SHARE, pooled_partition)
        .otherwise(dedicated_partition)
        .alias("home")
    )
    home_partitions = join_lookup(grouped, group_stats, "group", weight="n").select(
        "region", "digest", home
    )

    assigned = checkpoint(member_anchors.join(home_partitions, ["region", "digest"]))
    anchor_partitions = assigned.groupBy("anchor").agg(
        F.collect_set("home").alias("homes"), F.count("*").alias("n")
    )
    windows = F.array_distinct(F.flatten(F.collect_list("homes"))).alias("windows")
    return (
        join_lookup(assigned, anchor_partitions, "anchor", weight="n")
        .groupBy("region", "digest", "bytes", "home")
        .agg(windows)
    )


def _join_regions(members: DataFrame, percent: int) -> DataFrame:
    def find_matches(region: pa.Table) -> pa.Table:
        return join_region(region, percent)

    regions = members.drop("anchors").groupBy("region")
    return regions.applyInArrow(
        find_matches, "digest binary, doc_id bigint, root_id bigint, n_links bigint"
    )


def _pair_count() -> Column:
    """Return an aggregate expression that counts the candidate pairs in a region."""
    n_both, n_left, n_right = (
        F.count_if(F.col("side") == side).cast("double") for side in (BOTH, LEFT, RIGHT)
    )
    return n_both * (n_both - 1) / 2 + n_left * n_right


def _partition_by_pivots(
    members: DataFrame, large_regions: Snapshot, percent: int
) -> DataFrame:
    """Add ``home`` and ``windows`` to the members of large regions.

    Each region is hashed into ``lanes`` buckets, and its pivots are replicated to every bucket.
    """

    def assign_partitions(bucket: pa.Table, pivots: pa.Table) -> pa.Table:
        sets = ShingleSets(
            [
                *bucket["shingles"].to_pylist(),
                *pivots.sort_by("pivot")["shingles"].to_pylist(),
            ]
        )
        home_partitions, window_mask = sets.place(
            np.arange(len(bucket)), len(bucket) + np.arange(len(pivots)), percent
        )
        windows = list_column(
            np.nonzero(window_mask)[1].copy(), window_mask.sum(axis=1)
        )
        return bucket.append_column("home", pa.array(home_partitions)).append_column(
            "windows", windows
        )

    sample_hash = F.xxhash64("region", "digest")
    large_members = join_lookup(members, large_regions, "region", weight="n")
    pivots = (
        large_members.groupBy(
            "region", "lanes", F.pmod(sample_hash, PIVOTS).alias("pivot")
        )
        .agg(F.min_by("shingles", sample_hash).alias("shingles"))
        .selectExpr(
            "region AS divided",
            "pivot",
            "shingles",
            "explode(sequence(0, lanes - 1)) AS copy",
        )
    )
    large_members = large_members.withColumn("lane", F.pmod(F.hash("digest"), "lanes"))
    schema = f"{large_members.schema.toNullable().toDDL()}, home bigint, windows array<bigint>"
    return (
        large_members.groupBy("region", "lane")
        .cogroup(pivots.groupBy("divided", "copy"))
        .applyInArrow(assign_partitions, schema)
    )


def _replicate_to_cells(assigned: DataFrame) -> DataFrame:
    """Replicate each member to one cell per window. A cell is identified by its left and right home partitions."""
    parent, side, home, window = map(F.col, ("region", "side", "home", "window"))
    new_side = (
        F.when((side != BOTH) | (home == window), side)
        .when(home < window, LEFT)
        .otherwise(RIGHT)
    )
    cell = F.when(new_side == RIGHT, F.concat_ws("-", window, home)).otherwise(
        F.concat_ws("-", home, window)
    )
    replicated = assigned.withColumn("window", F.explode("windows"))
    return replicated.withColumns(
        {"parent": parent, "region": F.concat_ws("/", parent, cell), "side": new_side}
    )
