"""Task-local steps of the Jaccard similarity join: assign sets to pivots and join a region that fits in memory.

The Jaccard distance is a metric. Each set is assigned to its nearest pivot. If two sets within distance r have
different pivots, the triangle inequality puts each in the window of the other's pivot: that pivot is at most 2r
further away than its own. A region can therefore be partitioned into cells, one per pivot and one per pair of
opposing windows, so that every similar pair lies in exactly one cell (Jacox and Samet, 2008).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

from millrace.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    spans,
    segment_sums,
)
from millrace.llm.components import union_find

# A region is either a self-join, with all members on BOTH sides, or a join of its LEFT and RIGHT members.
BOTH, LEFT, RIGHT = range(3)

PIVOTS = 8

# Pivot partitioning pays off only for regions with more pairs than this, and if it prunes at least a quarter of them.
MIN_DIVIDED_PAIRS = 256
MAX_REMAINING_SHARE = 0.75

# Maximum number of rows and columns of the matrices that are multiplied to compute intersection sizes.
MATRIX_SIDE = 1024

_ROUNDING = 1e-9


class ShingleSets:
    """Sets of shingle hashes. A shingle unique to one set counts toward that set's size but is not stored."""

    def __init__(self, packed_sets: Sequence[bytes]):
        self.sizes = np.array([len(shingles) // 8 for shingles in packed_sets])
        codes = (
            pa.array(np.frombuffer(b"".join(packed_sets), np.uint64))
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_shared = np.bincount(codes) > 1
        self._codes = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
        self._counts = segment_sums(is_shared[codes], self.sizes)
        self._starts = counts_to_offsets(self._counts)[:-1]

    def overlaps(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes for every pair of a left and a right set."""
        intersection = np.zeros((len(left), len(right)), np.int64)
        left_buckets = self._parts(left)
        right_buckets = self._parts(right)
        for bucket in left_buckets.keys() & right_buckets.keys():
            (rows, left_matrix), (columns, right_matrix) = _incidence_matrix(
                *left_buckets[bucket]
            ), _incidence_matrix(*right_buckets[bucket])
            intersection[np.ix_(rows, columns)] += (
                left_matrix @ right_matrix.T
            ).astype(np.int64)
        return intersection, self.sizes[left, None] + self.sizes[right] - intersection

    def place(
        self, members: np.ndarray, pivots: np.ndarray, percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each member's nearest pivot and a mask of the pivots (nearest included) whose windows contain it."""
        intersection, union = self.overlaps(members, pivots)
        distances = 1 - intersection / union
        max_distances = (
            distances.min(axis=1, keepdims=True) + 2 * (1 - percent / 100) + _ROUNDING
        )
        return distances.argmin(axis=1), distances <= max_distances

    def _parts(self, members: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Bucket the members' shingles by code range. Codes are in first-seen order, so a bucket has few members."""
        codes = self._codes[spans(self._starts[members], self._counts[members])]
        order = np.argsort(codes // MATRIX_SIDE, kind="stable")
        buckets, columns = np.divmod(codes[order], MATRIX_SIDE)
        bucket_ids, starts = np.unique(buckets, return_index=True)
        member_indices = counts_to_parent_indices(self._counts[members])[order]
        return dict(
            zip(
                bucket_ids.tolist(),
                zip(
                    np.split(member_indices, starts[1:]), np.split(columns, starts[1:])
                ),
            )
        )


def _incidence_matrix(
    member_indices: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    members, rows = np.unique(member_indices, return_inverse=True)
    matrix = np.zeros((len(members), MATRIX_SIDE), np.float32)
    matrix[rows, columns] = 1
    return members, matrix


@dataclass(frozen=True)
class Region:
    """Candidate pairs of a left and a right member. If ``is_inner``, it is a self-join and each pair counts once."""

    left: np.ndarray
    right: np.ndarray
    is_inner: bool

    @classmethod
    def of(cls, sides: np.ndarray) -> "Region":
        """Build a region from the join side of each member."""
        return cls(
            np.flatnonzero(sides != RIGHT),
            np.flatnonzero(sides != LEFT),
            sides[0] == BOTH,
        )

    @property
    def pairs(self) -> int:
        """The number of candidate pairs."""
        return (
            len(self.left) * (len(self.left) - 1) // 2
            if self.is_inner
            else len(self.left) * len(self.right)
        )

    def cells(self, sets: ShingleSets, percent: int) -> list["Region"]:
        """Partition the region into cells, using pivots sampled from its members."""
        members = np.union1d(self.left, self.right)
        pivots = np.random.default_rng(len(members)).permutation(members)[:PIVOTS]
        nearest_pivots, in_window = sets.place(members, pivots, percent)
        left = np.searchsorted(members, self.left)
        right = np.searchsorted(members, self.right)
        return [
            Region(
                self.left[(nearest_pivots[left] == i) & in_window[left, j]],
                self.right[(nearest_pivots[right] == j) & in_window[right, i]],
                self.is_inner and i == j,
            )
            for i, j in product(range(len(pivots)), repeat=2)
            if i <= j or not self.is_inner
        ]


def find_similar_pairs(
    sets: ShingleSets, region: Region, percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each pair in the region with Jaccard similarity >= ``percent / 100`` once, in batches of bounded size."""
    if region.pairs > MIN_DIVIDED_PAIRS:
        cells = [cell for cell in region.cells(sets, percent) if cell.pairs]
        if sum(cell.pairs for cell in cells) <= MAX_REMAINING_SHARE * region.pairs:
            for cell in cells:
                yield from find_similar_pairs(sets, cell, percent)
            return
    for i in range(0, len(region.left), MATRIX_SIDE):
        for j in range(i if region.is_inner else 0, len(region.right), MATRIX_SIDE):
            left = region.left[i : i + MATRIX_SIDE]
            right = region.right[j : j + MATRIX_SIDE]
            intersection, union = sets.overlaps(left, right)
            is_similar = 100 * intersection >= percent * union
            rows, columns = np.nonzero(
                np.triu(is_similar, 1) if region.is_inner and i == j else is_similar
            )
            yield left[rows], right[columns]


def join_region(members: pa.Table, percent: int) -> pa.Table:
    """For each matched member, return the smallest id in its local connected component and its matched row count."""
    members = members.sort_by("doc_id")
    doc_ids = members["doc_id"].to_numpy()
    copies = members["copies"].to_numpy()
    roots = np.arange(len(members))
    link_counts = np.zeros(len(members), np.int64)
    region = Region.of(members["side"].to_numpy())
    for left, right in (
        find_similar_pairs(
            ShingleSets(members["shingles"].to_pylist()), region, percent
        )
        if region.pairs
        else ()
    ):
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        union_find(roots, left, right)
    columns = {
        "digest": members["digest"],
        "doc_id": doc_ids,
        "root_id": doc_ids[roots],
        "n_links": link_counts,
    }
    return pa.table(columns).filter(link_counts > 0)
