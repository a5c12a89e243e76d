"""Voronoi partitioning and a recursive similarity join for sets that fit in a single task.

Based on "Metric Space Similarity Joins" (Jacox and Samet, 2008). Only distances to pivots are computed. This yields
all of a pivot's matches, so the pivot can be removed. The remaining sets are assigned to the cell of their nearest
pivot, those in a boundary window are replicated to the neighboring cell, and each cell is joined recursively.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shoptrail.llm.shingles import SimilarityConfig

# A split must reduce the pair count to this fraction. Otherwise boundary replication outweighs the savings.
MAX_SPLIT_COST_RATIO = 0.8

_NUM_PIVOTS = 8


def _most_frequent_class(labels: np.ndarray) -> int:
    return np.bincount(labels).argmax()


class JaccardSpace:
    """Jaccard metric space over sets that are concatenated in ``shingles`` and referenced by index."""

    def __init__(
        self, shingles: np.ndarray, sizes: np.ndarray, similarity: SimilarityConfig
    ) -> None:
        self.sizes, self.similarity = sizes, similarity
        # Encode each set as a bitset over the shingles that occur in at least two sets.
        _, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        shared = counts[inverse] > 1
        rows = np.repeat(np.arange(len(sizes)), sizes)[shared]
        columns = (np.cumsum(counts > 1) - 1)[inverse[shared]]
        self.bits = np.zeros(
            (len(sizes), np.count_nonzero(counts > 1) // 64 + 1), np.uint64
        )
        np.bitwise_or.at(
            self.bits,
            (rows, columns // 64),
            np.uint64(1) << (columns % 64).astype(np.uint64),
        )

    def links(
        self, members: np.ndarray, labels: np.ndarray, spanning: bool
    ) -> list[tuple[int, int, float]]:
        """Return the matching pairs among ``members`` as ``(index, index, similarity)`` tuples.

        Pairs with equal ``labels`` are already connected and are skipped. If ``spanning`` is set, each match merges
        two components in ``labels`` in place, so a region is finished as soon as it is connected.
        """
        edges, regions = [], [members]
        while regions:
            members = regions.pop()
            if len(members) < 2:
                continue
            pivots, distances = [], []
            # The largest component needs no pivot: every unconnected pair has an endpoint outside it.
            for pivot, overlap, union in self._pivots(
                members, labels[members] != _most_frequent_class(labels[members])
            ):
                pivot_label = labels[members[pivot]]
                for index in np.flatnonzero(
                    self.similarity.reaches(overlap, union)
                    & (labels[members] != pivot_label)
                ):
                    if (other_label := labels[members[index]]) != pivot_label:
                        edges.append(
                            (
                                members[pivot],
                                members[index],
                                overlap[index] / union[index],
                            )
                        )
                        if spanning:
                            labels[labels == other_label] = pivot_label
                pivots.append(pivot)
                distances.append(1 - overlap / union)
            if pivots:
                rest = np.delete(members, pivots)
                cells = [
                    rest[mask]
                    for mask in self._cells(np.delete(distances, pivots, axis=1))
                ]
                regions += (
                    cells
                    if sum(len(cell) ** 2 for cell in cells)
                    <= MAX_SPLIT_COST_RATIO * len(rest) ** 2
                    else [rest]
                )
        return edges

    def cells(self, in_sample: np.ndarray) -> list[np.ndarray]:
        """Return the cells each set is assigned or replicated to. Pivots depend only on the ``in_sample`` sets."""
        distances = [
            1 - overlap / union
            for _, overlap, union in self._pivots(np.arange(len(in_sample)), in_sample)
        ]
        return [
            np.flatnonzero(mask)
            for mask in self._cells(np.array(distances or [np.zeros(len(in_sample))])).T
        ]

    def core(self, in_sample: np.ndarray) -> tuple[int, np.ndarray]:
        """Return the first set of the sample's largest component, and a mask of all sets connected to it."""
        labels = np.arange(len(in_sample))
        sample = np.flatnonzero(in_sample)
        if not len(sample):
            return 0, in_sample
        self.links(sample, labels, spanning=True)
        anchor = sample[labels[sample] == _most_frequent_class(labels[sample])][0]
        self.links(np.arange(len(in_sample)), labels, spanning=True)
        return anchor, labels == labels[anchor]

    def _pivots(
        self, members: np.ndarray, eligible: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each pivot with its intersection and union sizes against every member.

        Pivots are chosen by farthest-first traversal, and none lies within another's boundary window.
        """
        min_distances = np.where(eligible, np.inf, 0)
        for _ in range(_NUM_PIVOTS):
            pivot = min_distances.argmax()
            if min_distances[pivot] <= self.similarity.window:
                return
            overlap = np.bitwise_count(
                self.bits[members] & self.bits[members[pivot]]
            ).sum(1, dtype=np.int64)
            overlap[pivot] = self.sizes[members[pivot]]
            union = self.sizes[members] + overlap[pivot] - overlap
            yield pivot, overlap, union
            min_distances = np.minimum(min_distances, 1 - overlap / union)

    def _cells(self, distances: np.ndarray) -> np.ndarray:
        """Return a membership mask per cell. A pair needs only one common cell, so replicas go to earlier pivots."""
        up_to_nearest = np.arange(len(distances))[:, None] <= distances.argmin(0)
        return up_to_nearest & (distances <= distances.min(0) + self.similarity.window)
