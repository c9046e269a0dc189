"""A hierarchical k-means tree with best-bin-first traversal for maximum inner product search.

Based on Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data", 2014.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np

from headword.llm.arrays import iter_group_indices

# Lloyd's algorithm stops once an iteration reassigns at most this fraction of the points.
CONVERGENCE_THRESHOLD = 0.01
# A branch's priority assumes that its best leaf scores this many standard deviations above its centroid.
OPTIMISM_FACTOR = 2.0


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _run_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run k-means and return the row indices of up to ``n_clusters`` non-empty clusters."""
    labels = _find_nearest_centroids(
        points, rng.choice(points, n_clusters, replace=False)
    )
    inertia = math.inf
    while True:
        cluster_ids, clusters = zip(*iter_group_indices(labels))
        centroids = np.array([points[rows].mean(axis=0) for rows in clusters])
        nearest = _find_nearest_centroids(points, centroids)
        new_labels = np.array(cluster_ids)[nearest]
        new_inertia = ((points - centroids[nearest]) ** 2).sum()
        if (
            np.mean(new_labels != labels) <= CONVERGENCE_THRESHOLD
            or not new_inertia < inertia
        ):
            return list(clusters)
        labels, inertia = new_labels, new_inertia


class KMeansTree:
    """A k-means tree fitted on ``sample``, with about ``leaf_rows`` sample rows per leaf. Node 0 is the root."""

    def __init__(
        self, sample: np.ndarray, branching: int, leaf_rows: float, seed: int = 0
    ):
        rng = np.random.default_rng(seed)
        centroids = []
        spreads = []
        self._children: list[list[int]] = []
        stack: list[tuple[list[int], np.ndarray]] = [([], np.arange(len(sample)))]
        # Build depth-first so that leaves in the same subtree get nearby node ids.
        while stack:
            siblings, rows = stack.pop()
            points, children = sample[rows], []
            siblings.append(len(centroids))
            centroids.append(points.mean(axis=0))
            self._children.append(children)
            n_clusters = min(branching, round(len(rows) / leaf_rows))
            clusters = (
                _run_kmeans(points, n_clusters, rng)
                if n_clusters > 1
                else [np.arange(len(rows))]
            )
            spreads.append(
                math.sqrt(
                    np.mean(
                        [
                            (points[cluster].mean(axis=0) - centroids[-1]) ** 2
                            for cluster in clusters
                        ]
                    )
                )
            )
            if len(clusters) > 1:
                stack += [(children, rows[cluster]) for cluster in clusters]
        self._centres = np.array(centroids)
        self._spreads = np.array(spreads)
        self.n_nodes, self.width = self._centres.shape

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by descending to the nearest centroid at every level."""
        leaves = np.empty(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if children := self._children[node]:
                nearest = _find_nearest_centroids(points[rows], self._centres[children])
                stack += [
                    (children[child], rows[cluster])
                    for child, cluster in iter_group_indices(nearest)
                ]
        return leaves

    def leaves_for(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, using one priority queue for the unexplored branches of all levels."""
        queue = [(0.0, 0)]
        spread_weight = OPTIMISM_FACTOR * np.linalg.norm(query)
        while queue:
            _, node = heapq.heappop(queue)
            if children := self._children[node]:
                priorities = (
                    self._centres[children] @ query
                    + spread_weight * self._spreads[children]
                )
                for entry in zip((-priorities).tolist(), children):
                    heapq.heappush(queue, entry)
            else:
                yield node
