"""Multiprobe cross-polytope locality-sensitive hashing (LSH) with fast Hadamard rotations.

Based on Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, "Practical and optimal LSH for angular
distance", 2015. Each vector is randomly rotated and hashed to the nearest signed axis.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from headword.llm.embeddings import unit_rows

# Three rounds of random sign flips and a Hadamard transform approximate a uniformly random rotation.
N_TRANSFORMS = 3
TRIAL_PAIRS = 4000


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    width, n_columns = columns.shape
    for level in range(width.bit_length() - 1):
        pairs = columns.reshape(width >> (level + 1), 2, n_columns << level)
        columns = np.stack(
            [pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]], axis=1
        )
    return columns.reshape(width, n_columns) / math.sqrt(width)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH tables with ``2 ** bits`` buckets each, for unit vectors whose dimension ``width`` is a power of two."""

    width: int
    bits: int
    n_probes: int
    seed: int = 0

    def _rotated(
        self, unit_vectors: np.ndarray, table_idx: int, hash_idx: int
    ) -> np.ndarray:
        columns = unit_vectors.T
        rng = np.random.default_rng([self.seed, table_idx, hash_idx])
        for signs in rng.choice([-1.0, 1.0], (N_TRANSFORMS, self.width, 1)):
            columns = hadamard_transform(columns * signs)
        return columns.T

    def probes(self, unit_vectors: np.ndarray, table_idx: int) -> np.ndarray:
        """Return each row's probe sequence: its primary bucket, then those most likely to contain its neighbours."""
        buckets = np.zeros((len(unit_vectors), 1), np.int64)
        costs = np.zeros((len(unit_vectors), 1))
        bits_per_hash = self.width.bit_length()
        # A bucket id concatenates several hashes. The last uses fewer axes so that it yields only the remaining bits.
        for hash_idx, used_bits in enumerate(range(0, self.bits, bits_per_hash)):
            bits = min(bits_per_hash, self.bits - used_bits)
            rotated = self._rotated(unit_vectors, table_idx, hash_idx)[
                :, : 1 << (bits - 1)
            ]
            scores = np.hstack([rotated, -rotated])
            vertices = np.argsort(-scores, axis=1, kind="stable")[:, : self.n_probes]
            gaps = scores.max(axis=1, keepdims=True) - np.take_along_axis(
                scores, vertices, axis=1
            )
            buckets = (buckets[:, :, None] << bits | vertices[:, None]).reshape(
                len(unit_vectors), -1
            )
            costs = (costs[:, :, None] + gaps[:, None] ** 2).reshape(
                len(unit_vectors), -1
            )
            best_idx = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            buckets = np.take_along_axis(buckets, best_idx, axis=1)
            costs = np.take_along_axis(costs, best_idx, axis=1)
        return buckets

    def collide(
        self,
        query_idx: np.ndarray,
        target_idx: np.ndarray,
        unit_vectors: np.ndarray,
        table_idx: int,
    ) -> np.ndarray:
        """Return, for each pair of row indices, whether the query probes the target's primary bucket."""
        buckets = self.probes(unit_vectors, table_idx)
        target_buckets = buckets[target_idx, 0]
        return np.any(
            [probe[query_idx] == target_buckets for probe in buckets.T], axis=0
        )

    def tables_for(self, cosine: float, recall: float) -> int:
        """Estimate the number of tables needed to find a pair with this cosine similarity with probability ``recall``.

        After a random rotation, the collision probability depends only on the angle, so an estimate from
        random pairs holds for any dataset.
        """
        anchors, orthogonal = map(
            unit_rows,
            np.random.default_rng(self.seed).normal(size=(2, TRIAL_PAIRS, self.width)),
        )
        orthogonal = unit_rows(
            orthogonal - anchors * (anchors * orthogonal).sum(axis=1, keepdims=True)
        )
        unit_vectors = np.vstack(
            [anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal]
        )
        rows = np.arange(TRIAL_PAIRS)
        n_misses = (
            TRIAL_PAIRS - self.collide(rows, rows + TRIAL_PAIRS, unit_vectors, 0).sum()
        )
        return math.ceil(
            math.log(1 - recall) / math.log((n_misses + 1) / (TRIAL_PAIRS + 2))
        )
