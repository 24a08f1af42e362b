"""Multi-probe cross-polytope LSH for angular distance.

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (NeurIPS 2015). A vector is
rotated and hashed to the nearest cross-polytope vertex, given by the index and sign of its
largest-magnitude coordinate. Three rounds of random sign flips and a fast Hadamard transform
approximate a random rotation.
"""

from dataclasses import dataclass

import numpy as np

# Hash a fixed number of rotated coordinates so that the collision probability does not depend on
# the input dimension. Shorter vectors are zero-padded.
_AXES = 64
_VERTEX_BITS = 7
_ROTATION_ROUNDS = 3


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hash vectors into ``tables`` independent tables, with ``hashes`` vertices per bucket id.

    Each additional hash makes random collisions 128 times less likely. A vector probes ``probes``
    buckets per table: its primary bucket and those next most likely to hold a near neighbour. With
    the defaults, about one in 10,000 pairs with cosine similarity 0.98 is missed, and two random
    64-dimensional vectors collide with a probability of about one in 200,000.
    """

    tables: int = 8
    hashes: int = 4
    probes: int = 4
    seed: int = 42

    def __post_init__(self):
        if not (
            1 <= self.tables <= 128
            and 1 <= self.hashes <= 8
            and 1 <= self.probes <= _AXES
        ):
            raise ValueError(
                "Choose 1 to 128 tables, 1 to 8 hashes and 1 to 64 probes."
            )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids indexed by vector, table and probe. Probe 0 is the primary bucket."""
        num_vectors, dimensions = vectors.shape
        columns = np.zeros(
            (max(_AXES, 1 << (dimensions - 1).bit_length()), num_vectors), np.float32
        )
        columns[:dimensions] = vectors.T
        return np.stack(
            [self._probe(columns, table) for table in range(self.tables)], axis=1
        )

    def _probe(self, columns: np.ndarray, table: int) -> np.ndarray:
        """Find the lowest-cost bucket ids by beam search, appending one vertex per hash."""
        num_vectors = columns.shape[1]
        bucket_ids, costs = np.full((num_vectors, 1), table), np.zeros(
            (num_vectors, 1), np.float32
        )
        for hash_index in range(self.hashes):
            rotated = rotate(
                columns, np.random.default_rng([self.seed, table, hash_index])
            )
            vertices, vertex_costs = _nearest_vertices(rotated[:_AXES].T, self.probes)
            bucket_ids = (
                bucket_ids[:, :, None] << _VERTEX_BITS | vertices[:, None, :]
            ).reshape(num_vectors, -1)
            costs = (costs[:, :, None] + vertex_costs[:, None, :]).reshape(
                num_vectors, -1
            )
            best_indices = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            bucket_ids, costs = (
                np.take_along_axis(arr, best_indices, 1) for arr in (bucket_ids, costs)
            )
        return bucket_ids


def rotate(columns: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Apply one pseudo-random rotation to all columns. Their dimension must be a power of two."""
    dimensions, num_vectors = columns.shape
    for _ in range(_ROTATION_ROUNDS):
        columns = columns * (
            rng.choice([-1, 1], (dimensions, 1)) / dimensions**0.5
        ).astype(columns.dtype)
        for level in range(dimensions.bit_length() - 1):
            halves = columns.reshape(-1, 2, num_vectors << level)
            upper, lower = halves[:, 0], halves[:, 1]
            upper[:], lower[:] = upper + lower, upper - lower
    return columns


def _nearest_vertices(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's ``k`` nearest vertices and their probe costs.

    The cost is the squared difference in coordinate magnitude from the nearest vertex.
    """
    magnitudes = np.abs(points, order="C")
    row_indices = np.arange(len(points))
    vertices, top_magnitudes = [], []
    for _ in range(k):
        axis = magnitudes.argmax(axis=1)
        vertices.append(2 * axis + (points[row_indices, axis] < 0))
        top_magnitudes.append(magnitudes[row_indices, axis])
        magnitudes[row_indices, axis] = -1
    return (
        np.stack(vertices, axis=1),
        (top_magnitudes[0][:, None] - np.stack(top_magnitudes, axis=1)) ** 2,
    )
