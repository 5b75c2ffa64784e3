"""Multiprobe cross-polytope LSH for angular distance (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015)."""

import numpy as np


def hadamard(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(d log d). Length d must be a power of two."""
    size, result = len(vectors), vectors
    for step in range(size.bit_length() - 1):
        halves = result.reshape(1 << step, 2, -1)
        result = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return result.reshape(vectors.shape) / np.sqrt(size)


class CrossPolytopeHash:
    """LSH with `tables` independent tables of 2^`bits` buckets, where vectors a small angle apart tend to collide.

    Each hash rotates a vector with three rounds of random sign flips and a Hadamard transform, then selects the nearest
    signed axis. A bucket id concatenates the table index and several such hashes, the last of which may use only a
    subset of the axes. `bits` is raised to the bit width of one full hash if it is smaller.
    """

    def __init__(self, dimension: int, tables: int, bits: int, seed: int = 0):
        self.width = 1 << (dimension - 1).bit_length()
        bits_per_hash = self.width.bit_length()
        self.tables = tables
        self.bits = max(bits, bits_per_hash)
        self._axes = [
            1 << (min(bits_per_hash, self.bits - bit_offset) - 1)
            for bit_offset in range(0, self.bits, bits_per_hash)
        ]
        self._signs = np.random.default_rng(seed).choice(
            [-1.0, 1.0], (tables, len(self._axes), 3, self.width, 1)
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids with shape (vectors, tables). All vectors must be nonzero."""
        unit_vectors = self._unit_columns(vectors)
        bucket_ids = np.tile(np.arange(self.tables), (len(vectors), 1))
        for table in range(self.tables):
            for projections in self._nearness(unit_vectors, table):
                bucket_ids[:, table] = bucket_ids[:, table] * projections.shape[
                    1
                ] + projections.argmax(axis=1)
        return bucket_ids

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the buckets in each table most likely to contain neighbours, with shape (vectors, tables * num_probes).

        An axis costs the squared difference between its projection and the largest one, and a bucket costs the sum over
        its hashes. The lowest-cost buckets extend the lowest-cost prefixes, so each step keeps only `num_probes` of them.
        """
        unit_vectors = self._unit_columns(vectors)
        table_probes = []
        for table in range(self.tables):
            bucket_ids = np.full((len(vectors), 1), table)
            costs = np.zeros((len(vectors), 1))
            for projections in self._nearness(unit_vectors, table):
                axis_costs = (projections.max(axis=1, keepdims=True) - projections) ** 2
                total_costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(
                    len(vectors), -1
                )
                best_indices = np.argsort(total_costs, axis=1, kind="stable")[
                    :, :num_probes
                ]
                prefix_indices, axes = np.divmod(best_indices, projections.shape[1])
                bucket_ids = (
                    np.take_along_axis(bucket_ids, prefix_indices, axis=1)
                    * projections.shape[1]
                    + axes
                )
                costs = np.take_along_axis(total_costs, best_indices, axis=1)
            table_probes.append(bucket_ids)
        return np.concatenate(table_probes, axis=1)

    def _unit_columns(self, vectors: np.ndarray) -> np.ndarray:
        # Scale by the largest component first to avoid overflow or underflow in the norm.
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self.width, len(vectors)))
        unit_vectors[: vectors.shape[1]] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        return unit_vectors

    def _nearness(self, unit_vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """Return the rotated vectors' projections for each hash in a table, with shape (vectors, signed axes)."""
        projections = []
        for num_axes, rounds in zip(self._axes, self._signs[table]):
            rotated = unit_vectors
            for signs in rounds:
                rotated = hadamard(rotated * signs)
            projections.append(
                np.concatenate([rotated[:num_axes], -rotated[:num_axes]]).T
            )
        return projections
