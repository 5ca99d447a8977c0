"""Inverted file index with product quantization (IVF-PQ; Jégou, Douze and Schmid, 2011).

Each unit vector is assigned to the inverted list of its nearest centroid. Its residual from that
centroid is split into subvectors, and each subvector is stored as a one-byte codeword index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_CODEWORDS = 256
_KMEANS_PASSES = 8
_ROWS_PER_MATMUL = 2_048
_CALIBRATION_PAIRS = 2_000


@dataclass(frozen=True)
class ProductQuantizer:
    """Inverted-list ``centroids``, and ``codebooks`` indexed by subspace, codeword and dimension."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, subspace_width: int, spacing: float
    ) -> ProductQuantizer:
        """Train on unit vectors whose dimension is a multiple of ``subspace_width``.

        Centroids are pruned to be more than ``spacing`` apart. Otherwise, a dense cluster of
        near-duplicates could be split across more lists than a query probes.
        """
        centroids = _prune_close_centroids(_kmeans(sample, lists), spacing)
        residuals = sample - centroids[_nearest_centroids(sample, centroids)]
        subvectors = np.split(residuals, sample.shape[1] // subspace_width, axis=1)
        return cls(
            centroids,
            np.stack([_kmeans(subvector, _CODEWORDS) for subvector in subvectors]),
        )

    @property
    def width(self) -> int:
        """The input vector dimension."""
        return self.centroids.shape[1]

    def nearest_lists(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ids of each vector's ``num_probes`` nearest lists, closest first."""
        distances = _offset_distances(vectors, self.centroids)
        return np.argsort(distances, axis=1)[:, :num_probes].astype(np.int32)

    def probes_needed(
        self, sample: np.ndarray, min_cosine: float, recall: float
    ) -> int:
        """Estimate the minimum number of lists to probe to reach ``recall`` at ``min_cosine``.

        A pair is found if either vector probes the other's list. Calibration uses the hardest
        qualifying pairs: a sample vector and a copy rotated towards another sample vector until
        the pair's cosine similarity is exactly ``min_cosine``.
        """
        rng = np.random.default_rng(0)
        anchors, directions = sample[
            rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))
        ]
        directions = directions + rng.normal(0, 1e-3, directions.shape).astype(
            sample.dtype
        )
        orthogonal = directions - anchors * (directions * anchors).sum(
            axis=1, keepdims=True
        )
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        neighbors = anchors * min_cosine + orthogonal * (1 - min_cosine**2) ** 0.5

        def get_probe_ranks(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
            distances = _offset_distances(queries, self.centroids)
            target_distances = distances[
                np.arange(len(targets)), _nearest_centroids(targets, self.centroids)
            ]
            return (distances < target_distances[:, None]).sum(axis=1)

        ranks = np.minimum(
            get_probe_ranks(anchors, neighbors), get_probe_ranks(neighbors, anchors)
        )
        return int(np.quantile(ranks, recall, method="higher")) + 1

    def encode(
        self, vectors: np.ndarray, lists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ codes and reconstruction error, given its assigned list."""
        subvectors = np.split(
            vectors - self.centroids[lists], len(self.codebooks), axis=1
        )
        codes = [
            _nearest_centroids(subvector, codebook)
            for subvector, codebook in zip(subvectors, self.codebooks)
        ]
        errors = [
            subvector - codebook[code]
            for subvector, codebook, code in zip(subvectors, self.codebooks, codes)
        ]
        return np.stack(codes, axis=1).astype(np.uint8), np.linalg.norm(
            np.hstack(errors), axis=1
        )

    def squared_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from unquantized queries to a list's codes via lookup tables."""
        residuals = queries - self.centroids[list_id]
        distances = np.tile(np.square(residuals).sum(axis=1), (len(codes), 1))
        subvectors = np.split(residuals, len(self.codebooks), axis=1)
        for subvector, codebook, code in zip(subvectors, self.codebooks, codes.T):
            lookup_table = (
                np.square(codebook).sum(axis=1, keepdims=True)
                - 2 * codebook @ subvector.T
            )
            distances += lookup_table[code]
        return distances.T


def _kmeans(points: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` centroids. An empty cluster keeps its previous centroid."""
    centroids = np.random.default_rng(0).permutation(points)[:k].copy()
    for _ in range(_KMEANS_PASSES):
        labels = _nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T], axis=1
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _prune_close_centroids(centroids: np.ndarray, spacing: float) -> np.ndarray:
    keep_mask = np.zeros(len(centroids), bool)
    for i, centroid in enumerate(centroids):
        keep_mask[i] = (
            np.linalg.norm(centroids[keep_mask] - centroid, axis=1) > spacing
        ).all()
    return centroids[keep_mask]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.split(points, range(_ROWS_PER_MATMUL, len(points), _ROWS_PER_MATMUL))
    return np.concatenate(
        [_offset_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _offset_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return np.square(centroids).sum(axis=1) - points @ (2 * centroids.T)
