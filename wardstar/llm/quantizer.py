"""Product quantisation (Jégou, Douze and Schmid, 2011), fitted on an in-memory sample."""

import math
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 10
_CODEBOOK_SIZE = 256
_SUBSPACE_DIMENSIONS = 8

# Number of pairs simulated exactly at the similarity threshold to calibrate the probe count.
_CALIBRATION_PAIRS = 2_000


@dataclass(frozen=True)
class ProductQuantizer:
    """Quantizer that splits vectors into equal-width subspaces, with one codebook for each."""

    codebooks: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: np.ndarray,
        num_subspaces: int,
        codebook_size: int,
        rng: np.random.Generator,
    ) -> "ProductQuantizer":
        """Fit up to ``codebook_size`` centroids per subspace using k-means."""
        subvectors = np.split(vectors, num_subspaces, axis=1)
        return cls(
            np.stack(
                [_k_means(sub, min(codebook_size, len(sub)), rng) for sub in subvectors]
            )
        )

    def tables(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Return a table of squared centroid-to-vector distances for each subspace."""
        subvectors = np.split(vectors, len(self.codebooks), axis=1)
        return [
            _squared_distances(codebook, sub)
            for codebook, sub in zip(self.codebooks, subvectors)
        ]

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of each vector's nearest centroid in each subspace."""
        subvectors = np.split(vectors, len(self.codebooks), axis=1)
        return np.column_stack(
            [
                _nearest_centroid(sub, codebook)
                for codebook, sub in zip(self.codebooks, subvectors)
            ]
        )

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors from their codes."""
        return np.hstack(
            [codebook[column] for codebook, column in zip(self.codebooks, codes.T)]
        )


@dataclass(frozen=True)
class InvertedIndex:
    """Inverted multi-index: coarse lists, plus codes for the residuals from each list's centre.

    A centre is a pair of centroids, one for each half of a vector (Babenko and Lempitsky, 2012),
    so a sample of a few thousand vectors is enough to fit a million lists.

    Attributes:
        probes: Number of nearest lists to search for each vector.
    """

    coarse: ProductQuantizer
    residual: ProductQuantizer
    probes: int

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_lists: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> "InvertedIndex":
        """Fit on unit vectors, with enough probes to reach ``recall`` at the threshold."""
        rng = np.random.default_rng(seed)
        num_subspaces = math.ceil(sample.shape[1] / _SUBSPACE_DIMENSIONS)
        dim = num_subspaces * _SUBSPACE_DIMENSIONS
        vectors = _pad_or_truncate(sample, dim)
        coarse = ProductQuantizer.fit(vectors, 2, math.ceil(math.sqrt(num_lists)), rng)
        residuals = vectors - coarse.decode(coarse.encode(vectors))
        residual = ProductQuantizer.fit(residuals, num_subspaces, _CODEBOOK_SIZE, rng)

        anchors = rng.choice(sample, _CALIBRATION_PAIRS)
        anchors, rotated = _pad_or_truncate(anchors, dim), _pad_or_truncate(
            _rotate_randomly(anchors, threshold, rng), dim
        )
        ranks = np.minimum(
            _target_list_ranks(coarse, anchors, rotated),
            _target_list_ranks(coarse, rotated, anchors),
        )
        return cls(
            coarse, residual, int(np.quantile(ranks, recall, method="higher")) + 1
        )

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Pad or truncate unit vectors to the index dimension, which never increases distances."""
        return _pad_or_truncate(vectors, 2 * self.coarse.codebooks.shape[2])

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the lists to probe for each vector, starting with its own."""
        tables = self.coarse.tables(vectors)
        codebook_size = len(tables[0])
        # The pair of the i-th and j-th nearest centroids has at least i * j - 1 nearer pairs.
        rank_range = np.arange(1, min(codebook_size, self.probes) + 1)
        ranks = np.nonzero(np.outer(rank_range, rank_range) <= self.probes)
        half_codes = [
            table.argsort(axis=0, kind="stable")[rank]
            for table, rank in zip(tables, ranks)
        ]
        distances = sum(
            np.take_along_axis(table, codes, 0)
            for table, codes in zip(tables, half_codes)
        )
        nearest = distances.argsort(axis=0, kind="stable")[: self.probes]
        return np.take_along_axis(
            half_codes[0] * codebook_size + half_codes[1], nearest, 0
        ).T

    def centres(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the centre of each list."""
        return self.coarse.decode(
            np.column_stack(np.divmod(list_ids, self.coarse.codebooks.shape[1]))
        )


def _k_means(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    centroids = rng.choice(points, k, replace=False)
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroid(points, centroids)
        counts = np.bincount(labels, minlength=k)
        sums = np.column_stack([np.bincount(labels, column, k) for column in points.T])
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def _pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    padding = max(dim - vectors.shape[1], 0)
    return np.pad(vectors[:, :dim].astype(np.float32), ((0, 0), (0, padding)))


def _rotate_randomly(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction by the angle with the given cosine."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(min=1e-9)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def _target_list_ranks(
    coarse: ProductQuantizer, queries: np.ndarray, targets: np.ndarray
) -> list[int]:
    """Count the lists that are nearer to each query than its target's list."""
    left_table, right_table = coarse.tables(queries)
    return [
        np.count_nonzero(np.add.outer(left, right) < left[code[0]] + right[code[1]])
        for left, right, code in zip(
            left_table.T, right_table.T, coarse.encode(targets)
        )
    ]
