"""An inverted multi-index for unit vectors.

See Babenko and Lempitsky, "The Inverted Multi-Index" (2012). Each half of a vector has its own
codebook, and a cell is a pair of codewords, so two small codebooks give a fine-grained partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice
from typing import Self

import numpy as np

_KMEANS_STEPS = 10
_CALIBRATION_PAIRS = 2000


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks and the number of nearest cells to probe for each vector."""

    codebooks: tuple[np.ndarray, np.ndarray]
    probes: int = 1

    @classmethod
    def fit(
        cls, sample: np.ndarray, codewords: int, threshold: float, recall: float
    ) -> Self:
        """Train on half of a sample of distinct unit vectors and calibrate `probes` on the rest.

        Pairs exactly at the threshold are the hardest to find, so sampled held-out vectors are
        given synthetic neighbours at that similarity, and probes are added until `recall` is met.
        Training vectors would overestimate recall, as they lie unusually close to their codewords.
        """
        rng = np.random.default_rng(0)
        training, held_out = sample[::2], sample[1::2]
        index = cls(
            tuple(
                _kmeans(subvectors, codewords, rng)
                for subvectors in _split_subvectors(training)
            )
        )
        if not len(held_out):
            return index
        anchors, neighbours = _make_calibration_pairs(threshold, held_out, rng)
        anchor_cells = index.cells(anchors)[:, 0]
        neighbour_cells = index.cells(neighbours)[:, 0]
        found = np.zeros(len(anchors), bool)
        probes = 0
        for anchor_probe, neighbour_probe in zip(
            index.traverse(anchors), index.traverse(neighbours)
        ):
            probes += 1
            found |= (anchor_probe == neighbour_cells) | (
                neighbour_probe == anchor_cells
            )
            if found.mean() >= recall:
                break
        return replace(index, probes=probes)

    @property
    def dimensions(self) -> int:
        return sum(codebook.shape[1] for codebook in self.codebooks)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cells to probe for each vector, starting with the cell it is assigned to."""
        return np.column_stack(list(islice(self.traverse(vectors), self.probes)))

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's next nearest cell at each step, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the nearest unvisited cell is always the next one
        in some row of the grid, so the queue holds a single cell for each row.
        """
        distances = list(map(_distances, _split_subvectors(vectors), self.codebooks))
        row_codes, col_codes = (np.argsort(dists, axis=1) for dists in distances)
        row_dists, col_dists = (np.sort(dists, axis=1) for dists in distances)
        col_dists = np.pad(col_dists, ((0, 0), (0, 1)), constant_values=np.inf)
        vector_idx = np.arange(len(vectors))
        next_col = np.zeros_like(row_codes)
        queue = row_dists + col_dists[:, :1]
        for step in range(row_codes.shape[1] * col_codes.shape[1]):
            row = queue[:, : step + 1].argmin(axis=1)
            col = next_col[vector_idx, row]
            yield row_codes[vector_idx, row] * col_codes.shape[1] + col_codes[
                vector_idx, col
            ]
            next_col[vector_idx, row] += 1
            queue[vector_idx, row] = (
                row_dists[vector_idx, row] + col_dists[vector_idx, col + 1]
            )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, avoiding overflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _distances(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    """Return squared distances to each codeword, minus each point's squared norm."""
    return (codebook**2).sum(axis=1) - 2 * points @ codebook.T


def _kmeans(points: np.ndarray, codewords: int, rng: np.random.Generator) -> np.ndarray:
    codebook = points[rng.permutation(len(points))[:codewords]]
    batches = np.array_split(points, len(points) // 2048 + 1)
    for _ in range(_KMEANS_STEPS):
        assignments = np.concatenate(
            [_distances(batch, codebook).argmin(axis=1) for batch in batches]
        )
        sums = np.zeros_like(codebook)
        counts = np.bincount(assignments, minlength=len(codebook))
        np.add.at(sums, assignments, points)
        codebook = sums[counts > 0] / counts[counts > 0, None]
    return codebook


def _make_calibration_pairs(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return sampled vectors and copies rotated to `cosine` along directions of sample variance."""
    anchors, sample_a, sample_b = sample[
        rng.integers(len(sample), size=(3, _CALIBRATION_PAIRS))
    ]
    directions = sample_a - sample_b + 1e-3 * rng.standard_normal(anchors.shape)
    directions -= (directions * anchors).sum(axis=1, keepdims=True) * anchors
    directions /= np.maximum(np.linalg.norm(directions, axis=1, keepdims=True), 1e-12)
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * directions
