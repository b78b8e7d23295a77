"""Generate and select shifted Hilbert curves for ordering projected vectors."""

from dataclasses import dataclass
from typing import Self

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates using Skilling's algorithm."""
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level) & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits are now the Gray code of the index.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys


@dataclass(frozen=True, eq=False)
class HilbertCurve:
    """A Hilbert curve on a shifted grid over a low-dimensional projection."""

    centre: np.ndarray
    projection: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        basis: np.ndarray,
        n_axes: int,
        rng: np.random.Generator,
    ) -> Self:
        """Fit a curve on random orthogonal axes in the span of ``basis``, scaled to the sample."""
        projection = basis @ np.linalg.qr(rng.normal(size=(basis.shape[1], n_axes))).Q
        centre = sample.mean(axis=0)
        scale = ((sample - centre) @ projection).std() or 1.0
        return cls(centre, projection / scale, rng.random(n_axes))

    def keys(self, points: np.ndarray) -> np.ndarray:
        """Return the Hilbert index of each point."""
        bits = min(63 // len(self.shift), 20)
        normalized = (np.tanh((points - self.centre) @ self.projection / 2) + 1) / 2
        grid_size = 1 << bits
        return hilbert_keys(
            np.minimum(
                (0.8 * normalized + 0.2 * self.shift) * grid_size, grid_size - 1
            ),
            bits,
        )


def generate_candidate_curves(
    sample: np.ndarray, n_curves: int, n_axes: int, rng: np.random.Generator
) -> list[HilbertCurve]:
    """Generate curves, alternating between the sample's principal subspace and its full space."""
    n_axes = min(n_axes, sample.shape[1], 63)
    centred = sample - sample.mean(axis=0)
    eigenvectors = np.linalg.eigh(centred.T @ centred).eigenvectors
    bases = (eigenvectors[:, -n_axes:], eigenvectors)
    return [
        HilbertCurve.fit(sample, bases[i % 2], n_axes, rng) for i in range(n_curves)
    ]


def select_complementary_curves(distances: np.ndarray, n_curves: int) -> list[int]:
    """Greedily select ``n_curves`` curves that jointly minimize ``distances[curve, pair]``.

    A pair's distance is its minimum over the selected curves. Distances are squared because the
    most distant pairs determine the required window size.
    """
    min_distances = np.full(distances.shape[1], np.inf)
    remaining = list(range(len(distances)))
    selected = []
    while remaining and len(selected) < n_curves:
        costs = (np.minimum(min_distances, distances[remaining]) ** 2).sum(axis=1)
        selected.append(remaining.pop(costs.argmin()))
        min_distances = np.minimum(min_distances, distances[selected[-1]])
    return selected
