"""Means and scatter matrices with numerically stable merging (Chan et al. 1979)."""

import numpy as np

# Total weight, mean vector and scatter matrix (the summed outer products of the centred rows).
Moments = tuple[float, np.ndarray, np.ndarray]


def compute_moments(matrix: np.ndarray, weights: np.ndarray | None = None) -> Moments:
    """Compute the moments of a block of rows. A constant column has exactly zero scatter."""
    weights = np.ones(len(matrix)) if weights is None else weights
    shifted = matrix - matrix[0]
    offset = weights @ shifted / weights.sum()
    centred = shifted - offset
    return (
        float(weights.sum()),
        matrix[0] + offset,
        centred.T @ (centred * weights[:, None]),
    )


def merge_moments(left: Moments, right: Moments) -> Moments:
    """Combine the moments of two sets of rows."""
    (n_left, mean_left, scatter_left), (n_right, mean_right, scatter_right) = (
        left,
        right,
    )
    n = n_left + n_right
    delta = mean_right - mean_left
    scatter_between = np.outer(delta, delta) * (n_left * n_right / n)
    return (
        n,
        mean_left + delta * (n_right / n),
        scatter_left + scatter_right + scatter_between,
    )
