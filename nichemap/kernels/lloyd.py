"""Weighted k-means (Lloyd's algorithm) on a single block of rows."""

import numpy as np

from nichemap.kernels.arrow import iter_chunk_slices
from nichemap.kernels.distances import nearest_centre, squared_norms

# Stop iterating when at most this fraction of a block's total weight changes cluster.
_CONVERGENCE_TOLERANCE = 0.0005


def cluster_totals(
    matrix: np.ndarray, weights: np.ndarray, labels: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cluster's total weight and the weighted sum of its rows."""
    sums = np.zeros((k, matrix.shape[1]))
    for chunk in iter_chunk_slices(len(matrix), k):
        points = matrix[chunk]
        membership = np.zeros((k, len(points)))
        membership[labels[chunk], np.arange(len(points))] = weights[chunk]
        sums += membership @ points
    return np.bincount(labels, weights, k), sums


def sample_candidates(
    matrix: np.ndarray, sampling_weights: np.ndarray, centres: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to ``n`` rows by sampling weight times squared distance to the nearest centre."""
    min_sq_dists = squared_norms(matrix - centres[nearest_centre(matrix, centres)])
    return top_n_by_priority(sampling_weights * min_sq_dists, matrix, n)


def top_n_by_priority(
    priorities: np.ndarray, matrix: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(priorities, rows)`` for the top ``n`` distinct rows with positive priority."""
    order = np.argsort(-priorities, kind="stable")[: np.count_nonzero(priorities)]
    row_bytes = matrix[order].view(f"V{matrix.itemsize * matrix.shape[1]}").ravel()
    top_indices = order[np.sort(np.unique(row_bytes, return_index=True)[1])[:n]]
    return priorities[top_indices], matrix[top_indices]


def init_centres(
    matrix: np.ndarray,
    weights: np.ndarray,
    k: int,
    rng: np.random.Generator,
    max_iter: int = 300,
) -> np.ndarray:
    """Fit up to ``k`` centres with local k-means, leaving no cluster empty."""
    origin = weights @ matrix / weights.sum()
    centred = matrix - origin
    seeds = _greedy_kmeans_plus_plus(centred, weights, k, rng)
    k = len(seeds)
    centres = matrix[seeds]
    labels = nearest_centre(centred, centred[seeds])
    sizes, sums = cluster_totals(centred, weights, labels, k)
    augmented = np.column_stack([centred, np.ones(len(centred))])
    for _ in range(max_iter):
        means = sums / sizes[:, None]
        new_labels = (
            augmented @ np.vstack([-2 * means.T, squared_norms(means)])
        ).argmin(axis=1)
        if not np.bincount(new_labels, minlength=k).all():
            break
        centres = means + origin
        reassigned = np.flatnonzero(new_labels != labels)
        if weights[reassigned].sum() <= _CONVERGENCE_TOLERANCE * weights.sum():
            break
        for sign, assignment in ((1, new_labels), (-1, labels)):
            size_delta, sum_delta = cluster_totals(
                centred[reassigned],
                sign * weights[reassigned],
                assignment[reassigned],
                k,
            )
            sizes, sums = sizes + size_delta, sums + sum_delta
        labels = new_labels
    return centres


def build_coreset(
    matrix: np.ndarray, weights: np.ndarray, k: int, seed: int, n_starts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Summarize a few hundred weighted rows as the means and weights of up to ``k`` clusters."""
    results = []
    for restart in range(n_starts):
        centres = init_centres(
            matrix, weights, k, np.random.default_rng([seed, restart])
        )
        nonempty_clusters, labels = np.unique(
            nearest_centre(matrix, centres), return_inverse=True
        )
        sizes, sums = cluster_totals(matrix, weights, labels, len(nonempty_clusters))
        means = sums / sizes[:, None]
        results.append(
            (weights @ squared_norms(matrix - means[labels]), restart, means, sizes)
        )
    return min(results)[2:]


def _greedy_kmeans_plus_plus(
    matrix: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> list[int]:
    """Select seed row indices with greedy k-means++ (Arthur and Vassilvitskii 2007).

    Returns fewer than ``k`` if there are not enough distinct rows.
    """
    norms = squared_norms(matrix)
    min_sq_dists = np.full(len(matrix), np.inf)
    sampling_weights = weights
    seeds = []
    while len(seeds) < k and sampling_weights.any():
        n_candidates = 2 + int(np.log(k)) if seeds else 1
        cum_weights = np.cumsum(sampling_weights)
        candidates = np.searchsorted(
            cum_weights, rng.random(n_candidates) * cum_weights[-1], side="right"
        )
        sq_dists = norms[candidates, None] - 2 * (matrix[candidates] @ matrix.T) + norms
        costs = np.minimum(sq_dists, min_sq_dists) @ weights
        # Two isolated neighbours have equal cost; don't let floating-point error break the tie.
        best = np.flatnonzero(costs <= costs.min() + 1e-12 * (norms @ weights))[0]
        seed_index = candidates[best]
        seed_sq_dists = sq_dists[best]
        imprecise_rows = np.flatnonzero(seed_sq_dists <= 1e-9 * norms[seed_index])
        seed_sq_dists[imprecise_rows] = squared_norms(
            matrix[imprecise_rows] - matrix[seed_index]
        )
        min_sq_dists = np.minimum(min_sq_dists, seed_sq_dists)
        sampling_weights = weights * min_sq_dists
        seeds.append(seed_index)
    return seeds
