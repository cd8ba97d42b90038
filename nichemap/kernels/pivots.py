"""Voronoi partitioning of a block of vectors around a small set of pivots.

Each partition contains the points nearest to its pivot. A point can have a neighbour in another
partition only if the hyperplane bisecting the two pivots is no farther away than that neighbour.
"""

import numpy as np

from nichemap.kernels.arrow import iter_chunk_slices
from nichemap.kernels.distances import (
    pairwise_distances,
    nearest_centre_from_squared_distances,
    nearest_centre,
    rough_squared_distances,
)

_KMEANS_ITERATIONS = 6


def fit_pivots(matrix: np.ndarray, n: int) -> np.ndarray:
    """Fit up to ``n`` pivots with k-means, so boundaries tend to fall in low-density regions."""
    pivots = matrix[:n]
    for _ in range(_KMEANS_ITERATIONS):
        partition_ids = nearest_pivot(matrix, pivots)
        sizes = np.bincount(partition_ids)
        sums = np.column_stack(
            [np.bincount(partition_ids, column) for column in matrix.T]
        )
        pivots = sums[sizes > 0] / sizes[sizes > 0, None]
    return pivots


def nearest_pivot(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return each row's partition id. Pivots may cover only the leading dimensions."""
    truncated = matrix[:, : pivots.shape[1]]
    partition_ids = [
        nearest_centre(truncated[chunk], pivots)
        for chunk in iter_chunk_slices(len(matrix), len(pivots))
    ]
    return np.concatenate(partition_ids).astype(np.int32)


def find_candidate_partitions(
    matrix: np.ndarray,
    pivots: np.ndarray,
    margins: np.ndarray | float,
    margin_factor: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's partition id, and the candidate (row, partition) pairs as two arrays.

    A partition is a candidate if its bisecting hyperplane lies within the row's margin. A
    ``margin_factor`` below 1 shrinks the margin for all but the second-nearest pivot. A chain of
    points may lead directly toward that pivot, but in high dimensions rarely toward any other.
    """
    truncated = matrix[:, : pivots.shape[1]]
    full_margins = np.broadcast_to(np.minimum(margins, 1e150), len(matrix))[:, None]
    reduced_margins = full_margins * np.reshape(margin_factor, (-1, 1))
    second_rank, results = min(1, len(pivots) - 1), []
    for chunk in iter_chunk_slices(len(matrix), len(pivots)):
        sq_dists, error_scale = rough_squared_distances(truncated[chunk], pivots)
        partition_ids = nearest_centre_from_squared_distances(
            truncated[chunk], pivots, sq_dists, error_scale
        ).astype(np.int32)
        unique_ids, inverse = np.unique(partition_ids, return_inverse=True)
        pivot_dists = pairwise_distances(pivots[unique_ids], pivots)[inverse]
        excess = sq_dists - np.take_along_axis(sq_dists, partition_ids[:, None], axis=1)
        is_top_two = (
            excess <= np.partition(excess, second_rank, axis=1)[:, [second_rank]]
        )
        margin = np.where(is_top_two, full_margins[chunk], reduced_margins[chunk])
        rows, candidate_ids = np.nonzero(
            excess <= 2 * pivot_dists * margin + 1e-9 * (error_scale + np.abs(sq_dists))
        )
        results.append(
            (partition_ids, rows + chunk.start, candidate_ids.astype(np.int32))
        )
    return tuple(map(np.concatenate, zip(*results)))
