"""Brute-force NumPy reference implementations that follow the algorithms' definitions."""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow.parquet as pq
import pytest


def load_vectors(folder: str) -> tuple[list[str], np.ndarray]:
    """Load the ids and vectors from ``business_vectors``, sorted by id."""
    table = pq.read_table(f"{folder}/business_vectors.parquet").sort_by("business_id")
    matrix = np.column_stack([table[f"c{i}"] for i in range(1, table.num_columns)])
    return table["business_id"].to_pylist(), matrix.astype(float)


def make_blobs(
    n_blobs: int, blob_size: int, n_dims: int, spread: float = 0.3, seed: int = 0
) -> np.ndarray:
    """Generate well-separated Gaussian blobs in random row order."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(scale=4, size=(n_blobs, n_dims)).repeat(blob_size, axis=0)
    return rng.permutation(centres + rng.normal(scale=spread, size=centres.shape))


def _with_duplicates_and_outliers(matrix: np.ndarray) -> np.ndarray:
    matrix[::3] = matrix[0]
    matrix[[1, 2]] *= 1e4
    return matrix


def _with_near_duplicates(matrix: np.ndarray) -> np.ndarray:
    matrix[::3] = matrix[0] + np.random.default_rng(3).normal(
        scale=0.04, size=matrix[::3].shape
    )
    matrix[::12] = matrix[3]
    return matrix


EDGE_CASE_DATASETS = {
    "near copies": _with_near_duplicates(make_blobs(8, 60, 6)),
    "copies and outliers": _with_duplicates_and_outliers(make_blobs(12, 50, 6)),
    # Most distances tie, many equal a radius exactly, and all are tiny relative to the coordinates.
    "distant lattice": np.random.default_rng(1).integers(9, size=(450, 3)) + 1e7,
    "long thread": np.random.default_rng(2).permutation(
        np.outer(np.arange(400), [0.25, 0.5])
    ),
    "three points": np.array([[0.0, 0.0], [0.0, 1.0], [9.0, 9.0]]),
}


def make_microclusters(n_rows: int, n_dims: int, seed: int = 0) -> np.ndarray:
    """Generate one broad blob: 20% isolated points, the rest in micro-clusters of about 30."""
    rng = np.random.default_rng(seed)
    scales = 1.5 * 0.95 ** np.arange(n_dims)
    centres = rng.normal(scale=scales, size=(n_rows, n_dims))
    is_isolated = rng.random(n_rows) < 0.2
    labels = np.where(
        is_isolated, range(n_rows), rng.integers(n_rows // 37, size=n_rows)
    )
    return centres[labels] + rng.normal(scale=0.1 * scales, size=centres.shape)


def _make_dense_datasets() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(4)
    grid = np.stack(np.meshgrid(range(17), range(17)), axis=-1).reshape(-1, 2) / 8
    datasets = {
        "wide region with a fringe": rng.normal(size=(1_500, 3)),
        # Half of all pairwise distances are below 1, and almost none are below 0.5.
        "many dimensions": rng.normal(scale=0.1, size=(1_200, 50)),
        # The gaps are exactly at, and slightly above, radii of 1 and 2.
        "slabs": np.vstack(
            [grid + [shift, 0] for shift in (0, 3, 6.0625, 10.0625, 14.125)]
        ),
        "regions apart in a late component": np.vstack(
            [
                rng.normal(scale=0.2, size=(400, 3)) + [0, 0, z_offset]
                for z_offset in (0, 1.9, 5)
            ]
            + [rng.normal(scale=2, size=(200, 3))]
        ),
    }
    return {name: rng.permutation(matrix) for name, matrix in datasets.items()}


DENSE_DATASETS = _make_dense_datasets()


def distances(left: np.ndarray, right: np.ndarray | None = None) -> np.ndarray:
    """Compute pairwise Euclidean distances by direct subtraction."""
    right = left if right is None else right
    return np.column_stack([np.linalg.norm(left - row, axis=1) for row in right])


def sample_order(ids: Sequence[str]) -> np.ndarray:
    """Return row indices in the order used by seeded hash sampling."""
    return np.argsort(
        [hashlib.md5(f"42{row_id}".encode()).hexdigest() + row_id for row_id in ids]
    )


def neighbours(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's k-NN indices and distances: itself first, then by distance and index."""
    dists = distances(matrix)
    indices = np.argsort(dists - np.eye(len(matrix)), axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(dists, indices, axis=1)


def neighbour_preservation(
    matrix: np.ndarray, embedding: np.ndarray, k: int = 10
) -> float:
    """Return the mean fraction of ``k`` nearest neighbours preserved, excluding the row itself."""
    original_knn, embedded_knn = (
        neighbours(space, k + 1)[0][:, 1:] for space in (matrix, embedding)
    )
    return np.mean(
        [len(set(a) & set(b)) / k for a, b in zip(original_knn, embedded_knn)]
    )


def tsne(matrix: np.ndarray, perplexity: float = 30) -> np.ndarray:
    """Compute an exact 2D t-SNE embedding with PCA initialization."""
    n = len(matrix)
    sq_dists = np.square(distances(matrix)) + np.diag([np.inf] * len(matrix))
    shifted_sq_dists = sq_dists - sq_dists.min(axis=1, keepdims=True)
    low = -20.0
    high = 20.0
    for _ in range(30):
        log_beta = (low + high) / 2
        affinities = np.exp(-shifted_sq_dists * np.exp(log_beta))
        affinities /= affinities.sum(axis=1, keepdims=True)
        entropy = -(affinities * np.log(affinities + 1e-300)).sum(axis=1, keepdims=True)
        above_target = entropy > np.log(perplexity)
        low = np.where(above_target, log_beta, low)
        high = np.where(above_target, high, log_beta)
    affinities = (affinities + affinities.T) / (2 * n)
    centred = matrix - matrix.mean(axis=0)
    embedding, velocity = 1e-4 * centred @ svd(centred)[1][:, :2], 0.0
    for exaggeration in [12] * 150 + [1] * 450:
        kernel = 1 / (
            1 + sum(np.square(axis[:, None] - axis) for axis in embedding.T)
        ) - np.eye(n)
        forces = (exaggeration * affinities - kernel / kernel.sum()) * kernel
        gradient = forces.sum(axis=1, keepdims=True) * embedding - forces @ embedding
        velocity = 0.8 * velocity - n / exaggeration * gradient
        embedding = embedding + velocity
    return embedding


def dbscan(dists: np.ndarray, eps: float, min_samples: int) -> np.ndarray:
    """Return DBSCAN labels for a distance matrix, visiting points in row order."""
    within_eps = dists <= eps
    is_core = within_eps.sum(axis=1) >= min_samples
    labels = np.full(len(dists), -1)
    for seed in np.flatnonzero(is_core):
        if labels[seed] >= 0:
            continue
        labels[seed], frontier = labels.max() + 1, [seed]
        while frontier:
            reached = np.flatnonzero(within_eps[frontier.pop()] & (labels < 0))
            labels[reached] = labels[seed]
            frontier.extend(reached[is_core[reached]])
    return labels


def silhouette(dists: np.ndarray, labels: np.ndarray) -> np.ndarray | None:
    """Return each row's silhouette score, or ``None`` if there are fewer than two clusters."""
    unique_labels, labels = np.unique(labels, return_inverse=True)
    if len(unique_labels) < 2:
        return None
    membership = np.eye(len(unique_labels))[labels]
    sums = dists @ membership
    sizes = membership.sum(axis=0)
    intra_dists = (sums * membership).sum(axis=1) / np.maximum(sizes[labels] - 1, 1)
    inter_dists = np.where(membership > 0, np.inf, sums / sizes).min(axis=1)
    scores = (inter_dists - intra_dists) / np.maximum(
        np.maximum(intra_dists, inter_dists), 1e-300
    )
    return np.where(sizes[labels] > 1, scores, 0.0)


def mean_silhouette(
    dists: np.ndarray, labels: np.ndarray, subset: np.ndarray
) -> float | None:
    """Return the mean silhouette score, computed within a subset of rows."""
    scores = silhouette(dists[np.ix_(subset, subset)], labels[subset])
    return None if scores is None else scores.mean()


def means(matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster, in label order."""
    return np.stack(
        [matrix[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def inertia(matrix: np.ndarray, labels: np.ndarray) -> float:
    """Return the within-cluster sum of squares. Labels must be consecutive from 0."""
    return np.square(matrix - means(matrix, labels)[labels]).sum()


def davies_bouldin(matrix: np.ndarray, labels: np.ndarray) -> float | None:
    """Return the Davies-Bouldin index, or ``None`` if there are fewer than two clusters."""
    unique_labels, labels = np.unique(labels, return_inverse=True)
    if len(unique_labels) < 2:
        return None
    centres = means(matrix, labels)
    point_dists = np.linalg.norm(matrix - centres[labels], axis=1)
    scatters = np.bincount(labels, point_dists) / np.bincount(labels)
    centre_dists = distances(centres)
    return (
        (
            (scatters[:, None] + scatters)
            / np.where(centre_dists > 0, centre_dists, np.inf)
        )
        .max(axis=1)
        .mean()
    )


def lloyd(
    matrix: np.ndarray, centres: np.ndarray, tolerance: float = 1e-4
) -> np.ndarray:
    """Run Lloyd's algorithm from the given centres and return the final centres."""
    for _ in range(300):
        labels = distances(matrix, centres).argmin(axis=1)
        prev_centres = centres
        centres = prev_centres.copy()
        centres[np.unique(labels)] = means(matrix, labels)
        if (
            np.square(centres - prev_centres).sum()
            <= tolerance * matrix.var(axis=0).mean()
        ):
            break
    return centres


def best_kmeans_inertia(matrix: np.ndarray, k: int) -> float:
    """Return the lowest inertia of ten converged k-means++ fits."""
    rng, inertias = np.random.default_rng(7), []
    for _ in range(10):
        centres = matrix[rng.integers(len(matrix), size=1)]
        while len(centres) < k:
            sq_dists = np.square(distances(matrix, centres).min(axis=1))
            centres = np.vstack(
                [centres, rng.choice(matrix, p=sq_dists / sq_dists.sum())]
            )
        inertias.append(
            np.square(distances(matrix, lloyd(matrix, centres)).min(axis=1)).sum()
        )
    return min(inertias)


def assert_good_kmeans(matrix: np.ndarray, labels: np.ndarray, k: int) -> None:
    """Assert non-empty clusters, nearest-centre assignment and inertia close to the reference."""
    assert sorted(set(labels)) == list(range(k))
    dists = distances(matrix, means(matrix, labels))
    assert (
        np.mean(dists[range(len(matrix)), labels] <= dists.min(axis=1) + 1e-12) >= 0.99
    )
    if len(matrix) >= 30 * k:
        assert inertia(matrix, labels) <= 1.1 * best_kmeans_inertia(matrix, k) + 1e-9


def assert_centrality(actual: dict[str, np.ndarray], weights: np.ndarray) -> None:
    """Assert that a centrality report, sorted by id, matches a symmetric edge weight matrix."""
    n = len(weights)
    weighted_degrees = weights.sum(axis=0)
    assert list(actual["degree"]) == list((weights > 0).sum(axis=0))
    assert list(actual["weighted_degree"]) == list(weighted_degrees)
    reachable = np.linalg.matrix_power((weights + np.eye(n)) > 0, n)
    assert list(actual["component"]) == list(
        actual["business_id"][reachable.argmax(axis=1)]
    )
    assert list(actual["component_size"]) == list(reachable.sum(axis=1))
    transition = np.where(
        weighted_degrees > 0, weights / np.maximum(weighted_degrees, 1), 1 / n
    )
    pagerank = np.linalg.solve(np.eye(n) - 0.85 * transition, np.full(n, 0.15 / n))
    assert actual["pagerank"] == pytest.approx(pagerank, rel=1e-4)
    assert actual["pagerank"].sum() == pytest.approx(1, abs=1e-12)
    for metric, rank in (
        ("pagerank", "pagerank_rank"),
        ("n_reviewers", "popularity_rank"),
    ):
        assert list(actual[rank]) == list(
            1 + (actual[metric] > actual[metric][:, None]).sum(axis=1)
        )


def normalize_signs(axes: np.ndarray) -> np.ndarray:
    """Flip column signs so that each column's largest-magnitude entry is positive."""
    return axes * np.sign(axes[np.abs(axes).argmax(axis=0), range(axes.shape[1])])


def svd(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the singular values, and the sign-normalized right singular vectors as columns."""
    _, singular_values, vt = np.linalg.svd(matrix, full_matrices=False)
    return singular_values, normalize_signs(vt.T)


def approx_to_decimals(value: float | None, decimals: int = 4) -> object:
    """Return a matcher for ``value`` rounded to ``decimals`` places, passing ``None`` through."""
    return (
        None
        if value is None
        else pytest.approx(value, abs=0.5001 * 10**-decimals, rel=1e-12)
    )
