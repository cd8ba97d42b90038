"""Test the clustering queries on the sample tables against brute-force references."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from nichemap.queries import kmeans, streams
from tests import brute_force as brute
from tests.support import collect_sorted_columns, values


@pytest.fixture(scope="module")
def ids(data_dir):
    return brute.load_vectors(data_dir)[0]


@pytest.fixture(scope="module")
def matrix(data_dir):
    return brute.load_vectors(data_dir)[1]


@pytest.fixture(scope="module")
def gaps(matrix):
    return brute.distances(matrix)


@pytest.fixture(scope="module")
def sample(ids):
    return brute.sample_order(ids)[:5000]


@pytest.fixture(scope="module")
def labelled(ids, matrix, gaps, sample):
    """Return each business's deterministic k-means label, centroid distance and DBSCAN label."""
    centroid_distances = brute.distances(
        matrix, brute.lloyd(matrix, matrix[sample[:8]])
    )
    columns = {
        "business_id": ids,
        "cluster": centroid_distances.argmin(axis=1),
        "distance": centroid_distances.min(axis=1),
        "dense": brute.dbscan(gaps, 1.2, 5),
    }
    return pd.DataFrame(columns)


def slice_and_scale(matrix, n_dims, scaling):
    sliced = matrix[:, :n_dims]
    return (
        sliced
        if scaling == "raw"
        else (sliced - sliced.mean(axis=0)) / sliced.std(axis=0)
    )


def format_top_categories(categories):
    most_common = sorted(
        Counter(categories).items(), key=lambda item: (-item[1], item[0])
    )
    return "; ".join(f"{name} ({n})" for name, n in most_common[:3])


def test_kmeans_fit_quality_and_centroid_distances(answer, matrix):
    actual = collect_sorted_columns(answer(kmeans.kmeans_fit))
    brute.assert_good_kmeans(matrix, actual["cluster"], 8)
    assigned_centroids = brute.means(matrix, actual["cluster"])[actual["cluster"]]
    assert actual["distance"] == pytest.approx(
        np.linalg.norm(matrix - assigned_centroids, axis=1)
    )


def test_kmeans_with_fixed_initial_centroids_matches_lloyd(answer, labelled):
    actual = collect_sorted_columns(answer(kmeans.kmeans_from_starts))
    assert list(actual["cluster"]) == list(labelled.cluster)
    assert actual["distance"] == pytest.approx(labelled.distance.to_numpy(), rel=1e-9)


def test_sweep_scores_are_consistent_with_centroids(answer, matrix, gaps, sample):
    rows = sorted(answer(kmeans.kmeans_sweep).collect())
    assert [row.k for row in rows] == [3, 5, 8, 10, 12, 15, 20, 25, 30]
    for row in rows:
        labels = brute.distances(matrix, np.array(row.centres)).argmin(axis=1)
        brute.assert_good_kmeans(matrix, labels, row.k)
        assert row.inertia == brute.approx_to_decimals(brute.inertia(matrix, labels), 2)
        assert row.silhouette == brute.approx_to_decimals(
            brute.mean_silhouette(gaps, labels, sample)
        )
        assert row.davies_bouldin == brute.approx_to_decimals(
            brute.davies_bouldin(matrix, labels)
        )
    (chosen,) = [row for row in rows if row.is_chosen]
    assert chosen == max(rows, key=lambda row: row.silhouette)

    actual = collect_sorted_columns(answer(kmeans.kmeans_segments))
    assert set(zip(actual["k"], actual["silhouette"])) == {
        (chosen.k, chosen.silhouette)
    }
    assert chosen.inertia == brute.approx_to_decimals(
        brute.inertia(matrix, actual["cluster_kmeans"]), 2
    )


def test_tuning_scores_each_config_in_its_feature_space(answer, ids, matrix, sample):
    rows = sorted(answer(kmeans.kmeans_tuning_grid).collect())
    assert len(rows) == 48
    for start in range(0, 48, 6):
        features = slice_and_scale(matrix, rows[start].n_dims, rows[start].scaling)
        distances = brute.distances(features)
        for row in rows[start : start + 6]:
            labels = brute.distances(features, np.array(row.centres)).argmin(axis=1)
            brute.assert_good_kmeans(features, labels, row.k)
            assert row.silhouette == brute.approx_to_decimals(
                brute.mean_silhouette(distances, labels, sample)
            )
            assert row.davies_bouldin == brute.approx_to_decimals(
                brute.davies_bouldin(features, labels)
            )
    (chosen,) = [row for row in rows if row.is_chosen]
    assert chosen == max(rows, key=lambda row: row.silhouette)

    pivot = (
        answer(kmeans.kmeans_silhouette_pivot).orderBy("n_dims", "scaling").collect()
    )
    assert [score for pivot_row in pivot for score in pivot_row[2:]] == [
        row.silhouette for row in rows
    ]

    actual = collect_sorted_columns(answer(kmeans.kmeans_tuned_segments))
    assert set(zip(actual["n_dims"], actual["scaling"], actual["k"])) == {chosen[:3]}
    features = slice_and_scale(matrix, chosen.n_dims, chosen.scaling)
    labels = actual["cluster_kmeans"]
    brute.assert_good_kmeans(features[labels >= 0], labels[labels >= 0], chosen.k)
    order = brute.sample_order(ids)
    score = brute.mean_silhouette(
        brute.distances(features), labels, order[labels[order] >= 0][:5000]
    )
    assert actual["silhouette"][0] == brute.approx_to_decimals(score)
    trimming_improved = actual["silhouette"][0] > chosen.silhouette
    assert set(actual["outliers"]) == {"removed_1pct" if trimming_improved else "kept"}
    assert np.mean(labels < 0) == pytest.approx(
        0.01 * trimming_improved, abs=2 / len(ids)
    )


def test_trimmed_refit_drops_farthest_one_percent(answer, matrix):
    actual = collect_sorted_columns(answer(kmeans.kmeans_trimmed_refit))
    is_inlier = actual["first_distance"] < np.quantile(actual["first_distance"], 0.99)
    assert list(actual["cluster"] >= 0) == list(is_inlier)
    brute.assert_good_kmeans(matrix, actual["first_cluster"], 8)
    brute.assert_good_kmeans(matrix[is_inlier], actual["cluster"][is_inlier], 8)


def test_each_state_is_clustered_independently(answer, ids, matrix):
    actual = collect_sorted_columns(answer(kmeans.kmeans_per_state))
    vectors = matrix[np.searchsorted(ids, actual["business_id"])]
    assert len(set(actual["state_clean"])) > 1
    for state in set(actual["state_clean"]):
        in_state = actual["state_clean"] == state
        k = min(5, len(np.unique(vectors[in_state], axis=0)))
        assert set(actual["k"][in_state]) == {k}
        brute.assert_good_kmeans(vectors[in_state], actual["cluster"][in_state], k)
        inertia = brute.inertia(vectors[in_state], actual["cluster"][in_state])
        assert np.square(actual["distance"][in_state]).sum() == pytest.approx(inertia)


def assert_density_scores(row, matrix, gaps, select_sample):
    labels = brute.dbscan(gaps, row.eps, row.min_samples)
    is_clustered = labels >= 0
    assert (row.n_clusters, row.n_noise) == (labels.max() + 1, (~is_clustered).sum())
    assert row.noise_pct == brute.approx_to_decimals(np.mean(~is_clustered))
    score = brute.mean_silhouette(gaps, labels, select_sample(is_clustered))
    assert row.silhouette == brute.approx_to_decimals(score)
    assert row.davies_bouldin == brute.approx_to_decimals(
        brute.davies_bouldin(matrix[is_clustered], labels[is_clustered])
    )


def select_best_valid_result(rows, min_clusters):
    scored_rows = [row for row in rows if row.silhouette is not None]
    valid_rows = [
        row
        for row in scored_rows
        if row.n_clusters >= min_clusters and row.noise_pct < 0.5
    ]
    return max(valid_rows, key=lambda row: row.silhouette, default=None)


def test_streaming_labels_match_batch_labels(answer, labelled):
    actual = collect_sorted_columns(answer(streams.stream_assign_segments))
    is_outlier = labelled.distance >= np.quantile(labelled.distance, 0.99)
    assert list(actual["nearest_cluster"]) == list(labelled.cluster)
    assert list(actual["cluster"]) == list(np.where(is_outlier, -1, labelled.cluster))


def test_streaming_inertia_is_close_to_batch_inertia(answer, matrix):
    rows = sorted(answer(streams.stream_update_centres).collect())
    assert [(row.cluster, row.n_seen) for row in rows] == [
        (i, len(matrix)) for i in range(8)
    ]
    min_distances = brute.distances(matrix, np.array([row.centre for row in rows])).min(
        axis=1
    )
    assert np.square(min_distances).sum() <= 1.15 * brute.best_kmeans_inertia(matrix, 8)
