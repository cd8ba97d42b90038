"""Tests for silhouette scores, separation, outliers, profiles and flags on synthetic clusters."""

import numpy as np
import pytest
from pyspark.sql.functions import lit

from nichemap.operators import separation, silhouette
from nichemap.sources.tables import create_local_df
from tests import brute_force as brute
from tests.support import collect_sorted_columns, track_tile_pairs, points, values


def test_silhouette_and_davies_bouldin_match_known_values(spark):
    labelled_df = points(spark, [0, 2, 10, 14], label=list("aabb"))
    scores = silhouette.mean_scores(labelled_df.withColumn("setting", lit(0)), 1)
    assert scores == {0: pytest.approx(0.720299, abs=1e-6)}
    db_index = pytest.approx(3 / 11)
    expected = [("a", 2, 2, 1, db_index, db_index), ("b", 2, 8, 2, db_index, db_index)]
    assert values(separation.compute_davies_bouldin(labelled_df)) == expected


def test_silhouette_is_zero_for_singletons_and_duplicates_and_null_for_one_cluster(
    spark,
):
    duplicate_scores = values(
        silhouette.row_scores(points(spark, [1, 1, 1], label=list("aab")))
    )
    assert [row[-3:] for row in duplicate_scores] == [
        (0, 0, 0),
        (0, 0, 0),
        (None, 0, 0),
    ]
    one_cluster_scores = values(
        silhouette.row_scores(points(spark, [5, 6], label=list("cc")))
    )
    assert [row[-3:] for row in one_cluster_scores] == [(1, None, None)] * 2


def test_davies_bouldin_is_zero_for_identical_centroids_and_null_for_one_cluster(spark):
    concentric_df = separation.compute_davies_bouldin(
        points(spark, [-1, 1, -5, 5], label=list("aabb"))
    )
    assert values(concentric_df, "davies_bouldin") == [0, 0]
    one_cluster_df = separation.compute_davies_bouldin(
        points(spark, [-1, 1], label=list("aa"))
    )
    assert values(one_cluster_df) == [("a", 2, 2, 1, None, None)]


@pytest.mark.usefixtures("as_if_large")
def test_worst_ratios_match_brute_force_across_tiles(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(90, 3))
    scatters = rng.random(90)
    clusters_df = points(spark, centroids, scatter=scatters).selectExpr(
        "0 AS setting", "business_id AS label", "vector AS centroid", "scatter"
    )
    distances = brute.distances(centroids) + np.diag([np.inf] * 90)
    actual = [
        row.worst_ratio
        for row in sorted(separation.worst_ratios(clusters_df, 20).collect())
    ]
    assert actual == pytest.approx(
        ((scatters[:, None] + scatters) / distances).max(axis=1)
    )


def test_worst_ratios_skip_distant_centroids(spark, monkeypatch):
    centroids = brute.make_blobs(20, 60, 6)
    scatters = np.random.default_rng(0).uniform(0.5, 1, 1_200)
    setting_ids = np.arange(1_200, dtype=np.int32) % 2 * 3
    clusters_df = points(
        spark, centroids, scatter=scatters, setting=setting_ids
    ).selectExpr("setting", "business_id AS label", "vector AS centroid", "scatter")
    n_pairs = track_tile_pairs(spark, monkeypatch, "nichemap.operators.separation")
    actual = sorted(separation.worst_ratios(clusters_df, 60).drop("setting").collect())
    distances = brute.distances(centroids) + np.diag([np.inf] * 1_200)
    ratios = (
        (scatters[:, None] + scatters)
        / distances
        * (setting_ids[:, None] == setting_ids)
    )
    assert [row.worst_ratio for row in actual] == pytest.approx(ratios.max(axis=1))
    assert 0 < n_pairs.value < 0.3 * 2 * 600**2


@pytest.mark.usefixtures("as_if_large")
def test_silhouette_estimates_are_accurate_for_large_and_small_clusters(spark):
    rng = np.random.default_rng(0)
    labels = np.concatenate([np.repeat([0, 1], 700), rng.integers(2, 300, size=600)])
    matrix = rng.normal(size=(2000, 12)) + rng.normal(size=(300, 12))[labels]
    scores = brute.silhouette(brute.distances(matrix), labels)
    estimates_df = silhouette.estimate_per_label(
        points(spark, matrix, label=labels), 0.25, 0.25
    )
    assert sorted(estimates_df.collect()) == [
        (
            label,
            (labels == label).sum(),
            pytest.approx(scores[labels == label].mean(), abs=0.02),
        )
        for label in np.unique(labels)
    ]


def test_silhouette_estimates_account_for_rare_outliers(spark):
    labels = np.repeat([0, 1], 10_000)
    coords = np.random.default_rng(0).normal(5.0 * labels, 0.2)
    coords[:3] -= 3_000

    def sum_distances(members):
        members = np.sort(members)
        n_below = np.searchsorted(members, coords)
        prefix_sums = np.append(0, members.cumsum())
        return (
            coords * (2 * n_below - len(members))
            + prefix_sums[-1]
            - 2 * prefix_sums[n_below]
        )

    sums = np.array([sum_distances(coords[labels == label]) for label in (0, 1)])
    intra_dist = np.choose(labels, sums) / 9_999
    inter_dist = np.choose(1 - labels, sums) / 10_000
    scores = (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)
    estimates_df = silhouette.estimate_per_label(
        points(spark, coords, label=labels), 0.1, 0.1
    )
    expected = [
        (n, pytest.approx(scores[labels == n].mean(), abs=0.02)) for n in (0, 1)
    ]
    assert sorted(estimates_df.drop("n_businesses").collect()) == expected


def test_outlier_cutoff_is_inclusive(spark):
    increasing_df = points(spark, range(101), distance=np.arange(1.0, 102))
    flagged = collect_sorted_columns(separation.flag_outliers(increasing_df))
    assert (set(flagged["cutoff"]), flagged["is_outlier"].sum()) == ({100}, 2)
    constant_df = increasing_df.withColumn("distance", lit(0.3))
    assert collect_sorted_columns(separation.flag_outliers(constant_df))[
        "is_outlier"
    ].all()


def make_labels_df(spark, cluster_sizes):
    clusters = [cluster for cluster, size in cluster_sizes.items() for _ in range(size)]
    rows = [(f"b{i}", cluster) for i, cluster in enumerate(clusters)]
    return create_local_df(spark, rows, "business_id string, cluster int")
