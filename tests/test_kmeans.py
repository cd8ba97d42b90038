"""Tests for k-means fitting on synthetic clusters and degenerate data."""

import numpy as np
import pytest

from nichemap.operators import kmeans
from nichemap.operators.kmeans import Cloud, FitConfig
from tests import brute_force as brute
from tests.support import collect_sorted_columns, point_ids, points


@pytest.mark.usefixtures("as_if_large")
def test_fits_raw_and_scaled_configs_in_shared_passes(spark):
    matrix = brute.make_blobs(6, 150, 5, spread=2.0)
    df = points(spark, matrix)
    configs = [FitConfig(4), FitConfig(6, 3, "std")]
    raw, scaled = kmeans.fit_kmeans(Cloud.of(df), configs)
    labels = collect_sorted_columns(kmeans.assign_clusters(df, raw))["cluster"]
    brute.assert_good_kmeans(matrix, labels, 4)
    assert raw.inertia == pytest.approx(brute.inertia(matrix, labels))
    z_scores = ((matrix - matrix.mean(axis=0)) / matrix.std(axis=0))[:, :3]
    brute.assert_good_kmeans(
        z_scores,
        collect_sorted_columns(kmeans.assign_clusters(df, scaled))["cluster"],
        6,
    )


def test_all_ten_initializations_converge_on_full_dataset(spark):
    matrix = brute.make_blobs(14, 3_000, 6, spread=2.0)
    cloud = Cloud.of(points(spark, matrix))
    (models,) = kmeans.fit_all_starts(cloud, [FitConfig(8)])
    assert len(models) == 10
    assignments = [
        brute.distances(matrix, model.centres).argmin(axis=1) for model in models
    ]
    for model, labels in zip(models, assignments):
        assert model.means == pytest.approx(brute.means(matrix, labels))
        assert model.inertia == pytest.approx(brute.inertia(matrix, labels))
        assert (
            np.mean(brute.distances(matrix, model.means).argmin(axis=1) != labels)
            <= 0.002
        )
    best = np.argmin([model.inertia for model in models])
    brute.assert_good_kmeans(matrix, assignments[best], 8)
    assert kmeans.fit_kmeans(cloud, [FitConfig(8)])[0].inertia == pytest.approx(
        models[best].inertia
    )


def test_momentum_reduces_iterations_and_inertia_never_increases(spark, monkeypatch):
    matrix = np.random.default_rng(0).normal(size=(1_500, 10)) / np.sqrt(
        np.arange(1, 11)
    )
    cloud = Cloud.of(points(spark, matrix))
    original_step = kmeans._better_step
    inertia_ratios = []

    def compute_inertia(centres):
        return brute.inertia(matrix, brute.distances(matrix, centres).argmin(axis=1))

    def step_spy(candidates, *totals):
        state = original_step(candidates, *totals)
        inertia_ratios.append(
            compute_inertia(state[0]) / compute_inertia(candidates[0])
        )
        return state

    monkeypatch.setattr(kmeans, "_better_step", step_spy)
    (momentum_model,), n_steps = kmeans.fit_kmeans(cloud, [FitConfig(6)]), len(
        inertia_ratios
    )
    monkeypatch.setattr(kmeans, "_MOMENTUM", 0.0)
    (baseline_model,) = kmeans.fit_kmeans(cloud, [FitConfig(6)])
    assert n_steps < 0.85 * (len(inertia_ratios) - n_steps)
    assert (
        max(inertia_ratios) <= 1
        and momentum_model.inertia <= 1.005 * baseline_model.inertia
    )


def test_initialization_gives_single_outlier_its_own_cluster(spark):
    matrix = brute.make_blobs(3, 1000, 4)
    matrix[::3], matrix[1] = matrix[0], 400
    (model,) = kmeans.fit_kmeans(Cloud.of(points(spark, matrix)), [FitConfig(4)])
    assert (model.sizes.min(), model.sizes.sum()) == (1, 3000)


def test_fits_do_not_depend_on_partitioning(spark):
    df = points(spark, brute.make_blobs(5, 60, 3, spread=3.0))
    single, multi = (
        kmeans.fit_single_model(input_df)
        for input_df in (df.coalesce(1), df.repartition(5))
    )
    assert single.centres == pytest.approx(multi.centres)


def test_empty_cluster_keeps_its_centre_and_ties_use_lowest_index(spark):
    matrix = np.zeros((6, 1))
    matrix[brute.sample_order(point_ids(6)), 0] = [5, 5, 9, 9, 11, 13]
    model = kmeans.fit_from_sampled_starts(points(spark, matrix), k=3)
    assert model.centres.ravel().tolist() == [5, 5, 10.5]
    assert set(
        collect_sorted_columns(kmeans.assign_clusters(points(spark, matrix), model))[
            "cluster"
        ]
    ) == {0, 2}


def test_small_groups_produce_same_models_without_shared_passes(spark, monkeypatch):
    df = points(spark, brute.make_blobs(6, 60, 5, spread=2.0), group=np.arange(360) % 3)
    cloud = Cloud.of(df)
    configs = [FitConfig(k, group=g) for g in range(3) for k in (2, 7)]
    fold_sessions = []
    original_folds = kmeans.repeated_folds

    def repeated_folds_spy(stored_df):
        fold_sessions.append(stored_df.sparkSession)
        return original_folds(stored_df)

    monkeypatch.setattr(kmeans, "repeated_folds", repeated_folds_spy)
    per_group_models = kmeans.fit_kmeans(cloud, configs)
    assert spark not in fold_sessions
    shared_pass_models = kmeans.fit_kmeans(cloud, configs, small_group_rows=0)
    assert spark in fold_sessions
    for actual, expected in zip(per_group_models, shared_pass_models, strict=True):
        assert actual.centres == pytest.approx(expected.centres)
        assert list(actual.sizes) == list(expected.sizes)
