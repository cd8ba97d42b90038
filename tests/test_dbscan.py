"""Test DBSCAN, its connected components step and its model selection rules."""

import numpy as np
import pytest
from nichemap.operators.components import connected_components
from nichemap.sources.tables import create_local_df
from tests import brute_force as brute
from tests.support import (
    track_size_estimates,
    values,
)

DATASETS = brute.EDGE_CASE_DATASETS | brute.DENSE_DATASETS


def test_large_graphs_are_contracted_to_fit_one_task(spark):
    chain = np.random.default_rng(0).permutation(400).tolist()
    edges = [(0, a, b) for a, b in zip(chain, chain[1:])] + [(0, 900, 901), (0, 7, 7)]
    edges += [(1, 50, leaf) for leaf in range(5, 200)]
    actual_df = connected_components(
        create_local_df(spark, edges, "graph int, a long, b long"), 40
    )
    assert values(actual_df) == [
        *[(0, node, 0) for node in range(400)],
        *[(0, 900, 900), (0, 901, 900)],
        *[(1, node, 5) for node in range(5, 200)],
    ]


def test_plan_size_estimates_stay_bounded_over_many_iterations(spark, monkeypatch):
    chain_df = spark.range(40_000).selectExpr("0 AS graph", "id AS a", "id + 1 AS b")
    estimates = track_size_estimates(monkeypatch, "nichemap.operators.components")
    actual_df = connected_components(chain_df, 5)
    assert values(actual_df.groupBy("root").count()) == [(0, 40_001)]
    tables_per_iteration = 5
    assert (
        len(estimates) >= 12 * tables_per_iteration
        and max(estimates) <= 10 * estimates[0]
    )
