"""Tests that routing memory usage does not grow with the number of cells."""

import math

import numpy as np
from pyspark.sql.functions import get, size

from nichemap.operators import cells
from tests.support import points, values


def test_routing_points_to_all_cells_uses_bounded_batches(spark, monkeypatch):
    original_divide = cells._divide
    n_oversized_batches = spark.sparkContext.accumulator(0)

    def divide_spy(rows, pivots, *args):
        n_oversized_batches.add(int(len(rows) * len(pivots) > 300_000))
        return original_divide(rows, pivots, *args)

    monkeypatch.setattr(cells, "_divide", divide_spy)
    matrix = np.random.default_rng(0).normal(size=(1_000, 3))
    tree = cells.Cells(matrix, (), cells.FAN_OUT)
    routed_df = tree.route(points(spark, matrix).coalesce(1), math.inf)
    actual = values(routed_df.select("home", get("visits", 0), size("visits")))
    assert actual == [(n, n, len(matrix)) for n in range(len(matrix))]
    assert n_oversized_batches.value == 0
