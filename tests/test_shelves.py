"""Tests for cross joining rows with a stored table without replicating them to each partition."""

import numpy as np
import pyarrow as pa
import pytest

from nichemap.operators import shelves, silhouette
from nichemap.operators.shelves import Shelf
from tests import brute_force as brute
from tests.support import get_physical_plan, points, track_tile_shuffle_rows, values

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_cross_join_emits_each_pair_once_across_stripes(spark, monkeypatch):
    def cross_join(probe_batch, blocks):
        for block in blocks:
            pairs = np.meshgrid(probe_batch["id"].to_numpy(), block["id"].to_numpy())
            yield pa.record_batch([side.ravel() for side in pairs], ["a", "b"])

    monkeypatch.setattr(shelves, "PART_BYTES", 1_000)
    monkeypatch.setattr(shelves, "PARTS_PER_STRIPE", 3)
    shelf = Shelf.of(spark.range(150), "id")
    joined_df = shelf.meet(spark.range(60), cross_join, "a long, b long", "id")
    monkeypatch.undo()
    assert shelf.n_stripes == 2 and get_physical_plan(joined_df).count("Exchange") == 1
    assert values(joined_df) == [(a, b) for a in range(60) for b in range(150)]
    assert shelf.meet(spark.range(0), cross_join, "a long, b long", "id").isEmpty()


def test_silhouette_is_computed_across_stripes_without_replicating_rows(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    labels = np.append(np.zeros(800, int), rng.integers(1, 90, size=400))
    matrix = rng.normal(size=(1_200, 12)) + rng.normal(size=(90, 12))[labels]
    scores = brute.silhouette(brute.distances(matrix), labels)
    monkeypatch.setattr(shelves, "PART_BYTES", 40_000)
    monkeypatch.setattr(shelves, "PARTS_PER_STRIPE", 2)
    shuffle_row_counts = track_tile_shuffle_rows(spark, monkeypatch)
    assert sorted(
        silhouette.estimate_per_label(points(spark, matrix, label=labels)).collect()
    ) == [
        (
            label,
            (labels == label).sum(),
            pytest.approx(scores[labels == label].mean(), abs=1e-9),
        )
        for label in np.unique(labels)
    ]
    assert sum(shuffle_row_counts) <= len(matrix)


def test_each_row_emits_two_distance_sums_regardless_of_label_count():
    vectors = [[float(i**2)] for i in range(50)]
    ids = [f"b{i}" for i in range(50)]
    batch = pa.record_batch(
        {
            "business_id": ids,
            "label": range(50),
            "vector": vectors,
            "n_businesses": [1] * 50,
        }
    )
    sums = pa.Table.from_batches(
        silhouette._relevant_distance_sums(batch, iter([batch]))
    )
    actual = sorted(zip(sums["label"].to_pylist(), sums["met"].to_pylist()))
    assert actual == sorted(
        (label, target) for label in range(50) for target in (label, abs(label - 1))
    )
