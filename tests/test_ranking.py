"""Tests for top-N ranking, row numbering, quantiles, sampling and tree aggregation."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from nichemap.operators.partials import FAN_IN, fold_batches
from nichemap.operators.ranking import exact_quantiles, number_rows, top_rows
from nichemap.operators.sampling import seeded_sample
from tests import brute_force as brute
from tests.support import point_ids, values

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("n", [3, 1500])
def test_top_rows_returns_top_n_per_group(spark, n):
    df = spark.range(4000).selectExpr("id", "int(id < 2) AS g", "id % 7 AS score")
    ranked_df = top_rows(df, [-col("score"), "id"], n, ["g"])
    expected = sorted(range(2, 4000), key=lambda i: (-(i % 7), i))[:n]
    assert values(ranked_df, "g", "rank", "id") == [
        *[(0, rank, i) for rank, i in enumerate(expected, 1)],
        *[(1, 1, 1), (1, 2, 0)],
    ]


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(500).selectExpr("id", "id % 3 AS tie")
    expected = sorted(range(500), key=lambda i: (i % 3, i))
    assert values(number_rows(df, ["tie", "id"], "n"), "n", "id") == list(
        enumerate(expected)
    )
    assert number_rows(df.limit(0), ["id"], "n").count() == 0


def test_quantiles_are_exact_for_groups_of_any_size(spark):
    rng = np.random.default_rng(1)
    groups = [
        rng.exponential(size=60_000),
        rng.integers(5, size=20_001).astype(float),
        np.array([1.0, 2, 3, 10]),
        np.array([7.0]),
    ]
    group_ids = np.repeat(range(4), [len(group) for group in groups])
    table = pa.table(
        {"g": [*group_ids, 3, 4], "x": [*np.concatenate(groups), None, None]}
    )
    levels = {"least": 0.0, "q1": 0.25, "top": 0.99, "most": 1.0}
    actual = values(
        exact_quantiles(spark.createDataFrame(table).coalesce(8), "x", levels, ["g"])
    )
    assert actual == [
        pytest.approx(
            (g, len(group), *np.quantile(group, list(levels.values()))), rel=1e-12
        )
        for g, group in enumerate(groups)
    ]


def test_quantile_of_empty_input_is_null(spark):
    assert values(exact_quantiles(spark.range(0), "id", {"median": 0.5})) == [(0, None)]


def test_seeded_sample_selects_rows_with_lowest_hashes(spark):
    ids = np.array(point_ids(1000))
    df = spark.createDataFrame(
        pa.table({"business_id": ids, "g": ids >= ids[4]})
    ).coalesce(3)
    actual = values(seeded_sample(df, 25), "business_id", "position")
    assert actual == sorted(zip(ids[brute.sample_order(ids)], range(1, 26)))
    expected = [*ids[:4], *ids[4:][brute.sample_order(ids[4:])[:25]]]
    assert values(seeded_sample(df, 25, by=["g"]), "business_id") == sorted(expected)


def test_fold_batches_tree_aggregates_many_partitions(spark):
    def summarize(batch):
        ids = batch["id"].to_numpy()
        return [(key, (ids[ids % 2 == key].sum(),)) for key in (0, 1)]

    df = spark.range(1000, numPartitions=2 * FAN_IN + 1)
    assert fold_batches(df, summarize) == {0: (249_500,), 1: (250_000,)}
