"""Tests for subsets, enrichment, audits and thresholds on handcrafted rows."""

import json
import math
from collections import Counter

import numpy as np
import pytest

from nichemap.operators import estimates, subsets, thresholds
from nichemap.operators.activity_core import activity_core
from nichemap.session import run_concurrently
from nichemap.settings import Region, Thresholds
from nichemap.sources import filesystem
from nichemap.sources.scratch import materialize
from nichemap.sources.tables import read_table
from tests.support import (
    track_size_estimates,
    track_scratch_folders,
    table,
    tables,
    values,
)


def test_region_filter_matches_full_state_and_city_substring(spark):
    locations = [
        ("\tPA ", "West Philadelphia"),
        ("NJ", "Philadelphia"),
        ("PA", None),
        (None, "Philadelphia"),
        ("PA", "Phila"),
        ("SPA", "Philadelphia"),
    ]
    df = table(
        spark,
        "businesses",
        [{"state": state, "city": city} for state, city in locations],
    )
    assert values(subsets.region_businesses(df), "city_clean") == ["west philadelphia"]
    assert subsets.region_businesses(df, Region("Nj", "DELPH")).count() == 1
    assert df.filter(~subsets.is_in_region(Region())).count() == 5


def test_region_filter_planning_is_thread_safe(spark):
    # A long city name widens the race window for threads evaluating the same expression.
    city = "philadelphia" * 100_000
    businesses_df = materialize(table(spark, "businesses", [{"city": city}]))
    shared_df = businesses_df.filter(subsets.is_in_region(Region("pa", city)))
    assert run_concurrently(spark, *[shared_df.count] * 8) == [1] * 8


def test_region_subset_keeps_duplicates_and_only_review_authors(spark):
    subset = subsets.region_subset(
        tables(
            spark,
            reviews=[
                {},
                {},
                {"business_id": "B", "user_id": "far"},
                {"business_id": None},
            ],
            tips=[{"user_id": "tipper"}],
            reviewers=[{}, {"user_id": "far"}, {"user_id": "tipper"}],
        )
    )
    assert subset.reviews.count() == 2
    assert values(subset.reviewers, "user_id") == ["u"]


def test_threshold_checks_return_null_for_insufficient_data(spark):
    raw = tables(spark, reviewers=[])
    assert values(thresholds.check_thresholds(raw.reviews, raw.reviewers)) == [
        ("business", 8, None, 0.5, None, None, None),
        ("user", 5, None, None, None, None, None),
    ]


@pytest.mark.parametrize(
    ("counts", "filled"),
    [
        ([7, 7, 51, None], {26: 2}),
        ([0, 29, 50], {1: 1, 30: 1, 50: 1}),
        ([1, 4, 11], {1: 1, 16: 1, 50: 1}),
    ],
)
def test_histogram_bin_edges_are_exact(spark, counts, filled):
    reviewers_df = table(spark, "reviewers", [{"review_count": n} for n in counts])
    actual = values(thresholds.activity_histogram(reviewers_df), "bin", "n_reviewers")
    assert actual == [(bin_id, filled.get(bin_id, 0)) for bin_id in range(1, 51)]


def test_duplicates_do_not_affect_approximate_distinct_counts(spark):
    def estimate_counts(n_copies, n_partitions):
        reviews_df = spark.range(
            50_000 * n_copies, numPartitions=n_partitions
        ).selectExpr(
            "string(id % 50000) AS review_id", "'' AS user_id", "'b' AS business_id"
        )
        return estimates.estimate_city_counts(
            tables(spark)._replace(reviews=reviews_df)
        ).first()[3:]

    assert (
        estimate_counts(1, 1)
        == estimate_counts(3, 7)
        == (pytest.approx(50_000, rel=0.04), 1, 1)
    )


def compute_activity_core(pairs, min_counts):
    while True:
        businesses, users = Counter(b for b, _ in pairs), Counter(u for _, u in pairs)
        active_pairs = [
            pair for pair in pairs if businesses[pair[0]] >= min_counts.business
        ]
        active_pairs = [
            pair for pair in active_pairs if users[pair[1]] >= min_counts.user
        ]
        if active_pairs == pairs:
            degrees = {"business": businesses, "user": users}
            return [
                (entity, *item)
                for entity, counts in degrees.items()
                for item in counts.items()
            ]
        pairs = active_pairs


def make_reviews_df(spark, pairs):
    return table(spark, "reviews", [{"business_id": b, "user_id": u} for b, u in pairs])


@pytest.mark.parametrize("links_per_block", [40, 10_000])
def test_activity_core_matches_reference_implementation(spark, links_per_block):
    rng = np.random.default_rng(3)
    min_counts = Thresholds(3, 3)
    pairs = [(f"b{b}", f"u{u}") for b, u in rng.integers(60, size=(190, 2))]
    pairs += [("hot", f"u{u}") for u in range(25, 70)]
    core_df = activity_core(
        make_reviews_df(spark, [*pairs, (None, "u1")]), min_counts, links_per_block
    )
    assert 10 < len(compute_activity_core(pairs, min_counts)) < 100
    assert values(core_df) == sorted(compute_activity_core(pairs, min_counts))


def test_activity_core_prunes_long_chain_and_keeps_cycle(spark):
    chain = [(f"b{i}", f"u{i + step}") for i in range(300) for step in (0, 1)]
    cycle = [(f"rb{i}", f"ru{(i + step) % 3}") for i in range(3) for step in (0, 1)]
    core_df = activity_core(make_reviews_df(spark, chain + cycle), Thresholds(2, 2))
    assert values(core_df) == sorted(compute_activity_core(cycle, Thresholds(2, 2)))


def test_cascading_pruning_keeps_plan_size_estimates_bounded(spark, monkeypatch):
    # Pruning cascades: to meet the thresholds, each layer's users need one review in the
    # previous layer, and its businesses need all of those users.
    pairs = [
        (f"b{layer}.{(user + step) % 5}", f"u{layer + step // 4}.{user}")
        for layer in range(12)
        for user in range(35)
        for step in range(5)
    ]
    pairs += [("anchor", f"u12.{user}") for user in range(35)] * 5
    sizes = track_size_estimates(monkeypatch, "nichemap.operators.activity_core")
    folders = track_scratch_folders(spark, monkeypatch)
    assert values(activity_core(make_reviews_df(spark, pairs))) == sorted(
        compute_activity_core(pairs, Thresholds())
    )
    assert len(sizes) >= 25 and max(sizes[5:]) <= 10 * max(sizes[:5])
    assert sum(filesystem.exists(spark, folder) for folder in folders) == 2
