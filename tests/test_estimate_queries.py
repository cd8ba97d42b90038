"""Test that approximate queries on the sample tables stay within their documented error bounds."""

import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from nichemap.queries import (
    audiences,
    audiences_sql,
    features,
    preparation,
    scoring,
    scoring_sql,
    thresholds,
)
from nichemap.queries.preparation_sql import LOCATION_CTES
from tests import brute_force as brute
from tests.support import collect_sorted_columns, run_sql


def assert_near_rank(estimate, values, quantile, rank_error):
    ordered, n = sorted(values), len(values)
    low = math.floor((quantile - rank_error) * n)
    high = math.ceil((quantile + rank_error) * n) + 1
    assert (
        ordered[max(low, 1) - 1] - 1e-9 <= estimate <= ordered[min(high, n) - 1] + 1e-9
    )


def test_distinct_counts_per_city(answer, data_dir):
    sql = f"""WITH {LOCATION_CTES}
        SELECT state_clean, city_clean, count(*), count(DISTINCT review_id),
               count(DISTINCT user_id), count(DISTINCT business_id)
        FROM reviews JOIN city_businesses USING (business_id) GROUP BY ALL"""
    expected = sorted(tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())
    actual = sorted(answer(preparation.approx_city_counts).collect())
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[:3] == expected_row[:3]
        assert row[3:] == pytest.approx(expected_row[3:], rel=0.05)


def test_rating_quartiles_per_state(answer, data_dir):
    sql = f"""WITH {LOCATION_CTES}
        SELECT DISTINCT state_clean, user_id, average_stars
        FROM reviews JOIN placed USING (business_id) JOIN reviewers USING (user_id)
        WHERE state_clean <> '' AND average_stars IS NOT NULL"""
    ratings_by_state = (
        run_sql(sql, data_dir).to_pandas().groupby("state_clean").average_stars
    )
    actual = sorted(answer(thresholds.approx_rating_quartiles).collect())
    for row, (state, ratings) in zip(actual, ratings_by_state, strict=True):
        assert (row.state_clean, row.n_reviewers) == (state, len(ratings))
        assert_near_rank(row.q1, ratings, 0.25, 0.01)
        assert_near_rank(row.q3, ratings, 0.75, 0.01)
        assert row.half_iqr == (row.q3 - row.q1) / 2


def test_frequent_terms(answer, data_dir):
    stop_words = set(run_sql("FROM stop_words", data_dir)["word"].to_pylist())
    exact_counts = Counter()
    for text in run_sql("FROM reviews", data_dir)["text"].drop_null().to_pylist():
        words = [
            word
            for word in re.findall(r"\w\w+", text.lower())
            if word not in stop_words
        ]
        exact_counts.update([*words, *map(" ".join, pairwise(words))])
    estimates = dict(answer(features.approx_frequent_terms).collect())
    threshold = exact_counts.total() / 10_000
    assert {term for term, n in exact_counts.items() if n >= threshold} <= set(
        estimates
    )
    for term, estimate in estimates.items():
        assert exact_counts[term] >= threshold / 2
        assert abs(estimate - exact_counts[term]) <= threshold / 2


def test_silhouette_per_category(answer, data_dir):
    _, matrix = brute.load_vectors(data_dir)
    labelled = run_sql(scoring_sql.CENTROID_OUTLIERS, data_dir).sort_by("business_id")
    labels = labelled["label"].to_numpy()
    scores = brute.silhouette(brute.distances(matrix), labels)
    assert sorted(answer(scoring.approx_silhouette).collect()) == [
        (label, n, pytest.approx(scores[labels == label].mean(), abs=0.02))
        for label, n in sorted(Counter(labels).items())
    ]


def test_pagerank_is_near_its_fixed_point(answer, data_dir):
    actual = collect_sorted_columns(answer(audiences.business_centrality))
    edges = run_sql(audiences_sql.SHARED_REVIEWER_EDGES, data_dir).to_pandas()
    endpoints = [
        np.searchsorted(actual["business_id"], edges[column])
        for column in edges.columns[:2]
    ]
    weights = np.zeros((len(actual["business_id"]),) * 2, int)
    weights[*endpoints] = edges.n_shared
    brute.assert_centrality(actual, weights + weights.T)
