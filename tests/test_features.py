"""Test numeric, category and text features on synthetic rows."""

import re
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest

from nichemap.operators import tfidf
from nichemap.operators.categories import get_top_categories
from nichemap.operators.enrichment import enrich_reviews
from nichemap.operators.numeric_features import business_features
from nichemap.operators.scaling import standardize
from nichemap.operators.terms import frequent_terms, term_counts
from nichemap.sources.filesystem import read_json
from nichemap.sources.tables import read_table, create_local_df, write_table
from tests.support import get_physical_plan, table, tables, values


def enriched(spark, **overrides):
    inputs = tables(spark, **overrides)
    return enrich_reviews(inputs.reviews, inputs.businesses, inputs.reviewers)


def test_recency_is_relative_to_global_latest_review(spark):
    latest = datetime(2021, 6, 1, 12)
    cutoff = latest - timedelta(days=365)
    reviews = [
        {"date": cutoff, "stars": 1.0, "useful": -1},
        {"date": cutoff - timedelta(seconds=1), "stars": 5.0},
        *[{"business_id": "c", "date": latest, "stars": 3.3}] * 3,
    ]
    enriched_df = enriched(
        spark, reviews=reviews, businesses=[{}, {"business_id": "c"}]
    )
    old, new = sorted(business_features(enriched_df).collect())
    assert old.reviews_per_year_recent == 1 / 365
    assert (old.days_since_last, old.review_span_days) == (365, 0)
    assert (old.std_review_stars, old.mean_useful) == (pytest.approx(8**0.5), -0.5)
    assert (new.std_review_stars, new.days_since_first) == (0, 0)


def test_z_scores_use_population_stddev(spark):
    nearly_equal = [0.3, 0.1 + 0.2, 0.3, 0.3]
    df = create_local_df(
        spark, zip([1, 2, 6, 9], nearly_equal), "x double, same double"
    )
    expected = [
        (pytest.approx(z, abs=1e-6), 0)
        for z in (-1.093216, -0.780869, 0.468521, 1.405564)
    ]
    assert values(standardize(df, ["x", "same"])) == expected


def test_top_categories_count_duplicates_and_break_ties_by_name(spark):
    businesses_df = table(
        spark, "businesses", [{"categories": c} for c in ("b, b, a", "Z, ", "a")]
    )
    assert sorted(get_top_categories(businesses_df, 3).collect()) == [
        (1, "a", 2),
        (2, "b", 2),
        (3, "", 1),
    ]


@pytest.mark.parametrize("reviews_per_task", [5, 10_000])
@pytest.mark.usefixtures("as_if_large")
def test_term_counts_match_concatenated_reviews(spark, reviews_per_task):
    rng = np.random.default_rng(5)
    phrases = ["the", "", "Ab", "cd!", "ÉF", "x", "gh's", "the ij"]
    reviews = [
        {
            "business_id": "hot" if i % 10 else f"b{i % 40}",
            "review_id": f"r{rng.integers(3)}",
            "date": datetime(2020, 1, rng.integers(1, 20)),
            "text": " ".join(rng.choice(phrases, rng.integers(4))),
        }
        for i in range(160)
    ]
    reviews += reviews[:30] + [{"business_id": "mute", "text": "the x"}] * 9
    expected = []
    for business_id in {row["business_id"] for row in reviews} - {"mute"}:
        rows = [row for row in reviews if row["business_id"] == business_id]
        sorted_reviews = sorted(
            (row["date"], row["review_id"], row["text"]) for row in rows
        )
        document = " ".join(text for _, _, text in sorted_reviews).lower()
        words = [word for word in re.findall(r"\w\w+", document) if word != "the"]
        counts = Counter([*words, *map(" ".join, pairwise(words))])
        expected += [(business_id, term, n) for term, n in counts.items()]
    rows = table(spark, "reviews", reviews)
    actual_df = term_counts(rows, ["the"], reviews_per_task=reviews_per_task)
    assert values(actual_df) == sorted(expected)


def test_term_counts_without_skew_use_one_shuffle(spark):
    counts_df = term_counts(table(spark, "reviews", [{}]), [])
    assert get_physical_plan(counts_df).count("Exchange") == 1


def test_vocabulary_limits_and_tfidf_weights(spark):
    counts = {
        "a": {"x": 2, "y": 1, "z": 1, "rare": 9, "all": 9, "zz": 1},
        "b": {"x": 1, "y": 1, "all": 1},
        "c": {"z": 1, "all": 1, "zz": 1},
    }
    rows = [
        (business_id, term, n)
        for business_id, terms in counts.items()
        for term, n in terms.items()
    ]
    counts_df = create_local_df(
        spark, rows, "business_id string, term string, tf bigint"
    )
    vocabulary = tfidf.choose_vocabulary(
        counts_df, spark.range(4), tfidf.VocabularyLimits(3, 2, 0.5)
    )
    idf = pytest.approx(1.510826, abs=1e-6)
    assert values(vocabulary, "term", "idx", "idf") == [
        ("x", 0, idf),
        ("y", 1, idf),
        ("z", 2, idf),
    ]
    vector = (
        tfidf.text_vectors(counts_df, vocabulary).filter("business_id = 'a'").first()
    )
    assert vector["values"] == pytest.approx([0.767495, 0.453295, 0.453295], abs=1e-6)


def test_finds_frequent_terms_when_long_tail_overflows_sketch(spark):
    word_expr = "CASE WHEN id % 100 = 0 THEN 'often' WHEN id % 250 = 1 THEN 'seldom' ELSE 'w' || id END"
    reviews_df = spark.range(50_000).selectExpr(f"{word_expr} AS text")
    actual_df = frequent_terms(reviews_df, [], one_in=100)
    assert values(actual_df) == [("often", pytest.approx(500, abs=250))]
