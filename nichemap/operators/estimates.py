"""Sketch-based approximate statistics for choosing a region before running exact jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    count,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from nichemap.operators.joins import prepare_lookup
from nichemap.operators.subsets import business_states, city_businesses
from nichemap.settings import CITY
from nichemap.sources.tables import Tables


def estimate_city_counts(tables: Tables, log2_entries: int = 13) -> DataFrame:
    """Return exact ``n_reviews`` and approximate distinct reviews, users and businesses per city.

    A theta sketch retains the smallest hashes, so duplicates and row order do not affect it. It is
    exact up to ``2 ** log2_entries`` distinct values; above that, the default has about 1% error.
    """

    def approx_distinct(column: str) -> Column:
        # Sketches skip empty strings, so each value gets a prefix.
        prefixed = concat(lit("#"), column)
        return theta_sketch_estimate(theta_sketch_agg(prefixed, log2_entries))

    business_cities = city_businesses(tables.businesses).select("business_id", *CITY)
    return (
        tables.reviews.join(prepare_lookup(business_cities), "business_id")
        .groupBy(*CITY)
        .agg(
            count("*").alias("n_reviews"),
            approx_distinct("review_id").alias("est_review_ids"),
            approx_distinct("user_id").alias("est_reviewers"),
            approx_distinct("business_id").alias("est_businesses"),
        )
    )


def estimate_rating_quartiles(tables: Tables, accuracy: int = 2_000) -> DataFrame:
    """Estimate the quartiles of reviewers' mean ratings per state.

    The relative rank error is at most ``1 / accuracy``.
    """
    state_reviewers = (
        tables.reviews.join(
            prepare_lookup(business_states(tables.businesses)), "business_id"
        )
        .select("state_clean", "user_id")
        .distinct()
    )
    return (
        state_reviewers.join(tables.reviewers.dropna(subset="average_stars"), "user_id")
        .groupBy("state_clean")
        .agg(
            count("*").alias("n_reviewers"),
            percentile_approx("average_stars", [0.25, 0.75], accuracy).alias("q"),
        )
        .selectExpr(
            "* EXCEPT (q)", "q[0] AS q1", "q[1] AS q3", "(q[1] - q[0]) / 2 AS half_iqr"
        )
    )
