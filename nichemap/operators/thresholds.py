"""Minimum review counts needed for a reliable mean rating.

The standard error of a business's mean should stay below half a star, the precision at which
ratings are displayed. For a user's mean, it should stay below half the interquartile range of all
users' means, so that harsh and generous raters can be distinguished.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    stddev_samp,
    struct,
    when,
)

from nichemap.functions.numbers import (
    EPSILON,
    right_closed_bin,
    min_sample_size,
    standard_error,
)
from nichemap.operators.enrichment import enrich_region_reviews
from nichemap.operators.joins import join_group_summary
from nichemap.operators.ranking import exact_quantiles
from nichemap.settings import CITY, Region, Thresholds
from nichemap.sources.scratch import materialize
from nichemap.sources.tables import Tables, create_local_df

MARGIN_OF_ERROR_STARS = 0.5
MAX_CURVE_LENGTH = 50
CANDIDATE_THRESHOLDS = (1, 5, 8, 10, 20)

# Bins of observed reviews per business; each includes its upper edge.
REVIEW_COUNT_EDGES = (0, 5, 10, 20, 50, 100, 1_000, 100_000)
REVIEW_COUNT_BINS = ("1-5", "6-10", "11-20", "21-50", "51-100", "101-1000", "1000+")


def explode_entities() -> Column:
    """Unpivot each review into two (``entity``, ``id``) rows, for its business and its user."""
    return expr("stack(2, 'business', business_id, 'user', user_id) AS (entity, id)")


def entity_threshold(thresholds: Thresholds) -> Column:
    """Return the threshold that applies to a row's ``entity``."""
    return when(col("entity") == "business", thresholds.business).otherwise(
        thresholds.user
    )


def half_iqr(reviewers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute half the IQR of the users' mean ratings, and their non-null count ``n_reviewers``.

    Uses the ``user_average_stars`` column if present, otherwise ``average_stars``.
    """
    column = (
        "user_average_stars"
        if "user_average_stars" in reviewers.columns
        else "average_stars"
    )
    averages = materialize(reviewers.select(*by, column))
    quartiles = exact_quantiles(averages, column, {"q1": 0.25, "q3": 0.75}, by)
    return quartiles.selectExpr(
        *by, "n_values AS n_reviewers", "(q3 - q1) / 2 AS half_iqr"
    )


def check_thresholds(
    reviews: DataFrame, reviewers: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Check each entity's threshold against its target SEM, and report the minimum that passes."""
    rating_stats = join_group_summary(
        reviews.agg(stddev_samp("stars").alias("rating_std")), half_iqr(reviewers)
    )
    entities = rating_stats.withColumn("entity", explode(lit(["business", "user"])))
    threshold = entity_threshold(thresholds)
    rating_std = col("rating_std")
    target = when(col("entity") == "business", MARGIN_OF_ERROR_STARS).otherwise(
        col("half_iqr")
    )
    sem = standard_error(rating_std, threshold)
    return entities.select(
        "entity",
        threshold.alias("threshold"),
        rating_std,
        target.alias("target"),
        sem.alias("sem"),
        (sem < target).alias("passes"),
        min_sample_size(rating_std, target).alias("min_n"),
    )


def sem_curves(checks: DataFrame, max_reviews: int = MAX_CURVE_LENGTH) -> DataFrame:
    """Compute the SEM at 1 to ``max_reviews`` reviews for each row of :func:`check_thresholds`."""
    n = col("n")
    sem = standard_error(col("rating_std"), n)
    return checks.withColumn("n", explode(sequence(lit(1), lit(max_reviews)))).select(
        "entity",
        n,
        sem.alias("sem"),
        "target",
        (sem < col("target")).alias("below_target"),
        (n == col("threshold")).alias("is_chosen"),
    )


def observed_ratings(reviews: DataFrame) -> DataFrame:
    """Compute ``n_ratings`` and ``mean_stars`` for each business."""
    return reviews.groupBy("business_id").agg(
        count("stars").alias("n_ratings"), avg("stars").alias("mean_stars")
    )


def rating_reliability(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each business's declared and observed counts, mean rating and its standard error."""
    business_ratings = join_group_summary(
        businesses.join(observed_ratings(reviews), "business_id", "left"),
        reviews.agg(stddev_samp("stars").alias("rating_std")),
    )
    sem = standard_error(col("rating_std"), col("n_ratings"))
    return business_ratings.select(
        "business_id",
        col("review_count").alias("declared_count"),
        coalesce("n_ratings", lit(0)).alias("n_ratings"),
        "mean_stars",
        sem.alias("sem"),
        coalesce(sem < MARGIN_OF_ERROR_STARS, lit(False)).alias("reliable"),
    )


def variability_by_bin(reviews: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of businesses' mean ratings per rating-count bin."""
    size_bin = right_closed_bin(col("n_ratings"), REVIEW_COUNT_EDGES, REVIEW_COUNT_BINS)
    binned = observed_ratings(reviews).withColumn("bin", size_bin).dropna(subset="bin")
    return binned.groupBy("bin").agg(
        count("*").alias("n_businesses"),
        avg("mean_stars").alias("mean_rating"),
        stddev_samp("mean_stars").alias("std_of_means"),
    )


def activity_histogram(
    reviewers: DataFrame, max_count: int = 50, n_bins: int = 50
) -> DataFrame:
    """Bin reviewers by ``review_count``, up to ``max_count``, evenly over the observed range."""
    frequencies = materialize(
        reviewers.filter(col("review_count") <= max_count)
        .groupBy("review_count")
        .count()
    )
    # Use decimal arithmetic so that a count exactly on an edge falls in the upper bin.
    value = col("review_count").cast("decimal(21, 1)")
    low = col("low")
    high = col("high")
    padding = when(F.min(value) == F.max(value), expr("0.5")).otherwise(0)
    bounds = frequencies.agg(F.min(value) - padding, F.max(value) + padding).toDF(
        "low", "high"
    )
    bin_index = call_function("div", (value - low) * n_bins, high - low)
    bin_counts = (
        join_group_summary(frequencies, bounds)
        .groupBy(least(bin_index + 1, lit(n_bins)).cast("int").alias("bin"))
        .agg(F.sum("count").alias("n_reviewers"))
    )
    bins = bounds.dropna().withColumn("bin", explode(sequence(lit(1), lit(n_bins))))

    def bin_edge(index: Column) -> Column:
        return low.cast("double") + index * (high - low).cast("double") / n_bins

    return bins.join(bin_counts, "bin", "left").select(
        "bin",
        bin_edge(col("bin") - 1).alias("bin_low"),
        bin_edge(col("bin")).alias("bin_high"),
        coalesce("n_reviewers", lit(0)).alias("n_reviewers"),
    )


def city_thresholds(subsets: Tables) -> DataFrame:
    """Compute the minimum reliable review counts for each city from that city's own ratings."""
    ratings = subsets.reviews.groupBy(*CITY).agg(
        count("stars").alias("n_ratings"), stddev_samp("stars").alias("rating_std")
    )
    cities = (
        subsets.businesses.select(*CITY)
        .distinct()
        .join(ratings, list(CITY), "left")
        .join(half_iqr(subsets.reviewers, CITY), list(CITY), "left")
        .fillna(0, ["n_ratings", "n_reviewers"])
    )
    # Small cities often hit a target exactly; EPSILON keeps rounding error from changing the result.
    targets = {
        "min_business_reviews": lit(MARGIN_OF_ERROR_STARS),
        "min_user_reviews": col("half_iqr"),
    }
    return cities.withColumns(
        {
            name: min_sample_size(col("rating_std"), target - EPSILON)
            for name, target in targets.items()
        }
    )


def threshold_sensitivity(
    tables: Tables,
    region: Region = Region(),
    candidates: Sequence[int] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Count the enriched reviews, businesses and reviewers retained by each threshold pair.

    A business or user is retained if its most active counterpart is, so one aggregation per entity
    covers all pairs and no distinct count is needed.
    """
    min_thresholds = Thresholds(min(candidates), min(candidates))
    enriched = enrich_region_reviews(
        tables.reviews, tables.businesses, tables.reviewers, region, min_thresholds
    )
    per_user_threshold = [
        struct(
            lit(n).alias("min_user"), count_if(col("user_review_count") >= n).alias("n")
        )
        for n in candidates
    ]
    is_business = col("entity") == "business"
    retained_counts = (
        enriched.select(
            explode_entities(), "business_review_count", "user_review_count"
        )
        .groupBy("entity", "id")
        .agg(
            F.max("business_review_count").alias("busiest"),
            array(*per_user_threshold).alias("reviews"),
        )
        .select("entity", "busiest", inline("reviews"))
        .withColumn("min_business", explode(lit(list(candidates))))
        .filter("n > 0 AND busiest >= min_business")
        .groupBy("min_business", "min_user")
        .agg(
            F.sum(when(is_business, col("n"))).alias("n_reviews"),
            count_if(is_business).alias("n_businesses"),
            count_if(~is_business).alias("n_reviewers"),
        )
    )
    pairs = product(candidates, repeat=2)
    grid = create_local_df(
        enriched.sparkSession, pairs, "min_business int, min_user int"
    )
    return grid.join(retained_counts, grid.columns, "left").fillna(0)
