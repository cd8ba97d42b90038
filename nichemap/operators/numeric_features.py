"""Thirteen rating, engagement and recency features per business.

The features are derived from mergeable running totals, so the batch, incremental and streaming
jobs share one definition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, log1p, sqrt, when

from nichemap.functions.dates import subtract_days, elapsed_days
from nichemap.operators.enrichment import BUSINESS_COLUMNS
from nichemap.operators.joins import join_group_summary
from nichemap.sources.scratch import materialize

NUMERIC_FEATURES = (
    "business_stars",
    "log_review_count",
    "mean_review_stars",
    "std_review_stars",
    "mean_useful",
    "mean_funny",
    "mean_cool",
    "mean_user_avg_stars",
    "mean_user_rev_count",
    "days_since_first",
    "days_since_last",
    "review_span_days",
    "reviews_per_year_recent",
)

RECENT_DAYS = 365

# These columns are constant per business, so adding them to the grouping key adds no groups.
_BUSINESS_ATTRIBUTES = tuple(BUSINESS_COLUMNS.values())

# Maps each mean feature to the review column it averages.
_MEAN_FEATURE_SOURCES = {
    "mean_review_stars": "review_stars",
    "mean_useful": "review_useful",
    "mean_funny": "review_funny",
    "mean_cool": "review_cool",
    "mean_user_avg_stars": "user_average_stars",
    "mean_user_rev_count": "user_review_count",
}

# Maps each running total to (aggregate function used to compute and merge it, input expression).
_TOTAL_AGGREGATES = {
    "n_reviews": ("sum", "1"),
    **{
        f"sum_{column}": ("sum", f"double({column})")
        for column in _MEAN_FEATURE_SOURCES.values()
    },
    "sum_squared_stars": ("sum", "review_stars * review_stars"),
    "lowest_stars": ("min", "review_stars"),
    "highest_stars": ("max", "review_stars"),
    "first_date": ("min", "date"),
    "last_date": ("max", "date"),
}


def review_totals(enriched_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate reviews into one row of attributes and running totals per business."""
    agg_exprs = [
        F.expr(f"{agg_func}({expr}) AS {name}")
        for name, (agg_func, expr) in _TOTAL_AGGREGATES.items()
    ]
    return enriched_df.groupBy(*by, *_BUSINESS_ATTRIBUTES).agg(*agg_exprs)


def merge_totals(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge the running totals of two sets of reviews."""
    agg_exprs = [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, (agg_func, _) in _TOTAL_AGGREGATES.items()
    ]
    return earlier.unionByName(later).groupBy(*_BUSINESS_ATTRIBUTES).agg(*agg_exprs)


def recent_reviews(
    reviews_df: DataFrame, latest_dates_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Filter reviews to the 365 days up to their group's ``latest_date``."""
    cutoffs_df = latest_dates_df.select(
        *by, subtract_days(col("latest_date"), RECENT_DAYS).alias("since")
    )
    return (
        join_group_summary(reviews_df, cutoffs_df, by)
        .filter("date >= since")
        .drop("since")
    )


def latest_dates(totals_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's last review date as ``latest_date``, the reference date for recency."""
    return totals_df.groupBy(*by).agg(F.max("last_date").alias("latest_date"))


def features_from_totals(
    totals_df: DataFrame, reviews_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each business's name, categories, ``n_reviews`` and 13 numeric features.

    ``totals_df`` should be materialized. ``reviews_df`` must contain ``business_id`` and ``date``
    for at least the recent reviews. Despite its established name, ``reviews_per_year_recent`` is a
    daily rate.
    """
    latest_dates_df = latest_dates(totals_df, by)
    n_recent = count("*").alias("n_recent")
    recent_counts_df = (
        recent_reviews(reviews_df, latest_dates_df, by)
        .groupBy("business_id")
        .agg(n_recent)
    )
    first_date = col("first_date")
    last_date = col("last_date")
    reference_date = col("latest_date")
    features = {
        "business_stars": col("business_stars"),
        "log_review_count": log1p("business_review_count"),
        **{
            name: F.expr(f"sum_{column} / n_reviews")
            for name, column in _MEAN_FEATURE_SOURCES.items()
        },
        "std_review_stars": _rating_stddev(),
        "days_since_first": elapsed_days(first_date, reference_date),
        "days_since_last": elapsed_days(last_date, reference_date),
        "review_span_days": elapsed_days(first_date, last_date),
        "reviews_per_year_recent": coalesce("n_recent", lit(0)) / float(RECENT_DAYS),
    }
    return join_group_summary(
        totals_df.join(recent_counts_df, "business_id", "left"), latest_dates_df, by
    ).select(
        "business_id",
        *by,
        "business_name",
        "categories",
        "n_reviews",
        *[features[name].cast("double").alias(name) for name in NUMERIC_FEATURES],
    )


def business_features(enriched_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate a full table of enriched reviews and apply :func:`features_from_totals`."""
    return features_from_totals(
        materialize(review_totals(enriched_df, by)), enriched_df, by
    )


def _rating_stddev() -> Column:
    """Return the sample standard deviation of a business's ratings; exactly 0 if all are equal."""
    sum_sq_deviations = F.expr(
        "sum_squared_stars - sum_review_stars * sum_review_stars / n_reviews"
    )
    stddev = sqrt(greatest(sum_sq_deviations, lit(0.0)) / (col("n_reviews") - 1))
    return when(col("lowest_stars") < col("highest_stars"), stddev).otherwise(0.0)
