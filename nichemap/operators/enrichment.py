"""Enrich reviews with business and reviewer attributes to build a denormalized table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from nichemap.functions.strings import split_categories
from nichemap.operators.joins import prepare_lookup
from nichemap.operators.subsets import is_active, is_in_region
from nichemap.settings import Region, Thresholds

# Source-to-output column mappings for each input table.
REVIEW_COLUMNS = {
    "review_id": "review_id",
    "user_id": "user_id",
    "business_id": "business_id",
    "stars": "review_stars",
    "useful": "review_useful",
    "funny": "review_funny",
    "cool": "review_cool",
    "text": "text",
    "date": "date",
}
BUSINESS_COLUMNS = {
    "business_id": "business_id",
    "name": "business_name",
    "categories": "categories",
    "stars": "business_stars",
    "review_count": "business_review_count",
}
USER_COLUMNS = {
    "user_id": "user_id",
    "review_count": "user_review_count",
    "average_stars": "user_average_stars",
}


def enrich_reviews(
    reviews: DataFrame,
    businesses: DataFrame,
    reviewers: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join reviews to businesses and reviewers, dropping rows with missing values.

    Incomplete rows are filtered out before the joins. Both lookup tables grow with the data, so
    each is broadcast only if it is small enough; otherwise Spark shuffles and splits partitions
    skewed by a hot business or user. ``carry`` lists extra business columns to pass through.
    """
    business_columns = BUSINESS_COLUMNS | {name: name for name in carry}
    enriched = (
        _select_complete_rows(reviews, REVIEW_COLUMNS)
        .join(
            prepare_lookup(_select_complete_rows(businesses, business_columns)),
            "business_id",
        )
        .join(prepare_lookup(_select_complete_rows(reviewers, USER_COLUMNS)), "user_id")
    )
    output_columns = [
        *REVIEW_COLUMNS.values(),
        *BUSINESS_COLUMNS.values(),
        *USER_COLUMNS.values(),
    ]
    categories_list = split_categories("categories").alias("categories_list")
    return enriched.select(*dict.fromkeys(output_columns), categories_list, *carry)


def enrich_active_reviews(
    reviews: DataFrame,
    businesses: DataFrame,
    reviewers: DataFrame,
    thresholds: Thresholds = Thresholds(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Enrich reviews from uncleaned tables, keeping only active businesses and active users."""
    active_businesses = businesses.filter(is_active(thresholds.business))
    return enrich_reviews(
        reviews, active_businesses, reviewers.filter(is_active(thresholds.user)), carry
    )


def enrich_region_reviews(
    reviews: DataFrame,
    businesses: DataFrame,
    reviewers: DataFrame,
    region: Region = Region(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Ingest, clean and enrich in a single query plan. ``reviews`` may be a streaming DataFrame."""
    return enrich_active_reviews(
        reviews, businesses.filter(is_in_region(region)), reviewers, thresholds
    )


def _select_complete_rows(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    # IS NOT NULL is pushed down to Parquet. ``dropna`` is not, but is still needed for NaN.
    non_null = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))
    return non_null.selectExpr(
        *[f"{name} AS {alias}" for name, alias in columns.items()]
    ).dropna()
