"""Filter the five related tables consistently by region, city or activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from nichemap.functions.strings import normalize_text, normalize_literal
from nichemap.operators.joins import prepare_lookup
from nichemap.settings import CITY, Region, Thresholds
from nichemap.sources.tables import Tables

# A review with a null in any of these columns cannot be attributed or counted.
REVIEW_KEYS = ("review_id", "user_id", "business_id", "stars")


def with_normalized_location(businesses: DataFrame) -> DataFrame:
    """Add the normalized ``state_clean`` and ``city_clean`` columns used to match locations."""
    return businesses.withColumns(
        {"state_clean": normalize_text("state"), "city_clean": normalize_text("city")}
    )


def is_in_region(region: Region) -> Column:
    """Return whether a business is in the region; false if its state or city is null."""
    state_matches = normalize_text("state") == normalize_literal(region.state)
    city_matches = normalize_text("city").contains(normalize_literal(region.city))
    return coalesce(state_matches & city_matches, lit(False))


def is_active(min_reviews: int) -> Column:
    """Return whether the declared ``review_count`` meets the threshold, without recounting."""
    return col("review_count") >= min_reviews


def region_businesses(businesses: DataFrame, region: Region = Region()) -> DataFrame:
    """Return the businesses in a region, with normalized location columns."""
    return with_normalized_location(businesses.filter(is_in_region(region)))


def city_businesses(businesses: DataFrame) -> DataFrame:
    """Return the businesses with a non-empty state and city, with normalized location columns."""
    return with_normalized_location(businesses).filter(
        "state_clean <> '' AND city_clean <> ''"
    )


def business_states(businesses: DataFrame) -> DataFrame:
    """Return ``business_id`` and ``state_clean`` for businesses with a non-empty state."""
    return (
        with_normalized_location(businesses)
        .filter("state_clean <> ''")
        .select("business_id", "state_clean")
    )


def business_ids(businesses: DataFrame) -> DataFrame:
    """Return the business ids as a lookup table for :func:`filter_by_business_ids`."""
    return prepare_lookup(businesses.select("business_id"))


def filter_by_business_ids(child_df: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter reviews, check-ins or tips to the given business ids, preserving duplicates."""
    return child_df.join(ids, "business_id", "semi").select(*child_df.columns)


def get_review_authors(reviewers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the reviewers who wrote at least one of the given reviews."""
    return reviewers.join(reviews.select("user_id").distinct(), "user_id", "semi")


def cascade_business_filter(tables: Tables, businesses: DataFrame) -> Tables:
    """Keep the given businesses and their reviews, check-ins and tips. Reviewers are unfiltered."""
    ids = business_ids(businesses)
    return tables._replace(
        businesses=businesses,
        reviews=filter_by_business_ids(tables.reviews, ids),
        checkins=filter_by_business_ids(tables.checkins, ids),
        tips=filter_by_business_ids(tables.tips, ids),
    )


def region_subset(tables: Tables, region: Region = Region()) -> Tables:
    """Return a region's businesses with their reviews, check-ins, tips and review authors."""
    subset = cascade_business_filter(
        tables, region_businesses(tables.businesses, region)
    )
    return subset._replace(
        reviewers=get_review_authors(tables.reviewers, subset.reviews)
    )


def active_subset(tables: Tables, thresholds: Thresholds = Thresholds()) -> Tables:
    """Drop inactive businesses and their child rows, inactive reviewers, and null-key reviews.

    Dropping a reviewer does not cascade to their reviews, or vice versa.
    """
    subset = cascade_business_filter(
        tables, tables.businesses.filter(is_active(thresholds.business))
    )
    return subset._replace(
        reviews=subset.reviews.dropna(subset=REVIEW_KEYS),
        reviewers=tables.reviewers.filter(is_active(thresholds.user)),
    )


def city_subsets(tables: Tables) -> Tables:
    """Return all five tables keyed by city. A reviewer appears once per city they reviewed in."""
    businesses = city_businesses(tables.businesses)
    city_lookup = prepare_lookup(businesses.select("business_id", *CITY))
    reviews, checkins, tips = (
        child_df.join(city_lookup, "business_id").select(*child_df.columns, *CITY)
        for child_df in (tables.reviews, tables.checkins, tables.tips)
    )
    reviewers = tables.reviewers.join(
        reviews.select("user_id", *CITY).distinct(), "user_id"
    )
    return Tables(businesses, reviews, reviewers, checkins, tips)
