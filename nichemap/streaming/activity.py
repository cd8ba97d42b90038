"""Incrementally update per-business features and threshold crossings from a review stream.

Late reviews are always counted in full, so state can never be evicted. Each micro-batch is reduced
to mergeable aggregates, which are stored in versioned tables instead of the state store.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    count,
    flatten,
    sort_array,
    try_element_at,
)
from pyspark.sql.streaming import StreamingQuery

from nichemap.operators import numeric_features
from nichemap.operators.enrichment import enrich_region_reviews
from nichemap.operators.joins import union_all
from nichemap.operators.ranking import top_rows
from nichemap.operators.subsets import REVIEW_KEYS
from nichemap.operators.thresholds import explode_entities, entity_threshold
from nichemap.settings import Region, Thresholds
from nichemap.sources.scratch import cached
from nichemap.sources.versioned import VersionedTable
from nichemap.streaming.runner import for_each_batch


def get_features_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table that :func:`track_features` publishes after each micro-batch."""
    return VersionedTable(spark, f"{output_dir}/features")


def track_features(
    reviews: DataFrame,
    businesses: DataFrame,
    reviewers: DataFrame,
    output_dir: str,
    region: Region = Region(),
    thresholds: Thresholds = Thresholds(),
    every: str | None = None,
) -> StreamingQuery:
    """Update each business's numeric features without rereading earlier reviews.

    State is limited to the running totals and the review dates of the last 365 days.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        totals = VersionedTable(
            spark, f"{output_dir}/totals", numeric_features.merge_totals
        )
        dates = VersionedTable(spark, f"{output_dir}/recent_dates", _merge_recent_dates)
        enriched_df = enrich_region_reviews(
            batch_df, businesses, reviewers, region, thresholds
        )
        with cached(enriched_df.drop("text", "categories_list")) as cached_df:
            totals.update(batch_id, numeric_features.review_totals(cached_df))
            dates.update(
                batch_id, _filter_recent_dates(cached_df.select("business_id", "date"))
            )
        features = numeric_features.features_from_totals(
            totals.read(batch_id), dates.read(batch_id)
        )
        get_features_table(spark, output_dir).replace(batch_id, features)

    return for_each_batch(reviews, process_batch, output_dir, every)


def _filter_recent_dates(dates: DataFrame) -> DataFrame:
    """Drop dates outside the lookback window. This is safe as the latest date never decreases."""
    return numeric_features.recent_reviews(
        dates, dates.agg(F.max("date").alias("latest_date"))
    )


def _merge_recent_dates(earlier: DataFrame, later: DataFrame) -> DataFrame:
    return _filter_recent_dates(earlier.unionByName(later))


def track_crossings(
    reviews: DataFrame,
    output_dir: str,
    thresholds: Thresholds = Thresholds(),
    every: str | None = None,
) -> StreamingQuery:
    """Track each business's and user's review count, and its earliest dates up to its threshold."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        dates = batch_df.dropna(subset=[*REVIEW_KEYS, "date"]).select(
            explode_entities(), "date"
        )
        counts = dates.groupBy("entity", "id").agg(count("*").alias("n_reviews"))
        n_dates = max(thresholds.business, thresholds.user)
        earliest_dates = top_rows(dates, ["date"], n_dates, ["entity", "id"])
        date_arrays = earliest_dates.select(
            "entity", "id", array("date").alias("earliest")
        )
        updates = _merge_activity(thresholds, counts, date_arrays)
        _get_activity_table(batch_df.sparkSession, output_dir, thresholds).update(
            batch_id, updates
        )

    return for_each_batch(reviews, process_batch, output_dir, every)


def read_threshold_crossings(
    spark: SparkSession, output_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the entities that have reached their review threshold, with the date each did so."""
    activity = _get_activity_table(spark, output_dir, thresholds).read()
    reached_at = try_element_at("earliest", entity_threshold(thresholds)).alias(
        "reached_at"
    )
    return activity.select("entity", "id", "n_reviews", reached_at).dropna(
        subset="reached_at"
    )


def _get_activity_table(
    spark: SparkSession, output_dir: str, thresholds: Thresholds
) -> VersionedTable:
    return VersionedTable(
        spark, f"{output_dir}/activity", partial(_merge_activity, thresholds)
    )


def _merge_activity(
    thresholds: Thresholds, earlier: DataFrame, later: DataFrame
) -> DataFrame:
    sorted_dates = sort_array(flatten(collect_list("earliest")))
    return (
        union_all([earlier, later])
        .groupBy("entity", "id")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            F.slice(sorted_dates, 1, entity_threshold(thresholds)).alias("earliest"),
        )
    )
