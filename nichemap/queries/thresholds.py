"""Queries that analyse minimum review count thresholds for businesses and users."""

from pyspark.sql import DataFrame, SparkSession

from nichemap.operators import estimates, subsets, thresholds
from nichemap.operators.activity_core import activity_core
from nichemap.plans import preparation
from nichemap.sources import jsonl
from nichemap.sources.scratch import scratch_folder
from nichemap.sources.tables import Tables, read_table, read_tables


def _read_region_tables(spark: SparkSession, data_dir: str) -> Tables:
    return subsets.region_subset(read_tables(spark, data_dir))


def threshold_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check if 8 reviews per business and 5 per user give reliable mean ratings in the region."""
    scratch_dir = scratch_folder(spark, "thresholds")
    jsonl.write_tables(
        _read_region_tables(spark, data_dir),
        f"{scratch_dir}/ingested",
        ("reviews", "reviewers"),
    )
    return preparation.analyse_thresholds(
        spark, f"{scratch_dir}/ingested", f"{scratch_dir}/analysis"
    )


def sem_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the standard error of the mean rating at 1 to 50 reviews against both targets."""
    region_tables = _read_region_tables(spark, data_dir)
    return thresholds.sem_curves(
        thresholds.check_thresholds(region_tables.reviews, region_tables.reviewers)
    )


def rating_variability_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard deviation of the region's mean business ratings per review count bin."""
    return thresholds.variability_by_bin(_read_region_tables(spark, data_dir).reviews)


def reviewer_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 50-bin histogram of declared review counts up to 50 for the region's reviewers."""
    return thresholds.activity_histogram(_read_region_tables(spark, data_dir).reviewers)


def business_rating_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's declared review count, observed rating stats and standard error."""
    businesses, reviews = (
        read_table(spark, data_dir, name) for name in ("businesses", "reviews")
    )
    return thresholds.rating_reliability(businesses, reviews)


def thresholds_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum business and user review counts for reliable mean ratings per city."""
    return thresholds.city_thresholds(
        subsets.city_subsets(read_tables(spark, data_dir))
    )


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the region's reviews, businesses and users retained under alternative thresholds."""
    return thresholds.threshold_sensitivity(read_tables(spark, data_dir))


def mutual_activity_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return businesses and users that meet their thresholds counting only reviews among them."""
    return activity_core(read_table(spark, data_dir, "reviews"))


def approx_rating_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of users' mean ratings per state, which determine the user SEM target."""
    return estimates.estimate_rating_quartiles(read_tables(spark, data_dir))
