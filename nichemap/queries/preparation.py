"""Queries for ingestion, cleaning, enrichment and auditing dropped rows."""

from pyspark.sql import DataFrame, SparkSession

from nichemap.operators import audit, estimates, subsets
from nichemap.plans import cities, preparation
from nichemap.queries import inputs
from nichemap.settings import CITY
from nichemap.sources import jsonl
from nichemap.sources.scratch import scratch_folder
from nichemap.sources.tables import read_tables


def ingest_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw files to the region and count the rows written per table and entity."""
    scratch_dir = scratch_folder(spark, "ingest")
    preparation.export_raw_files(spark, data_dir, f"{scratch_dir}/raw")
    preparation.ingest(spark, f"{scratch_dir}/raw", f"{scratch_dir}/ingested")
    return audit.rows_per_entity(
        preparation.read_id_columns(spark, f"{scratch_dir}/ingested")
    )


def clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply activity thresholds to the region and count the rows written per table and entity."""
    scratch_dir = scratch_folder(spark, "clean")
    jsonl.write_tables(
        subsets.region_subset(read_tables(spark, data_dir)), f"{scratch_dir}/ingested"
    )
    preparation.clean(spark, f"{scratch_dir}/ingested", f"{scratch_dir}/cleaned")
    return audit.rows_per_entity(
        preparation.read_id_columns(spark, f"{scratch_dir}/cleaned")
    )


def enrich_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the region's cleaned reviews to businesses and reviewers, dropping rows with nulls."""
    scratch_dir = scratch_folder(spark, "enrich")
    cleaned = subsets.active_subset(subsets.region_subset(read_tables(spark, data_dir)))
    jsonl.write_tables(
        cleaned, f"{scratch_dir}/cleaned", ("businesses", "reviews", "reviewers")
    )
    return preparation.enrich(
        spark, f"{scratch_dir}/cleaned", f"{scratch_dir}/enriched"
    )


def export_region_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the region's businesses through JSON Lines, including nested fields."""
    return preparation.export_businesses(
        spark, data_dir, scratch_folder(spark, "export")
    )


def ingest_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition all five tables by city and count the rows written for each city."""
    return cities.split_cities(spark, data_dir, scratch_folder(spark, "cities")).select(
        *CITY, "n_businesses", "n_reviews", "n_checkins", "n_tips", "n_reviewers"
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct entities per table at each stage, from raw to enriched."""
    raw = read_tables(spark, data_dir)
    ingested = subsets.region_subset(raw)
    return audit.stage_counts(
        {
            "raw": raw,
            "ingested": ingested,
            "cleaned": subsets.active_subset(ingested),
            "enriched": {"reviews": inputs.enriched_reviews(spark, data_dir)},
        }
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values in each raw column that the pipeline reads."""
    return audit.missing_values(read_tables(spark, data_dir))


def review_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw reviews that reach the enriched table, and the rest by first drop reason."""
    return preparation.audit_drops(spark, data_dir, scratch_folder(spark, "drops"))


def approx_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviews, users and businesses per city to help pick a region to segment."""
    return estimates.estimate_city_counts(read_tables(spark, data_dir))
