"""Streaming jobs that ingest, enrich and upsert reviews.

Late reviews are always processed, so none of these jobs uses a watermark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from nichemap.operators import deliveries
from nichemap.operators.enrichment import enrich_region_reviews
from nichemap.operators.subsets import (
    filter_by_business_ids,
    business_ids,
    is_in_region,
)
from nichemap.plans.deliveries import QUARANTINE
from nichemap.plans.preparation import ENRICHED, ROWS_PER_FILE
from nichemap.settings import Region, Thresholds
from nichemap.sources.scratch import cached
from nichemap.sources.versioned import VersionedTable
from nichemap.streaming.runner import append_to_table, for_each_batch, write_batch

INGESTED_TABLE = "ingested_reviews"


def ingest(
    lines: DataFrame,
    businesses: DataFrame,
    output_dir: str,
    region: Region = Region(),
    every: str | None = None,
) -> StreamingQuery:
    """Parse a stream of raw lines, append the region's reviews and quarantine invalid lines."""
    region_business_ids = business_ids(businesses.filter(is_in_region(region)))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(deliveries.parse_lines(batch_df)) as parsed_df:
            reviews = parsed_df.select("line_id", *deliveries.REVIEW_FIELDS)
            write_batch(
                filter_by_business_ids(reviews, region_business_ids),
                output_dir,
                INGESTED_TABLE,
                batch_id,
            )
            write_batch(
                deliveries.bad_lines(parsed_df), output_dir, QUARANTINE, batch_id
            )

    return for_each_batch(lines, process_batch, output_dir, every)


def enrich(
    reviews: DataFrame,
    businesses: DataFrame,
    reviewers: DataFrame,
    output_dir: str,
    region: Region = Region(),
    thresholds: Thresholds = Thresholds(),
    every: str | None = None,
) -> StreamingQuery:
    """Append a review stream to the enriched table, using the same logic as the batch stages."""
    enriched_df = enrich_region_reviews(
        reviews, businesses, reviewers, region, thresholds
    )
    return append_to_table(enriched_df, output_dir, ENRICHED, every, ROWS_PER_FILE)


def get_latest_reviews_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the :func:`upsert` target table: each review's latest version and ``n_versions``."""

    def merge(target_df: DataFrame, updates: DataFrame) -> DataFrame:
        n_versions = F.sum("n_versions").alias("n_versions")
        return deliveries.newest_versions(target_df.unionByName(updates), n_versions)

    return VersionedTable(spark, f"{output_dir}/reviews", merge)


def upsert(
    lines: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each review from a stream of raw lines.

    State can never be evicted, so it is stored in the output table instead of the state store.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(deliveries.parse_lines(batch_df)) as parsed_df:
            write_batch(
                deliveries.unmergeable_lines(parsed_df),
                output_dir,
                QUARANTINE,
                batch_id,
            )
            n_versions = count("*").alias("n_versions")
            updates = deliveries.newest_versions(
                deliveries.versions(parsed_df), n_versions
            )
            get_latest_reviews_table(batch_df.sparkSession, output_dir).update(
                batch_id, updates
            )

    return for_each_batch(lines, process_batch, output_dir, every)
