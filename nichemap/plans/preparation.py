"""Jobs that ingest, clean and join raw JSON Lines files into the enriched reviews table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.types import StructType

from nichemap.operators import audit, enrichment, subsets
from nichemap.operators import thresholds as statistics
from nichemap.session import run_concurrently
from nichemap.settings import CITY, Region, Thresholds
from nichemap.sources import filesystem, jsonl, schemas
from nichemap.sources.reports import write_report
from nichemap.sources.scratch import spool
from nichemap.sources.tables import Tables, read_table, read_tables, write_table

ENRICHED = "enriched_reviews"
ROWS_PER_FILE = 100_000


def export_raw_files(
    spark: SparkSession, input_dir: str, output_dir: str, compression: str | None = None
) -> None:
    """Convert the five Parquet tables into the JSON Lines files that ingestion reads."""
    jsonl.write_tables(
        read_tables(spark, input_dir), output_dir, compression=compression
    )


def export_businesses(
    spark: SparkSession, input_dir: str, output_dir: str, region: Region = Region()
) -> DataFrame:
    """Export a region's businesses from Parquet to JSON Lines, including nested fields."""
    businesses = subsets.region_businesses(
        read_table(spark, input_dir, "businesses"), region
    )
    path = jsonl.jsonl_path(output_dir, "businesses")
    jsonl.write_records(businesses, path)
    return jsonl.read_records(spark, path, schemas.BUSINESSES_WITH_LOCATION).drop(
        jsonl.LINE
    )


def read_id_columns(spark: SparkSession, folder: str) -> Tables:
    """Read only the id columns of the five JSON Lines tables, which is enough for counting."""
    return Tables(*[jsonl.read_ids(spark, folder, name) for name in Tables._fields])


def count_stage_output(spark: SparkSession, folder: str, stage: str) -> DataFrame:
    """Count the rows and entities in each of the five JSON Lines tables written by a stage."""
    return audit.stage_counts({stage: read_id_columns(spark, folder)})


def _write_and_read_ids(
    folder: str, name: str, records: DataFrame, compression: str | None
) -> DataFrame:
    """Write a table and read back its ids for filtering dependent tables."""
    jsonl.write_records(records, jsonl.jsonl_path(folder, name), compression)
    return jsonl.read_ids(records.sparkSession, folder, name)


def ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    region: Region = Region(),
    compression: str | None = None,
) -> DataFrame:
    """Filter the five raw JSON Lines files to one region. A malformed line fails the job.

    Dependent tables are joined to the tables already written, so each raw file is read once.
    """
    filesystem.require_distinct_paths(spark, input_dir, output_dir)
    raw = jsonl.read_tables(spark, input_dir)
    write_output = partial(_write_and_read_ids, output_dir, compression=compression)
    businesses = subsets.region_businesses(raw.businesses, region)
    filtered = subsets.cascade_business_filter(
        raw, write_output("businesses", jsonl.with_fields(businesses, *CITY))
    )

    def write_reviews_and_reviewers() -> None:
        reviews = write_output("reviews", filtered.reviews)
        write_output("reviewers", subsets.get_review_authors(raw.reviewers, reviews))

    run_concurrently(
        spark,
        write_reviews_and_reviewers,
        lambda: write_output("checkins", filtered.checkins),
        lambda: write_output("tips", filtered.tips),
    )
    return count_stage_output(spark, output_dir, "ingest")


def analyse_thresholds(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Check the activity thresholds against ingested ratings, and write the supporting tables."""
    ratings = jsonl.read_table(spark, input_dir, "reviews", ("business_id", "stars"))
    reviews, reviewers = run_concurrently(
        spark,
        lambda: spool(ratings.drop(jsonl.LINE)),
        lambda: spool(_read_user_averages(spark, input_dir)),
    )

    def write_checks() -> DataFrame:
        checks = statistics.check_thresholds(reviews, reviewers, thresholds)
        saved_checks = write_table(checks, output_dir, "threshold_checks")
        write_table(statistics.sem_curves(saved_checks), output_dir, "sem_curves")
        return saved_checks

    def write_variability() -> None:
        sort_keys = [
            array_position(lit(list(statistics.REVIEW_COUNT_BINS)), col("bin"))
        ]
        bins = statistics.variability_by_bin(reviews)
        write_report(bins, output_dir, "rating_variability_by_bin", sort_keys)

    def write_histogram() -> None:
        histogram = statistics.activity_histogram(reviewers)
        write_table(histogram, output_dir, "reviewer_activity_histogram")

    return run_concurrently(spark, write_checks, write_variability, write_histogram)[0]


def _read_user_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Read profile review counts and mean ratings, including ``user_average_stars`` if present."""
    schema_ddl = "review_count bigint, average_stars double, user_average_stars double"
    schema = StructType.fromDDL(schema_ddl)
    reviewers = jsonl.read_records(spark, jsonl.jsonl_path(folder, "reviewers"), schema)
    if not jsonl.has_field(reviewers, "user_average_stars"):
        reviewers = reviewers.drop("user_average_stars")
    return reviewers.drop(jsonl.LINE)


def clean(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    thresholds: Thresholds = Thresholds(),
    compression: str | None = None,
) -> DataFrame:
    """Apply the activity thresholds to the five ingested tables, and return the output counts."""
    filesystem.require_distinct_paths(spark, input_dir, output_dir)
    filtered = subsets.active_subset(jsonl.read_tables(spark, input_dir), thresholds)
    jsonl.write_tables(filtered, output_dir, compression=compression)
    return count_stage_output(spark, output_dir, "clean")


def enrich(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Join cleaned reviews, businesses and reviewers into the enriched reviews Parquet table."""
    enriched = enrichment.enrich_reviews(
        jsonl.read_table(spark, input_dir, "reviews", enrichment.REVIEW_COLUMNS),
        jsonl.read_table(spark, input_dir, "businesses", enrichment.BUSINESS_COLUMNS),
        jsonl.read_table(spark, input_dir, "reviewers", enrichment.USER_COLUMNS),
    )
    return write_table(enriched, output_dir, ENRICHED, ROWS_PER_FILE)


def audit_drops(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    region: Region = Region(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Quarantine reviews excluded from the enriched table, and count them by drop reason."""
    tables = read_tables(spark, input_dir)
    with_reason = audit.with_drop_reason(tables, region, thresholds)
    dropped = with_reason.filter(col("reason") != audit.KEPT)
    quarantined = write_table(dropped, output_dir, "dropped_reviews")
    return audit.count_reasons(tables.reviews, quarantined)
