"""Queries for the numeric, category and text features of businesses."""

from pyspark.sql import DataFrame, SparkSession

from nichemap.operators import categories, encoding, terms, tfidf
from nichemap.operators.enrichment import enrich_active_reviews
from nichemap.operators.numeric_features import NUMERIC_FEATURES, business_features
from nichemap.operators.scaling import standardize
from nichemap.operators.subsets import city_businesses
from nichemap.plans import features
from nichemap.queries import inputs
from nichemap.settings import CITY
from nichemap.sources.scratch import materialize, scratch_folder
from nichemap.sources.tables import read_stop_words, read_table, read_tables


def numeric_temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's 13 unscaled rating, engagement and recency features."""
    businesses = business_features(inputs.enriched_reviews(spark, data_dir))
    return businesses.select("business_id", *NUMERIC_FEATURES)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most frequent category labels among the region's businesses."""
    enriched = inputs.enriched_reviews(spark, data_dir)
    return categories.get_top_categories(
        enriched.select("business_id", "categories").distinct()
    )


def business_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and primary category of each business that has features."""
    return categories.build_business_index(
        inputs.enriched_reviews(spark, data_dir)
    ).distinct()


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's name, primary category, z-scores and category flags."""
    dense, labels = inputs.build_dense_vectors(spark, data_dir)
    features.write_feature_table(dense, labels, scratch_folder(spark, "features"))
    return encoding.build_feature_table(dense)


def features_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numeric business features for all cities, as z-scores within each city."""
    tables = read_tables(spark, data_dir)
    with_city = city_businesses(tables.businesses)
    enriched = enrich_active_reviews(
        tables.reviews, with_city, tables.reviewers, carry=CITY
    )
    businesses = business_features(enriched, CITY).select(
        "business_id", *CITY, *NUMERIC_FEATURES
    )
    return standardize(materialize(businesses), NUMERIC_FEATURES, CITY)


def business_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigrams and bigrams in each business's concatenated review text."""
    enriched = inputs.enriched_reviews(spark, data_dir)
    return terms.term_counts(enriched, read_stop_words(spark, data_dir))


def text_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000-term vocabulary with inverse document frequencies."""
    enriched = inputs.enriched_reviews(spark, data_dir)
    doc_sizes = terms.document_sizes(enriched)
    counts = terms.term_counts(enriched, read_stop_words(spark, data_dir), doc_sizes)
    return tfidf.choose_vocabulary(counts, doc_sizes)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's L2-normalised TF-IDF weights, using sublinear term frequency."""
    return tfidf.term_weights(
        *inputs.build_tfidf_vectors(inputs.build_text_corpus(spark, data_dir))
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent unigrams and bigrams across all reviews, with approximate counts."""
    reviews = read_table(spark, data_dir, "reviews")
    return terms.frequent_terms(reviews, read_stop_words(spark, data_dir))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all three feature matrices, and return the combined matrix in long format."""
    folder = inputs.materialize_features(spark, data_dir)
    combined = read_table(spark, folder, features.matrix_table("combined"))
    return encoding.to_long_format(combined, features.read_manifest(spark, folder))


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's name and fitted parameters, read back from the saved manifest."""
    folder = scratch_folder(spark, "manifest")
    features.write_manifest(
        encoding.Encoder.fit(inputs.corpus(spark, data_dir)), folder
    )
    return features.read_manifest(spark, folder)


def features_for_other_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode businesses outside the region using the region's scaling, labels and vocabulary."""
    return features.encode_other_regions(
        spark, data_dir, scratch_folder(spark, "other-regions")
    )
