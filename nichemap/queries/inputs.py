"""Shared query inputs, built with the default region and thresholds."""

from pyspark.sql import DataFrame, SparkSession

from nichemap.operators import encoding, terms, tfidf
from nichemap.operators.categories import build_business_index, with_index
from nichemap.operators.enrichment import enrich_region_reviews
from nichemap.operators.numeric_features import business_features
from nichemap.plans.features import build_features
from nichemap.plans.preparation import ENRICHED, ROWS_PER_FILE
from nichemap.sources.scratch import materialize, scratch_folder, spool
from nichemap.sources.tables import read_stop_words, read_table, write_table


def enriched_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the enriched reviews from the raw tables without materializing them."""
    table_names = ("reviews", "businesses", "reviewers")
    return enrich_region_reviews(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def build_business_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize each business's name, categories and numeric features."""
    return materialize(business_features(enriched_reviews(spark, data_dir)))


def build_dense_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    """Return materialized index columns and dense vectors, along with the category flag labels."""
    businesses = build_business_features(spark, data_dir)
    fitted_params = encoding.fit_dense(businesses)
    return (
        materialize(encoding.encode_dense(businesses, fitted_params)),
        fitted_params.first().labels,
    )


def corpus(spark: SparkSession, data_dir: str) -> encoding.Corpus:
    """Build a corpus of numeric features and term counts per business."""
    return encoding.build_corpus(
        enriched_reviews(spark, data_dir), read_stop_words(spark, data_dir)
    )


def build_text_corpus(spark: SparkSession, data_dir: str) -> encoding.Corpus:
    """Build a corpus of review counts and term counts per business, for text-only queries."""
    enriched = enriched_reviews(spark, data_dir)
    document_sizes = terms.document_sizes(enriched)
    term_counts = terms.term_counts(
        enriched, read_stop_words(spark, data_dir), document_sizes
    )
    return encoding.Corpus(document_sizes, spool(term_counts))


def build_tfidf_vectors(text_corpus: encoding.Corpus) -> tuple[DataFrame, DataFrame]:
    """Return the TF-IDF vectors of a corpus and the vocabulary fitted on it."""
    vocabulary = materialize(
        tfidf.choose_vocabulary(text_corpus.terms, text_corpus.businesses)
    )
    return tfidf.text_vectors(text_corpus.terms, vocabulary), vocabulary


def build_encoded_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and materialize all features of each business."""
    business_corpus = corpus(spark, data_dir)
    return materialize(encoding.Encoder.fit(business_corpus).encode(business_corpus))


def materialize_features(spark: SparkSession, data_dir: str) -> str:
    """Write the enriched reviews, run the feature job on them, and return its output directory."""
    output_dir = scratch_folder(spark, "features")
    write_table(enriched_reviews(spark, data_dir), output_dir, ENRICHED, ROWS_PER_FILE)
    build_features(spark, [output_dir], output_dir, read_stop_words(spark, data_dir))
    return output_dir


def load_business_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the name and primary category of each business across all cities."""
    return build_business_index(read_table(spark, data_dir, "businesses"))


def with_category_label(points: DataFrame, data_dir: str) -> DataFrame:
    """Return ``business_id``, ``vector`` and the business's primary category as ``label``."""
    indexed = with_index(points, load_business_index(points.sparkSession, data_dir))
    return indexed.selectExpr("business_id", "vector", "primary_category AS label")
