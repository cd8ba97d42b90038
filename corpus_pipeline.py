"""Corpus pipeline: filter, deduplicate, mix and tokenize crawled documents.

Each stage consumes the output of the previous one. All but the last return rows of ``documents``
and pass extra columns through unchanged. See each stage's operator for how it handles null text,
null or duplicate ids, and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from nichemap.llm import exact_dedup, jaccard_join, language_id, mixing, queries
from nichemap.llm.corpus import store
from nichemap.session import ensure_min_partitions
from nichemap.sources.scratch import release, scratch_scope
from nichemap.sources.tables import read_table


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    min_score: float = language_id.MIN_SCORE,
) -> DataFrame:
    """Drop documents that contain no letters or score below ``min_score`` for every language."""
    model = language_id.fit_language_model(docs)
    return language_id.filter_by_language_score(
        ensure_min_partitions(docs), model, min_score
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source so its share of the word count matches its weight."""
    weights = mixing.round_robin_weights(queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(
        docs, mixing.compute_sampling_rates(docs, mixing.word_count("text"), weights)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token ids, with a digest of the decoded text."""
    return queries.encode_and_decode(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to shared scratch space.

    After each write, the stage's intermediate tables and the previous stage's output are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as retain:
            previous_docs, docs = docs, retain(store(stage(spark, docs, sf_dir)))
        release(previous_docs)
    return docs
