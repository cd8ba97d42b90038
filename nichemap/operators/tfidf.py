"""Vocabulary and TF-IDF weights. Spark ML's IDF lacks the final ``+ 1`` and sublinear TF."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    inline,
    ln,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
)

from nichemap.functions.evaluation import evaluate_once
from nichemap.functions.vectors import squared_norm
from nichemap.operators.joins import join_group_summary, broadcast_if_small
from nichemap.operators.ranking import top_rows


@dataclass(frozen=True)
class VocabularyLimits:
    """Limits on vocabulary size and document frequency, to exclude rare and very common terms."""

    max_terms: int = 5_000
    min_businesses: int = 5
    max_share: float = 0.6


def choose_vocabulary(
    counts: DataFrame,
    businesses: DataFrame,
    limits: VocabularyLimits = VocabularyLimits(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Select the most frequent eligible terms, with ``df``, ``total``, ``idf`` and ``idx``.

    ``idx`` is alphabetical. ``businesses`` has one row per document, including those with no terms.
    """
    doc_freq = col("df")
    n_documents = col("n_documents")
    term_stats = counts.groupBy(*by, "term").agg(
        count("*").alias("df"), F.sum("tf").alias("total")
    )
    eligible_terms = join_group_summary(
        term_stats.filter(doc_freq >= limits.min_businesses),
        businesses.groupBy(*by).agg(count("*").alias("n_documents")),
        by,
    ).filter(doc_freq <= limits.max_share * n_documents)
    top_terms = top_rows(
        eligible_terms, [-col("total"), "term"], limits.max_terms, by
    ).drop("rank")
    entry = struct(
        "term", "df", "total", (ln((1 + n_documents) / (1 + doc_freq)) + 1).alias("idf")
    )
    return (
        top_terms.groupBy(*by)
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .select(*by, posexplode("entries").alias("idx", "entry"))
        .select(*by, "entry.term", "idx", "entry.df", "entry.total", "entry.idf")
    )


def text_vectors(
    counts: DataFrame, vocabulary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Build an L2-normalized sparse TF-IDF vector (``indices``, ``values``) for each business.

    Businesses with no vocabulary terms are omitted. ``vocabulary`` must be materialized, and its
    size bounds the number of entries per row.
    """
    terms = broadcast_if_small(vocabulary.select(*by, "term", "idx", "idf"))
    entry = struct("idx", ((1 + ln("tf")) * col("idf")).alias("weight"))
    return (
        counts.join(terms, [*by, "term"])
        .groupBy("business_id")
        .agg(sort_array(collect_list(entry)).alias("entries"))
        .withColumn("length", evaluate_once(sqrt(squared_norm("entries.weight"))))
        .select(
            "business_id",
            col("entries.idx").alias("indices"),
            transform("entries.weight", lambda weight: weight / col("length")).alias(
                "values"
            ),
        )
    )


def as_matrix(vectors: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Convert text vectors to a sparse matrix by adding the vocabulary ``size``."""
    return join_group_summary(
        vectors, vocabulary.agg(count("*").cast("int").alias("size"))
    )


def entries(matrix: DataFrame) -> DataFrame:
    """Explode a sparse matrix to one ``idx`` and ``value`` per row, keeping its other columns."""
    other_columns = [
        name for name in matrix.columns if name not in ("size", "indices", "values")
    ]
    return matrix.select(
        *other_columns, inline(arrays_zip("indices", "values")).alias("idx", "value")
    )


def term_weights(vectors: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return text vectors in long format: ``business_id``, ``term``, ``idx`` and ``weight``."""
    with_terms = entries(vectors).join(
        broadcast_if_small(vocabulary.select("idx", "term")), "idx"
    )
    return with_terms.selectExpr("business_id", "term", "idx", "value AS weight")
