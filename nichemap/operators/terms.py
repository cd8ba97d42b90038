"""Unigram and bigram counts for review text.

A business's document is its reviews ordered by date, id and text, and bigrams span consecutive
reviews. Spark partitions and sorts the reviews, and each task counts a few documents at a time.
Very long documents are counted in chunks, whose first and last words form the boundary bigrams.
"""

from collections.abc import Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    lower,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from nichemap.functions.text import (
    normalize_separators,
    make_bigram,
    words,
    unigrams_and_bigrams,
)
from nichemap.kernels.arrow import factorize
from nichemap.kernels.terms import count_terms, find_boundary_words, make_bigrams
from nichemap.operators.joins import broadcast_if_small
from nichemap.operators.ranking import range_partition
from nichemap.session import compute_num_partitions, ensure_min_partitions
from nichemap.sources.scratch import materialize, spool

# A business with more reviews than this is a hot key and is split across several tasks.
REVIEWS_PER_TASK = 20_000

_REVIEWS_PER_BATCH = 1_024

_REVIEW_SORT_KEYS = ("date", "review_id", "text")

# Sketches of frequent terms are merged in this many groups before the final merge.
_SKETCH_GROUPS = 64


def document_sizes(enriched: DataFrame) -> DataFrame:
    """Return a materialized table of ``n_reviews`` per ``business_id``."""
    return materialize(
        enriched.groupBy("business_id").agg(count("*").alias("n_reviews"))
    )


def term_counts(
    enriched: DataFrame,
    stop_words: Collection[str],
    sizes: DataFrame | None = None,
    by: Sequence[str] = (),
    reviews_per_task: int = REVIEWS_PER_TASK,
) -> DataFrame:
    """Compute the term frequency ``tf`` of each ``term`` per ``business_id``.

    ``sizes`` is an optional precomputed table like :func:`document_sizes`. ``by`` lists
    business-level columns to include in the output.
    """
    sizes = document_sizes(enriched) if sizes is None else sizes
    key_columns = [*by, "business_id"]
    reviews = enriched.select(*key_columns, *_REVIEW_SORT_KEYS)
    is_hot = col("n_reviews") > reviews_per_task
    n_hot, n_reviews = sizes.agg(count_if(is_hot), F.sum("n_reviews")).first()
    # Spark would size partitions by compressed text, but the counts need many times that memory.
    n_tasks = compute_num_partitions(
        enriched.sparkSession, n_reviews or 0, REVIEWS_PER_TASK
    )
    if n_hot == 0:
        return _count_whole_documents(reviews, stop_words, key_columns, n_tasks)
    hot_keys = broadcast_if_small(sizes.filter(is_hot).select("business_id"))
    regular_reviews, hot_reviews = (
        reviews.join(hot_keys, "business_id", how) for how in ("anti", "semi")
    )
    counts = _count_whole_documents(regular_reviews, stop_words, key_columns, n_tasks)
    return counts.unionByName(_count_in_slices(hot_reviews, stop_words, key_columns))


def _count_whole_documents(
    reviews: DataFrame,
    stop_words: Collection[str],
    key_columns: Sequence[str],
    n_tasks: int,
) -> DataFrame:
    """Count terms with one shuffle of the text by business. The larger counts are not shuffled."""
    stop_word_list = list(stop_words)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stop_word_array = pa.array(stop_word_list, pa.string())
        for batch in _batch_by_document(batches):
            first_rows, group_ids = _find_business_boundaries(batch, key_columns)
            term_groups, terms, tf = count_terms(
                batch["text"],
                factorize(batch["business_id"]),
                group_ids,
                stop_word_array,
            )
            keys = batch.select(key_columns).take(first_rows[term_groups])
            yield keys.append_column("term", terms).append_column("tf", pa.array(tf))

    sorted_reviews = (
        reviews.repartition(n_tasks, "business_id")
        .sortWithinPartitions("business_id", *_REVIEW_SORT_KEYS)
        .withColumn("text", lower("text"))
        .select(*key_columns, normalize_separators(col("text")).alias("text"))
    )
    count_fields = StructType.fromDDL("term string, tf bigint")
    return sorted_reviews.mapInArrow(
        count_partition,
        StructType([*sorted_reviews.drop("text").schema, *count_fields]),
    )


def _batch_by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted reviews into small batches aligned to business boundaries."""
    buffer = []
    for batch in batches:
        for start in range(0, len(batch), _REVIEWS_PER_BATCH):
            chunk = batch.slice(start, _REVIEWS_PER_BATCH)
            if last_document_start := int(factorize(chunk["business_id"]).argmax()):
                yield pa.concat_batches([*buffer, chunk.slice(0, last_document_start)])
                buffer = []
            elif buffer and buffer[-1]["business_id"][-1] != chunk["business_id"][0]:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(chunk.slice(last_document_start))
    if buffer:
        yield pa.concat_batches(buffer)


def _count_in_slices(
    reviews: DataFrame, stop_words: Collection[str], key_columns: Sequence[str]
) -> DataFrame:
    """Count long documents by range partition, then add the bigrams that span chunk boundaries."""
    stop_word_list = list(stop_words)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stop_word_array = pa.array(stop_word_list, pa.string())
        for batch in batches:
            for start in range(0, len(batch), _REVIEWS_PER_BATCH):
                yield from _count_batch_terms(
                    batch.slice(start, _REVIEWS_PER_BATCH), stop_word_array, key_columns
                )

    deduplicated = reviews.groupBy(*reviews.columns).agg(count("*").alias("copies"))
    partitioned = (
        range_partition(deduplicated, ["business_id", *_REVIEW_SORT_KEYS])
        .withColumn("text", lower("text"))
        .withColumn("text", normalize_separators(col("text")))
        .select(*key_columns, "slice", "sequence", "text", "copies")
    )
    count_fields = StructType.fromDDL("term string, times bigint, last string")
    schema = StructType([*partitioned.drop("text", "copies").schema, *count_fields])
    partial_counts = spool(partitioned.mapInArrow(count_partition, schema))
    previous_word = lag("last").over(
        Window.partitionBy("business_id").orderBy("slice", "sequence")
    )
    boundary_bigrams = partial_counts.filter("last IS NOT NULL").select(
        *key_columns, make_bigram(previous_word, col("term")).alias("term"), "times"
    )
    return (
        partial_counts.filter("last IS NULL")
        .select(*key_columns, "term", "times")
        .unionByName(boundary_bigrams.filter("term IS NOT NULL"))
        .groupBy(*key_columns, "term")
        .agg(F.sum("times").alias("tf"))
    )


def _count_batch_terms(
    batch: pa.RecordBatch, stop_words: pa.Array, key_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the count (``times``) of each ``term`` in consecutive reviews, weighted by ``copies``.

    Also yields one boundary row per document: its first word in ``term``, its last in ``last``.
    """
    keys = batch.select([*key_columns, "slice", "sequence"])

    def build_batch(
        indices: np.ndarray,
        terms: pa.Array,
        counts: np.ndarray,
        last_words: pa.Array | None = None,
    ) -> pa.RecordBatch:
        last_words = (
            pa.nulls(len(indices), terms.type) if last_words is None else last_words
        )
        columns = [
            *keys.take(indices).columns,
            terms,
            pa.array(counts, pa.int64()),
            last_words,
        ]
        return pa.record_batch(columns, [*keys.schema.names, "term", "times", "last"])

    first_rows, group_ids = _find_business_boundaries(batch, key_columns)
    document_ids = factorize(batch["business_id"])
    term_groups, terms, counts = count_terms(
        batch["text"], document_ids, group_ids, stop_words
    )
    yield build_batch(first_rows[term_groups], terms, counts)
    indices, first_words, last_words = find_boundary_words(
        batch["text"], document_ids, stop_words
    )
    yield build_batch(indices, first_words, np.ones(len(indices), np.int64), last_words)

    # Each duplicate adds the review's own terms, plus the bigram linking it to the previous copy.
    extra_copies = batch["copies"].to_numpy() - 1
    if len(duplicate_rows := np.flatnonzero(extra_copies)):
        texts = batch["text"].take(duplicate_rows)
        text_ids = np.arange(len(duplicate_rows))
        indices, terms, counts = count_terms(texts, text_ids, text_ids, stop_words)
        yield build_batch(
            duplicate_rows[indices],
            terms,
            counts * extra_copies[duplicate_rows[indices]],
        )
        indices, first_words, last_words = find_boundary_words(
            texts, text_ids, stop_words
        )
        yield build_batch(
            duplicate_rows[indices],
            make_bigrams(last_words, first_words),
            extra_copies[duplicate_rows[indices]],
        )


def _find_business_boundaries(
    batch: pa.RecordBatch, key_columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct business, and each row's business index."""
    keys = np.column_stack([factorize(batch[name]) for name in key_columns])
    _, first_rows, group_ids = np.unique(
        keys, axis=0, return_index=True, return_inverse=True
    )
    return first_rows, group_ids.ravel()


def frequent_terms(
    reviews: DataFrame, stop_words: Collection[str], one_in: int = 10_000
) -> DataFrame:
    """Return terms with a relative frequency of about ``1 / one_in`` or more, with ``est_count``.

    Bigrams do not span reviews. Only fixed-size sketches are shuffled. Estimates never undercount,
    and overcount by at most 3.5 per ``8 * one_in`` occurrences, so no term at the threshold is
    missed and no term below half the threshold is reported.
    """
    max_items_tracked = 8 * one_in
    terms = (
        ensure_min_partitions(reviews.select("text").dropna())
        .select(words("text", stop_words).alias("words"))
        .select(explode(unigrams_and_bigrams(col("words"))).alias("term"))
        .filter("term IS NOT NULL")
    )
    sketches = terms.groupBy(spark_partition_id() % _SKETCH_GROUPS).agg(
        expr(f"approx_top_k_accumulate(term, {max_items_tracked}) AS sketch"),
        count("*").alias("n"),
    )
    # Grouping by a constant returns no rows on empty input, where a global aggregate would fail.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("n").alias("total"),
    )
    return (
        merged.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {2 * one_in}))"
        )
        .filter(col("count") >= col("total") / one_in)
        .selectExpr("item AS term", "count AS est_count")
    )
