"""Deduplicate vectors so that neighbour search avoids a quadratic number of duplicate pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from nichemap.operators.joins import broadcast_if_small
from nichemap.operators.ranking import top_rows
from nichemap.sources.scratch import materialize

# The hash comes first so that sorting and joining rarely compare whole vectors.
_VECTOR_KEY = ["vector_hash", "vector"]


def _with_vector_hash(points: DataFrame) -> DataFrame:
    return points.withColumn("vector_hash", xxhash64("vector"))


def keep_first_duplicates(df: DataFrame, n: int, *key_columns: str) -> DataFrame:
    """Materialize the ``n`` rows with the smallest ids per key, with their rank in ``copy``.

    Neighbour ties are broken by id, so later duplicates can never be among a point's ``n`` nearest.
    """
    hashed = df.withColumn("content_hash", xxhash64(*key_columns))
    ranked = top_rows(hashed, ["business_id"], n, ["content_hash", *key_columns])
    return materialize(ranked.select(*df.columns, col("rank").alias("copy")))


def drop_excess_duplicates(
    materialized_df: DataFrame, n: int, *key_columns: str
) -> DataFrame:
    """Return the same rows as :func:`keep_first_duplicates`, without the ``copy`` column.

    Only rows whose key hash occurs more than ``n`` times are shuffled for ranking.
    """
    hashed = materialized_df.withColumn("digest", xxhash64(*key_columns))
    frequent_hashes = materialize(
        hashed.groupBy("digest").count().filter(col("count") > n).drop("count")
    )
    if frequent_hashes.isEmpty():
        return materialized_df
    lookup = broadcast_if_small(frequent_hashes)
    within_limit, over_limit = (
        hashed.join(lookup, "digest", how).drop("digest") for how in ("anti", "semi")
    )
    return within_limit.unionByName(
        keep_first_duplicates(over_limit, n, *key_columns).drop("copy")
    )


def deduplicate_vectors(points: DataFrame) -> DataFrame:
    """Return each distinct ``vector`` with its count (``copies``) and smallest ``business_id``."""
    return (
        _with_vector_hash(points)
        .groupBy(*_VECTOR_KEY)
        .agg(F.min("business_id").alias("business_id"), count("*").alias("copies"))
        .drop("vector_hash")
    )


def propagate_to_duplicates(points: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Join the columns of the materialized ``deduplicated`` table back to all points by vector."""
    results = _with_vector_hash(deduplicated.drop("business_id")).hint("merge")
    hashed_points = _with_vector_hash(points.select("business_id", "vector"))
    return hashed_points.join(results, _VECTOR_KEY).drop("vector_hash")
