"""Deterministic sampling by id hash, independent of partitioning, row order and task retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    count,
    lit,
    md5,
    row_number,
    substring,
    xxhash64,
)

from nichemap.operators.joins import join_group_summary
from nichemap.operators.ranking import top_rows
from nichemap.settings import SEED

SAMPLE_SIZE = 5_000


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number between 0 and 1."""
    return xxhash64(*columns) / 2.0**64 + 0.5


def seeded_sample(
    df: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED, by: Sequence[str] = ()
) -> DataFrame:
    """Sample the ``size`` businesses with the lowest MD5 of seed and id in each group.

    Adds each row's rank as ``position``. Digests are uniformly distributed, so a cutoff can be
    estimated from the group's row count and only about twice ``size`` rows are shuffled and sorted.
    The probability that this prefilter keeps too few rows is below 1e-27 for any size.
    """
    digest = md5(concat(lit(str(seed)), "business_id"))
    hash_fraction = conv(substring("_digest", 1, 13), 16, 10).cast("double") / 16.0**13
    candidates = (
        join_group_summary(df, df.groupBy(*by).agg(count("*").alias("_group_size")), by)
        .withColumn("_digest", digest)
        .filter(hash_fraction * col("_group_size") <= 2 * size + 128)
    )
    order = ["_digest", "business_id"]
    if by:
        group_window = Window.partitionBy(*by).orderBy(*order)
        ranked = candidates.withColumn("rank", row_number().over(group_window))
    else:
        ranked = top_rows(candidates, order, size)
    position = col("rank")
    return ranked.filter(position <= size).select(
        *df.columns, position.alias("position")
    )
