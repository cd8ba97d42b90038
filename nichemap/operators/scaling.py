"""Z-score scaling with the population standard deviation (Spark ML uses the sample one)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, transform

from nichemap.functions import vectors
from nichemap.functions.numbers import EPSILON, snap_to_zero, z_score
from nichemap.operators.joins import join_group_summary


def fit_scaling(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    std_threshold: float = EPSILON,
) -> DataFrame:
    """Compute the ``means`` and ``stds`` of ``columns`` per group. Constant columns get std 0."""
    stds = vectors.pack_vector([f"stddev_pop({name})" for name in columns])
    return df.groupBy(*by).agg(
        vectors.pack_vector([f"avg({name})" for name in columns]).alias("means"),
        transform(stds, lambda std: snap_to_zero(std, std_threshold)).alias("stds"),
    )


def z_scores(columns: Sequence[str]) -> Column:
    """Return ``columns`` as a vector of z-scores. Requires ``means`` and ``stds`` columns."""
    means, stds = col("means"), col("stds")
    return transform(
        vectors.pack_vector(columns), lambda value, i: z_score(value, means[i], stds[i])
    )


def standardize(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    std_threshold: float = EPSILON,
) -> DataFrame:
    """Replace ``columns`` with their z-scores within each group. ``df`` is read twice."""
    other_columns = [name for name in df.columns if name not in columns]
    with_stats = join_group_summary(df, fit_scaling(df, columns, by, std_threshold), by)
    return with_stats.withColumn("z", z_scores(columns)).select(
        *other_columns, *vectors.unpack_vector("z", columns)
    )
