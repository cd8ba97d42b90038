"""Top-n lists, row numbers and exact quantiles that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from nichemap.operators.joins import join_group_summary
from nichemap.sources.scratch import materialize
from nichemap.sources.tables import create_local_df

# Scores that differ only beyond this many decimal places rank as equal.
RANKING_DECIMALS = 9

# Spark applies the window group limit before the shuffle up to this rank; above it, use salting.
_SPARK_GROUP_LIMIT = 1_000
_SALT_BUCKETS = 256

# The sketch used to bound a quantile has a relative rank error of at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000


def top_rows(
    df: DataFrame, sort_keys: Sequence[Column | str], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based ``rank``.

    ``sort_keys`` are ascending and must uniquely identify each row within its group. Negate a
    numeric key to rank in descending order.
    """
    if not by:
        key_struct = struct(
            *[struct(key).alias(f"key{i}") for i, key in enumerate(sort_keys)]
        )
        entry = struct(key_struct.alias("keys"), struct(*df.columns).alias("row"))
        top_df = (
            df.orderBy(*sort_keys)
            .limit(n)
            .agg(sort_array(collect_list(entry)).alias("top"))
        )
        return top_df.select(posexplode("top.row")).selectExpr(
            "col.*", "pos + 1 AS rank"
        )
    if n > _SPARK_GROUP_LIMIT:
        salt = pmod(xxhash64(*sort_keys), lit(_SALT_BUCKETS))
        df = _rank_and_limit(df, sort_keys, n, [*by, salt]).drop("rank")
    return _rank_and_limit(df, sort_keys, n, by)


def _rank_and_limit(
    df: DataFrame, sort_keys: Sequence[Column | str], n: int, by: Sequence[Column | str]
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*sort_keys))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def range_partition(df: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
    """Sort rows into range partitions of similar size, adding the partition ID as ``slice``.

    ``sequence`` increases in sort order, consecutively within a partition and with gaps between
    partitions. Range boundaries are randomly sampled, so materialize the result before reusing it.
    """
    return df.orderBy(*sort_keys).withColumns(
        {"slice": spark_partition_id(), "sequence": monotonically_increasing_id()}
    )


def assign_ordered_blocks(
    df: DataFrame, sort_keys: Sequence[Column | str], block_size: int
) -> DataFrame:
    """Assign up to ``block_size`` consecutive rows to each ``block`` and materialize the result."""
    block = expr(f"sequence DIV {block_size} AS block")
    return materialize(range_partition(df, sort_keys).select(*df.columns, block))


def number_rows(
    df: DataFrame, sort_keys: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive 0-based row numbers. Collects and broadcasts one row per partition."""
    partitioned_df = materialize(range_partition(df, sort_keys))
    partition_stats = sorted(
        partitioned_df.groupBy("slice").agg(F.min("sequence"), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=0)
    offsets = [
        (partition_id, start - min_sequence)
        for (partition_id, min_sequence, _), start in zip(partition_stats, starts)
    ]
    offsets_df = create_local_df(df.sparkSession, offsets, "slice int, shift bigint")
    row_number = col("sequence") + col("shift")
    joined_df = partitioned_df.join(broadcast(offsets_df), "slice")
    return joined_df.select(*df.columns, row_number.alias(output_col))


def with_competition_rank(
    materialized_df: DataFrame, column: str, output_col: str
) -> DataFrame:
    """Add a rank of 1 plus the number of rows with a higher ``column``, so ties share a rank."""
    counts_df = materialize(
        range_partition(materialized_df.groupBy(column).count(), [desc(column)])
    )
    partition_counts = sorted(counts_df.groupBy("slice").agg(F.sum("count")).collect())
    base_ranks = zip(
        [partition_id for partition_id, _ in partition_counts],
        accumulate((n for _, n in partition_counts), initial=1),
    )
    base_ranks_df = create_local_df(
        materialized_df.sparkSession, base_ranks, "slice int, base bigint"
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("slice").orderBy("sequence")
    )
    rank = col("base") + cumulative_count - col("count")
    ranks_df = counts_df.join(broadcast(base_ranks_df), "slice").select(
        column, rank.alias(output_col)
    )
    return join_group_summary(materialized_df, ranks_df, [column]).select(
        *materialized_df.columns, output_col
    )


def exact_quantiles(
    df: DataFrame, column: str, levels: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_values`` and one linearly interpolated quantile column per level for each group.

    Spark's ``percentile`` holds all of a group's values in one buffer. Instead, an approximate
    sketch first bounds each quantile. Clamping values to those bounds preserves the ranks within
    them and leaves few distinct values to sort. ``df`` is scanned twice; nulls are ignored.
    """
    values_df = df.select(*by, col(column).cast("double").alias("value")).dropna(
        subset="value"
    )
    bounds_df = values_df.groupBy(*by).agg(
        count("*").alias("n_values"),
        array(*[_quantile_bounds(level) for level in set(levels.values())]).alias(
            "brackets"
        ),
    )
    counts_df = (
        join_group_summary(values_df, bounds_df, by)
        .select(*by, "n_values", "value", inline("brackets"))
        .withColumn("value", greatest("low", least("value", "high")))
        .groupBy(*by, "n_values", "level", "value")
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*by, "level").orderBy("value")
    )
    return (
        counts_df.withColumn("reached", cumulative_count)
        .groupBy(*by)
        .agg(
            coalesce(F.max("n_values"), lit(0)).alias("n_values"),
            *[
                _interpolate_quantile(level).alias(name)
                for name, level in levels.items()
            ],
        )
    )


def _quantile_bounds(level: float) -> Column:
    """Build an aggregate for bounds that enclose both values adjacent to a quantile's position."""
    margin = 4 / _SKETCH_ACCURACY
    bound_levels = [max(level - margin, 0.0), min(level + margin, 1.0)]
    approx_bounds = percentile_approx("value", bound_levels, _SKETCH_ACCURACY)
    margin_spans_neighbours = count("*") >= _SKETCH_ACCURACY
    return struct(
        lit(level).alias("level"),
        when(margin_spans_neighbours, approx_bounds[0])
        .otherwise(F.min("value"))
        .alias("low"),
        when(margin_spans_neighbours, approx_bounds[1])
        .otherwise(F.max("value"))
        .alias("high"),
    )


def _interpolate_quantile(level: float) -> Column:
    """Build a quantile aggregate from distinct values and their cumulative counts (``reached``)."""

    def value_at(index: Column) -> Column:
        return F.min(
            when((col("level") == level) & (col("reached") > index), col("value"))
        )

    position = (col("n_values") - 1) * level
    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))
