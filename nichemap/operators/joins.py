"""Helpers for size-aware broadcast joins and for joining group aggregates back to their rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    coalesce,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, DataType, NumericType, StringType, StructType

from nichemap.sources.scratch import materialize

BROADCAST_BYTES = 64 << 20

_BYTES_PER_ROW = 32
_BYTES_PER_VALUE = 8


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Hint a broadcast join if the estimated size is within ``max_bytes``, else a sort-merge join.

    In the sort-merge join, adaptive query execution splits skewed partitions. Nothing is broadcast
    if the session has disabled automatic broadcast joins.
    """
    if _get_broadcast_threshold(df) >= 0 and estimate_table_bytes(df) <= max_bytes:
        return broadcast(df)
    return df.hint("merge")


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame in bytes. This triggers a scan."""
    row_bytes = sum(
        (_estimate_value_bytes(df[f.name], f.dataType) for f in df.schema),
        lit(_BYTES_PER_ROW),
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare a filtered or projected file-backed table for a join with a much larger one.

    Spark estimates a filtered table at its full file size, and shuffles the large side before
    runtime statistics correct that. So unless the plan estimate is already within the broadcast
    threshold, measure the filtered data to choose the join strategy.
    """
    plan_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return df if plan_bytes <= _get_broadcast_threshold(df) else broadcast_if_small(df)


def join_group_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join ``summary``, which has one row per group, to ``df`` on the ``by`` columns.

    Without ``by`` the summary is a single row, which becomes a scalar subquery and needs no join.
    """
    if by:
        return df.join(broadcast_if_small(materialize(summary)), list(by))
    if len(summary.columns) == 1:
        # Unlike a struct field, a bare scalar subquery can be pushed down to a Parquet scan.
        return df.withColumn(summary.columns[0], summary.scalar())
    summary_struct = summary.select(struct("*")).scalar()
    return (
        df.withColumn("_summary", summary_struct)
        .select("*", "_summary.*")
        .drop("_summary")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def _get_broadcast_threshold(df: DataFrame) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Build an expression that estimates the in-memory size of a value in bytes."""
    match data_type:
        case StringType():
            n_bytes = octet_length(value)
        case ArrayType(elementType=NumericType()):
            n_bytes = array_size(value) * _BYTES_PER_VALUE
        case ArrayType(elementType=element_type):
            n_bytes = aggregate(
                value,
                lit(0),
                lambda acc, x: acc + _estimate_value_bytes(x, element_type),
            )
        case StructType():
            n_bytes = sum(
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            )
        case _:
            return lit(_BYTES_PER_VALUE)
    return coalesce(n_bytes, lit(0)) + _BYTES_PER_VALUE
