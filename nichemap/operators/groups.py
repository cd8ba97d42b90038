"""Helpers for fitting one model per group, such as a state or city, for any number of groups."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr, lit

from nichemap.operators.ranking import number_rows
from nichemap.sources.scratch import materialize, spool

# Group id used when the input has no ``group`` column.
DEFAULT_GROUP = 0

# Groups up to this size are fitted in a single task. Larger groups share distributed passes, each
# of which collects aggregates as large as their models.
SMALL_GROUP_ROWS = 20_000


def with_group(df: DataFrame) -> DataFrame:
    """Add a default ``group`` column if it is missing."""
    return df if "group" in df.columns else df.withColumn("group", lit(DEFAULT_GROUP))


def number_groups(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return a materialized table of distinct ``by`` keys with ``n_rows`` and a ``group`` id.

    Ids start at 0 and are assigned in descending order of group size.
    """
    group_sizes = df.groupBy(*by).agg(count("*").alias("n_rows"))
    return number_rows(group_sizes, [desc("n_rows"), *by], "group")


def iter_group_batches(
    df: DataFrame, n_groups: int, groups_per_batch: int
) -> Iterator[DataFrame]:
    """Yield materialized batches of ``df`` with at most ``groups_per_batch`` numbered groups each.

    Groups in a batch share every pass over the data, so a large group is distributed across all
    tasks while few models are held in memory. Each batch scans only its own partition.
    """
    if n_groups <= groups_per_batch:
        yield materialize(df)
        return
    partitioned = spool(
        df.withColumn("wave", expr(f"group DIV {groups_per_batch}")), "wave"
    )
    for first_group in range(0, n_groups, groups_per_batch):
        yield partitioned.filter(col("wave") == first_group // groups_per_batch).drop(
            "wave"
        )
