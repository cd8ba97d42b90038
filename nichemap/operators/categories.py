"""Rank categories by frequency and build the index of business names and primary categories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    desc,
    explode,
    when,
)

from nichemap.functions.strings import (
    UNKNOWN_CATEGORY,
    primary_category,
    split_categories,
)
from nichemap.operators.joins import prepare_lookup, join_group_summary
from nichemap.operators.ranking import top_rows

MAX_CATEGORIES = 50
OTHER_CATEGORIES = "Other"
INDEX_COLUMNS = ("business_id", "business_name", "primary_category")


def get_top_categories(
    businesses: DataFrame, n: int = MAX_CATEGORIES, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``n`` most frequent categories per group, with ``rank`` and ``n_mentions``."""
    category_counts = (
        businesses.select(
            *group_cols, explode(split_categories("categories")).alias("category")
        )
        .groupBy(*group_cols, "category")
        .agg(count("*").alias("n_mentions"))
    )
    ranked = top_rows(category_counts, [-col("n_mentions"), "category"], n, group_cols)
    return ranked.select(*group_cols, "rank", "category", "n_mentions")


def build_business_index(businesses: DataFrame) -> DataFrame:
    """Select the ID, name and primary category from raw or enriched businesses."""
    return businesses.withColumnRenamed("name", "business_name").select(
        "business_id",
        "business_name",
        primary_category("categories").alias("primary_category"),
    )


def with_index(df: DataFrame, index: DataFrame) -> DataFrame:
    """Prepend the index columns. Unmatched businesses get a null name and category ``Unknown``."""
    other_cols = [name for name in df.columns if name != "business_id"]
    indexed = df.join(
        prepare_lookup(index.select(*INDEX_COLUMNS)), "business_id", "left"
    )
    return indexed.fillna({"primary_category": UNKNOWN_CATEGORY}).select(
        *INDEX_COLUMNS, *other_cols
    )


def with_category_group(indexed: DataFrame, n: int = 10) -> DataFrame:
    """Add ``category_group``: the primary category if in the top ``n`` by count, else ``Other``."""
    category_counts = indexed.groupBy("primary_category").count()
    top_categories = category_counts.orderBy(desc("count"), "primary_category").limit(n)
    summary = top_categories.agg(collect_list("primary_category").alias("commonest"))
    category = col("primary_category")
    group = when(array_contains("commonest", category), category).otherwise(
        OTHER_CATEGORIES
    )
    return join_group_summary(indexed, summary).select(
        *indexed.columns, group.alias("category_group")
    )
