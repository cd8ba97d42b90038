"""Compute the k-core of the business-user review graph, with a separate threshold per side."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from nichemap.kernels.arrow import factorize
from nichemap.operators.joins import join_group_summary, broadcast_if_small
from nichemap.operators.subsets import REVIEW_KEYS
from nichemap.operators.thresholds import explode_entities
from nichemap.settings import Thresholds
from nichemap.sources.scratch import release, spool

# Target number of edges that one task prunes in memory.
EDGES_PER_BLOCK = 1_000_000

# Businesses with at most this many users are likely to be pruned, and their edges fit in any block.
_FEW_USERS = 32

_ENDPOINTS = ("business", "user")


def activity_core(
    reviews: DataFrame,
    thresholds: Thresholds = Thresholds(),
    edges_per_block: int = EDGES_PER_BLOCK,
) -> DataFrame:
    """Find the largest set of reviews in which every business and user meets its threshold.

    Returns ``entity``, ``id`` and ``n_reviews`` within that set. Removing a user can push a
    business below its threshold and vice versa, so edges are counted and pruned until convergence.
    Removals cascade mostly through small businesses, so their edges are grouped into blocks and
    pruned locally, which saves most iterations. An edge pruned within a block would also be pruned
    globally, so the result is exact.

    Each iteration is materialized as a table. A checkpoint would retain the size estimate of the
    upstream joins, whose digit count multiplies with each iteration until query planning stalls.
    """
    pairs = reviews.dropna(subset=REVIEW_KEYS).groupBy("business_id", "user_id")
    links = _with_review_slack(spool(pairs.agg(count("*").alias("n"))), thresholds)
    is_small = col("business_links") <= _FEW_USERS
    is_pruned = col("is_lost")
    materialized = links
    n_small = links.filter(is_small).count()
    while True:
        flagged = links.withColumn(
            "is_lost", expr("business_spare < 0 OR user_spare < 0")
        )
        block_id = pmod(xxhash64("business_id"), lit(n_small // edges_per_block + 1))
        block_results = (
            flagged.filter(is_small)
            .groupBy(block_id)
            .applyInArrow(_peel_block, flagged.schema)
        )
        flagged = spool(flagged.filter(~is_small).unionByName(block_results))
        release(materialized)
        n_pruned, n_small = flagged.agg(
            count_if(is_pruned), count_if(is_small & ~is_pruned)
        ).first()
        if n_pruned == 0:
            break
        materialized = flagged
        links = _drop_pruned_edges(flagged)
    entities = flagged.select(explode_entities(), "n").groupBy("entity", "id")
    return entities.agg(F.sum("n").alias("n_reviews"))


def _with_review_slack(links: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add each endpoint's slack (review count minus threshold) and materialize the edges."""
    businesses = links.groupBy("business_id").agg(
        (F.sum("n") - thresholds.business).alias("business_spare"),
        count("*").alias("business_links"),
    )
    users = links.groupBy("user_id").agg(
        (F.sum("n") - thresholds.user).alias("user_spare")
    )
    return spool(
        join_group_summary(
            join_group_summary(links, users, ["user_id"]), businesses, ["business_id"]
        )
    )


def _drop_pruned_edges(flagged: DataFrame) -> DataFrame:
    """Drop pruned edges and update the slack of the affected endpoints only."""
    links = flagged.filter("NOT is_lost")
    pruned = flagged.filter("is_lost")
    for endpoint in _ENDPOINTS:
        pruned_counts = pruned.groupBy(f"{endpoint}_id").agg(F.sum("n").alias("loss"))
        joined = links.join(broadcast_if_small(pruned_counts), f"{endpoint}_id", "left")
        slack = col(f"{endpoint}_spare") - zeroifnull("loss")
        links = joined.withColumn(f"{endpoint}_spare", slack).select(flagged.columns)
    return links


def _peel_block(links: pa.Table) -> pa.Table:
    review_counts = links["n"].to_numpy()
    endpoints = [
        (factorize(links[f"{endpoint}_id"]), links[f"{endpoint}_spare"].to_numpy())
        for endpoint in _ENDPOINTS
    ]
    is_pruned = np.zeros(len(links), dtype=bool)
    prev_n_pruned = None
    while is_pruned.sum() != prev_n_pruned:
        prev_n_pruned = is_pruned.sum()
        for entity_codes, slack in endpoints:
            is_pruned |= (
                np.bincount(entity_codes, review_counts * is_pruned)[entity_codes]
                > slack
            )
    return links.drop_columns("is_lost").append_column("is_lost", [is_pruned])
