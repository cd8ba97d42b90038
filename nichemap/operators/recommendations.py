"""Item-based collaborative filtering (Sarwar et al. 2001) and offline ranking evaluation."""

import math
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from nichemap.operators.audiences import Graph
from nichemap.operators.joins import broadcast_if_small, union_all
from nichemap.operators.ranking import RANKING_DECIMALS, number_rows, top_rows
from nichemap.session import compute_num_partitions
from nichemap.sources.scratch import AppendableTable, release, spool

LIST_LENGTH = 10

# Initial search depth (edges read per business) and its growth factor per iteration.
RANKED_EDGES = 32
_DEPTH_GROWTH_FACTOR = 8

# Decimal places used to rank edges, so that floating-point noise does not break ties.
_EDGE_DECIMALS = 12

# Candidate rows aggregated per task. Reviewers with more are split across several tasks.
_CANDIDATES_PER_TASK = 1_000_000


def recommend(
    visits: DataFrame,
    graph: Graph,
    n: int = LIST_LENGTH,
    initial_depth: int = RANKED_EDGES,
) -> DataFrame:
    """Return the top ``n`` unvisited businesses for each reviewer in ``visits``.

    ``score`` is the sum of similarities to the businesses in the reviewer's history. Ties,
    including zero scores, are broken by higher reviewer count and then by smaller id.

    A hub is linked to most reviewers and most businesses, so joining through it would approach a
    cross join. Instead, only its top edges generate candidates, and its contribution to other
    candidates is looked up. A list is final once the unread edges combined cannot beat its last
    entry (threshold algorithm, Fagin et al. 2001); only unresolved reviewers are searched at a
    greater depth. Results are exact for any ``initial_depth``.
    """
    # Key each business by its position in the tie-break order, which is much shorter than its id.
    by_popularity = [-col("n_reviewers"), "business_id"]
    nodes = broadcast_if_small(spool(number_rows(graph.nodes, by_popularity, "place")))
    sources = nodes.selectExpr("business_id", "place AS source")
    edges = spool(
        graph.both_ways()
        .join(sources, "business_id")
        .join(nodes.selectExpr("business_id AS neighbour_id", "place"), "neighbour_id")
        .select("source", "place", "similarity")
    )
    degrees = spool(edges.groupBy("source").agg(count("*").alias("degree")))
    indexed = visits.join(sources, "business_id", "left").select("user_id", "source")
    history = spool(
        indexed.join(broadcast_if_small(degrees), "source", "left").fillna(0, "degree")
    )

    results = AppendableTable(visits.sparkSession)
    depth = initial_depth
    while True:
        read_plan = _with_hubs(history, depth)
        top_edges, bounds = _get_top_edges(edges, read_plan, depth)
        candidates = _generate_candidates(
            read_plan, edges, top_edges.filter(col("rank") <= depth), n
        )
        order = [-F.round("score", RANKING_DECIMALS), "place"]
        top_n = spool(
            top_rows(_score_candidates(read_plan, candidates, n), order, n, ["user_id"])
        )
        unresolved = spool(
            _find_unresolved_users(top_n.filter(col("rank") == n), read_plan, bounds)
        )
        resolved = top_n.join(unresolved, "user_id", "anti").join(nodes, "place")
        results.append(
            resolved.select("user_id", "rank", "business_id", "score", "n_reviewers")
        )
        if unresolved.isEmpty():
            release(
                edges,
                degrees,
                history,
                read_plan,
                top_edges,
                candidates,
                top_n,
                unresolved,
            )
            return results.read()
        remaining = spool(history.join(unresolved, "user_id", "semi"))
        release(history, read_plan, top_edges, candidates, top_n, unresolved)
        history = remaining
        depth = depth * _DEPTH_GROWTH_FACTOR


def _with_hubs(history: DataFrame, depth: int) -> DataFrame:
    """Materialize each visit with the reviewer's ``hubs``, whose edge lists are truncated.

    Every candidate is looked up in every hub, so truncating a source only helps if it has far more
    edges than the rest. Each reviewer gets the degree threshold that minimizes edge reads plus
    lookups. ``is_cut`` flags visits to hubs, and ``n_read`` counts the edges read per reviewer.
    """
    bucketed = history.withColumn("size", floor(log2(greatest("degree", lit(1)))))
    is_hub = col("degree") > depth * _DEPTH_GROWTH_FACTOR
    bucket_stats = bucketed.groupBy("user_id", "size").agg(
        count_if(is_hub).alias("n_hubs"),
        F.sum(when(is_hub, col("degree") - depth).otherwise(0)).alias("n_spared"),
        F.sum("degree").alias("n_edges"),
    )
    user_window = Window.partitionBy("user_id")
    cumulative_window = user_window.orderBy(desc("size"))
    n_read = F.sum("n_edges").over(user_window) - F.sum("n_spared").over(
        cumulative_window
    )
    costs = bucket_stats.withColumns(
        {
            "n_read": n_read,
            "cost": n_read * (1 + F.sum("n_hubs").over(cumulative_window)),
        }
    )
    cheapest = F.min(struct("cost", "size", "n_read"))
    n_edges = F.sum("n_edges")
    should_truncate = cheapest["cost"] < n_edges
    thresholds = costs.groupBy("user_id").agg(
        when(should_truncate, cheapest["size"]).alias("cut_from"),
        when(should_truncate, cheapest["n_read"]).otherwise(n_edges).alias("n_read"),
    )
    is_truncated = coalesce(is_hub & (col("size") >= col("cut_from")), lit(False))
    flagged = bucketed.join(thresholds.hint("merge"), "user_id").withColumn(
        "is_cut", is_truncated
    )
    hub_ids = sort_array(collect_list(when(col("is_cut"), col("source"))))
    hubs = flagged.groupBy("user_id").agg(hub_ids.alias("hubs"))
    read_plan = flagged.join(hubs.hint("merge"), "user_id")
    return spool(read_plan.select("user_id", "source", "is_cut", "hubs", "n_read"))


def _get_top_edges(
    edges: DataFrame, read_plan: DataFrame, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return the top ``depth + 1`` edges of each truncated source, and bounds on its unread edges.

    The bounds have one row per source: the similarity (``next``) and tie-breaker (``tie``) of the
    first unread edge, and the highest similarity below that (``lower``).
    """
    hub_edges = edges.join(
        read_plan.filter("is_cut").select("source").distinct(), "source", "semi"
    )
    similarity = F.round("similarity", _EDGE_DECIMALS)
    top_edges = spool(
        top_rows(hub_edges, [-similarity, "place"], depth + 1, ["source"])
    )
    next_edges = top_edges.filter(col("rank") > depth).select(
        "source", similarity.alias("next"), col("place").alias("tie")
    )
    lower = F.max(when(similarity < col("next"), similarity).otherwise(0.0)).alias(
        "lower"
    )
    return top_edges, edges.join(next_edges, "source").groupBy(next_edges.columns).agg(
        lower
    )


def _count_popular_needed(read_plan: DataFrame, n: int) -> DataFrame:
    """Count the popular businesses (``n_places``) that ensure ``n`` unvisited ones per reviewer."""
    return read_plan.groupBy("user_id", "hubs", "n_read").agg(
        (count("*") + n).alias("n_places")
    )


def _generate_candidates(
    read_plan: DataFrame, edges: DataFrame, top_edges: DataFrame, n: int
) -> DataFrame:
    """Materialize candidates (``place``) per set of ``hubs``, from edges and from popularity.

    ``share`` is the hubs' contribution to the score, and ``similarity`` that of an untruncated
    ``source``. Many reviewers have the same hubs and reuse these lookups. Candidates without hubs
    skip the lookup, and only those with multiple hubs need another shuffle to sum ``share``.
    """
    sources = read_plan.select("source", "hubs", "is_cut").distinct()
    popular_counts = (
        _count_popular_needed(read_plan, n)
        .groupBy("hubs")
        .agg(F.max("n_places").alias("n_places"))
    )
    from_non_hubs = sources.filter("NOT is_cut").join(edges, "source")
    from_hubs = sources.filter("is_cut").join(top_edges, "source")
    candidates = (
        from_non_hubs.select("source", "hubs", "place", "similarity")
        .union(from_hubs.selectExpr("source", "hubs", "place", "NULL"))
        .union(
            popular_counts.selectExpr(
                "NULL", "hubs", "explode(sequence(0, n_places - 1))", "NULL"
            )
        )
    )

    def join_hub_scores(df: DataFrame) -> DataFrame:
        hub_scores = edges.toDF("hub", "place", "share")
        return df.withColumn("hub", explode("hubs")).join(
            hub_scores, ["hub", "place"], "left"
        )

    no_hub = candidates.filter("size(hubs) = 0").withColumn("share", lit(None))
    single_hub = join_hub_scores(candidates.filter("size(hubs) = 1")).drop("hub")
    multi_hub = join_hub_scores(candidates.filter("size(hubs) > 1")).groupBy(
        candidates.columns
    )
    return spool(
        no_hub.unionByName(single_hub).unionByName(
            multi_hub.agg(F.sum("share").alias("share"))
        )
    )


def _score_candidates(read_plan: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
    """Compute the total ``score`` of each reviewer's unvisited candidates.

    The per-reviewer candidates are by far the largest table, so they are shuffled only once, by
    reviewer.
    """
    reviewers = _count_popular_needed(read_plan, n)
    popular_ranks = reviewers.withColumn(
        "place", expr("explode(sequence(0, n_places - 1))")
    )
    from_non_hubs = candidates.filter("similarity IS NOT NULL").hint("merge")
    from_hubs = broadcast_if_small(
        candidates.filter("similarity IS NULL AND source IS NOT NULL")
    )
    from_popularity = broadcast_if_small(candidates.filter("source IS NULL"))
    candidate_dfs = [
        read_plan.filter("NOT is_cut").join(from_non_hubs, ["source", "hubs"]),
        read_plan.filter("is_cut").join(from_hubs, ["source", "hubs"]),
        popular_ranks.join(from_popularity, ["place", "hubs"]),
        read_plan.selectExpr("*", "source AS place", "true AS is_visited"),
    ]
    n_candidates = reviewers.agg(F.sum(col("n_read") + col("n_places"))).first()[0] or 0
    n_partitions = compute_num_partitions(
        read_plan.sparkSession, n_candidates, _CANDIDATES_PER_TASK
    )
    score = zeroifnull(F.sum("similarity")) + zeroifnull(F.max("share"))
    return (
        union_all(candidate_dfs)
        .withColumn("part", expr(f"place % (n_read DIV {_CANDIDATES_PER_TASK} + 1)"))
        .select("user_id", "part", "is_visited", "place", "similarity", "share")
        .repartition(n_partitions, "user_id", "part")
        .groupBy("user_id", "part", "place")
        .agg(score.alias("score"), count("is_visited").alias("n_visits"))
        .filter("n_visits = 0")
        .select("user_id", "place", "score")
    )


def _find_unresolved_users(
    last_entries: DataFrame, read_plan: DataFrame, edge_bounds: DataFrame
) -> DataFrame:
    """Return the reviewers whose last entry could still be outranked by an unscored business.

    Such a business either has the ``next`` similarity to some truncated source, in which case it
    cannot win a tie against that source's next edge, or has at most the ``lower`` similarity to
    all of them.
    """
    tolerance = 10.0**-_EDGE_DECIMALS
    negated_bounds = [
        -F.round(F.sum(col(name) + tolerance), RANKING_DECIMALS)
        for name in ("next", "lower")
    ]
    user_bounds = (
        read_plan.filter("is_cut")
        .join(edge_bounds, "source")
        .groupBy("user_id")
        .agg(
            struct(negated_bounds[0].alias("lack"), F.min("tie").alias("tie")).alias(
                "best_with_next"
            ),
            negated_bounds[1].alias("least_lack_without"),
        )
    )
    sort_key = struct(
        (-F.round("score", RANKING_DECIMALS)).alias("lack"), col("place").alias("tie")
    )
    is_resolved = (sort_key <= col("best_with_next")) & (
        sort_key["lack"] < col("least_lack_without")
    )
    return (
        last_entries.join(user_bounds, "user_id").filter(~is_resolved).select("user_id")
    )


def get_evaluation_targets(
    train_visits: DataFrame, test_visits: DataFrame
) -> DataFrame:
    """Return test visits whose user and business both appear in training, but not as a pair."""
    targets = test_visits.join(train_visits, ["user_id", "business_id"], "anti")
    for join_key in ("user_id", "business_id"):
        targets = targets.join(
            train_visits.select(join_key).distinct(), join_key, "semi"
        )
    return targets


def evaluate_ranked_lists(
    ranked_lists: DataFrame, targets: DataFrame, n: int = LIST_LENGTH
) -> DataFrame:
    """Compute hit count, recall and NDCG per ``method`` and ``user_id``, for users with targets."""
    target_counts = targets.groupBy("user_id").agg(count("*").alias("n_targets"))
    flagged_targets = targets.withColumn("is_hit", lit(True))
    discounted_gain = when(col("is_hit"), 1 / log2(col("rank") + 1)).otherwise(0.0)
    ideal_dcgs = lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, n + 1)))
    )
    ideal_dcg = element_at(ideal_dcgs, least("n_targets", lit(n)).cast("int"))
    return (
        ranked_lists.join(flagged_targets, ["user_id", "business_id"], "left")
        .groupBy("method", "user_id")
        .agg(count("is_hit").alias("n_hits"), F.sum(discounted_gain).alias("gain"))
        .join(target_counts, "user_id")
        .select(
            *["method", "user_id", "n_targets", "n_hits"],
            (col("n_hits") / col("n_targets")).alias("recall"),
            (col("gain") / ideal_dcg).alias("ndcg"),
        )
    )
