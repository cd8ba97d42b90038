"""Jobs for the shared-reviewer graph, centrality and recommendations, built on enriched reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lit,
    signum,
    try_divide,
)

from nichemap.functions.dates import subtract_days
from nichemap.operators import recommendations
from nichemap.operators.audiences import (
    MIN_SHARED,
    Graph,
    build_shared_reviewer_graph,
    get_distinct_visits,
)
from nichemap.operators.centrality import centrality
from nichemap.operators.joins import join_group_summary, union_all
from nichemap.plans.preparation import ENRICHED
from nichemap.session import run_concurrently
from nichemap.sources.scratch import materialize, spool
from nichemap.sources.tables import read_table, create_local_df, write_table

NODES, EDGES = "graph_nodes", "graph_edges"
CENTRALITY = "centrality"
RECOMMENDATIONS = "recommendations"
COMPARISON = "recommendation_comparison"
RESULTS = "recommendation_results"

TEST_DAYS = 365


def build_graph(
    spark: SparkSession, input_dir: str, output_dir: str, min_shared: int = MIN_SHARED
) -> DataFrame:
    """Write a node per business and an edge per pair sharing at least ``min_shared`` reviewers."""
    graph = build_shared_reviewer_graph(
        get_distinct_visits(read_table(spark, input_dir, ENRICHED)), min_shared
    )
    write_table(graph.nodes, output_dir, NODES)
    return write_table(graph.edges, output_dir, EDGES)


def report_centrality(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write the connected component, degree and PageRank of each business in a saved graph."""
    graph = Graph(
        read_table(spark, input_dir, NODES), read_table(spark, input_dir, EDGES)
    )
    return write_table(centrality(graph), output_dir, CENTRALITY)


def recommend(
    spark: SparkSession, input_dir: str, output_dir: str, min_shared: int = MIN_SHARED
) -> DataFrame:
    """Write each reviewer's top 10 unvisited businesses by item-based collaborative filtering."""
    visits = get_distinct_visits(read_table(spark, input_dir, ENRICHED))
    ranked_lists = recommendations.recommend(
        visits, build_shared_reviewer_graph(visits, min_shared)
    )
    return write_table(ranked_lists, output_dir, RECOMMENDATIONS)


def evaluate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    min_shared: int = MIN_SHARED,
    test_days: int = TEST_DAYS,
) -> DataFrame:
    """Evaluate recommendations against a popularity baseline using a time-based split.

    Both methods train only on reviews from before the last ``test_days`` days. Writes the method
    comparison and the metrics for each evaluated reviewer.
    """
    reviews = read_table(spark, input_dir, ENRICHED)
    cutoff = materialize(
        reviews.agg(subtract_days(F.max("date"), test_days).alias("split_date"))
    )
    with_cutoff = join_group_summary(reviews, cutoff)
    is_train = col("date") < col("split_date")
    train_visits = get_distinct_visits(with_cutoff.filter(is_train))
    graph, targets = run_concurrently(
        spark,
        lambda: build_shared_reviewer_graph(train_visits, min_shared),
        lambda: spool(
            recommendations.get_evaluation_targets(
                train_visits, get_distinct_visits(with_cutoff.filter(~is_train))
            )
        ),
    )
    histories = spool(
        train_visits.join(targets.select("user_id").distinct(), "user_id", "semi")
    )
    methods = {
        "collaborative": graph,
        "popularity": Graph(graph.nodes, graph.edges.limit(0)),
    }
    ranked_lists = spool(
        union_all(
            recommendations.recommend(histories, method_graph).withColumn(
                "method", lit(method)
            )
            for method, method_graph in methods.items()
        )
    )
    results = write_table(
        recommendations.evaluate_ranked_lists(ranked_lists, targets),
        output_dir,
        RESULTS,
    )

    n_businesses = graph.nodes.count()
    mean_metrics = results.groupBy("method").agg(
        count("*").alias("n_judged"),
        avg(signum("n_hits")).alias("hit_rate"),
        *[avg(name).alias(name) for name in ("recall", "ndcg")],
    )
    coverage = try_divide(count_distinct("business_id"), lit(n_businesses))
    comparison = (
        create_local_df(spark, zip(methods), "method string")
        .join(mean_metrics, "method", "left")
        .join(
            ranked_lists.groupBy("method").agg(coverage.alias("coverage")),
            "method",
            "left",
        )
        .fillna({"n_judged": 0})
        .withColumn("n_training_businesses", lit(n_businesses).cast("bigint"))
    )
    return write_table(join_group_summary(comparison, cutoff), output_dir, COMPARISON)
