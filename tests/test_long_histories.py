"""Recommendation tests for users who reviewed a hub and many other high-degree businesses."""

import re
from datetime import datetime

import pytest

from nichemap.operators import recommendations
from nichemap.operators.joins import union_all
from nichemap.plans import audiences
from nichemap.plans.preparation import ENRICHED
from nichemap.sources.scratch import spool
from nichemap.sources.tables import create_local_df, write_table
from tests.support import get_physical_plan, session_settings, values

N_SHOPS = 1_500
REGULARS = [f"regular{i}" for i in range(20)]
CAFES = [f"cafe{i:02d}" for i in range(50)]


@pytest.fixture
def folder(spark, tmp_path):
    """Write synthetic reviews and return their directory.

    The hub shares two reviewers with each shop. Regulars review the hub and ten cafes,
    then one more cafe at a later date.
    """
    histories = {f"u{i}": ["hub", f"shop{i // 2}"] for i in range(2 * N_SHOPS)}
    histories |= dict.fromkeys(REGULARS, ["hub", *CAFES[:10]]) | {
        "critic": CAFES,
        "guide": CAFES,
    }
    rows = [
        (user, business, datetime(2020, 1, 1))
        for user in histories
        for business in histories[user]
    ]
    rows += [(user, CAFES[10], datetime(2023, 1, 1)) for user in REGULARS]
    schema = "user_id string, business_id string, date timestamp_ntz"
    write_table(create_local_df(spark, rows, schema), tmp_path, ENRICHED)
    return str(tmp_path)


@pytest.fixture
def n_proposals(spark, monkeypatch):
    """Return a list that records the first regular's candidate count for each union_all call."""
    counts = []

    def union_all_spy(candidate_dfs):
        df = union_all(candidate_dfs)
        if df.sparkSession is spark:
            counts.append(df.filter(df.user_id == REGULARS[0]).count())
        return df

    monkeypatch.setattr(recommendations, "union_all", union_all_spy)
    return counts


def test_recommend_prunes_hub_edges_for_long_histories(spark, folder, n_proposals):
    ranked_df = audiences.recommend(spark, folder, folder)
    actual = values(
        ranked_df.filter(ranked_df.user_id == REGULARS[0]), "business_id", "rank"
    )
    assert actual == list(zip(CAFES[11:], range(1, 11)))
    assert 0 < sum(n_proposals) < N_SHOPS / 2


def test_evaluate_prunes_hub_edges(spark, folder, n_proposals):
    metrics_df = audiences.evaluate(spark, folder, folder)
    actual = values(metrics_df, "method", "n_judged", "ndcg")
    assert actual == [("collaborative", 20, 1.0), ("popularity", 20, 1.0)]
    assert 0 < sum(n_proposals) < N_SHOPS / 2


def test_business_pairs_are_aggregated_in_one_shuffle(spark, folder, monkeypatch):
    plans = []

    def spool_spy(df):
        if df.sparkSession is spark and "n_shared" in df.columns:
            plans.append(get_physical_plan(df))
        return spool(df)

    monkeypatch.setattr("nichemap.operators.audiences.spool", spool_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            audiences.build_graph(spark, folder, folder).count()
            == N_SHOPS + 11 + 50 * 49 / 2
        )
    assert len(re.findall(r"Exchange hashpartitioning\(node#\w+, other#", *plans)) == 1
