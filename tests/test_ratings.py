"""Tests comparing rating predictions with a reference factorization of the dense rating matrix."""

from datetime import datetime

import numpy as np
import pytest

from nichemap import cli
from nichemap.operators.factorization import FactorizationSettings, fit_ratings
from nichemap.plans import ratings
from nichemap.plans.preparation import ENRICHED
from nichemap.queries import audiences, audiences_sql
from nichemap.sources.tables import read_table, create_local_df, write_table
from tests.support import assert_same_rows, run_sql, values

RATINGS_SCHEMA = "user_id string, business_id string, stars double"


def converged_loss(pdf, n_factors=10, reg_param=5):
    """Return the loss after 100 ALS half-iterations, fitting each row to its observed ratings."""
    deviations = pdf.pivot(
        index="user_id", columns="business_id", values="stars"
    ).to_numpy()
    deviations = deviations - pdf.stars.mean()
    fixed = np.random.default_rng(0).normal(
        scale=0.3, size=(deviations.shape[1], n_factors + 1)
    )
    for _ in range(100):
        solved = []
        loss = reg_param * np.square(fixed).sum()
        for row in deviations:
            fixed_weights = fixed[~np.isnan(row)]
            targets = row[~np.isnan(row)]
            features = np.column_stack(
                [np.ones(len(fixed_weights)), fixed_weights[:, 1:]]
            )
            gram = features.T @ features + reg_param * np.eye(n_factors + 1)
            solved.append(
                np.linalg.solve(gram, features.T @ (targets - fixed_weights[:, 0]))
            )
            residuals = targets - fixed_weights[:, 0] - features @ solved[-1]
            loss += residuals @ residuals + reg_param * solved[-1] @ solved[-1]
        fixed, deviations = np.array(solved), deviations.T
    return loss


def compute_loss(pdf, reg_param=5):
    loss = np.square(pdf.stars - pdf.predicted).sum()
    for entity in ("user", "business"):
        deduped = pdf.drop_duplicates(f"{entity}_id")
        weights = np.column_stack(
            [deduped[f"{entity}_bias"], np.stack(deduped[f"{entity}_factors"])]
        )
        loss += reg_param * np.square(weights).sum()
    return loss


def test_model_converges_on_sample_data_and_predictions_match_formula(answer, data_dir):
    predictions_df = answer(audiences.predict_ratings)
    expected = run_sql(audiences_sql.SPLIT_RATINGS, data_dir)
    assert_same_rows(predictions_df.select(expected.column_names), expected)
    pdf = predictions_df.toPandas()
    training = pdf[pdf.split == "training"]
    dot_products = (np.stack(pdf.user_factors) * np.stack(pdf.business_factors)).sum(
        axis=1
    )
    expected_ratings = (
        training.stars.mean() + pdf.user_bias + pdf.business_bias + dot_products
    )
    assert pdf.predicted.to_numpy() == pytest.approx(
        expected_ratings.to_numpy(), abs=1e-12
    )
    unseen_users = pdf[~pdf.user_id.isin(training.user_id)]
    assert (
        not unseen_users.user_bias.any()
        and not np.stack(unseen_users.user_factors).any()
    )
    assert compute_loss(training) <= 1.006 * converged_loss(training)


def make_low_rank_ratings():
    """Generate rank-2 ratings. One user rates every business, and every user rates one business."""
    rng = np.random.default_rng(1)
    stars = 3 + rng.normal(size=(120, 2)) @ rng.normal(size=(2, 80))
    is_rated = rng.random(stars.shape) < 0.15
    is_rated[0], is_rated[:, 0] = True, True
    return [
        (f"u{user}", f"b{item}", stars[user, item])
        for user, item in np.argwhere(is_rated)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_fit_handles_skewed_keys_across_blocks_and_ignores_row_order(spark):
    def fit_predict(rows):
        df = create_local_df(spark, rows, RATINGS_SCHEMA)
        model = fit_ratings(
            df, FactorizationSettings(n_factors=2, tolerance=0.02, block_rows=200)
        )
        return model.predict(df).orderBy("user_id", "business_id")

    result_df = fit_predict(make_low_rank_ratings())
    assert fit_predict(make_low_rank_ratings()[::-1]).collect() == result_df.collect()
    assert compute_loss(result_df.toPandas()) <= 1.01 * converged_loss(
        result_df.toPandas(), n_factors=2
    )


def test_job_saves_model_without_test_set_leakage(spark, tmp_path):
    train_date = datetime(2020, 1, 1)
    split_date = datetime(2022, 1, 1)
    test_date = datetime(2023, 1, 1)
    reviews = [
        ("u", "a", 5.0, train_date),
        ("u", "a", 3.0, train_date),
        ("v", "b", 2.0, train_date),
    ]
    reviews += [("u", "a", 1.0, split_date), ("stranger", "new", 5.0, test_date)]
    schema = (
        "user_id string, business_id string, review_stars double, date timestamp_ntz"
    )
    write_table(create_local_df(spark, reviews, schema), tmp_path, ENRICHED)
    cli.main(
        [
            "predict-ratings",
            f"--input={tmp_path}",
            f"--output={tmp_path}",
            "--factors=2",
        ]
    )

    # With a deviation of 1 and an L2 penalty of 5, the user and business biases are each 1/7.
    expected = pytest.approx(3 + 2 / 7, abs=0.01)
    actual = values(
        read_table(spark, tmp_path, ratings.PREDICTIONS), "split", "stars", "predicted"
    )
    assert actual[:2] == [("test", 1.0, expected), ("test", 5.0, 3.0)]
    assert actual[3] == ("training", 4.0, expected)
    rmse = pytest.approx(np.sqrt(((2 + 2 / 7) ** 2 + 4) / 2), abs=0.01)
    assert values(read_table(spark, tmp_path, ratings.ERRORS)) == [(2, rmse, 2.0)]
    df = create_local_df(spark, [("u", "a")], "user_id string, business_id string")
    assert values(
        ratings.read_model(spark, str(tmp_path)).predict(df), "predicted"
    ) == [expected]
