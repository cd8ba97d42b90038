"""Train, save and evaluate a rating prediction model on the enriched reviews table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr

from nichemap.functions.dates import subtract_days
from nichemap.operators.factorization import (
    FactorizationSettings,
    RatingModel,
    fit_ratings,
    rating_errors,
)
from nichemap.operators.joins import join_group_summary
from nichemap.plans.audiences import TEST_DAYS
from nichemap.plans.preparation import ENRICHED
from nichemap.session import run_concurrently
from nichemap.sources import filesystem
from nichemap.sources.scratch import spool
from nichemap.sources.tables import read_table, write_table

PREDICTIONS = "predicted_ratings"
ERRORS = "rating_errors"

_USERS = "user_factors"
_BUSINESSES = "business_factors"
_CONSTANTS = "rating_model.json"


def write_model(model: RatingModel, folder: str) -> None:
    """Save the user and business biases and factors as two tables, and the constants as JSON."""
    spark = model.users.sparkSession
    run_concurrently(
        spark,
        lambda: write_table(model.users, folder, _USERS),
        lambda: write_table(model.businesses, folder, _BUSINESSES),
    )
    constants = {"mean": model.mean, "n_factors": model.n_factors}
    filesystem.write_json(spark, f"{folder}/{_CONSTANTS}", constants)


def read_model(spark: SparkSession, folder: str) -> RatingModel:
    """Load the model saved by :func:`write_model`."""
    constants = filesystem.read_json(spark, f"{folder}/{_CONSTANTS}")
    users, businesses = (
        read_table(spark, folder, name) for name in (_USERS, _BUSINESSES)
    )
    return RatingModel(users=users, businesses=businesses, **constants)


def predict_ratings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    test_days: int = TEST_DAYS,
    factorization: FactorizationSettings = FactorizationSettings(),
) -> DataFrame:
    """Fit a matrix factorisation model to star ratings and evaluate it on the latest reviews.

    Ratings are averaged per reviewer and business within each split. The last ``test_days`` days
    are held out for testing. Writes the model, the reloaded model's prediction for every rating,
    and the test error compared with a global-mean baseline.
    """
    reviews = read_table(spark, input_dir, ENRICHED)
    with_cutoff = join_group_summary(
        reviews,
        reviews.agg(subtract_days(F.max("date"), test_days).alias("split_date")),
    )
    split = expr("if(date < split_date, 'training', 'test') AS split")
    grouped = with_cutoff.groupBy(split, "user_id", "business_id")
    ratings = spool(grouped.agg(avg("review_stars").alias("stars")))
    write_model(
        fit_ratings(ratings.filter("split = 'training'"), factorization), output_dir
    )

    model = read_model(spark, output_dir)
    prediction_cols = [
        "predicted",
        "user_bias",
        "business_bias",
        "user_factors",
        "business_factors",
    ]
    predictions = model.predict(ratings).select(*ratings.columns, *prediction_cols)
    saved_predictions = write_table(predictions, output_dir, PREDICTIONS)
    write_table(
        rating_errors(saved_predictions.filter("split = 'test'"), model.mean),
        output_dir,
        ERRORS,
    )
    return saved_predictions
