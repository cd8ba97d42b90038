"""Tests for streaming jobs with restarts, replayed batches and late data. All data is synthetic."""

from datetime import datetime

import numpy as np
import pytest

from nichemap.functions.vectors import as_components
from nichemap.operators.enrichment import enrich_region_reviews
from nichemap.operators.numeric_features import business_features
from nichemap.plans.preparation import ENRICHED
from nichemap.settings import Thresholds
from nichemap.sources.tables import read_table
from nichemap.streaming import activity, reviews, segments
from nichemap.streaming.runner import read_parquet_stream
from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    write_input_tables,
    make_review_line,
    point_ids,
    points,
    table,
    tables,
    values,
)


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/output"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that runs a streaming job once per input batch.

    Each restart deletes the previous checkpoint commit to simulate a crash just before committing.
    """

    def run(job, *batches):
        for batch_id, batch_df in enumerate(batches):
            for commit_file in (tmp_path / "output/_progress/commits").glob(
                f"*{batch_id - 1}*"
            ):
                commit_file.unlink()
            batch_df.coalesce(1).write.parquet(f"{tmp_path}/arrivals", mode="append")
            job(
                read_parquet_stream(spark, f"{tmp_path}/arrivals", batch_df.schema)
            ).awaitTermination()

    return run


def test_lines_are_ingested_or_quarantined_exactly_once(spark, output, deliver):
    first_batch = [
        make_review_line(1),
        {"line_id": 2, "raw_line": "{"},
        make_review_line(3, business_id="elsewhere"),
    ]
    batches = [
        table(spark, "review_lines", lines)
        for lines in (first_batch, [make_review_line(4, text=None)])
    ]
    deliver(
        lambda stream: reviews.ingest(stream, tables(spark).businesses, output),
        *batches,
    )
    assert values(read_table(spark, output, reviews.INGESTED_TABLE), "line_id") == [
        1,
        4,
    ]
    assert values(read_table(spark, output, "quarantine"), "raw_line") == ["{"]


def test_enrichment_keeps_source_duplicates_and_is_idempotent_on_replay(
    spark, output, deliver
):
    raw = tables(spark)
    duplicates_df = table(spark, "reviews", [{}, {}])
    deliver(
        lambda s: reviews.enrich(s, raw.businesses, raw.reviewers, output),
        duplicates_df,
        raw.reviews,
    )
    assert read_table(spark, output, ENRICHED).count() == 3


def test_upsert_does_not_overwrite_newer_record_with_older(spark, output, deliver):
    batch_lines = [
        [make_review_line(5, day=9, text=None), make_review_line(6, review_id=None)],
        [make_review_line(7, day=2)],
    ]
    batches = [table(spark, "review_lines", lines) for lines in batch_lines]
    deliver(lambda stream: reviews.upsert(stream, output), *batches)
    latest_df = reviews.get_latest_reviews_table(spark, output).read()
    assert values(latest_df, "text", "line_id", "n_versions") == [(None, 5, 2)]


def test_streaming_features_match_batch_for_late_and_far_future_reviews(
    spark, output, deliver
):
    raw = tables(spark, businesses=[{}, {"business_id": "c"}])
    batch_rows = [
        [{"date": datetime(2020, 1, 1)}, {"date": datetime(2020, 9, 1), "stars": 1.0}],
        [{"business_id": "c", "date": datetime(2021, 3, 1)}],
        [{"date": datetime(2012, 1, 1)}, {"date": datetime(2030, 1, 1), "text": None}],
    ]
    deliver(
        lambda stream: activity.track_features(
            stream, raw.businesses, raw.reviewers, output
        ),
        *[table(spark, "reviews", rows) for rows in batch_rows],
    )
    reviews_df = table(spark, "reviews", sum(batch_rows, []))
    expected = business_features(
        enrich_region_reviews(reviews_df, raw.businesses, raw.reviewers)
    )
    assert_same_rows(activity.get_features_table(spark, output).read(), expected)


def test_late_review_backdates_threshold_crossing(spark, output, deliver):
    thresholds = Thresholds(business=3, user=9)
    batch_rows = [
        [{"date": datetime(2020, 1, day)} for day in days]
        for days in ((5, 5, 7, 9), (1,))
    ]
    batches = [table(spark, "reviews", rows) for rows in batch_rows]
    deliver(
        lambda stream: activity.track_crossings(stream, output, thresholds), *batches
    )
    crossings_df = activity.read_threshold_crossings(spark, output, thresholds)
    assert values(crossings_df) == [("business", "b", 5, datetime(2020, 1, 5))]


def components(spark, matrix):
    return points(spark, matrix).select(
        "business_id", *as_components("vector", matrix.shape[1])
    )


def test_outliers_are_not_assigned_to_a_segment(spark, tmp_path, output, deliver):
    training = brute.make_blobs(2, 50, 3)
    model_path = f"{tmp_path}/model"
    segments.save_model(
        spark, write_input_tables(tmp_path / "tables", training), model_path, k=2
    )
    centres = brute.lloyd(training, training[brute.sample_order(point_ids(100))[:2]])
    batches = [components(spark, centres), components(spark, centres + 3)]
    deliver(lambda stream: segments.assign(stream, model_path, output), *batches)
    assert values(read_table(spark, output, segments.LABELS_TABLE), "cluster") == [
        -1,
        -1,
        0,
        1,
    ]


def test_learns_all_centres_when_batches_contain_different_clusters(
    spark, output, deliver
):
    matrix = brute.make_blobs(8, 100, 5)
    batch_rows = np.split(matrix[matrix[:, 0].argsort()], 5)
    batches = [components(spark, rows) for rows in batch_rows]
    deliver(lambda stream: segments.learn_centres(stream, output), *batches)
    rows = segments.read_learned_centres(spark, output).collect()
    assert [row.n_seen for row in rows] == [800] * 8
    assert (
        brute.distances(matrix, np.array([row.centre for row in rows]))
        .min(axis=1)
        .max()
        < 2
    )
