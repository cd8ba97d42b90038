"""Tests for restartable runs and the CLI."""

import csv
import json
import math

import pytest

from nichemap import cli
from nichemap.queries import deliveries_sql
from nichemap.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    write_input_tables,
    make_review_line,
    run_sql,
    values,
)


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit):
        cli.main([job, "--help"])
    assert "--output" in capsys.readouterr().out


def read_report_rows(folder, name):
    part_files = sorted((folder / f"{name}.csv").glob("*.csv"))
    return [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def write_small_towns(folder, n_towns):
    """Write input tables for synthetic towns with five businesses and one review per business."""
    businesses = [
        {"business_id": f"b{n}", "city": f"Philadelphia {n // 5}", "stars": 1.0 + n % 5}
        for n in range(5 * n_towns)
    ]
    words = "tea cake soup bread wine".split()
    reviews = [
        {
            "review_id": f"r{n}",
            "business_id": f"b{n}",
            "text": words[n % 5],
            "cool": n * n % 7,
        }
        for n in range(5 * n_towns)
    ]
    lines = [make_review_line(1, review_id="r0", business_id="b1")]
    return write_input_tables(
        folder, businesses=businesses, reviews=reviews, review_lines=lines
    )


def test_cli_refreshes_features(spark, tmp_path):
    input_dir = write_small_towns(tmp_path, 1)
    cli.main(["refresh-features", f"--input={input_dir}", f"--output={tmp_path}/out"])
    expected = run_sql(deliveries_sql.REFRESHED_FEATURES, input_dir).drop_columns(
        "is_new"
    )
    features_df = spark.read.parquet(str(max(tmp_path.glob("out/features/v*"))))
    assert_same_rows(features_df.select(expected.column_names), expected)


def test_segment_cities_handles_multiple_batches_of_cities(spark, tmp_path):
    cli.main(
        [
            "segment-cities",
            f"--input={write_small_towns(tmp_path, 130)}",
            f"--output={tmp_path}/o",
        ]
    )
    sweeps = read_report_rows(tmp_path / "o", "kmeans_sweeps")
    assert len({row["city_clean"] for row in sweeps}) == len(sweeps) == 130
    labels_df = read_table(spark, tmp_path / "o", "kmeans_labels")
    labels = values(labels_df, "city_clean", "cluster_kmeans")
    assert (len(labels), len(set(labels))) == (5 * 130, 3 * 130)


def test_cli_runs_streaming_job(spark, tiny_dir, tmp_path):
    vectors_df = read_table(spark, tiny_dir, "business_vectors")
    vectors_df.write.parquet(f"{tmp_path}/in")
    cli.main(
        ["save-model", "--input", tiny_dir, "--output", f"{tmp_path}/model", "--k", "3"]
    )
    path_args = [
        f"--input={tmp_path}/in",
        f"--model={tmp_path}/model",
        f"--output={tmp_path}",
    ]
    cli.main(["stream-assign", *path_args])
    assert (
        read_table(spark, tmp_path, "assigned_segments").count() == vectors_df.count()
    )
