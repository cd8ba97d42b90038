"""Tests for readers, writers and the versioned table."""

import json

import pytest

from nichemap.sources import reports, scratch
from nichemap.sources.tables import read_first_available, create_local_df, write_table
from tests.support import assert_same_rows, table, values


def test_report_round_trip_preserves_commas_quotes_and_nulls(spark, tmp_path):
    schema = "params string, score double"
    df = create_local_df(spark, [('eps=1.0, "ms"=5 ', None), ("k=3", 0.25)], schema)
    reports.write_report(df, tmp_path, "scores", ["params"])
    (path,) = (tmp_path / "scores.csv").glob("*.csv")
    assert path.read_text().splitlines() == [
        "params,score",
        '"eps=1.0, ""ms""=5 ",',
        "k=3,0.25",
    ]
    assert_same_rows(reports.read_report(spark, tmp_path, "scores", schema), df)


def test_tables_are_split_into_files_and_read_from_fallback_folder(spark, tmp_path):
    (tmp_path / "first" / "rows.parquet").mkdir(parents=True)
    write_table(spark.range(99), tmp_path / "second", "rows")
    write_table(
        spark.range(25).coalesce(1), tmp_path / "second", "rows", rows_per_file=10
    )
    assert len(list(tmp_path.glob("second/rows.parquet/*.parquet"))) == 3
    folders = [tmp_path / "first", tmp_path / "second"]
    assert read_first_available(spark, folders, "rows").count() == 25
    with pytest.raises(FileNotFoundError):
        read_first_available(spark, [tmp_path / "first"], "rows")


def test_scratch_folders_are_under_checkpoint_dir(spark):
    assert scratch.scratch_folder(spark, "x").startswith(
        spark.sparkContext.getCheckpointDir()
    )
    assert scratch.scratch_folder(spark, "x") != scratch.scratch_folder(spark, "x")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_local_scratch_root("yarn")
