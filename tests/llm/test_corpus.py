"""Tests for materializing intermediate results and estimating block counts."""

from pathlib import Path

from nichemap.llm.corpus import estimate_block_count, store


def test_store_preserves_session_config_and_cleans_up_shuffle_files(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            f
            for root in disk_manager.localDirsString()
            for f in Path(root).glob("*/shuffle_*.data")
        }

    codec = spark.conf.get("spark.sql.parquet.compression.codec")
    files_before = list_shuffle_files()
    stored_df = store(spark.range(1_000).repartition(4, "id"))
    assert sorted(stored_df.collect()) == spark.range(1_000).collect()
    assert spark.conf.get("spark.sql.parquet.compression.codec") == codec
    assert not list_shuffle_files() - files_before


def test_block_count_is_not_capped_by_tasks_per_stage(spark):
    assert (
        estimate_block_count(spark.sql("SELECT repeat('x', 900000) AS text"), 2)
        == 450_000
    )
