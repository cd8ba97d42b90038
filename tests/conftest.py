"""Shared fixtures for the Spark session and the sample data directories."""

import os
from collections.abc import Iterator
from contextlib import closing

import pytest
from pyspark.sql import SparkSession

from nichemap.session import build_session
from tests.answers import Answers
from tests.support import session_settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        # Use a time zone with daylight saving time, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("nichemap-tests", "local[*]", conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def answer(spark: SparkSession, data_dir: str) -> Iterator[Answers]:
    """Provide ``answer(query)``, which returns the query's cached result on the sample tables."""
    with closing(Answers(spark, data_dir)) as prefetcher:
        yield prefetcher


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large inputs: no auto-broadcast, no partition coalescing, small Arrow batches."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with session_settings(spark, conf):
        yield
