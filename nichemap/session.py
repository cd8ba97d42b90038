"""Helpers for Spark session setup, partition sizing and running actions concurrently."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Kryo writes checkpoints several times faster than Java serialization.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # A run executes hundreds of query plans, some repeatedly in loops. These settings avoid
    # recompiling generated code and building verbose plan descriptions.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}

_RUNTIME_DEFAULTS = {
    # Reviews can be heavily skewed towards one business. Unless forced, AQE only splits a skewed
    # join partition when doing so requires no extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit Arrow batch size: each batch has several off-heap copies, and text rows can be large.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Beyond this many tasks in a stage, tracking the shuffle costs more than spilling would.
_MAX_TASKS = 200_000


def build_session(
    app_name: str = "nichemap",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return apply_runtime_defaults(
        builder.config(map={**_STARTUP_SETTINGS, **(conf or {})}).getOrCreate()
    )


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply the SQL config defaults that the jobs rely on, without overriding user settings."""
    for key, value in _RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    Use this for blocks that materialize each step. A DataFrame evaluated twice repeats its shuffle.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def compute_num_partitions(
    spark: SparkSession, n_rows: float, rows_per_task: int
) -> int:
    """Return a capped partition count for ``rows_per_task``, rounded up to a core count multiple."""
    n_cores = spark.sparkContext.defaultParallelism
    return min(
        n_cores * max(math.ceil(n_rows / rows_per_task / n_cores), 1), _MAX_TASKS
    )


def ensure_min_partitions(materialized_df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, to parallelize expensive per-row work."""
    n_cores = materialized_df.sparkSession.sparkContext.defaultParallelism
    return (
        materialized_df.repartition(n_cores)
        if materialized_df.rdd.getNumPartitions() < n_cores
        else materialized_df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    DataFrames shared between actions must be read from files or checkpoints and must not apply
    regexes or lambdas to literals, because Spark evaluates those during planning without a lock.
    Each action runs in the caller's scratch scope.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
