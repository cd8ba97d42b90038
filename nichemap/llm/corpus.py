"""Shared helpers for corpus operators: row identity, materialization and keep/drop filtering."""

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, first, lit, octet_length, struct, xxhash64

from nichemap.operators.joins import broadcast_if_small
from nichemap.session import compute_num_partitions, apply_runtime_defaults
from nichemap.sources.scratch import spool

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of materializations in progress and the setting's original value.
_shuffle_cleanup_state: dict[SparkSession, tuple[int, str]] = {}
_shuffle_cleanup_lock = threading.Lock()


def or_empty(text: Column | str) -> Column:
    """Replace null text with the empty string."""
    return coalesce(text, lit(""))


def text_hash(text: Column | str) -> Column:
    """Hash the text to distinguish rows whose ``doc_id`` is null or duplicated."""
    return xxhash64(or_empty(text))


def estimate_task_count(docs: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count for about ``bytes_per_task`` of text each, within Spark's limits."""
    return compute_num_partitions(
        docs.sparkSession, _total_text_bytes(docs), bytes_per_task
    )


def estimate_block_count(docs: DataFrame, bytes_per_block: int) -> int:
    """Estimate the block count for up to about ``bytes_per_block`` each. The count is uncapped."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(_total_text_bytes(docs) / bytes_per_block), parallelism)


def _total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in shared scratch space and delete its shuffle files.

    Each shuffle of a corpus is as large as the corpus itself. If left to the garbage collector,
    shuffle files from consecutive steps would accumulate on the executors' disks.
    """
    with _shuffle_cleanup_enabled(apply_runtime_defaults(df.sparkSession)):
        return spool(df, compression="zstd")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup, restoring the setting when the last active context exits.

    Spark only exposes this setting per session. It does not affect query results.
    """
    with _shuffle_cleanup_lock:
        ref_count, original_value = _shuffle_cleanup_state.get(
            spark, (0, spark.conf.get(_CLEANUP_SETTING))
        )
        _shuffle_cleanup_state[spark] = ref_count + 1, original_value
        spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            ref_count, _ = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(_CLEANUP_SETTING, original_value)


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows marked as kept in ``keep_flags``.

    ``keep_flags`` has the columns ``doc_id``, ``text_hash`` and ``kept``. All columns of ``docs``
    are preserved, and rows with the same id and text are deduplicated.
    """
    counts = keep_flags.groupBy("doc_id", "text_hash", "kept").count()
    affected = store(counts.filter("NOT kept OR count > 1"))

    def join_docs(df: DataFrame, how: str) -> DataFrame:
        keys = broadcast_if_small(df.select("doc_id", "text_hash"))
        same_id = docs["doc_id"].eqNullSafe(keys["doc_id"])
        return docs.join(
            keys, same_id & (text_hash(docs["text"]) == keys["text_hash"]), how
        )

    unaffected = join_docs(affected, "left_anti")
    duplicate_keys = affected.filter("kept")
    if duplicate_keys.isEmpty():
        return unaffected
    duplicate_groups = join_docs(duplicate_keys, "left_semi").groupBy(
        "doc_id", text_hash("text")
    )
    return unaffected.union(
        duplicate_groups.agg(first(struct("*")).alias("row")).select("row.*")
    )
