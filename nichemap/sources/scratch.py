"""Store intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from nichemap.sources.filesystem import resolve_hadoop_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_root_lock = threading.Lock()

# Track the path of each table spooled by this process, and the paths of all results written in the
# innermost scope. Only tracked paths are ever deleted.
_spooled_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_paths: ContextVar[set[str] | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    with _root_lock:
        if sc.getCheckpointDir() is None:
            shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
            sc.setCheckpointDir(shared_dir or get_local_scratch_root(sc.master))
        return sc.getCheckpointDir()


def get_local_scratch_root(master: str) -> str:
    """Create a temporary directory that is deleted on exit. Requires Spark local mode."""
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="nichemap-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, truncating the lineage."""
    _get_scratch_root(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if _scope_paths.get() is not None:
        _register_in_scope(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def spool(
    rows: DataFrame, *partition_by: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This has more startup overhead than a checkpoint but suits large tables: it is compact, later
    scans can prune columns and partitions, and Spark plans joins with accurate size statistics.
    """
    path = _register_in_scope(scratch_folder(rows.sparkSession, "table"))
    rows.write.partitionBy(*partition_by).parquet(path, compression=compression)
    spooled_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _spooled_paths[spooled_df] = path
    return spooled_df


def release(*dfs: DataFrame | None) -> None:
    """Delete tables returned by :func:`spool`. No query plan may read them afterwards.

    Iterative jobs call this on each result once the next is written. Other arguments are ignored.
    """
    for df in dfs:
        if df is not None and (path := _spooled_paths.pop(df, None)):
            _delete_scratch_folder(df.sparkSession, path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all checkpoints and scratch tables created in the block on exit, even on failure.

    Intended for steps that write their output elsewhere. Yields a function ``keep(df)`` that
    exempts a table spooled in the block from cleanup and moves it to the enclosing scope, if any.
    """
    parent_paths, paths = _scope_paths.get(), set()

    def keep(df: DataFrame) -> DataFrame:
        paths.remove(_spooled_paths[df])
        if parent_paths is not None:
            parent_paths.add(_spooled_paths[df])
        return df

    token = _scope_paths.set(paths)
    try:
        yield keep
    finally:
        _scope_paths.reset(token)
        for path in paths:
            _delete_scratch_folder(spark, path)


def _register_in_scope(path: str) -> str:
    if (paths := _scope_paths.get()) is not None:
        paths.add(path)
    return path


def _delete_scratch_folder(spark: SparkSession, scratch_path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_path)
    fs.delete(hadoop_path, True)


class AppendableTable:
    """An append-only scratch Parquet table that avoids a growing union in the query plan."""

    def __init__(self, spark: SparkSession) -> None:
        self._reader = spark.read
        self._path = _register_in_scope(scratch_folder(spark, "parts"))

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table. Every append must have the same columns."""
        rows.write.parquet(self._path, mode="append")
        self._reader = self._reader.schema(rows.schema)

    def read(self) -> DataFrame:
        """Read all appended rows. Requires at least one prior call to :meth:`append`."""
        return self._reader.parquet(self._path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for reuse within the context. Lost partitions are recomputed."""
    cached_df = rows.select("*").persist()
    try:
        yield cached_df
    finally:
        cached_df.unpersist()
