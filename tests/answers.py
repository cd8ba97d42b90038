"""Prefetch and cache the results of all queries for one data directory."""

import inspect
import pkgutil
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from nichemap import queries

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: list[Query] = [
    query
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    if not module_info.name.endswith(".inputs")
    for name, query in inspect.getmembers(
        import_module(module_info.name), inspect.isfunction
    )
    if query.__module__ == module_info.name and not name.startswith("_")
]


class Answers:
    """Runs queries concurrently ahead of the tests, since one small query leaves cores idle.

    Queries run in a separate Spark session, isolated from config changes made by other tests.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self._session = spark.newSession()
        self._data_dir = data_dir
        self._pool = ThreadPoolExecutor(max_workers=3)
        self._ahead = {query: self._pool.submit(self._run, query) for query in QUERIES}
        self._known: dict[Query, DataFrame] = {}

    def __call__(self, query: Query) -> DataFrame:
        if query not in self._known:
            future = self._ahead[query]
            self._known[query] = (
                self._run(query) if future.cancel() else future.result()
            )
        return self._known[query]

    def close(self) -> None:
        """Cancel pending queries and shut down the thread pool."""
        self._pool.shutdown(cancel_futures=True)

    def _run(self, query: Query) -> DataFrame:
        result = query(self._session, self._data_dir)
        return self._session.createDataFrame(result.toArrow(), result.schema)
