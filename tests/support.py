"""Helpers to build small tables and to compare results."""

import io
import json
import math
import sys
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from nichemap.kernels.arrow import from_matrix, to_matrix
from nichemap.kernels.distances import Screen, paired_squares, rough_squared_distances
from nichemap.operators import components, tiles
from nichemap.operators.tiles import compare_in_tiles
from nichemap.sources import schemas
from nichemap.sources.scratch import scratch_folder, spool
from nichemap.sources.tables import Tables

# Made-up rows that pass every stage; a test overrides only the fields it is about.
DEFAULT_ROWS = {
    "businesses": {
        "business_id": "b",
        "name": "Corner Shop",
        "city": "Philadelphia",
        "state": "PA",
        "stars": 4.0,
        "review_count": 10,
        "categories": "Shops, Food",
    },
    "reviews": {
        "review_id": "r",
        "user_id": "u",
        "business_id": "b",
        "stars": 4.0,
        "useful": 0,
        "funny": 0,
        "cool": 0,
        "text": "fine",
        "date": datetime(2020, 1, 1),
    },
    "reviewers": {"user_id": "u", "review_count": 10, "average_stars": 3.5},
    "checkins": {"business_id": "b"},
    "tips": {"business_id": "b"},
    "review_lines": {"file_name": "week1", "received_at": datetime(2024, 1, 1)},
    "stop_words": {"word": "the"},
}

Overrides = Iterable[Mapping[str, Any]]


def _arrow_table(name: str, overrides: Overrides) -> pa.Table:
    rows = [{**DEFAULT_ROWS[name], **override} for override in overrides]
    return pa.Table.from_pylist(rows, to_arrow_schema(schemas.TABLE_SCHEMAS[name]))


def table(spark: SparkSession, name: str, overrides: Overrides) -> DataFrame:
    """An input table with one default row per set of overrides."""
    return spark.createDataFrame(
        _arrow_table(name, overrides), schemas.TABLE_SCHEMAS[name]
    )


def tables(spark: SparkSession, **overrides: Overrides) -> Tables:
    """The five related tables; one that is not named holds its single default row."""
    return Tables(
        *[table(spark, name, overrides.get(name, [{}])) for name in Tables._fields]
    )


def make_review_line(line_id: int, day: int = 1, **fields: Any) -> dict[str, Any]:
    """A delivered line that holds the default review with some fields changed."""
    text = json.dumps(DEFAULT_ROWS["reviews"] | fields, default=str)
    return {"line_id": line_id, "received_at": datetime(2024, 1, day), "raw_line": text}


def write_input_tables(
    folder: Path, vectors: np.ndarray | None = None, **overrides: Overrides
) -> str:
    """Write all input tables as Parquet files."""
    folder.mkdir(exist_ok=True)
    for name in DEFAULT_ROWS:
        pq.write_table(
            _arrow_table(name, overrides.get(name, [{}])), folder / f"{name}.parquet"
        )
    if vectors is not None:
        columns = {f"c{i + 1}": column for i, column in enumerate(vectors.T)}
        rows = pa.table(
            {"business_id": pa.array(point_ids(len(vectors)), pa.string()), **columns}
        )
        pq.write_table(rows, folder / "business_vectors.parquet")
    return str(folder)


def point_ids(n: int) -> list[str]:
    """Ids whose order is that of the rows."""
    return [f"b{i:06d}" for i in range(n)]


def points(spark: SparkSession, matrix: Any, **columns: Any) -> DataFrame:
    """The rows of a matrix, or single numbers, as ``business_id`` and ``vector``."""
    matrix = np.asarray(matrix, dtype=float)
    matrix = matrix[:, None] if matrix.ndim == 1 else matrix
    ids = pa.array(point_ids(len(matrix)), pa.string())
    rows = pa.table({"business_id": ids, "vector": from_matrix(matrix), **columns})
    return spark.createDataFrame(rows)


def make_sparse_matrix_df(
    spark: SparkSession, matrix: np.ndarray, **columns: Any
) -> DataFrame:
    """A matrix as ``business_id``, ``size``, ``indices`` and ``values``."""
    rows = {
        "business_id": pa.array(point_ids(len(matrix)), pa.string()),
        "size": pa.array([matrix.shape[1]] * len(matrix), pa.int32()),
        "indices": pa.array(
            [np.flatnonzero(row) for row in matrix], pa.list_(pa.int32())
        ),
        "values": pa.array([row[row != 0] for row in matrix], pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(rows | columns))


def collect_sorted_columns(rows: DataFrame, *order: str) -> dict[str, np.ndarray]:
    """The columns of a result in id order; a column of vectors becomes a matrix."""
    fetched = rows.toArrow().sort_by(
        [(name, "ascending") for name in ("business_id", *order)]
    )
    return {
        name: to_matrix(column) if pa.types.is_list(column.type) else column.to_numpy()
        for name, column in zip(fetched.column_names, fetched.columns)
    }


def values(rows: DataFrame, *columns: str) -> list:
    """Sorted values of one column, or sorted tuples of several; nulls come first."""
    found = sorted(
        (tuple(row) for row in rows.select(*columns or "*").collect()), key=_sort_key
    )
    return [row[0] for row in found] if len(columns) == 1 else found


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables of a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """The same columns and the same rows in any order, up to rounding noise in floats."""
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert actual.columns == expected.column_names
    found, wanted = (
        sorted((tuple(row.values()) for row in result.to_pylist()), key=_sort_key)
        for result in (actual.toArrow(), expected)
    )
    assert len(found) == len(wanted)
    for left, right in zip(found, wanted):
        assert _close(left, right), f"{left} differs from {right}"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Change SQL settings for the length of a block."""
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def get_physical_plan(rows: DataFrame, mode: str = "simple") -> str:
    """The physical plan as text."""
    with redirect_stdout(io.StringIO()) as printed:
        rows.explain(mode)
    return printed.getvalue()


def track_size_estimates(monkeypatch: pytest.MonkeyPatch, module: str) -> list[int]:
    """A list that receives Spark's size estimate of every step that a module stores."""
    estimates = []

    def recording(rows: DataFrame) -> DataFrame:
        stored = spool(rows)
        statistics = stored._jdf.queryExecution().optimizedPlan().stats()
        estimates.append(int(str(statistics.sizeInBytes())))
        return stored

    monkeypatch.setattr(f"{module}.spool", recording)
    return estimates


def track_scratch_folders(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> list[str]:
    """A list that receives the folder of every scratch table of a session."""
    folders = []

    def recording(session: SparkSession, label: str) -> str:
        folder = scratch_folder(session, label)
        if session is spark:
            folders.append(folder)
        return folder

    monkeypatch.setattr("nichemap.sources.scratch.scratch_folder", recording)
    return folders


def track_locally_resolved_edges(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Accumulator:
    """A counter of the links that reach a task together with all the rest of their graph."""
    n_links = spark.sparkContext.accumulator(0)
    resolve = components._resolve

    def counted(links):
        n_links.add(len(links))
        return resolve(links)

    monkeypatch.setattr(components, "_resolve", counted)
    return n_links


def track_tile_pairs(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch, module: str
) -> Accumulator:
    """A counter of the pairs of rows that meet in a module's tiles."""
    n_pairs = spark.sparkContext.accumulator(0)

    def counting(visitors, residents, compare, *arguments, **options):
        def counted(left, right):
            n_pairs.add(len(left) * len(right))
            return compare(left, right)

        return compare_in_tiles(visitors, residents, counted, *arguments, **options)

    monkeypatch.setattr(f"{module}.compare_in_tiles", counting)
    return n_pairs


def track_tile_shuffle_rows(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> list[int]:
    """A list that receives the length of each table that a session shuffles into tiles."""
    lengths, both_sides = [], tiles._both_sides

    def counting(visitors: DataFrame, residents: DataFrame) -> DataFrame:
        rows = both_sides(visitors, residents)
        if rows.sparkSession is spark and "tile" in rows.columns:
            lengths.append(rows.count())
        return rows

    monkeypatch.setattr(tiles, "_both_sides", counting)
    return lengths


def track_distance_computations(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Accumulator:
    """A counter of all distances that tasks compute, in any precision, those to pivots included."""
    n_distances = spark.sparkContext.accumulator(0)
    screen = Screen._hits
    rough = rough_squared_distances
    paired = paired_squares

    def screened(self, rows, columns, *rest):
        n_distances.add(len(rows) * self._right[:, columns].shape[1])
        return screen(self, rows, columns, *rest)

    def multiplied(left, right):
        n_distances.add(len(left) * len(right))
        return rough(left, right)

    def subtracted(left, right, pairs, *rest):
        n_distances.add(len(pairs[0]))
        return paired(left, right, pairs, *rest)

    monkeypatch.setattr(Screen, "_hits", screened)
    for name, module in list(sys.modules.items()):
        for original, counting in ((rough, multiplied), (paired, subtracted)):
            if name.startswith("nichemap.") and hasattr(module, original.__name__):
                monkeypatch.setattr(module, original.__name__, counting)
    return n_distances


def read_jsonl_records(folder: Path, name: str) -> list[dict]:
    """The records of a JSON Lines table that Spark wrote."""
    parts = sorted((folder / f"{name}.jsonl").glob("part-*"))
    return [
        json.loads(text) for part in parts for text in part.read_bytes().splitlines()
    ]


def _sort_key(row: tuple) -> tuple:
    exact = [
        (v is not None, str(v)) for v in row if not isinstance(v, (float, int, list))
    ]
    numbers = [round(v, 6) for v in row if isinstance(v, (float, int))]
    return exact, numbers


def _close(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_close, left, right))
    return type(left) is type(right) and left == right
