"""Read and write Parquet tables, each a file or directory named ``<table>.parquet``."""

from collections.abc import Iterable, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nichemap.functions import vectors
from nichemap.session import apply_runtime_defaults
from nichemap.settings import CLUSTERED_COMPONENTS
from nichemap.sources import filesystem, schemas

# Stop words are embedded in the query plan, so the list must stay small.
MAX_STOP_WORDS = 50_000


class Tables(NamedTuple):
    """The five related tables of a review site, in full or as a consistent subset."""

    businesses: DataFrame
    reviews: DataFrame
    reviewers: DataFrame
    checkins: DataFrame
    tips: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        """Return a ``(name, DataFrame)`` pair for each table."""
        return list(zip(self._fields, self))


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, applying its explicit schema if it is one of the input tables."""
    reader = apply_runtime_defaults(spark).read
    if name in schemas.TABLE_SCHEMAS:
        reader = reader.schema(schemas.TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str) -> Tables:
    """Read the five related tables."""
    return Tables(*[read_table(spark, folder, name) for name in Tables._fields])


def read_first_available(
    spark: SparkSession, folders: Sequence[str], name: str
) -> DataFrame:
    """Read a table from the first of ``folders`` that contains its Parquet part files."""
    folder = filesystem.find_first_matching_folder(
        spark, folders, f"{name}.parquet/*.parquet"
    )
    return read_table(spark, folder, name)


def write_table(
    df: DataFrame, folder: str, name: str, rows_per_file: int = 0
) -> DataFrame:
    """Overwrite a table and read it back. ``rows_per_file=0`` means no limit."""
    path = table_path(folder, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def to_points(components: DataFrame, n_dims: int = CLUSTERED_COMPONENTS) -> DataFrame:
    """Select ``business_id`` and pack up to ``n_dims`` component columns into ``vector``."""
    component_cols = vectors.component_names(components.columns)[:n_dims]
    return components.select(
        "business_id", vectors.pack_vector(component_cols).alias("vector")
    )


def read_points(
    spark: SparkSession, folder: str, name: str = "business_vectors"
) -> DataFrame:
    """Read a table of component scores as ``business_id`` and ``vector``."""
    return to_points(read_table(spark, folder, name))


def read_stop_words(spark: SparkSession, folder: str) -> list[str]:
    """Collect the ``stop_words`` table into a sorted list."""
    rows = (
        read_table(spark, folder, "stop_words")
        .dropna()
        .limit(MAX_STOP_WORDS + 1)
        .collect()
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"The stop word table has more than {MAX_STOP_WORDS} rows.")
    return sorted(row.word for row in rows)


def english_stop_words() -> list[str]:
    """Return Spark's default English stop words, for use without a ``stop_words`` table."""
    return StopWordsRemover.loadDefaultStopWords("english")


def build_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or model values as a local relation in the plan."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
