"""CSV reports with a header, stored in ``<report>.csv`` directories. Nulls are empty fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

# Escape quotes by doubling them, as spreadsheets expect, and preserve whitespace in values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def report_path(folder: str, name: str) -> str:
    """Return the path of the report ``name`` in ``folder``."""
    return f"{folder}/{name}.csv"


def write_report(
    df: DataFrame,
    folder: str,
    name: str,
    order_by: Sequence[Column | str],
    sort_only_cols: Sequence[str] = (),
) -> None:
    """Overwrite a small report (one row per setting, bin or rule) with a single sorted file.

    ``sort_only_cols`` are dropped after sorting.
    """
    sorted_df = df.repartition(1).sortWithinPartitions(*order_by).drop(*sort_only_cols)
    sorted_df.write.options(**_CSV_OPTIONS).csv(
        report_path(folder, name), mode="overwrite"
    )


def write_multipart_report(
    df: DataFrame, folder: str, name: str, order_by: Sequence[Column | str]
) -> None:
    """Overwrite a report with globally sorted part files, for output that grows with the data."""
    df.orderBy(*order_by).write.options(**_CSV_OPTIONS).csv(
        report_path(folder, name), mode="overwrite"
    )


def read_report(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read a report, failing if its header or any value does not match ``schema``."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(report_path(folder, name))
