"""File listing and JSON helpers for any Hadoop-compatible file system."""

import json
from collections.abc import Sequence
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_distinct_paths(
    spark: SparkSession, input_dir: str, output_dir: str
) -> None:
    """Raise if both paths are the same, since Spark would delete the input before reading it."""
    resolved = (
        resolve_hadoop_path(spark, folder) for folder in (input_dir, output_dir)
    )
    source, target = (
        fs.makeQualified(path).toString().rstrip("/") for fs, path in resolved
    )
    if source == target:
        raise ValueError(
            f"The output folder must differ from the input folder {input_dir}"
        )


def glob_basenames(spark: SparkSession, pattern: str) -> list[str]:
    """Return the basenames of the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def rename_part_suffixes(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the suffix of newly written Spark part files to match their actual format."""
    fs, pattern = resolve_hadoop_path(spark, f"{folder}/part-*{old}")
    for status in fs.globStatus(pattern) or []:
        _, target = resolve_hadoop_path(
            spark, status.getPath().toString().removesuffix(old) + new
        )
        if not fs.rename(status.getPath(), target):
            raise OSError(f"Could not name a file {target.toString()}")


def find_first_matching_folder(
    spark: SparkSession, folders: Sequence[str], pattern: str
) -> str:
    """Return the first of ``folders`` that contains a match for a glob pattern."""
    for folder in folders:
        if glob_basenames(spark, f"{folder}/{pattern}"):
            return folder
    raise FileNotFoundError(f"No {pattern} in any of {list(folders)}")


def fingerprint(spark: SparkSession, path: str) -> list[int] | None:
    """Return the file count, total size and modification time (0 if unknown) to detect changes.

    Object stores have no directory timestamps, so the ``_SUCCESS`` marker's is used instead.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    summary = fs.getContentSummary(hadoop_path)
    _, mtime_path = resolve_hadoop_path(
        spark, path if fs.isFile(hadoop_path) else f"{path}/_SUCCESS"
    )
    mtime = (
        fs.getFileStatus(mtime_path).getModificationTime()
        if fs.exists(mtime_path)
        else 0
    )
    return [summary.getFileCount(), summary.getLength(), mtime]


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(document, indent=2, ensure_ascii=False).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def read_completion_marker(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON completion marker, or return ``None`` if it is missing or truncated."""
    if not exists(spark, path):
        return None
    try:
        return read_json(spark, path)
    except ValueError:
        return None
