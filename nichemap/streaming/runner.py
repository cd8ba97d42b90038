"""Sources, sinks and triggers shared by the streaming jobs.

A job processes all available files and stops, unless ``every`` sets a trigger interval such as
``"1 minute"``. When restarted with the same output directory, it resumes from its checkpoint.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from nichemap.session import apply_runtime_defaults
from nichemap.sources.scratch import scratch_scope
from nichemap.sources.tables import table_path

_REPLAY_ROWS_PER_FILE = 50_000


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream with an explicit schema."""
    reader = apply_runtime_defaults(spark).readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_as_stream(df: DataFrame, staging_dir: str, n_batches: int) -> DataFrame:
    """Replay a static table as micro-batches of similar size, to backfill a streaming job."""
    files_per_batch = max(math.ceil(df.count() / n_batches / _REPLAY_ROWS_PER_FILE), 1)
    df.repartition(n_batches * files_per_batch).write.parquet(staging_dir)
    return read_parquet_stream(df.sparkSession, staging_dir, df.schema, files_per_batch)


def append_to_table(
    stream: DataFrame,
    output_dir: str,
    name: str,
    every: str | None,
    rows_per_file: int = 0,
) -> StreamingQuery:
    """Append a stream to a Parquet table. The sink's metadata log prevents duplicates on replay."""
    writer = _build_stream_writer(stream, output_dir, every).option(
        "maxRecordsPerFile", rows_per_file
    )
    return writer.start(table_path(output_dir, name), "parquet")


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id)`` per micro-batch. A restart may replay the last batch.

    Scratch tables are deleted after each batch, so the stream can run indefinitely.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    return (
        _build_stream_writer(stream, output_dir, every)
        .foreachBatch(process_in_scratch_scope)
        .start()
    )


def write_batch(df: DataFrame, output_dir: str, name: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition, overwriting it so that replays are idempotent."""
    df.write.parquet(
        f"{table_path(output_dir, name)}/batch={batch_id}", mode="overwrite"
    )


def _build_stream_writer(
    stream: DataFrame, output_dir: str, every: str | None
) -> DataStreamWriter:
    writer = stream.writeStream.option("checkpointLocation", f"{output_dir}/_progress")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
