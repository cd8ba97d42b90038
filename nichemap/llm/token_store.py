"""Read and write a tokenized corpus as ORC files sorted by ascending ``doc_id``.

Token ids use ORC's integer run-length encoding, and Spark can read each stripe in a separate task.
Predicate pushdown on ``doc_id`` skips files, stripes and row groups using min/max statistics, and
Bloom filters also rule out ids that are in range but absent.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    size,
    spark_partition_id,
)

from nichemap.llm.corpus import estimate_task_count, text_hash

SCHEMA = "doc_id bigint, shard int, sequence bigint, n_tokens bigint, ids array<int>"


@dataclass(frozen=True)
class StoreLayout:
    """Size settings for a store's ORC files, stripes and row groups (at least 1,000 rows each)."""

    text_bytes_per_file: int = 160 << 20
    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1_000
    bloom_false_positives: float = 0.01

    def writer_options(self) -> dict[str, str | int | float]:
        """Return the ORC writer options for this layout."""
        return {
            "compression": "zstd",
            "orc.compression.zstd.level": 1,
            "orc.write.format": "0.12",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": "true",
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_tokens(
    docs: DataFrame, ids: Column, folder: str, layout: StoreLayout = StoreLayout()
) -> None:
    """Tokenize documents with ``ids``, an expression over ``text``, and write them to a new folder.

    Rows are sorted before tokenization because text is smaller than its token ids. No row is
    dropped or truncated: null ``doc_id`` values sort first, and ties are broken by text hash.
    Other columns are ignored, and empty input gives an empty store.
    """
    texts = docs.select(
        col("doc_id").cast("bigint"), "text", text_hash("text").alias("tie")
    )
    partitioned = texts.repartitionByRange(
        estimate_task_count(texts, layout.text_bytes_per_file), "doc_id", "tie"
    )
    encoded = partitioned.sortWithinPartitions("doc_id", "tie").select(
        "doc_id", ids.alias("ids")
    )
    tokens_df = encoded.select(
        "doc_id",
        spark_partition_id().alias("shard"),
        monotonically_increasing_id().alias("sequence"),
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
    )
    tokens_df.write.options(**layout.writer_options()).orc(folder)


def read_tokens(
    spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read a store, optionally filtered by ``doc_ids``. ``sequence`` increases in storage order."""
    tokens_df = spark.read.schema(SCHEMA).orc(folder)
    return (
        tokens_df
        if doc_ids is None
        else tokens_df.filter(col("doc_id").isin(list(doc_ids)))
    )


def with_start_offsets(tokens_df: DataFrame) -> DataFrame:
    """Add ``start``, each document's global token offset, to all rows of a store.

    Rows are shuffled by shard, so derive what you need from ``ids`` and drop it first. One total
    per shard is broadcast, and the writer bounds the number of shards.
    """

    def count_preceding_tokens(window: WindowSpec) -> Column:
        return F.sum("n_tokens").over(window) - col("n_tokens")

    shard_totals = tokens_df.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shard_offsets = shard_totals.select(
        "shard", count_preceding_tokens(Window.orderBy("shard")).alias("start")
    )
    offset_in_shard = count_preceding_tokens(
        Window.partitionBy("shard").orderBy("sequence")
    )
    with_shard_offsets = tokens_df.drop("start").join(broadcast(shard_offsets), "shard")
    return with_shard_offsets.withColumn("start", col("start") + offset_in_shard)
