"""Exact deduplication using an index of cuckoo filters.

A text's key is a prefix of its SHA-256 digest, and keys are partitioned into buckets with one
filter each. Only keys are shuffled to probe the filters. A miss guarantees that a text is new, so
only texts with a filter hit are compared byte by byte with the content of their bucket.

Texts of any length are duplicates only if identical, and null is treated as the empty string.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    conv,
    lit,
    pmod,
    sha2,
    substring,
    xxhash64,
)

from nichemap.kernels.arrow import group_indices_by_key
from nichemap.llm.corpus import or_empty, store, filter_kept_rows, text_hash
from nichemap.llm.cuckoo import CuckooFilter
from nichemap.operators.joins import broadcast_if_small
from nichemap.session import compute_num_partitions
from nichemap.sources import filesystem
from nichemap.sources.tables import create_local_df

KEYS_PER_BUCKET = 250_000

# Duplicates of a text are pre-aggregated into at most this many rows before probing the filter.
_N_SALTS = 16

_FILTER_SCHEMA = "bucket int, slots binary"
_CONTENT_SCHEMA = (
    "key bigint, text string, keep_id bigint, group_size bigint, bucket int"
)
_KEY_COLUMNS = ["bucket", "key"]


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find exact duplicates within ``docs``. See :meth:`DigestIndex.match` for the output."""
    n_buckets = compute_num_partitions(docs.sparkSession, docs.count(), KEYS_PER_BUCKET)
    return DigestIndex.empty(docs.sparkSession, n_buckets).match(docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id`` and all its columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of the texts currently in a corpus. Updates return a new index.

    ``content`` may have one row per insertion of a text; the group sizes of such rows are summed.
    """

    filters: DataFrame
    content: DataFrame
    n_buckets: int
    key_hex_digits: int

    @classmethod
    def empty(
        cls, spark: SparkSession, n_buckets: int, key_hex_digits: int = 15
    ) -> Self:
        """Create an empty index. Use one bucket per ``KEYS_PER_BUCKET`` expected texts."""
        tables = (
            create_local_df(spark, [], schema)
            for schema in (_FILTER_SCHEMA, _CONTENT_SCHEMA)
        )
        return cls(*tables, n_buckets, key_hex_digits)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by :meth:`save`."""
        return cls(
            spark.read.schema(_FILTER_SCHEMA).parquet(f"{path}/filters"),
            spark.read.schema(_CONTENT_SCHEMA).parquet(f"{path}/content"),
            **filesystem.read_json(spark, f"{path}/index.json"),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory, partitioning content by bucket to allow pruning."""
        content = (
            _merge_duplicates(self.content)
            .repartition("bucket")
            .sortWithinPartitions(*_KEY_COLUMNS)
        )
        content.write.partitionBy("bucket").parquet(f"{path}/content")
        self.filters.write.parquet(f"{path}/filters")
        metadata = {"n_buckets": self.n_buckets, "key_hex_digits": self.key_hex_digits}
        filesystem.write_json(self.filters.sparkSession, f"{path}/index.json", metadata)

    def match(self, docs: DataFrame) -> DataFrame:
        """Group each row with its duplicates in ``docs`` and in the index.

        Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size``, ``kept``,
        ``text_sha256`` and ``text_hash`` for each row. Null ids rank lowest. Identical rows each
        count toward the group size and share the same ``kept`` flag. Other columns are ignored, and
        empty input returns an empty result.
        """
        keyed_docs = self._keyed(docs)
        digests = store(
            keyed_docs.withColumn("text_hash", text_hash("text")).drop("text")
        )
        hits = self._hits(digests)
        candidates = self.content.unionByName(_to_content_rows(keyed_docs)).join(
            hits, _KEY_COLUMNS, "left_semi"
        )
        groups = _merge_duplicates(candidates).filter("group_size > 1")
        groups = groups.select(
            sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"
        )
        keep_id = coalesce("keep_id", "doc_id")
        return digests.join(
            broadcast_if_small(store(groups)), "text_sha256", "left"
        ).select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            keep_id.eqNullSafe(col("doc_id")).alias("kept"),
            "text_sha256",
            "text_hash",
        )

    def insert(self, docs: DataFrame) -> Self:
        """Return a new index with ``docs`` added."""
        new_content = store(_merge_duplicates(_to_content_rows(self._keyed(docs))))
        keys = new_content.select(*_KEY_COLUMNS, col("keep_id").alias("doc_id"))
        existing = self.content.join(self._hits(keys), _KEY_COLUMNS, "left_semi")
        new_keys = new_content.select(_KEY_COLUMNS).subtract(
            existing.select(_KEY_COLUMNS)
        )
        return self._changed(
            new_keys, self.content.unionByName(new_content), are_live=True
        )

    def delete(self, docs: DataFrame) -> Self:
        """Return a new index without any copy of the texts in ``docs``, ignoring unknown texts."""
        to_delete = self._keyed(docs).select(*_KEY_COLUMNS, "text").distinct()
        content = store(
            self.content.join(to_delete, [*_KEY_COLUMNS, "text"], "left_anti")
        )
        deleted_keys = self.content.select(_KEY_COLUMNS).subtract(
            content.select(_KEY_COLUMNS)
        )
        return self._changed(deleted_keys, content, are_live=False)

    def _keyed(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            col("doc_id").cast("bigint"), or_empty("text").alias("text")
        )
        key = conv(substring("text_sha256", 1, self.key_hex_digits), 16, 10).cast(
            "bigint"
        )
        # Non-nullable join keys avoid an inferred null check, which would hash every text again.
        return (
            texts.withColumn("text_sha256", sha2("text", 256))
            .withColumn("key", coalesce(key, lit(0)))
            .withColumn(
                "bucket", coalesce((col("key") % self.n_buckets).cast("int"), lit(0))
            )
        )

    def _hits(self, df: DataFrame) -> DataFrame:
        """Return the keys in ``df`` that may be indexed or duplicated, broadcast if small."""
        salt = pmod(xxhash64("doc_id"), lit(_N_SALTS))
        key_counts = df.groupBy(*_KEY_COLUMNS, salt.alias("salt")).count()
        cogrouped = key_counts.groupBy("bucket").cogroup(self.filters.groupBy("bucket"))
        return broadcast_if_small(
            store(cogrouped.applyInArrow(_probe_filter, "bucket int, key bigint"))
        )

    def _changed(self, keys: DataFrame, content: DataFrame, are_live: bool) -> Self:
        """Add or remove distinct keys. A filter that overflows is rebuilt from the stored keys."""
        changes = keys.withColumn("is_live", lit(are_live)).groupBy("bucket")
        cogrouped = changes.cogroup(self.filters.groupBy("bucket"))
        filters = store(cogrouped.applyInArrow(_update_filter, _FILTER_SCHEMA))
        overflowed = broadcast(filters.filter("slots IS NULL").select("bucket"))
        stored_keys = (
            content.select(_KEY_COLUMNS)
            .join(overflowed, "bucket", "left_semi")
            .distinct()
        )
        rebuilt_filters = store(
            stored_keys.groupBy("bucket").applyInArrow(_rebuild_filter, _FILTER_SCHEMA)
        )
        valid_filters = filters.filter("slots IS NOT NULL")
        return replace(
            self, filters=valid_filters.unionByName(rebuilt_filters), content=content
        )


def _to_content_rows(keyed_docs: DataFrame) -> DataFrame:
    return keyed_docs.selectExpr(
        "bucket", "key", "text", "doc_id AS keep_id", "1L AS group_size"
    )


def _merge_duplicates(content: DataFrame) -> DataFrame:
    """Aggregate to one row per text. Map-side aggregation means no task receives a whole group."""
    return content.groupBy(*_KEY_COLUMNS, "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _deserialize_filter(filters: pa.Table) -> CuckooFilter:
    return CuckooFilter(filters["slots"][0].as_py()) if len(filters) else CuckooFilter()


def _build_filter_row(keys: pa.Table, slots: bytes | None) -> pa.Table:
    return pa.table(
        {"bucket": keys["bucket"][:1], "slots": pa.array([slots], pa.binary())}
    )


def _probe_filter(arrivals: pa.Table, filters: pa.Table) -> pa.Table:
    """Return a bucket's incoming keys that hit its filter or may be duplicated within the batch.

    Keys are distinct within a salt, so each salt group is probed and inserted in bulk.
    """
    index_filter = _deserialize_filter(filters)
    batch_filter = CuckooFilter()
    keys = arrivals["key"].to_numpy()
    is_hit = arrivals["count"].to_numpy() > 1
    is_inserted = np.zeros(len(keys), bool)
    for _, indices in group_indices_by_key(arrivals["salt"].to_numpy()):
        is_hit[indices] |= batch_filter.holds(keys[indices]) | index_filter.holds(
            keys[indices]
        )
        misses = indices[~is_hit[indices]]
        is_inserted[misses] = True
        if not batch_filter.insert(keys[misses]):
            batch_filter = batch_filter.resized(keys[is_inserted])
    hits = np.flatnonzero(is_hit)
    return arrivals.select(_KEY_COLUMNS).take(
        hits[np.unique(keys[hits], return_index=True)[1]]
    )


def _update_filter(changes: pa.Table, filters: pa.Table) -> pa.Table:
    """Apply inserts and deletes to a bucket's filter, returning null ``slots`` on overflow."""
    if not len(changes):
        return filters
    bucket_filter = _deserialize_filter(filters)
    keys = changes["key"].to_numpy()
    is_live = changes["is_live"].to_numpy()
    bucket_filter.delete(keys[~is_live])
    return _build_filter_row(
        changes, bytes(bucket_filter) if bucket_filter.insert(keys[is_live]) else None
    )


def _rebuild_filter(keys: pa.Table) -> pa.Table:
    return _build_filter_row(
        keys, bytes(CuckooFilter().resized(keys["key"].to_numpy()))
    )
