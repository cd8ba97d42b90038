"""Find the shingles each document shares with other documents, in ascending frequency order.

A corpus has about as many shingles as words and nearly all are unique, so counting avoids one row
per shingle. Documents are hash-partitioned into blocks. Each block sends one packed array of its
distinct shingles to each counting bucket, which returns the ones that recur. Even a shingle shared
by most documents adds only one entry per block to its bucket.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from nichemap.kernels.arrow import ArrowColumn, from_lengths
from nichemap.llm.batches import unflatten_texts, flatten_texts
from nichemap.llm.corpus import estimate_block_count, or_empty, store, text_hash
from nichemap.llm.shingles import shingle_sets

BLOCK_BYTES = 6 << 20

_COUNTS_SCHEMA = "block int, bucket int, keys binary, counts binary"
_SHINGLE_SET_SCHEMA = """doc_id bigint, text_hash bigint, n_shingles bigint, digest binary,
           tokens array<bigint>, frequencies array<int>"""
_MAX_COUNT = np.iinfo(np.int32).max


def find_shared_shingles(
    docs: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Return a materialized table with each row's ``doc_id``, ``text_hash`` and ``n_shingles``.

    A row can meet the similarity ``threshold`` only if at least that fraction of its shingles
    recurs. These candidate rows also have a ``digest`` of their full shingle set, and the recurring
    ``tokens`` with their ``frequencies``, ordered by frequency and then hash.

    Two shingles occasionally collide on a counter key. This inflates both frequencies identically
    for all documents, so the ordering stays globally consistent and no recurring shingle is missed.
    """
    n_blocks = estimate_block_count(docs, BLOCK_BYTES)
    texts = docs.select(
        col("doc_id").cast("bigint"),
        text_hash("text").alias("text_hash"),
        or_empty("text").alias("text"),
    )
    block_id = pmod(xxhash64("doc_id", "text_hash"), lit(n_blocks)).cast("int")
    blocks = texts.withColumn("block", block_id).groupBy("block")

    def count_shingles(rows: pa.Table) -> pa.Table:
        tokens = np.concatenate(list(shingle_sets(rows["text"], n_words)))
        keys, counts = np.unique(_bucketed_keys(tokens, n_blocks), return_counts=True)
        buckets, sizes = np.unique(keys >> 32, return_counts=True)
        return _pack_counts(rows["block"][0].as_py(), buckets, sizes, keys, counts)

    def build_shingle_sets(rows: pa.Table, recurring_counts: pa.Table) -> pa.Table:
        return _build_shingle_set_rows(
            rows, recurring_counts, n_words, n_blocks, threshold
        )

    partial_counts = blocks.applyInArrow(count_shingles, _COUNTS_SCHEMA)
    recurring_counts = store(
        partial_counts.groupBy("bucket").applyInArrow(
            _find_recurring_keys, _COUNTS_SCHEMA
        )
    )
    return store(
        blocks.cogroup(recurring_counts.groupBy("block")).applyInArrow(
            build_shingle_sets, _SHINGLE_SET_SCHEMA
        )
    )


def _bucketed_keys(tokens: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack each shingle's bucket into the high 32 bits and its in-bucket key into the low 32."""
    return ((tokens >> 32) * n_buckets >> 31) << 32 | tokens & 0xFFFFFFFF


def _pack_counts(
    blocks: np.ndarray | int,
    buckets: np.ndarray | int,
    sizes: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    bounds = 4 * np.concatenate([[0], np.cumsum(sizes)])
    id_columns = [
        np.broadcast_to(ids, len(sizes)).astype(np.int32) for ids in (blocks, buckets)
    ]
    packed_columns = [
        unflatten_texts(v.astype(np.uint32), bounds).cast(pa.binary())
        for v in (keys, counts)
    ]
    return pa.table(
        id_columns + packed_columns, ["block", "bucket", "keys", "counts"]
    ).filter(sizes > 0)


def _unpacked(packed_column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = flatten_texts(packed_column)
    return data.view(np.uint32), bounds // 4


def _find_recurring_keys(tallies: pa.Table) -> pa.Table:
    """Sum one bucket's counts across blocks and return each block's keys that total at least 2."""
    (keys, bounds), (counts, _) = _unpacked(tallies["keys"]), _unpacked(
        tallies["counts"]
    )
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.minimum(np.bincount(key_indices, counts), _MAX_COUNT)[key_indices]
    recurring_indices = np.flatnonzero(totals > 1)
    sizes = np.diff(np.searchsorted(recurring_indices, bounds))
    bucket = tallies["bucket"][0].as_py()
    return _pack_counts(
        tallies["block"].to_numpy(),
        bucket,
        sizes,
        keys[recurring_indices],
        totals[recurring_indices],
    )


def _build_shingle_set_rows(
    rows: pa.Table,
    recurring_counts: pa.Table,
    n_words: int,
    n_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    recurring_counts = recurring_counts.sort_by("bucket")
    keys, bounds = _unpacked(recurring_counts["keys"])
    buckets = np.repeat(
        recurring_counts["bucket"].to_numpy().astype(np.int64), np.diff(bounds)
    )
    recurring_keys = np.append(buckets << 32 | keys, np.iinfo(np.int64).max)
    totals = _unpacked(recurring_counts["counts"])[0].astype(np.int32)

    sizes = []
    digests = []
    tokens = []
    frequencies = []
    for shingles in shingle_sets(rows["text"], n_words):
        shingle_keys = _bucketed_keys(shingles, n_buckets)
        key_indices = np.searchsorted(recurring_keys, shingle_keys)
        shared_indices = np.flatnonzero(recurring_keys[key_indices] == shingle_keys)
        if len(shared_indices) < math.ceil(threshold * len(shingles)):
            shared_indices = shared_indices[:0]
        shared_indices = shared_indices[
            np.argsort(totals[key_indices[shared_indices]], kind="stable")
        ]
        sizes.append(len(shingles))
        digests.append(
            xxhash.xxh3_128_digest(shingles) if len(shared_indices) else None
        )
        tokens.append(shingles[shared_indices])
        frequencies.append(totals[key_indices[shared_indices]])

    lengths = np.array(list(map(len, tokens)))
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "text_hash": rows["text_hash"],
            "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "tokens": from_lengths(lengths, np.concatenate(tokens)),
            "frequencies": from_lengths(lengths, np.concatenate(frequencies)),
        }
    )
