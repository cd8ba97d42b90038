"""Detect near-duplicates by the Hamming distance between SimHash fingerprints (Charikar 2002).

Texts are read once and never shuffled. Fingerprints are deduplicated before comparison, then
matched with an exact similarity join in :mod:`~nichemap.llm.gray_index`.

Text that is null or has no words gets fingerprint 0, which is matched like any other. Rows with a
null or duplicate ``doc_id`` are matched on their own text. Other columns are ignored.
"""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    count,
    isnull,
    lower,
    lpad,
    struct,
)

from nichemap.llm.batches import concat_ranges, slabs
from nichemap.llm.corpus import or_empty, store, filter_kept_rows, text_hash
from nichemap.llm.gray_index import BLOCK_ROWS, GrayIndex
from nichemap.llm.words import join_words, split_words
from nichemap.operators.components import single_graph_components
from nichemap.operators.joins import broadcast_if_small
from nichemap.session import ensure_min_partitions

# Lookup table from a byte value to its eight bits, least significant first.
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)

_SLAB_BYTES = 1 << 18
_SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SimHashConfig:
    """Near-duplicate matching settings. ``block_rows`` affects performance only, not results."""

    max_distance: int = 2
    n_words: int = 3
    seed: int = 42
    block_rows: int = BLOCK_ROWS


def simhash(text: Column | str, config: SimHashConfig = SimHashConfig()) -> Column:
    """Compute a 64-bit fingerprint of the bits set in more than half of a text's shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Each shingle is hashed as the XXH64 of
    its space-joined words and counted once per occurrence. A text with fewer words than the shingle
    size produces a single shingle containing all of them.
    """

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprints(batch, config)
            for batch in slabs([texts], _SLAB_BYTES)
        ]
        return pa.array(np.concatenate(fingerprints))

    return arrow_udf(fingerprint_texts, "bigint")(or_empty(text))


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint)), 16, "0")


def find_simhash_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` flags the row
    with that id. Null ids sort last, and empty input gives empty output.
    """
    texts = ensure_min_partitions(docs.select("doc_id", "text"))
    hash_columns = text_hash("text").alias("text_hash"), simhash("text", config).alias(
        "fingerprint"
    )
    hashed_docs = store(texts.select("doc_id", *hash_columns))
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    aggregations = F.min(sort_key).alias("first"), count("*").alias("n_rows")
    fingerprints = store(hashed_docs.groupBy("fingerprint").agg(*aggregations))

    edges = GrayIndex.build(fingerprints, config.block_rows).links(config.max_distance)
    roots = single_graph_components(edges).withColumnRenamed("node", "fingerprint")
    duplicates = fingerprints.join(roots, "fingerprint", "left").filter(
        "n_rows > 1 OR isnotnull(root)"
    )
    components = store(duplicates.withColumn("root", coalesce("root", "fingerprint")))
    canonical_docs = store(
        components.groupBy("root").agg(F.min("first").alias("leader"))
    )
    canonical_lookup = store(
        components.join(canonical_docs, "root").select("fingerprint", "leader")
    )

    canonical_key = coalesce("leader", sort_key)
    return hashed_docs.join(
        broadcast_if_small(canonical_lookup), "fingerprint", "left"
    ).select(
        *hashed_docs.columns,
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == sort_key).alias("kept")
    )


def drop_simhash_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, preserving all columns."""
    return filter_kept_rows(docs, find_simhash_groups(docs, config))


def _compute_fingerprints(texts: pa.Array, config: SimHashConfig) -> np.ndarray:
    hashes, n_shingles = _shingle_hashes(texts, config)
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    is_set = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()


def _shingle_hashes(
    texts: pa.Array, config: SimHashConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and the shingle count of each text."""
    words, bounds = split_words(pc.ascii_lower(texts))
    joined_text = join_words(words, [len(words)])[0].as_buffer().to_pybytes()
    word_starts = np.append(0, np.cumsum(pc.binary_length(words).to_numpy() + 1))
    n_words = np.diff(bounds)
    n_shingles = np.maximum(n_words - config.n_words + 1, n_words > 0)
    start_indices = concat_ranges(bounds[:-1], n_shingles)
    end_indices = start_indices + np.repeat(
        np.minimum(n_words, config.n_words), n_shingles
    )

    hashes = np.empty(len(start_indices), "<u8")
    for batch_start in range(0, len(start_indices), _SHINGLE_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
        starts, ends = (
            word_starts[start_indices[batch]].tolist(),
            (word_starts[end_indices[batch]] - 1).tolist(),
        )
        shingles = [joined_text[start:end] for start, end in zip(starts, ends)]
        digests = map(xxhash.xxh64_intdigest, shingles, repeat(config.seed))
        hashes[batch] = np.fromiter(digests, np.uint64, len(shingles))
    return hashes, n_shingles
