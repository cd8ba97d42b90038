"""Scaled (FracMinHash) sketches: all shingle hashes below a fixed fraction of the hash range.

Whether a shingle is sampled depends only on its own hash. A sketch therefore grows with its text,
the union of sketches is the sketch of the union, and a paragraph can be detected within a book even
when a fixed-size sketch would have kept none of its shingles.

A shingle starts at every byte, so even one sentence produces dozens. If none is sampled, the sketch
holds a fallback hash of the whole text, which is negative to distinguish it from shingle hashes.
"""

from collections.abc import Collection, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_max,
    array_union,
    arrow_udf,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    lpad,
    nullif,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from nichemap.kernels.arrow import from_lengths
from nichemap.llm.corpus import or_empty
from nichemap.llm.shingles import SHINGLE_BYTES, byte_shingles, plain_texts

SCALE = 8


def sketch(
    text: Column | str, scale: int = SCALE, n_bytes: int = SHINGLE_BYTES
) -> Column:
    """Sample about one in ``scale`` of a text's shingle hashes into an ascending ``array<bigint>``.

    Texts that differ only in ASCII case and whitespace have equal sketches. The sketch is empty
    only for null or blank text; a very short text may have just its fallback hash.
    """

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sketches = [
            _compute_sketch(normalized, scale, n_bytes)
            for normalized in plain_texts(texts)
        ]
        return from_lengths(
            np.array(list(map(len, sketches))), np.concatenate(sketches)
        )

    return arrow_udf(sketch_batch, "array<bigint>")(or_empty(text))


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of ``query`` shingles in ``reference``; null if ``query`` is empty.

    A fallback hash scores 1 against a duplicate of its text, and null (inconclusive) otherwise.
    """
    fraction = try_divide(size(array_intersect(query, reference)), size(query))
    return _null_if_inconclusive(fraction, array_max(query))


def resemblance(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches.

    Texts with no sampled shingles score 1 if they are equal (or both blank) and 0 otherwise.
    """
    n_shared = size(array_intersect(left, right))
    total_size = size(left) + size(right)
    return when(total_size == 0, 1.0).otherwise(n_shared / (total_size - n_shared))


def merged(left: Column | str, right: Column | str) -> Column:
    """Return the sorted union of two sketches."""
    return sort_array(array_union(left, right))


def as_hex(hashes: Column | str) -> Column:
    """Encode a sketch as a single string with 16 hexadecimal digits per hash."""
    return lower(array_join(transform(hashes, lambda h: lpad(F.hex(h), 16, "0")), ""))


def compare_sketches(
    text: Column | str,
    others: Mapping[str, Column | str],
    with_fingerprint: Collection[str] = (),
    scale: int = SCALE,
    n_bytes: int = SHINGLE_BYTES,
) -> Column:
    """Sketch ``text`` and compare it with each named text in ``others`` in a single UDF.

    Returns a struct with the text's ``fingerprint``, ``near_<name>`` and ``contained_in_<name>``
    for each name, and ``<name>_fingerprint`` for names in ``with_fingerprint``. The values match
    :func:`as_hex`, :func:`resemblance` and :func:`containment`, which cost far more per hash.
    """
    fields = {"fingerprint": pa.string()}
    for name in others:
        fields |= dict.fromkeys([f"near_{name}", f"contained_in_{name}"], pa.float64())
    fields |= {f"{name}_fingerprint": pa.string() for name in with_fingerprint}
    names = list(others)
    result_type = pa.struct(fields)

    def compare_row(*normalized_texts: bytes) -> dict[str, str | float]:
        query, *references = (
            _compute_sketch(normalized, scale, n_bytes)
            for normalized in normalized_texts
        )
        row = {"fingerprint": query.astype(">i8").tobytes().hex()}
        for name, reference in zip(names, references):
            n_shared = len(np.intersect1d(query, reference, assume_unique=True))
            union_size = len(query) + len(reference) - n_shared
            row[f"near_{name}"] = n_shared / union_size if union_size else 1.0
            if n_shared or (len(query) and query[-1] >= 0):
                row[f"contained_in_{name}"] = n_shared / len(query)
            if name in with_fingerprint:
                row[f"{name}_fingerprint"] = reference.astype(">i8").tobytes().hex()
        return row

    def compare_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(compare_row, *map(plain_texts, columns))), result_type)

    return arrow_udf(compare_batch, from_arrow_type(result_type))(
        *map(or_empty, [text, *others.values()])
    )


def corpus_sketch(sketches: DataFrame) -> DataFrame:
    """Merge the ``sketch`` column into one row per distinct ``hash``. Size grows with the corpus."""
    return sketches.select(explode("sketch").alias("hash")).distinct()


def containment_in_corpus(sketches: DataFrame, corpus: DataFrame) -> DataFrame:
    """Estimate ``containment`` per ``doc_id``: the fraction of its shingles found in a corpus.

    ``corpus`` is the output of :func:`corpus_sketch`. Rows with the same id are aggregated. The
    result is null for an empty sketch or a fallback hash that is not in the corpus.
    """
    hashes = sketches.select("doc_id", explode_outer("sketch").alias("hash"))
    joined = hashes.join(
        corpus.select("hash", lit(True).alias("is_held")), "hash", "left"
    )
    fraction = try_divide(count("is_held"), count("hash"))
    return joined.groupBy("doc_id").agg(
        _null_if_inconclusive(fraction, F.max("hash")).alias("containment")
    )


def _compute_sketch(normalized: bytes, scale: int, n_bytes: int) -> np.ndarray:
    hashes = byte_shingles(normalized, n_bytes)
    sampled = np.sort(hashes.compress(hashes <= ((1 << 63) - 1) // scale))
    if normalized and not len(sampled):
        return np.array([~(xxhash.xxh3_64_intdigest(normalized) >> 1)], np.int64)
    return np.concatenate([sampled[:1], sampled[1:][sampled[1:] != sampled[:-1]]])


def _null_if_inconclusive(fraction: Column, max_hash: Column) -> Column:
    return when(max_hash >= 0, fraction).otherwise(nullif(fraction, lit(0.0)))
