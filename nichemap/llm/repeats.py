"""Deduplicate long substrings using suffix arrays and longest previous factors.

Building a corpus-wide suffix array would shuffle many bytes per byte of text. However, only
suffixes that match over a full window of ``min_length`` bytes need to be co-located, and those
share an anchor (see :func:`~nichemap.llm.suffix_array.find_anchored_runs`). The steps are:

1. Count the anchors, about one per 75 bytes. If an anchor occurs once, its windows are unique.
2. Shuffle the text fragments around the remaining anchors, keyed by anchor.
3. Sort the suffixes in each task. A window with a full-length previous factor is a duplicate.

Skewed anchors are salted across several tasks. The first occurrences within each partition are
then re-anchored using longer substrings, until no anchor is skewed. Hashes only determine
partitioning; matches are always verified against the actual bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from nichemap.llm.batches import flatten_texts, concat_ranges, iter_slab_slices
from nichemap.llm.corpus import or_empty, store
from nichemap.llm.suffix_array import (
    find_anchored_runs,
    differs_from_previous,
    longest_previous_factors,
    sort_suffixes,
)
from nichemap.operators.joins import union_all
from nichemap.session import ensure_min_partitions

MIN_LENGTH = 200
FRAGMENTS_PER_PARTITION = 256

_WINDOWS_PER_CHUNK = 1 << 16
_ANCHOR_BATCH_BYTES = 1 << 16
_FRAGMENTS_PER_SORT = 128
_MAX_DOC_ID = (1 << 63) - 1

_DOCUMENT_KEY_COLUMNS = ["place", "variant"]
_CHUNK_KEY_COLUMNS = [*_DOCUMENT_KEY_COLUMNS, "offset"]
_RUN_SCHEMA = (
    "place bigint, variant int, offset int, start int, n_windows int, anchor bigint"
)
_RESULT_SCHEMA = "place bigint, variant int, offset int, stop int, bytes binary"


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    keep_first: bool = True,
    partition_size: int = FRAGMENTS_PER_PARTITION,
) -> DataFrame:
    """Remove every byte covered by a window of ``min_length`` bytes that also occurs earlier.

    Occurrences are ordered by ``doc_id`` (nulls last), then offset; windows never span documents.
    If ``keep_first`` is false, the first occurrence is removed too. For each row, returns
    ``doc_id``, ``n_bytes``, ``removed`` (maximal byte spans ``start``, ``stop``), ``kept_bytes``
    and ``text``, in which partially removed characters are replaced with U+FFFD.

    Null text is treated as empty, and texts of any length are processed in chunks. Rows with the
    same id and text are duplicates of each other, but neither counts as earlier. Other columns are
    ignored, and empty input gives empty output.
    """
    if min_length < 1 or partition_size < 2:
        raise ValueError("min_length must be at least 1, and part_size at least 2")
    texts = docs.select(
        "doc_id",
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)).alias("place"),
        F.hash(or_empty("text")).alias("variant"),
        or_empty("text").cast("binary").alias("bytes"),
    )
    search = partial(_search_partitions, min_length=min_length, keep_first=keep_first)
    chunks = _split_into_chunks(texts, min_length)
    spans = []
    max_anchor_offset = min_length * 3 // 4
    while not spans or not chunks.isEmpty():
        fragments = _find_shared_fragments(
            chunks, min_length, min_length - max_anchor_offset, partition_size
        )
        sorted_fragments = fragments.repartition("part").sortWithinPartitions("part")
        results = store(sorted_fragments.mapInArrow(search, _RESULT_SCHEMA))
        spans.append(results.filter("bytes IS NULL").drop("bytes"))
        chunks = results.filter("bytes IS NOT NULL").drop("stop")
        max_anchor_offset //= 16

    merged_spans = store(_merge_spans(union_all(spans))).hint("shuffle_hash")
    starts, stops = (coalesce(name, array()) for name in ("starts", "stops"))
    deduplicated = texts.join(merged_spans, _DOCUMENT_KEY_COLUMNS, "left").select(
        "doc_id",
        F.length("bytes").cast("bigint").alias("n_bytes"),
        arrays_zip(starts.alias("start"), stops.alias("stop")).alias("removed"),
        _remove_spans(col("bytes"), starts, stops).alias("kept_bytes"),
    )
    return deduplicated.withColumn(
        "text", make_valid_utf8(col("kept_bytes").cast("string"))
    )


def _split_into_chunks(texts: DataFrame, min_length: int) -> DataFrame:
    """Split texts into overlapping chunks of bounded size, with each window in exactly one."""
    last_window_start = F.length("bytes") - min_length
    offsets = explode(sequence(lit(0), last_window_start, lit(_WINDOWS_PER_CHUNK)))
    chunk = substring("bytes", col("offset") + 1, _WINDOWS_PER_CHUNK + min_length - 1)
    with_offsets = texts.filter(last_window_start >= 0).withColumn("offset", offsets)
    return with_offsets.select(*_CHUNK_KEY_COLUMNS, chunk.alias("bytes"))


def _find_shared_fragments(
    chunks: DataFrame, min_length: int, anchor_length: int, partition_size: int
) -> DataFrame:
    """Return the bytes of every run with a recurring anchor, and its partition key ``part``."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_runs = []
            for row_slice in iter_slab_slices(batch["bytes"], _ANCHOR_BATCH_BYTES):
                data, bounds = flatten_texts(batch["bytes"][row_slice])
                text_indices, *run_fields = find_anchored_runs(
                    data, bounds, min_length, anchor_length
                )
                batch_runs.append((text_indices + row_slice.start, *run_fields))
            text_indices, starts, lengths, anchors = map(
                np.concatenate, zip(*batch_runs)
            )
            run_columns = [starts.astype(np.int32), lengths.astype(np.int32), anchors]
            key_columns = batch.select(_CHUNK_KEY_COLUMNS).take(text_indices).columns
            yield pa.record_batch(
                key_columns + run_columns,
                [*_CHUNK_KEY_COLUMNS, "start", "n_windows", "anchor"],
            )

    runs = store(ensure_min_partitions(chunks).mapInArrow(find_runs, _RUN_SCHEMA))
    n_partitions = ceil(col("count") / partition_size).alias("n_parts")
    recurring_anchors = store(
        runs.groupBy("anchor")
        .count()
        .filter("count > 1")
        .select("anchor", n_partitions)
    )
    candidate_runs = (
        runs.join(recurring_anchors.hint("shuffle_hash"), "anchor")
        .groupBy(*_CHUNK_KEY_COLUMNS)
        .agg(
            collect_set(struct("start", "n_windows", "anchor", "n_parts")).alias("runs")
        )
    )
    offset = col("offset") + col("start")
    salt = pmod(xxhash64(*_DOCUMENT_KEY_COLUMNS, offset), col("n_parts"))
    length = col("n_windows") + min_length - 1
    return store(
        chunks.join(store(candidate_runs).hint("shuffle_hash"), _CHUNK_KEY_COLUMNS)
        .select(*_CHUNK_KEY_COLUMNS, "bytes", inline("runs"))
        .select(
            xxhash64("anchor", salt).alias("part"),
            (col("n_parts") > 1).alias("is_split"),
            *_DOCUMENT_KEY_COLUMNS,
            offset.alias("offset"),
            substring("bytes", col("start") + 1, length).alias("bytes"),
        )
    )


def _search_partitions(
    batches: Iterator[pa.RecordBatch], min_length: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Find repeats in fragments sorted by ``part``, processing a few complete groups at a time."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = np.flatnonzero(differs_from_previous(pending["part"].to_numpy()))
        splits = group_starts[
            differs_from_previous(group_starts // _FRAGMENTS_PER_SORT)
        ].tolist()
        if results := [
            _find_repeated_spans(pending[a:b], min_length, keep_first)
            for a, b in pairwise(splits)
        ]:
            yield pa.concat_batches(results)
        pending = pending[splits[-1] :]
    if pending is not None:
        yield _find_repeated_spans(pending, min_length, keep_first)


def _find_repeated_spans(
    fragments: pa.RecordBatch, min_length: int, keep_first: bool
) -> pa.RecordBatch:
    """Return spans to remove (null ``bytes``) and chunks for the next pass (non-null ``bytes``)."""
    corpus_order = np.lexsort(
        [fragments[name].to_numpy() for name in reversed(_CHUNK_KEY_COLUMNS)]
    )
    fragments = fragments.take(corpus_order)
    doc_ids, text_hashes, offsets = (
        fragments[name].to_numpy() for name in _CHUNK_KEY_COLUMNS
    )
    data, bounds = flatten_texts(fragments["bytes"])
    n_windows = np.diff(bounds) - min_length + 1
    starts = concat_ranges(bounds[:-1], n_windows)
    fragment_ids = np.repeat(np.arange(len(fragments)), n_windows)

    order, lcp = sort_suffixes(data, starts, min_length)
    lengths, match_positions = longest_previous_factors(order, lcp, min_length)
    is_duplicate = lengths >= min_length
    should_remove = (
        is_duplicate
        & differs_from_previous(doc_ids, text_hashes, offsets)[fragment_ids]
    )
    if not keep_first:
        should_remove[match_positions[is_duplicate]] = True
    is_unresolved = (
        ~is_duplicate
        & fragments["is_split"].to_numpy(zero_copy_only=False)[fragment_ids]
    )

    removed = _marked_run_bounds(should_remove, fragment_ids)
    unresolved = _marked_run_bounds(is_unresolved, fragment_ids)
    first, last = np.hstack([removed, unresolved])
    unresolved_bytes = [
        data[starts[a] : starts[b] + min_length].tobytes() for a, b in unresolved.T
    ]
    shift = (offsets - bounds[:-1])[fragment_ids[first]]
    return pa.record_batch(
        {
            "place": doc_ids[fragment_ids[first]],
            "variant": text_hashes[fragment_ids[first]],
            "offset": (starts[first] + shift).astype(np.int32),
            "stop": (starts[last] + shift + min_length).astype(np.int32),
            "bytes": pa.array(
                [None] * removed.shape[1] + unresolved_bytes, pa.binary()
            ),
        }
    )


def _marked_run_bounds(mask: np.ndarray, fragment_ids: np.ndarray) -> np.ndarray:
    """Return the first and last index of each run of marked windows within a fragment."""
    is_run_start = differs_from_previous(mask, fragment_ids)
    return np.array(
        [
            np.flatnonzero(mask & is_run_start),
            np.flatnonzero(mask & np.roll(is_run_start, -1)),
        ]
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into per-document ``starts`` and ``stops`` arrays."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy("offset")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_after_gap = coalesce(col("offset") > col("reached"), lit(True))

    def collect_at_gaps(name: str) -> Column:
        return sort_array(collect_list(when(is_after_gap, col(name))))

    return (
        spans.withColumn("reached", prev_max_stop)
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(
            collect_at_gaps("offset").alias("starts"),
            concat(collect_at_gaps("reached"), array(F.max("stop"))).alias("stops"),
        )
    )


def _remove_spans(content: Column, starts: Column, stops: Column) -> Column:
    def concat_gaps(data: Column) -> Column:
        gap_starts = array_prepend(stops, 0)
        gap_stops = array_append(starts, F.length(data))
        gaps = zip_with(
            gap_starts,
            gap_stops,
            lambda a, b: substring(data, a + 1, b - a).cast("string"),
        )
        return array_join(gaps, "").cast("binary")

    # Bind the content to a lambda variable so it is evaluated once rather than once per gap.
    return transform(array(content), concat_gaps)[0]
