"""Find and collapse periodic runs, the spans of a text that repeat the same sequence of words.

Generated and scraped text can contain repetition loops of any period. The word ids of a batch of
texts are compressed into a grammar, and the runs are derived from its nonterminals (see
:mod:`~nichemap.llm.grammar`). Each text is processed independently, so there is no shuffle, and
hash collisions cannot affect the results.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrow_udf,
    expr,
    format_string,
    get,
    sha2,
    size,
    transform,
    when,
)

from nichemap.functions.evaluation import evaluate_once
from nichemap.kernels.arrow import factorize, from_lengths
from nichemap.llm.batches import concat_ranges, slabs
from nichemap.llm.corpus import or_empty
from nichemap.llm.grammar import Runs, find_maximal_runs
from nichemap.llm.words import join_words, split_words

_RESULT_SCHEMA = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"

# Small enough for the word and bigram tables to fit in the CPU cache.
_SLAB_BYTES = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RunThresholds:
    """A run must span at least ``min_length`` words and at least ``min_exponent`` periods."""

    min_length: int = 24
    min_exponent: float = 3

    def __post_init__(self) -> None:
        if self.min_length < 2 or self.min_exponent <= 2:
            raise ValueError(
                "A run needs at least two words and more than two periods."
            )


def find_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Add ``runs`` and ``collapsed`` columns for each ``text``, replacing any existing ones.

    Words are split on ASCII whitespace, indexed from 0 and compared without normalisation. A run is
    a maximal span whose words repeat at its smallest ``period``. Runs may overlap and nest. Each is
    reported with its ``length``, ordered by ``start`` and then period. ``collapsed`` omits every
    word that falls in a run after its first period, and joins the rest with single spaces.

    Null text is treated as empty and has no runs. Texts are never truncated. Duplicate rows each
    get a result, all other columns pass through, and empty input gives empty output.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _find_and_collapse_runs(slab, thresholds)
                for slab in slabs([texts], _SLAB_BYTES)
            ]
        )

    # Marking the UDF nondeterministic stops Spark from rerunning it for each use of the result.
    # Such a UDF cannot take an expression with lambdas, which the text may be, so evaluate it first.
    texts = docs.withColumn("runs", evaluate_once(or_empty("text")))
    scanned = texts.withColumn(
        "runs", arrow_udf(scan_batch, _RESULT_SCHEMA).asNondeterministic()("runs")
    )
    return scanned.withColumns(
        {name: scanned["runs"][name] for name in ("runs", "collapsed")}
    )


def most_repeated_run(runs: Column | str) -> Column:
    """Return the first run with the highest length-to-period ratio, or null if there are none."""

    def max_by_exponent(best: Column, run: Column) -> Column:
        is_still_best = best["length"] * run["period"] >= run["length"] * best["period"]
        return when(is_still_best, best).otherwise(run)

    return aggregate(runs, get(runs, 0), max_by_exponent)


def summarize_runs(docs_with_runs: DataFrame) -> DataFrame:
    """Return the most repeated run and the run and text digests for each :func:`find_runs` row."""

    def format_run(run: Column) -> Column:
        return format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    return docs_with_runs.select(
        "doc_id", "runs", "collapsed", most_repeated_run("runs").alias("best")
    ).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _find_and_collapse_runs(
    texts: pa.Array, thresholds: RunThresholds
) -> pa.StructArray:
    words, offsets = split_words(texts)
    start, end, period = _find_batch_runs(factorize(words), offsets, thresholds)
    text_index = np.searchsorted(offsets, start, side="right") - 1
    runs = pa.StructArray.from_arrays(
        [start - offsets[text_index], end - start, period],
        ["start", "length", "period"],
    )

    n_positions = len(words) + 1
    coverage_deltas = np.bincount(start + period, minlength=n_positions) - np.bincount(
        end, minlength=n_positions
    )
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    n_kept = np.diff(np.append(0, np.cumsum(keep_mask))[offsets])
    runs_per_text = from_lengths(np.bincount(text_index, minlength=len(texts)), runs)
    collapsed = join_words(words.filter(keep_mask), n_kept)
    return pa.StructArray.from_arrays([runs_per_text, collapsed], ["runs", "collapsed"])


def _find_batch_runs(
    word_ids: np.ndarray, offsets: np.ndarray, thresholds: RunThresholds
) -> Runs:
    """Find the runs of all texts in a batch, as positions in the flattened word array."""
    starts, lengths = _find_compressible_spans(word_ids, offsets, thresholds.min_length)
    positions = concat_ranges(starts, lengths)
    span_offsets = np.append(0, np.cumsum(lengths))
    runs = find_maximal_runs(
        word_ids[positions],
        span_offsets,
        thresholds.min_length,
        thresholds.min_exponent,
    )
    return Runs(positions[runs.start], positions[runs.end - 1] + 1, runs.period)


def _find_compressible_spans(
    word_ids: np.ndarray, offsets: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each long span in which every bigram recurs in its text.

    A unique bigram cannot be part of a repeated nonterminal or a run, so the text can be split
    there. A key collision between two bigrams only makes a span longer than necessary.
    """
    text_index = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets)
    )
    ids_u64 = word_ids.astype(np.uint64)
    bigram_ids = factorize(
        pa.array((ids_u64[:-1] << 32 | ids_u64[1:]) + text_index[1:] * _HASH_MULTIPLIER)
    )
    is_boundary = np.ones(len(word_ids) + 1, bool)
    is_boundary[1:-1] = np.bincount(bigram_ids)[bigram_ids] == 1
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_long = np.diff(boundaries) >= min_length
    return boundaries[:-1][is_long], np.diff(boundaries)[is_long]
