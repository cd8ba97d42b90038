"""Resample the sources of a corpus to target weights, using only DataFrame functions.

Source sizes are partially aggregated within each task and the sampling rates are joined back to the
documents, so no source is ever collected into one partition. Windows run only over aggregated data,
with one row per source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftrightunsigned,
    signum,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from nichemap.llm.corpus import or_empty, store
from nichemap.operators.joins import broadcast_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MANTISSA_BITS = 53


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(or_empty(text), lit(WORD_PATTERN)).cast("bigint")


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Look up the weight of each source by name, defaulting to 0."""
    cases = [
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources in code point order, with the null source last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(array(*map(lit, weights)), source_index % len(weights))


def compute_sampling_rates(
    docs: DataFrame,
    size: Column,
    weight: Column,
    scale_factor: float = 1.0,
    max_rate: float = 3.0,
) -> DataFrame:
    """Return a materialised table of ``source``, ``source_size``, ``target`` and ``rate``.

    The rate is ``target / source_size``. A budget of ``scale_factor`` times the total ``size`` is
    allocated to the sources by ``weight``. Each target is capped at ``max_rate`` times its source
    size, and the excess is redistributed to the other sources by weight. Null is a valid source,
    a null size counts as 0, and a source with zero size or no positive weight gets rate 0.
    """
    by_source = docs.select("source", coalesce(size, lit(0)).alias("size")).groupBy(
        "source"
    )
    sources = (
        by_source.agg(F.sum("size").alias("source_size"))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("ceiling", col("source_size") * signum("weight") * float(max_rate))
    )

    # Water-filling: as the share per unit of weight rises, sources hit their caps in this order.
    # Treating all preceding sources as capped underestimates the share, except at the true cutoff.
    saturation_window = Window.orderBy(try_divide("ceiling", "weight"), "source")
    capped_size = F.sum("ceiling").over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    capped_weight = F.sum("weight").over(
        saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    share = try_divide(
        F.sum("source_size").over(full_window) * float(scale_factor)
        - zeroifnull(capped_size),
        F.sum("weight").over(full_window) - zeroifnull(capped_weight),
    )
    target = least("ceiling", F.max("share").over(full_window) * col("weight"))
    rate = least(zeroifnull(try_divide("target", "source_size")), lit(float(max_rate)))
    targets = sources.withColumn("share", share).withColumn("target", target)
    return store(targets.select("source", "source_size", "target", rate.alias("rate")))


def with_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``rate``, replacing existing columns with these names."""
    rate_columns = ["source_size", "target", "rate"]
    base_docs = docs.drop(*rate_columns).alias("docs")
    rate_lookup = broadcast_if_small(rates.alias("rates"))
    join_condition = col("docs.source").eqNullSafe(col("rates.source"))
    return base_docs.join(rate_lookup, join_condition).select("docs.*", *rate_columns)


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 42) -> DataFrame:
    """Emit each row unchanged ``floor(rate)`` times, and once more with probability ``rate % 1``.

    Sampling uses a hash of the seed, source and ``doc_id``, so it is deterministic across reruns
    and task retries. Rows with a null or duplicate id share a random draw. Sources missing from
    ``rates`` are dropped. Other columns pass through, and empty input gives empty output.

    The expected sample size of a source equals its target. If f is the fractional part of its rate,
    the standard deviation is ``sqrt(f * (1 - f) * sum(size ** 2))``, which is significant for small
    sources.
    """
    packed = docs.select("doc_id", "source", struct("*").alias("row"))
    doc_hash = xxhash64(lit(seed), "source", "doc_id")
    uniform_draw = shiftrightunsigned(doc_hash, 64 - _MANTISSA_BITS) / float(
        1 << _MANTISSA_BITS
    )
    n_copies = floor("rate") + (uniform_draw < col("rate") % 1).cast("int")
    exploded_copies = explode(array_repeat(lit(True), n_copies.cast("int")))
    return with_rates(packed, rates).select("row", exploded_copies).select("row.*")
