"""An exact join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets form an equivalence class, and only classes are compared.
Candidates are classes that share a signature (see :mod:`~nichemap.llm.signatures`). Every match is
verified on the full sets, regardless of text length. Shingles are compared by 63-bit hashes.

The smaller set of a matching pair has the shared signature *early*: its overlap bound (``reach``)
suffices for a set of the same size (Xiao et al. 2008). Two late postings are therefore never
paired, and a posting is pruned if even the smallest early set is too large to match it. Pages that
share only a template produce no candidate pairs.

Text that is null or has no words has an empty set and matches nothing. Rows with a null or
duplicate ``doc_id`` are evaluated on their own text. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from nichemap.llm.corpus import store, filter_kept_rows
from nichemap.llm.shared_shingles import find_shared_shingles
from nichemap.llm.shingles import SHINGLE_WORDS
from nichemap.llm.signatures import prefix_signatures
from nichemap.operators.components import single_graph_components
from nichemap.operators.joins import broadcast_if_small, union_all
from nichemap.session import ensure_min_partitions

# Postings of one signature that a task pairs with each posting outside the largest component.
_POSTINGS_PER_TILE = 512
# Up to this many unresolved pairs per posting, verifying all is cheaper than trying more leaders.
_PAIRS_PER_POSTING = 4
_CLASS_BATCH_SIZE = 256
# Per-table limit, since several broadcasts of unresolved signatures are in memory at once.
_BROADCAST_BYTES = 16 << 20

_POSTINGS_SCHEMA = (
    "node bigint, n_shingles bigint, typicality double, signature bigint, reach bigint"
)


@dataclass(frozen=True)
class JaccardConfig:
    """Document matching criteria. ``class_limits`` affects performance only, never the result."""

    threshold: float = 0.8
    n_words: int = SHINGLE_WORDS
    class_limits: tuple[int, ...] = (32, 1_024)

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def is_reached(self, overlap: Column, total_size: Column) -> Column:
        """Return whether two sets with this overlap and summed size meet the threshold."""
        numerator, denominator = self.ratio.as_integer_ratio()
        return overlap * (numerator + denominator) >= total_size * numerator


def find_near_duplicate_groups(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Assign each row to a connected component of near duplicates.

    Returns ``doc_id``, ``text_hash``, ``n_shingles``, ``class_id``, ``component_id`` and ``kept``.
    ``class_id`` is the smallest id with the same shingle set, ``component_id`` is the smallest id
    in the component, and ``kept`` flags that row. Null ids sort last; empty input yields no rows.

    Pairs that cannot change a component are never verified. A signature's postings are first
    compared with a single leader, which resolves a cluster of near duplicates in linear time.
    Finally, all candidate pairs that still span different components are verified.
    """
    shingle_sets = find_shared_shingles(docs, similarity.n_words, similarity.ratio)
    classes = _build_equivalence_classes(shingle_sets)
    roots = _find_components(classes, similarity)
    class_roots = _with_roots(classes.select("digest", "node", "first"), roots)
    leaders = store(class_roots.groupBy("root").agg(F.min("first").alias("leader")))
    assignments = store(class_roots.join(leaders, "root").drop("node", "root"))

    rows = shingle_sets.select(
        "doc_id", "text_hash", "n_shingles", "digest", _dedup_sort_key().alias("rank")
    )
    singletons = rows.filter("digest IS NULL").selectExpr(
        "*", "rank AS first", "rank AS leader"
    )
    return singletons.unionByName(
        rows.join(broadcast_if_small(assignments), "digest")
    ).selectExpr(
        "doc_id",
        "text_hash",
        "n_shingles",
        "first.doc_id AS class_id",
        "leader.doc_id AS component_id",
        "rank = leader AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, preserving all columns."""
    return filter_kept_rows(docs, find_near_duplicate_groups(docs, similarity))


def find_similar_class_pairs(
    docs: DataFrame, similarity: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return all matches between distinct sets as ``class_id``, ``other_class_id``, ``jaccard``.

    The output is quadratic in the size of the largest near-duplicate cluster. If only the groups
    are needed, use :func:`find_near_duplicate_groups`.
    """
    classes = _build_equivalence_classes(
        find_shared_shingles(docs, similarity.n_words, similarity.ratio)
    )
    postings = _with_roots(_build_postings(classes, similarity), None)
    unresolved_signatures = _find_unresolved_signatures(postings, col("node"))
    pairs = _cross_component_pairs(
        _prune_postings(postings, unresolved_signatures, similarity), similarity
    )
    edges = _verified(pairs, classes, similarity)
    return edges.select(
        least("first_a", "first_b")["doc_id"].alias("class_id"),
        greatest("first_a", "first_b")["doc_id"].alias("other_class_id"),
        "jaccard",
    )


def _dedup_sort_key() -> Column:
    return struct(isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")


def _build_equivalence_classes(shingle_sets: DataFrame) -> DataFrame:
    """Materialize one row per distinct matchable set, with its ``first`` row and a ``node`` id."""
    set_columns = [
        first(name).alias(name) for name in ("n_shingles", "tokens", "frequencies")
    ]
    by_digest = shingle_sets.filter("digest IS NOT NULL").groupBy("digest")
    classes = by_digest.agg(F.min(_dedup_sort_key()).alias("first"), *set_columns)
    return store(classes.withColumn("node", monotonically_increasing_id()))


def _build_postings(classes: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Materialize one posting per class and signature.

    The set with the highest ``typicality`` lies at the centre of its cluster.
    """
    ratio = similarity.ratio
    limits = similarity.class_limits

    def build_batch_postings(batch: pa.RecordBatch) -> pa.RecordBatch:
        signatures, typicality = [], []
        shingle_sets = zip(
            batch["tokens"], batch["frequencies"], batch["n_shingles"].to_pylist()
        )
        for tokens, frequencies, size in shingle_sets:
            counts = frequencies.values.to_numpy()
            signatures.append(
                prefix_signatures(tokens.values.to_numpy(), counts, size, ratio, limits)
            )
            typicality.append(np.log(counts).sum() / size)
        row_indices = np.repeat(np.arange(len(batch)), list(map(len, signatures)))
        return pa.record_batch(
            {
                "node": batch["node"].take(row_indices),
                "n_shingles": batch["n_shingles"].take(row_indices),
                "typicality": np.take(typicality, row_indices),
                "signature": np.fromiter(chain.from_iterable(signatures), np.int64),
                "reach": np.fromiter(
                    chain.from_iterable(map(dict.values, signatures)), np.int64
                ),
            }
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _CLASS_BATCH_SIZE):
                yield build_batch_postings(batch[start : start + _CLASS_BATCH_SIZE])

    shingle_sets = ensure_min_partitions(
        classes.select("node", "n_shingles", "tokens", "frequencies")
    )
    is_early = similarity.is_reached(col("reach"), 2 * col("n_shingles"))
    return store(
        shingle_sets.mapInArrow(process_partition, _POSTINGS_SCHEMA)
    ).withColumn("is_early", is_early)


def _find_components(classes: DataFrame, similarity: JaccardConfig) -> DataFrame | None:
    """Return the component ``root`` of each matched ``node``.

    Leader comparisons repeat as long as each round halves the number of unresolved pairs.
    """
    postings = unresolved_postings = _build_postings(classes, similarity)
    edges, roots, prev_n_pairs = [], None, math.inf
    for iteration in count():
        rooted_postings = _with_roots(unresolved_postings, roots)
        jitter = xxhash64("node", lit(iteration)) / float(1 << 90)
        signatures = _find_unresolved_signatures(
            rooted_postings, jitter if iteration else col("typicality") + jitter
        )
        n_postings, n_pairs = signatures.agg(
            F.sum("n_holders"), F.sum("n_pairs")
        ).first()
        if not n_pairs:
            return roots
        is_last = (
            iteration > 0
            and not _PAIRS_PER_POSTING * n_postings < n_pairs < prev_n_pairs / 2
        )
        candidates = _prune_postings(rooted_postings, signatures, similarity)
        pairs = (
            _cross_component_pairs(candidates, similarity)
            if is_last
            else _stars(candidates)
        )
        edges.append(store(_verified(pairs, classes, similarity).select("a", "b")))
        roots = store(single_graph_components(union_all(edges)))
        if is_last:
            return roots
        unresolved_postings = _prune_postings(postings, signatures, similarity).select(
            postings.columns
        )
        prev_n_pairs = n_pairs


def _with_roots(nodes: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return nodes.withColumn("root", col("node"))
    joined = nodes.join(broadcast_if_small(roots), "node", "left")
    return joined.withColumn("root", coalesce("root", "node"))


def _find_unresolved_signatures(postings: DataFrame, leader_score: Column) -> DataFrame:
    """Return signatures spanning several components, with the ``largest`` one and a ``leader``.

    ``least_size`` is the smallest set size among early postings. Signatures with no early posting
    cannot produce a match and are dropped.
    """
    component_stats = postings.groupBy("signature", "root").agg(
        F.count("*").cast("double").alias("n"),
        max_by("node", leader_score).alias("leader"),
        F.max(leader_score).alias("merit"),
        F.min(when(col("is_early"), col("n_shingles"))).alias("least_size"),
    )
    signature_stats = component_stats.groupBy("signature").agg(
        F.sum("n").alias("n_holders"),
        ((F.sum("n") * F.sum("n") - F.sum(col("n") * col("n"))) / 2).alias("n_pairs"),
        max_by("root", "n").alias("largest"),
        max_by("leader", "merit").alias("leader"),
        max_by("root", "merit").alias("leader_root"),
        F.count("*").alias("n_components"),
        F.min("least_size").alias("least_size"),
    )
    unresolved_signatures = signature_stats.filter(
        "n_components > 1 AND least_size IS NOT NULL"
    )
    return broadcast_if_small(store(unresolved_signatures), _BROADCAST_BYTES)


def _prune_postings(
    postings: DataFrame, unresolved_signatures: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Keep unresolved postings whose overlap bound suffices for the smallest early set."""
    total_size = col("n_shingles") + col("least_size")
    candidates = postings.join(unresolved_signatures, "signature")
    return candidates.filter(similarity.is_reached(col("reach"), total_size))


def _stars(postings: DataFrame) -> DataFrame:
    """Pair each posting with its signature's leader, unless they are already connected."""
    return (
        postings.filter("root <> leader_root")
        .selectExpr("node AS a", "leader AS b")
        .distinct()
    )


def _cross_component_pairs(postings: DataFrame, similarity: JaccardConfig) -> DataFrame:
    """Return cross-component pairs that share a signature and pass the positional filter."""
    total_size = col("a.n_shingles") + col("b.n_shingles")
    return (
        _meetings(postings)
        .filter("a.root < b.root OR NOT b.is_outside")
        .filter(similarity.is_reached(least("a.reach", "b.reach"), total_size))
        .selectExpr("least(a.node, b.node) AS a", "greatest(a.node, b.node) AS b")
        .distinct()
    )


def _meetings(postings: DataFrame) -> DataFrame:
    """Self-join postings on signature into pairs ``a``, ``b`` where at least one is early.

    The probe side contains only postings outside the signature's largest component, so pairs
    within that component are never generated.
    """
    postings = store(
        postings.select(
            *["signature", "node", "root", "n_shingles", "reach", "is_early"],
            (col("root") != col("largest")).alias("is_outside"),
            ceil(col("n_holders") / _POSTINGS_PER_TILE).alias("n_tiles"),
        )
    )
    all_tiles = explode(sequence(lit(0), col("n_tiles") - 1))
    target_is_early = expr("explode(if(is_early, array(true, false), array(true)))")
    probes = postings.filter("is_outside").withColumn("tile", all_tiles)
    probes = probes.withColumn("is_early", target_is_early).alias("a")
    targets = postings.withColumn("tile", pmod(xxhash64("node"), "n_tiles")).alias("b")
    return probes.join(targets, ["signature", "tile", "is_early"])


def _verified(
    pairs: DataFrame, classes: DataFrame, similarity: JaccardConfig
) -> DataFrame:
    """Return the pairs ``a``, ``b`` that meet the threshold, with their ``jaccard`` similarity."""
    for side in ("a", "b"):
        side_columns = [
            col(name).alias(f"{name}_{side}")
            for name in ("first", "n_shingles", "tokens")
        ]
        pairs = pairs.join(classes.select(col("node").alias(side), *side_columns), side)
    overlap = F.size(array_intersect("tokens_a", "tokens_b")).cast("bigint")
    total_size = col("n_shingles_a") + col("n_shingles_b")
    matches = pairs.filter(similarity.is_reached(overlap, total_size))
    return matches.withColumn("jaccard", overlap / (total_size - overlap))
