"""Build a prefix trie of conversations and measure the text saved by prefix sharing.

Identical conversations are deduplicated into one weighted sequence. A sequence that is not a proper
prefix of another ends in a leaf. Every node metric is then a sum over the sequences that pass
through the node, so the number of jobs does not depend on the depth of the trie, and common
prefixes are partially aggregated within each task before the shuffle.

Conversations are never assembled in memory. Each turn is hashed to 120 bits of the SHA-256 of its
depth, role and text, and a prefix is identified by the XOR of its turn hashes.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    bool_or,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    count_if,
    expr,
    least,
    length,
    monotonically_increasing_id,
    sha2,
    sort_array,
    spark_partition_id,
    substring,
    zeroifnull,
)

from nichemap.llm.corpus import or_empty, store
from nichemap.operators.joins import broadcast_if_small
from nichemap.operators.ranking import range_partition

# Maximum turns of one conversation per window partition, and maximum ids per chunk of an end list.
PART_ROWS = 4_096

_HASH_COLUMNS = ("high", "low")
_NODE_KEY_COLUMNS = ["depth", *_HASH_COLUMNS]
_HEX_DIGITS = 15

# Range partition bounds pass through the driver, so they include only a prefix of the text.
_BOUND_CHARACTERS = 64


class Trie(NamedTuple):
    """A prefix trie whose nodes are keyed by ``conv_id`` (the smallest member id) and ``depth``.

    This key also identifies the node's last turn. ``nodes`` also has ``parent_conv_id`` (null for
    the root), ``n_convs`` (member count), ``n_children``, ``n_leaves`` (leaves in the subtree) and
    ``saved_tokens`` (code points of duplicate text in the subtree). ``ends`` lists the ``members``
    that end at each node, in sorted chunks.
    """

    nodes: DataFrame
    ends: DataFrame


def build_conversation_trie(conversations: DataFrame) -> Trie:
    """Build a trie from ``conv_id``, ``turn``, ``role`` and ``text``; see :func:`number_turns`."""
    return build_prefix_trie(number_turns(conversations))


def number_turns(conversations: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``role``, ``text`` and ``depth``, the 1-based position of each turn.

    Turns are ordered by ``turn`` (nulls first), then by role and text. A null role or text is
    treated as empty, and a duplicate row counts as another turn. Rows with a null ``conv_id`` are
    dropped and other columns are ignored. A very long conversation is sorted across several range
    partitions, with numbering continuing from one to the next.
    """
    turns = conversations.filter(col("conv_id").isNotNull()).select(
        col("conv_id").cast("bigint"),
        "turn",
        *[or_empty(name).alias(name) for name in ("role", "text")],
    )
    text_prefix = substring("text", 1, _BOUND_CHARACTERS)
    partitioned = store(
        turns.repartitionByRange("conv_id", "turn", "role", text_prefix)
        .sortWithinPartitions(*turns.columns)
        .withColumns(
            {"slice": spark_partition_id(), "sequence": monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy("conv_id", "slice").agg(
        F.max("sequence").alias("last"), count("*").alias("n_turns")
    )
    running_count = F.sum("n_turns").over(
        Window.partitionBy("conv_id").orderBy("slice")
    )
    offsets = store(
        partition_stats.select(
            "conv_id", "slice", (running_count - col("last")).alias("shift")
        )
    )
    with_offsets = partitioned.join(broadcast_if_small(offsets), ["conv_id", "slice"])
    return with_offsets.selectExpr(
        "conv_id", "sequence + shift AS depth", "role", "text"
    )


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, part_rows: int = PART_ROWS
) -> Trie:
    """Build a trie from numbered turns. Any ``conv_ids`` without turns end at the root.

    If there are no conversations, the trie is empty and has no root.
    """
    hashed_turns = _hash_turns(turns, conv_ids)
    conversations = store(
        hashed_turns.groupBy("conv_id").agg(
            F.max("depth").alias("depth"),
            *[bit_xor(name).alias(name) for name in _HASH_COLUMNS],
            F.sum("size").alias("total"),
        )
    )
    duplicate_groups = conversations.groupBy(*_NODE_KEY_COLUMNS, "total")
    sequences = store(
        duplicate_groups.agg(
            F.min("conv_id").alias("conv_id"), count("*").alias("weight")
        )
    )
    prefixes = _build_prefixes(hashed_turns, sequences, part_rows)
    nodes = _build_nodes(prefixes, _build_paths(prefixes, sequences))

    parent_columns = [
        f"{name} AS parent_{name}" for name in (*_HASH_COLUMNS, "conv_id")
    ]
    parents = nodes.selectExpr("depth + 1 AS depth", *parent_columns)
    with_parents = nodes.join(
        parents.hint("merge"), parents.columns[:-1], "left"
    ).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    return Trie(with_parents, _build_end_lists(conversations, nodes, part_rows))


def with_end_digests(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, the digest of their end list as comma-separated ids.

    SHA-256 digests of separate chunks cannot be combined. The serialised chunks of each list are
    therefore streamed through the hash in order, so a full list is never held in memory.
    """

    def compute_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, str]]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for node_key, chunks in groupby(rows, lambda row: row[:2]):
            digest = hashlib.sha256()
            for index, (*_, ids) in enumerate(chunks):
                digest.update((f",{ids}" if index else ids).encode())
            yield *node_key, digest.hexdigest()

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(compute_digests(batches), PART_ROWS):
            yield pa.record_batch(
                list(map(list, zip(*rows))), ["conv_id", "depth", "ends_sha256"]
            )

    key_columns = ["conv_id", "depth"]
    ids = array_join(col("members").cast("array<string>"), ",")
    digests = (
        trie.ends.select(
            *key_columns, col("members")[0].alias("first"), ids.alias("ids")
        )
        .repartition(*key_columns)
        .sortWithinPartitions(*key_columns, "first")
        .mapInArrow(
            digest_partition, "conv_id bigint, depth bigint, ends_sha256 string"
        )
    )
    empty_digest = hashlib.sha256().hexdigest()
    return trie.nodes.join(digests.hint("merge"), key_columns, "left").fillna(
        {"ends_sha256": empty_digest}
    )


def _hash_turns(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return each turn's ``size`` and hash, plus an empty root row at depth 0 per conversation."""
    content = concat_ws(":", "depth", length("role"), "role", "text")
    digests = turns.select(
        "conv_id",
        col("depth").cast("bigint"),
        length("text").alias("size"),
        sha2(content, 256).alias("digest"),
    )
    hash_halves = [
        conv(substring("digest", 1 + n * _HEX_DIGITS, _HEX_DIGITS), 16, 10).cast(
            "bigint"
        )
        for n in range(len(_HASH_COLUMNS))
    ]
    hashed_turns = store(
        digests.withColumns(dict(zip(_HASH_COLUMNS, hash_halves))).drop("digest")
    )
    all_conv_ids = hashed_turns.filter("depth = 1").select("conv_id")
    if conv_ids is not None:
        all_conv_ids = all_conv_ids.union(
            conv_ids.select("conv_id").dropna()
        ).distinct()
    return hashed_turns.union(all_conv_ids.selectExpr("conv_id", "0", "0", "0", "0"))


def _build_prefixes(
    hashed_turns: DataFrame, sequences: DataFrame, part_rows: int
) -> DataFrame:
    """Materialise one row per sequence and node on its path.

    ``rest`` is the size of the sequence's text from that node onwards. Running aggregates are
    computed within each chunk of a sequence and carried over to the next chunk.
    """
    sequence_stats = sequences.selectExpr(
        "conv_id", "depth AS length", "total", "weight"
    )
    sequence_turns = hashed_turns.join(sequence_stats.hint("merge"), "conv_id")
    sequence_turns = sequence_turns.withColumn("part", expr(f"depth DIV {part_rows}"))
    aggregates = {"high": bit_xor("high"), "low": bit_xor("low"), "size": F.sum("size")}

    long_sequence_chunks = sequence_turns.filter(col("length") >= part_rows).groupBy(
        "conv_id", "part"
    )
    carry_window = Window.partitionBy("conv_id").orderBy("part")
    carryover = long_sequence_chunks.agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    ).select(
        "conv_id",
        (col("part") + 1).alias("part"),
        *[
            agg.over(carry_window).alias(f"carried_{name}")
            for name, agg in aggregates.items()
        ],
    )
    chunk_window = Window.partitionBy("conv_id", "part").orderBy("depth")
    running_totals = sequence_turns.join(
        carryover.hint("merge"), ["conv_id", "part"], "left"
    ).fillna(0)
    running_totals = running_totals.withColumns(
        {f"{name}_so_far": agg.over(chunk_window) for name, agg in aggregates.items()}
    )
    return store(
        running_totals.selectExpr(
            *["conv_id", "depth", "length", "weight", "size"],
            "total - carried_size - size_so_far + size AS rest",
            *[f"carried_{name} ^ {name}_so_far AS {name}" for name in _HASH_COLUMNS],
            *[
                f"carried_{name} ^ {name}_so_far ^ {name} AS parent_{name}"
                for name in _HASH_COLUMNS
            ],
        )
    )


def _build_paths(prefixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """For each sequence, compute ``is_leaf`` and summarise the nodes where it has the smallest id.

    Those nodes form the suffix of its path starting at ``branch_depth``, and their total text size
    is ``own_size``. Attributing each node to that sequence alone avoids double counting.
    """
    node_owners = store(
        prefixes.groupBy(_NODE_KEY_COLUMNS).agg(
            F.min("conv_id").alias("conv_id"),
            F.max("size").alias("size"),
            bool_or(col("depth") < col("length")).alias("is_proper"),
        )
    )
    leaves = sequences.join(
        node_owners.filter("is_proper").hint("merge"), _NODE_KEY_COLUMNS, "left_anti"
    )
    leaf_flags = leaves.selectExpr("conv_id", "true AS is_leaf")
    combined = node_owners.select("conv_id", "depth", "size").unionByName(
        leaf_flags, allowMissingColumns=True
    )
    return store(
        combined.groupBy("conv_id").agg(
            bool_or("is_leaf").alias("is_leaf"),
            F.min("depth").alias("branch_depth"),
            F.sum("size").alias("own_size"),
        )
    )


def _build_nodes(prefixes: DataFrame, paths: DataFrame) -> DataFrame:
    """Materialise one row per node by aggregating its weighted prefixes."""
    deduplicated_size = least("rest", zeroifnull("own_size"))
    return store(
        prefixes.join(paths.hint("merge"), "conv_id", "left")
        .groupBy(*_NODE_KEY_COLUMNS, "parent_high", "parent_low")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.sum("weight").alias("n_convs"),
            count_if(expr("depth + 1 BETWEEN branch_depth AND length")).alias(
                "n_children"
            ),
            count_if("is_leaf").alias("n_leaves"),
            F.sum(col("weight") * col("rest") - deduplicated_size).alias(
                "saved_tokens"
            ),
        )
    )


def _build_end_lists(
    conversations: DataFrame, nodes: DataFrame, part_rows: int
) -> DataFrame:
    sorted_conversations = store(
        range_partition(conversations, [*_HASH_COLUMNS, "depth", "conv_id"])
    )
    chunks = sorted_conversations.groupBy(
        *_NODE_KEY_COLUMNS, expr(f"sequence DIV {part_rows} AS part")
    )
    member_lists = store(
        chunks.agg(sort_array(collect_list("conv_id")).alias("members"))
    )
    return member_lists.join(nodes.hint("merge"), _NODE_KEY_COLUMNS).select(
        "conv_id", "depth", "members"
    )
