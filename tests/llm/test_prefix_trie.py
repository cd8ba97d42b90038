"""Test the conversation trie against a list-based reference, using synthetic chat turns."""

import random

from nichemap.llm.prefix_trie import (
    build_conversation_trie,
    number_turns,
    build_prefix_trie,
    with_end_digests,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.llm.definitions import (
    digest,
    build_reference_trie,
    group_turns_by_conversation,
)
from tests.support import values

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def collect_nodes(trie):
    return sorted(map(tuple, with_end_digests(trie).collect()))


def test_small_trie_has_expected_nodes(spark):
    conversations = {
        10: ["hi", "yes"],
        9: ["hi", "yes"],
        2: ["hi"],
        4: ["hi", "no"],
        7: ["🙂"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in conversations.items()
        for turn, text in enumerate(texts)
    ]
    assert collect_nodes(
        build_conversation_trie(documents(spark, rows, TURNS_SCHEMA))
    ) == [
        (2, 0, None, 5, 2, 3, 9, digest("")),
        (2, 1, 2, 4, 2, 2, 9, digest("2")),
        (4, 2, 2, 1, 0, 1, 0, digest("4")),
        (7, 1, 2, 1, 0, 1, 0, digest("7")),
        (9, 2, 2, 2, 0, 1, 3, digest("9,10")),
    ]


def test_long_conversations_and_large_groups_are_chunked(spark, as_if_large):
    rng = random.Random(1)
    rows = [
        (conv_id, turn, rng.choice(["a", "a", None]), rng.choice(["x", "yé", "", None]))
        for conv_id in range(-20, 200)
        for turn in rng.choices([None, -1, 0, 1, 2, 2**40], k=rng.randint(1, 5))
    ]
    rows += [
        (conv_id, turn, "u", "same")
        for conv_id in range(900, 1_100)
        for turn in range(2)
    ]
    rows += [
        (500 + n, turn, "u", "ab"[turn % 2])
        for n in (1, 7, 8, 9, 400)
        for turn in range(n)
    ]
    rows += [(300, turn, text, text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (301, 0, "a:", "b"),
        (302, 0, "a", ":b"),
        (303, 0, "u", "b"),
        (303, 1, "u", "a"),
    ]
    rows += [(None, 0, "u", "lost")]

    extra_ids_df = spark.range(199, 203).toDF("conv_id")
    trie = build_prefix_trie(
        number_turns(documents(spark, rows, TURNS_SCHEMA)), extra_ids_df, part_rows=8
    )
    assert collect_nodes(trie) == build_reference_trie(
        {200: [], 201: [], 202: []} | group_turns_by_conversation(rows)
    )
    assert max(map(len, values(trie.ends, "members"))) == 8


def test_empty_input_returns_no_nodes(spark):
    assert (
        collect_nodes(build_conversation_trie(documents(spark, [], TURNS_SCHEMA))) == []
    )
