"""Test SimHash and its index against reference fingerprints and an all-pairs comparison."""

from collections import Counter

import numpy as np
import pytest
import xxhash

from nichemap.llm import queries, simhash
from nichemap.llm.gray_index import BlockTree, GrayIndex, with_gray_rank
from nichemap.sources.tables import create_local_df
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, load_sample_texts
from tests.llm.definitions import connected_component_ids
from tests.support import get_physical_plan, values


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    bit_counts = [
        column.count("1") for column in zip(*(f"{value:064b}" for value in hashes))
    ]
    return sum(
        1 << 63 - bit for bit, n_set in enumerate(bit_counts) if 2 * n_set > len(hashes)
    )


def pairs_within_hamming_distance(left, right, max_distance):
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    return np.argwhere(distances <= max_distance)


def expected_groups(texts):
    fingerprints = np.array(list(map(fingerprint, texts)), np.uint64)
    roots = connected_component_ids(
        len(texts), pairs_within_hamming_distance(fingerprints, fingerprints, 2)
    )
    return [
        (doc_id, f"{value:016x}", root)
        for doc_id, (value, root) in enumerate(zip(fingerprints, roots))
    ]


def make_near_duplicate_fingerprints(n_rows):
    """Generate distinct fingerprints, most of which differ from another by one to four bits."""
    rng = np.random.default_rng(1)
    fingerprints = [
        0,
        2**64 - 1,
        2**63,
        *rng.integers(0, 2**64, n_rows // 10, np.uint64).tolist(),
    ]
    while len(fingerprints) < n_rows:
        flip_mask = sum(
            1 << int(bit) for bit in rng.choice(64, rng.integers(1, 5), replace=False)
        )
        fingerprints.append(
            fingerprints[rng.choice([5, rng.integers(len(fingerprints))])] ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


def make_fingerprint_df(spark, fingerprints):
    return create_local_df(spark, zip(fingerprints), "fingerprint bigint")


def test_adjacent_fingerprints_in_gray_order_differ_by_one_bit(spark):
    for shift in (0, 58):
        fingerprints = (np.arange(64, dtype=np.uint64) << shift).view(np.int64)
        ordered = (
            with_gray_rank(make_fingerprint_df(spark, fingerprints))
            .orderBy("gray_rank")
            .collect()
        )
        assert [row.fingerprint for row in ordered] == [
            fingerprints[n ^ n >> 1] for n in range(64)
        ]


@pytest.mark.parametrize("n_members", [1, 2, 5, 64, 1_001])
def test_block_tree_search_matches_brute_force(n_members):
    fingerprints = make_near_duplicate_fingerprints(2_000)
    for max_distance in (0, 2, 7):
        actual = np.transpose(
            BlockTree(fingerprints[:n_members]).within(fingerprints, max_distance)
        )
        assert (
            actual.tolist()
            == pairs_within_hamming_distance(
                fingerprints, fingerprints[:n_members], max_distance
            ).tolist()
        )


@pytest.mark.parametrize("max_distance", [2, 3])
def test_multilevel_index_components_match_brute_force(
    spark, as_if_large, max_distance
):
    fingerprints = make_near_duplicate_fingerprints(1_500)
    index = GrayIndex.build(
        make_fingerprint_df(spark, fingerprints), block_rows=30, fan_out=4
    )
    assert len(index.levels) == 3
    edges_df = index.links(max_distance)
    assert "Cartesian" not in get_physical_plan(
        edges_df
    ) and "NestedLoop" not in get_physical_plan(edges_df)
    actual = connected_component_ids(
        len(fingerprints), np.searchsorted(fingerprints, values(edges_df))
    )
    assert actual == connected_component_ids(
        len(fingerprints),
        pairs_within_hamming_distance(fingerprints, fingerprints, max_distance),
    )


def test_shared_bits_prune_most_block_pairs(spark):
    fingerprints_df = spark.range(16 * 4_096).selectExpr("xxhash64(id) AS fingerprint")
    candidates_df = GrayIndex.build(fingerprints_df, block_rows=16).near_blocks(2)
    assert "Cartesian" not in get_physical_plan(
        candidates_df
    ) and "NestedLoop" not in get_physical_plan(candidates_df)
    assert candidates_df.count() < 0.05 * 4_096**2


def test_sample_document_groups_match_brute_force(spark, data_dir):
    texts = load_sample_texts(data_dir)
    actual = sorted(map(tuple, queries.simhash_duplicates(spark, data_dir).collect()))
    assert actual == expected_groups([texts[doc_id] for doc_id in range(len(texts))])


def test_handles_edge_case_texts_bit_ties_and_edit_chains(spark, as_if_large):
    words = random_text(2_000, 1).split()
    chain = [
        " ".join([*random_text(n, 2).split(), *words[n:]]) for n in range(0, 300, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "a b c",
        "A\tB\nC",
        "a b c d",
        "É",
        "é",
        *chain,
    ]
    groups_df = simhash.find_simhash_groups(
        documents(spark, enumerate(texts)), simhash.SimHashConfig(block_rows=8)
    )
    actual = groups_df.select(
        "doc_id", simhash.as_hex("fingerprint"), "component_id"
    ).collect()
    assert sorted(map(tuple, actual)) == expected_groups(texts)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a = random_text(100_000, 1)
    b = random_text(100, 2)
    c = random_text(100, 3)
    rows = [
        (None, a),
        (7, a + " x"),
        (3, a.upper()),
        (3, a.upper()),
        (3, b),
        (None, c),
        (8, None),
    ]
    docs_df = documents(spark, [*rows, (9, " ")])
    deduplicated_df = simhash.drop_simhash_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(3, a.upper()), (3, b), (None, c), (8, None)]
    assert Counter(values(deduplicated_df, "doc_id", "text")) == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_simhash_groups(documents(spark, [])).collect() == []
