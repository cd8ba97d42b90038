"""Tests comparing the Jaccard similarity join with a brute-force, all-pairs reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from nichemap.llm import jaccard_join, queries, queries_sql
from nichemap.llm.jaccard_join import JaccardConfig
from nichemap.llm.signatures import prefix_signatures
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text, load_sample_texts
from tests.llm.definitions import connected_component_ids
from tests.support import (
    assert_same_rows,
    track_locally_resolved_edges,
    run_sql,
    values,
)


def shingles(text, n):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n + 1, bool(words)))
    return frozenset(tuple(words[start : start + n]) for start in starts)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_similar_sets_share_a_signature_with_sufficient_overlap_bound(threshold):
    rng = random.Random(1)
    for _ in range(1_500):
        n_shared = rng.randint(1, rng.choice([8, 150]))
        n_exclusive = int(n_shared / threshold) - n_shared
        frequencies = rng.sample([2, 5, 50], rng.randint(1, 3))
        shared = [
            (rng.choice(frequencies), rng.getrandbits(63)) for _ in range(n_shared)
        ]
        exclusive = [
            (rng.choice([2, 4, 40]), rng.getrandbits(63)) for _ in range(n_exclusive)
        ]
        split_index = rng.choice([0, rng.randint(0, n_exclusive)])
        left, right = (
            prefix_signatures(
                *np.array(sorted(tokens)).T[::-1], len(tokens), threshold, (3, 10)
            )
            for tokens in (
                shared + exclusive[:split_index],
                shared + exclusive[split_index:],
            )
        )
        assert any(
            min(left[s], right[s]) >= n_shared for s in left.keys() & right.keys()
        )


def brute_force_components(texts):
    sets = [shingles(text, 5) for text in texts]
    overlaps = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(range(len(sets)), 2)
    }
    edges = [
        p
        for p, n in overlaps.items()
        if n and 9 * n >= 4 * sum(len(sets[node]) for node in p)
    ]
    return list(
        zip(range(len(sets)), map(len, sets), connected_component_ids(len(sets), edges))
    )


def test_sample_documents_match_sql_and_brute_force(spark, data_dir):
    result_df = queries.near_duplicates(spark, data_dir)
    texts = load_sample_texts(data_dir)
    assert_same_rows(
        result_df, run_sql(queries_sql.NEAR_DUPLICATE_COMPONENTS, data_dir)
    )
    assert values(result_df) == brute_force_components(
        [texts[n] for n in range(len(texts))]
    )


@pytest.mark.parametrize("own_words", [[30], range(15, 45)])
def test_shared_boilerplate_does_not_generate_all_candidate_pairs(
    spark, monkeypatch, own_words
):
    candidate_counts = []

    def track_pair_counts(generate_pairs):
        def wrapper(members):
            candidate_counts.append((pairs := generate_pairs(members)).count())
            return pairs

        return wrapper

    for name in ("_stars", "_meetings"):
        monkeypatch.setattr(
            jaccard_join, name, track_pair_counts(getattr(jaccard_join, name))
        )
    pages = [
        f"{random_text(174, -1)} {random_text(own_words[n % len(own_words)], n + 2)}"
        for n in range(600)
    ]
    groups_df = jaccard_join.find_near_duplicate_groups(
        documents(spark, enumerate(pages))
    )
    assert values(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_components(pages)
    assert sum(candidate_counts) <= 4 * len(pages)


def test_pairs_and_components_near_threshold_match_brute_force(spark, as_if_large):
    rng, texts = random.Random(2), [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d e",
        "a b c d e f",
        "É",
        "é",
    ]
    for seed, n_words in enumerate([6, 12, 30, 30, 70]):
        variants = [random_text(n_words, seed, vocabulary=12).split()]
        for _ in range(60):
            words = list(rng.choice(variants))
            pos = rng.randrange(n_words)
            words[pos : pos + rng.randint(0, 3)] = random_text(
                rng.randint(0, 4), rng.random(), 12
            ).split()
            variants.append(words)
        texts += map(" ".join, variants)
    sets = [shingles(text, 2) for text in texts]
    pairs = [(a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] & sets[b]]
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    roots = list(range(len(sets)))
    for a, b in edges:
        low, high = sorted([roots[a], roots[b]])
        roots = [low if root == high else root for root in roots]
    class_ids = [
        sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(sets)
    ]

    docs = documents(spark, enumerate(texts))
    config = JaccardConfig(0.8, 2, (20, 60))
    groups_df = jaccard_join.find_near_duplicate_groups(docs, config)
    expected = list(zip(range(len(sets)), map(len, sets), class_ids, roots))
    assert (
        values(groups_df, "doc_id", "n_shingles", "class_id", "component_id")
        == expected
    )
    actual = values(
        jaccard_join.find_similar_class_pairs(docs, config),
        "class_id",
        "other_class_id",
    )
    assert actual == [
        (a, b) for a, b in edges if class_ids[a] == a and class_ids[b] == b
    ]


def test_large_near_duplicate_cluster_needs_linear_comparisons(spark, monkeypatch):
    comparison_counts = []
    verify = jaccard_join._verified

    def verify_spy(pairs, *args):
        comparison_counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    words = random_text(120, 1).split()
    variants = [
        " ".join([*words[: n % 120], f"x{n}", *words[n % 120 + 1 :]])
        for n in range(2_000)
    ]
    groups_df = jaccard_join.find_near_duplicate_groups(
        documents(spark, enumerate(variants))
    )
    assert values(groups_df, "component_id") == [0] * 2_000
    assert sum(comparison_counts) < 4 * 2_000


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a = random_text(30_000, 1)
    b = random_text(100, 2)
    c = random_text(100, 3)
    rows = [
        (None, a),
        (7, a + " x"),
        (3, a + " y"),
        (3, a + " y"),
        (3, b),
        (None, c),
        (8, None),
    ]
    docs = documents(spark, [*rows, (9, None)])
    deduplicated_df = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(3, a + " y"), (3, b), (None, c), (8, None), (9, None)]
    assert Counter(values(deduplicated_df, "doc_id", "text")) == Counter(expected)


def test_handles_empty_text_and_empty_input(spark):
    assert values(
        jaccard_join.drop_near_duplicates(documents(spark, [(1, "")])), "doc_id"
    ) == [1]
    assert jaccard_join.find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_near_duplicate_pairs_are_not_resolved_in_a_single_task(spark, monkeypatch):
    rows = [(n, random_text(60 + n % 2, n // 2)) for n in range(40)]
    n_resolved = track_locally_resolved_edges(spark, monkeypatch)
    groups_df = jaccard_join.find_near_duplicate_groups(documents(spark, rows))
    assert values(groups_df, "doc_id", "component_id") == [
        (n, n - n % 2) for n in range(40)
    ]
    assert n_resolved.value == 0
