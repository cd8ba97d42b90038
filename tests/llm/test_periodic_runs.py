"""Tests comparing periodic run detection with a brute-force scan. All texts are synthetic."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pytest

from nichemap.llm import grammar
from nichemap.llm.periodic_runs import RunThresholds, find_runs, summarize_runs
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.llm.definitions import (
    collapsed,
    run_summary,
    find_periodic_runs,
    split_words,
)
from tests.support import get_physical_plan, values


def make_nested_repeats(rng, depth=3):
    if not depth:
        return rng.choices(range(rng.choice([2, 3, 20])), k=rng.randint(1, 4))
    parts = [
        make_nested_repeats(rng, depth - 1) * rng.choice([1, 1, 2, 3, 5])
        for _ in range(2)
    ]
    return [
        word
        for part in parts
        for word in part[: rng.randint(len(part) - 1, len(part)) or 1]
    ]


def fibonacci_word(n_steps):
    previous, word = [0], [0, 1]
    for _ in range(n_steps):
        previous, word = word, word + previous
    return word


def concat_with_offsets(sequences):
    return np.concatenate(sequences), np.array([0, *accumulate(map(len, sequences))])


def test_grammar_reconstructs_input_and_merges_most_frequent_pair_first():
    sequences = [make_nested_repeats(random.Random(seed)) for seed in range(20)] + [
        [30, 31] * 900,
        [5],
    ]
    rules = grammar.re_pair(*concat_with_offsets(sequences))

    def expand(symbol):
        children = rules.left[symbol], rules.right[symbol]
        return (
            [symbol] if children[0] < 0 else expand(children[0]) + expand(children[1])
        )

    assert [expand(root) for root in rules.roots] == sequences
    assert list(rules.length) == [
        len(expand(symbol)) for symbol in range(len(rules.left))
    ]
    pairs = set(zip(rules.left, rules.right))
    assert (30, 31) in pairs and (31, 30) not in pairs


def test_repeated_nonterminal_is_searched_only_once(monkeypatch):
    searched_rules = []
    search = grammar._crossing_runs

    def search_spy(matcher, spans, rules, *limits):
        searched_rules.extend(rules)
        return search(matcher, spans, rules, *limits)

    monkeypatch.setattr(grammar, "_crossing_runs", search_spy)
    runs = grammar.find_maximal_runs(
        *concat_with_offsets([([0] * 40 + [1, 2]) * 5_000]), 24, 3
    )
    assert Counter(runs.period.tolist()) == {1: 5_000, 42: 1}
    assert len(searched_rules) < 30


@pytest.mark.parametrize("limits", [(2, 2), (5, 2.5), (24, 3)])
def test_maximal_runs_match_brute_force(limits, monkeypatch):
    monkeypatch.setattr(grammar, "_WORDS_AT_ONCE", 2_000)
    rng = random.Random(1)
    sequences = [make_nested_repeats(rng, rng.randint(1, 4)) for _ in range(300)]
    thue_morse = [n.bit_count() % 2 for n in range(4_096)]
    sequences += [
        fibonacci_word(14),
        thue_morse,
        rng.choices([0, 1], k=3_000),
        [7] * 101,
        [7],
    ]
    words, offsets = concat_with_offsets(sequences)
    expected = [
        (low + start, low + start + length, period)
        for low, high in pairwise(offsets)
        for start, length, period in find_periodic_runs(
            words[low:high].tolist(), *limits
        )
    ]
    assert list(zip(*grammar.find_maximal_runs(words, offsets, *limits))) == expected


def test_handles_threshold_boundaries_and_edge_case_texts(spark):
    line = random_text(9, 1)
    texts = [
        *EDGE_CASE_TEXTS,
        *["x " * 23, "x " * 24, "x X " * 12, "a b c " * 8 + "a\tb\nd " + "é " * 30],
        *[f"{line} {line} {line}", f"{line} {line} {line}".rpartition(" ")[0]],
        " ".join(["no " * 25 + "end"] * 4),
        "a " * 24 + "b c " * 24 + "d " * 24,
        random_text(20_000, 2) + f" {random_text(7_000, 3)}" * 3,
        " ".join(map(str, fibonacci_word(13))),
    ]
    rows = [*enumerate(texts), (13, texts[13]), (None, "z " * 99)]
    docs = documents(spark, rows)
    runs_df = find_runs(docs)
    assert runs_df.columns == [*docs.columns, "runs", "collapsed"]
    for row in runs_df.collect():
        expected_runs = find_periodic_runs(split_words(row.text))
        assert list(map(tuple, row.runs)) == expected_runs
        assert row.collapsed == collapsed(split_words(row.text), expected_runs)

    summary_df = summarize_runs(find_runs(runs_df))
    assert get_physical_plan(summary_df).count("ArrowEvalPython") == 1
    expected = [(doc_id, *run_summary(split_words(text))) for doc_id, text in rows]
    assert Counter(values(summary_df)) == Counter(expected)


def test_runs_do_not_cross_document_boundaries(spark):
    docs = documents(spark, [(n, "la " * 20) for n in range(30)]).coalesce(1)
    assert values(summarize_runs(find_runs(docs)), "n_runs") == [0] * 30
    assert values(find_runs(docs, RunThresholds(4, 4)), "collapsed") == ["la"] * 30


def test_handles_null_text_and_empty_input(spark):
    assert values(find_runs(documents(spark, [(1, None)])), "runs", "collapsed") == [
        ([], "")
    ]
    assert summarize_runs(find_runs(documents(spark, []))).collect() == []


def test_rejects_min_exponent_of_two():
    with pytest.raises(ValueError, match="more than two periods"):
        RunThresholds(min_exponent=2)
