"""Naive reference implementations of corpus operators, written directly from their definitions."""

from collections import defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import groupby

import numpy as np


def digest(text: str) -> str:
    """Return the SHA-256 hex digest of the text."""
    return sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return [word.decode() for word in (text or "").encode().split()]


def connected_component_ids(n_nodes: int, edges) -> list[int]:
    """Label each node (numbered from 0) with the smallest node ID in its connected component."""
    roots = np.arange(n_nodes)
    for a, b in edges:
        low, high = sorted([roots[a], roots[b]])
        roots[roots == high] = low
    return roots.tolist()


def find_periodic_runs(
    words: list, min_length: int = 24, min_exponent: float = 3
) -> list[tuple]:
    """Return (start, length, period) for all periodic runs by trying every period."""
    ids = np.unique(np.array(words, dtype=object), return_inverse=True)[1]
    periods = {}
    for period in range(1, int(len(words) / min_exponent) + 1):
        edges = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_run = lengths >= max(min_length, min_exponent * period)
        for interval in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            periods.setdefault(interval, period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def collapsed(words: list[str], runs: list[tuple]) -> str:
    """Join the words, dropping any that fall after the first period of a run."""
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def run_summary(words: list[str]) -> tuple:
    """Return the run count, highest-exponent run stats, and digests of the runs and collapsed text."""
    runs = find_periodic_runs(words)
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    stats = (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    runs_csv = "".join("{},{},{}\n".format(*run) for run in runs)
    return len(runs), *stats, digest(runs_csv), digest(collapsed(words, runs))


def group_turns_by_conversation(rows) -> dict[int, list[tuple[str, str]]]:
    """Group (id, turn, role, text) rows into ordered (role, text) pairs per conversation."""
    sortable_rows = [
        (c, n is not None, n or 0, role or "", text or "") for c, n, role, text in rows
    ]
    valid_rows = sorted(row for row in sortable_rows if row[0] is not None)
    return {
        c: [row[3:] for row in group]
        for c, group in groupby(valid_rows, lambda row: row[0])
    }


def build_reference_trie(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    """Build a prefix trie of the conversations and return one tuple per node.

    Each tuple holds the node ID, depth, parent ID, member count, child count, leaf count,
    characters saved by prefix sharing, and a digest of the conversation IDs ending at the node.
    """
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    nodes = []
    for path, ids in members.items():
        subtree = [node for node in members if node[: len(path)] == path]
        n_leaves = sum(not children[node] for node in subtree)
        saved_chars = sum(
            (len(members[node]) - 1) * len(node[-1][1]) for node in subtree if node
        )
        end_digest = digest(
            ",".join(str(c) for c in ids if len(conversations[c]) == len(path))
        )
        key_fields = (ids[0], len(path), members[path[:-1]][0] if path else None)
        nodes.append(
            (
                *key_fields,
                len(ids),
                len(children[path]),
                n_leaves,
                saved_chars,
                end_digest,
            )
        )
    return sorted(nodes)
