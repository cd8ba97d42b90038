"""Prefix filtering with token combinations: any two similar sets share at least one signature.

Tokens are grouped into classes by frequency. A rare token is a signature on its own; in class k, a
signature combines k tokens, which produces far fewer false-positive candidates (Wang et al. 2016).
Another set can share k - 1 tokens of a class without sharing a signature, so those tokens do not
count towards the prefix length and the prefix is extended accordingly.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np


def prefix_signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    size: int,
    threshold: Fraction,
    class_limits: Sequence[int],
) -> dict[int, int]:
    """Compute the signatures of a set of ``size`` tokens from its recurring tokens, rarest first.

    Each signature maps to an upper bound on the overlap with a set that shares no earlier
    signature. ``class_limits`` holds the maximum frequency for single tokens, for pairs, and so on.
    """
    min_overlap = math.ceil(threshold * size)
    token_classes = np.searchsorted(class_limits, frequencies) + 1
    n_rare = int(np.searchsorted(token_classes, 2))
    signatures = dict(
        zip(tokens[:n_rare].tolist(), range(len(tokens), min_overlap - 1, -1))
    )
    if len(tokens) - n_rare < min_overlap:
        return signatures

    # Both sets must partition classes identically, so use the smaller size floored to a power of 2.
    frequent_tokens = list(
        zip(tokens[n_rare:].tolist(), token_classes[n_rare:].tolist())
    )
    for bits in range(min_overlap.bit_length(), size.bit_length() + 1):
        n_partitions = _partitions_per_class(
            1 << (bits - 1), threshold, len(class_limits)
        )
        for signature, max_overlap in _combination_signatures(
            frequent_tokens, n_partitions, min_overlap
        ):
            signatures[signature] = max(max_overlap, signatures.get(signature, 0))
    return signatures


def _partitions_per_class(
    size: int, threshold: Fraction, n_frequent_classes: int
) -> int:
    """Choose a partition count that limits combinations but still guarantees a shared signature."""
    min_overlap = math.ceil(threshold * size)
    uncounted_tokens_per_partition = math.comb(n_frequent_classes + 1, 2)
    return min(
        size - min_overlap + 1, (min_overlap - 1) // uncounted_tokens_per_partition
    )


def _combination_signatures(
    frequent_tokens: list[tuple[int, int]], n_partitions: int, min_overlap: int
) -> Iterator[tuple[int, int]]:
    """Yield signatures per class partition, using single tokens for sets too small to partition."""
    partitions = defaultdict(list)
    max_overlap = len(frequent_tokens)
    for token, token_class in frequent_tokens:
        seen, n_others = (
            (partitions[token_class, token % n_partitions], token_class - 1)
            if n_partitions
            else ([], 0)
        )
        for others in combinations(seen, n_others):
            yield reduce(xor, others, token), max_overlap
        max_overlap -= len(seen) >= n_others
        if max_overlap < min_overlap:
            return
        seen.append(token)
