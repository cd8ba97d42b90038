"""Build Re-Pair grammars (Larsson and Moffat 2000) and use them to find periodic runs in sequences.

Every run crosses the boundary between the two children of the lowest nonterminal containing it (I
et al. 2015). Each nonterminal is therefore searched only once, regardless of how often it occurs.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nichemap.kernels.arrow import factorize
from nichemap.llm.batches import concat_ranges

# Multiplicative hash constant; the hash is collision-free on 32-bit integers.
_HASH_MULTIPLIER = 0x9E3779B1
_LOW_32_BITS_MASK = 0xFFFFFFFF

# Nonterminals are searched in batches that expand to about this many words.
_WORDS_AT_ONCE = 1 << 19


class Grammar(NamedTuple):
    """The children and expansion ``length`` of each symbol, and the root of each sequence.

    Terminals (words) have the lowest symbol ids, and their children are -1.
    """

    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    roots: np.ndarray


class Runs(NamedTuple):
    """Periodic intervals from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def re_pair(words: np.ndarray, offsets: np.ndarray) -> Grammar:
    """Build one grammar for the non-empty word id sequences delimited by ``offsets``.

    The most frequent adjacent pair is repeatedly replaced with a nonterminal. A pair more frequent
    than every pair it overlaps cannot be preempted, so all such pairs are replaced in one pass.
    Pairs that occur once are replaced last, until each sequence is a single symbol.
    """
    symbols = words.astype(np.int64)
    is_last = np.zeros(len(words), bool)
    is_last[offsets[1:] - 1] = True
    length = np.ones(symbols.max(initial=-1) + 1, np.int64)
    lefts, rights = [-length], [-length]
    while len(positions := np.flatnonzero(~is_last)):
        pairs, pair_ids = np.unique(
            symbols[positions] << 32 | symbols[positions + 1], return_inverse=True
        )
        is_selected, is_replaced = _select_replacements(
            pair_ids, np.diff(positions) == 1
        )
        lefts.append(pairs[is_selected] >> 32)
        rights.append(pairs[is_selected] & _LOW_32_BITS_MASK)
        replaced = positions[is_replaced]
        symbols[replaced + 1] = (len(length) + np.cumsum(is_selected) - 1)[
            pair_ids[is_replaced]
        ]
        symbols = np.delete(symbols, replaced)
        is_last = np.delete(is_last, replaced)
        length = np.append(length, length[lefts[-1]] + length[rights[-1]])
    return Grammar(np.concatenate(lefts), np.concatenate(rights), length, symbols)


def _select_replacements(
    pair_ids: np.ndarray, overlaps_next: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the distinct pairs and of the occurrences to replace in this pass."""
    indices = np.arange(len(pair_ids))
    repeats_previous = np.append(False, overlaps_next & (pair_ids[1:] == pair_ids[:-1]))
    # In a run of identical symbols, only every other pair can be replaced.
    is_eligible = (
        indices - np.maximum.accumulate(np.where(repeats_previous, 0, indices))
    ) % 2 == 0
    counts = np.bincount(pair_ids[is_eligible])
    # Break ties by hash so that a constant fraction of equally frequent pairs is replaced per pass.
    priority_diff = np.diff(
        (counts << 32 | np.arange(len(counts)) * _HASH_MULTIPLIER & _LOW_32_BITS_MASK)[
            pair_ids
        ]
    )
    is_selected = np.ones(len(counts), bool)
    is_selected[pair_ids[:-1][overlaps_next & (priority_diff > 0)]] = False
    is_selected[pair_ids[1:][overlaps_next & (priority_diff < 0)]] = False
    return is_selected, is_eligible & is_selected[pair_ids]


def find_maximal_runs(
    words: np.ndarray, offsets: np.ndarray, min_length: int, min_exponent: float
) -> Runs:
    """Find the maximal runs in the sequences delimited by ``offsets``, sorted by start and period.

    A run spans at least ``min_length`` words and at least ``min_exponent`` times its smallest
    period. Both thresholds must be at least 2.
    """
    grammar = re_pair(words, offsets)
    symbols, positions = _find_nonterminal_occurrences(
        grammar, offsets[:-1], min_length
    )
    rules, first_idx, rule_idx = np.unique(
        symbols, return_index=True, return_inverse=True
    )
    span_start = positions[first_idx]
    sizes = grammar.length[rules]
    spans = np.stack(
        [
            span_start,
            span_start + grammar.length[grammar.left[rules]],
            span_start + sizes,
        ]
    )

    matcher = _CommonExtensionIndex(words, sizes.max(initial=0))
    batch_boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // _WORDS_AT_ONCE)) + 1
    rule, start, end, period = np.hstack(
        [
            _crossing_runs(matcher, spans, batch, min_length, min_exponent)
            for batch in np.split(np.arange(len(rules)), batch_boundaries)
        ]
    )

    n_runs = np.bincount(rule, minlength=len(rules))
    run_idx = concat_ranges((np.cumsum(n_runs) - n_runs)[rule_idx], n_runs[rule_idx])
    shift = np.repeat(positions - span_start[rule_idx], n_runs[rule_idx])
    return _merge_overlapping_runs(
        Runs(start[run_idx] + shift, end[run_idx] + shift, period[run_idx])
    )


def _find_nonterminal_occurrences(
    grammar: Grammar, starts: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the symbol and start of each nonterminal occurrence long enough to contain a run."""
    symbols = grammar.roots
    positions = starts
    occurrences = [np.empty((2, 0), np.int64)]
    while (is_long := grammar.length[symbols] >= min_length).any():
        symbols = symbols[is_long]
        positions = positions[is_long]
        occurrences.append(np.stack([symbols, positions]))
        positions = np.append(
            positions, positions + grammar.length[grammar.left[symbols]]
        )
        symbols = np.append(grammar.left[symbols], grammar.right[symbols])
    symbols, positions = np.hstack(occurrences)
    return symbols, positions


class _CommonExtensionIndex:
    """Longest common extension (LCE) index using exact ids for all blocks of 1, 2, 4, ... words."""

    def __init__(self, words: np.ndarray, max_length: int) -> None:
        self.words, self._names = words, [words]
        while (block_size := 1 << len(self._names) - 1) * 2 <= max_length:
            block_ids = self._names[-1].astype(np.int64)
            self._names.append(
                factorize(
                    pa.array(block_ids[:-block_size] << 32 | block_ids[block_size:])
                )
            )

    def agreement(
        self,
        first: np.ndarray,
        second: np.ndarray,
        limit: np.ndarray,
        is_backward: bool,
    ) -> np.ndarray:
        """Return the match length in words, forward or backward from two positions, up to ``limit``."""
        match_length = np.zeros_like(limit)
        for level in reversed(range(int(limit.max(initial=0)).bit_length())):
            block_ids, next_length = self._names[level], match_length + (1 << level)
            offset = -next_length if is_backward else match_length
            blocks = [
                block_ids.take(position + offset, mode="clip")
                for position in (first, second)
            ]
            match_length = np.where(
                (next_length <= limit) & (blocks[0] == blocks[1]),
                next_length,
                match_length,
            )
        return match_length


def _crossing_runs(
    matcher: _CommonExtensionIndex,
    spans: np.ndarray,
    rules: np.ndarray,
    min_length: int,
    min_exponent: float,
) -> np.ndarray:
    """Return the rule, start, end and period of the runs that cross each rule's split point.

    ``spans`` holds the start, split point and end of one occurrence per rule, and runs are clipped
    to that span. The word at the split point must repeat one period earlier or later, so only those
    distances are tested as periods.
    """
    span_start, split, span_end = spans
    max_period = ((span_end - span_start)[rules] / min_exponent).astype(np.int64) + 1
    window_start = np.maximum(span_start[rules], split[rules] - max_period)
    window_size = (
        np.minimum(span_end[rules], split[rules] + max_period + 1) - window_start
    )
    rule = np.repeat(rules, window_size)
    candidates = concat_ranges(window_start, window_size)
    is_match = (matcher.words[candidates] == matcher.words[split[rule]]) & (
        candidates != split[rule]
    )
    rule = rule[is_match]
    candidates = candidates[is_match]

    first = np.minimum(candidates, split[rule])
    second = np.maximum(candidates, split[rule])
    start = first - matcher.agreement(
        first, second, first - span_start[rule], is_backward=True
    )
    end = second + matcher.agreement(
        first, second, span_end[rule] - second, is_backward=False
    )
    period = second - first
    is_run = (end - start >= np.maximum(min_length, min_exponent * period)) & (
        start < split[rule]
    )
    runs = np.stack([rule, start, end, period])[:, is_run]
    # Multiples of a period give the same interval, so sort and keep only the smallest period.
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:3], prepend=-1).any(axis=0)]


def _merge_overlapping_runs(partial_runs: Runs) -> Runs:
    """Merge same-period intervals that overlap by at least one period, as they form a single run."""
    start, end, period = np.stack(partial_runs)[
        :, np.lexsort((partial_runs.start, partial_runs.period))
    ]
    group_offset = period * (end.max(initial=0) + 1)
    running_max_end = np.maximum.accumulate(group_offset + end)
    first_idx = np.flatnonzero(
        group_offset + start + period > np.append(-1, running_max_end)[:-1]
    )
    start = start[first_idx]
    end = np.maximum.reduceat(end, first_idx)
    period = period[first_idx]
    order = np.lexsort((period, start))
    return Runs(start[order], end[order], period[order])
