"""Single-pass byte-pair encoding (BPE) that tracks the last token of every prefix.

A sequence of pieces is the encoding of its text if and only if every adjacent pair, encoded on its
own, yields the same two pieces. So exactly one of the pieces ending at a position is compatible
with the last token of the preceding prefix, and that piece is the last token at that position.
"""

import math
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick

_NO_MERGE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 1 << 18


class _MergeStage(NamedTuple):
    """The state of a piece at one step of merging its characters into a single symbol."""

    first_symbol: str
    last_symbol: str
    next_merge: float


class PrefixTable:
    """A tokeniser equivalent to iterative BPE merging: highest score first, leftmost on ties."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            if len(piece) > 1:
                self._automaton.add_word(piece, (piece, len(piece)))
        self._automaton.make_automaton()
        self._stages = lru_cache(None)(self._replay_merges)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)

    def split(self, text: str) -> list[str]:
        """Split text into pieces. An out-of-vocabulary character becomes its own piece."""
        # Default to the single character when no longer piece fits. Index -1 is the empty prefix.
        last_token = [*text, ""]
        is_compatible, resolved_end = self._compatible, -1
        for end, (piece, length) in self._automaton.iter(text):
            if end != resolved_end and is_compatible(last_token[end - length], piece):
                last_token[end], resolved_end = piece, end

        pieces, end = [], len(text) - 1
        while piece := last_token[end]:
            pieces.append(piece)
            end -= len(piece)
        return pieces[::-1]

    def _replay_merges(self, piece: str) -> list[_MergeStage]:
        symbols, stages = list(piece), []
        while True:
            merge_scores = [
                self._scores.get(a + b, _NO_MERGE_SCORE) for a, b in pairwise(symbols)
            ]
            best_score = max(merge_scores, default=_NO_MERGE_SCORE)
            stages.append(_MergeStage(symbols[0], symbols[-1], best_score))
            if best_score == _NO_MERGE_SCORE:
                return stages
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether two adjacent pieces both form before any merge crosses their boundary."""
        right_stages = self._stages(right)
        is_reachable = right_stages[-1].first_symbol == right
        if not (is_reachable and left):
            return is_reachable
        left_stages, i, j = self._stages(left), 0, 0
        while True:
            (_, left_symbol, left_score), (right_symbol, _, right_score) = (
                left_stages[i],
                right_stages[j],
            )
            boundary_score = self._scores.get(
                left_symbol + right_symbol, _NO_MERGE_SCORE
            )
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)
