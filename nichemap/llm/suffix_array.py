"""NumPy kernels for substring deduplication, each operating on one bounded block of bytes."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Periodic text repeats its anchor indefinitely, so merge its runs up to about this many windows.
_MAX_RUN_LENGTH = 256


def find_anchored_runs(
    data: np.ndarray, bounds: np.ndarray, window_size: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Group the sliding windows of each text into consecutive runs that share an anchor.

    A window's anchor is its minimizer: the minimum hash of its ``anchor_length``-byte substrings.
    Equal windows have equal anchors, and if a window occurs twice, its anchor has at least two
    runs. Returns each run's text index, start offset within that text, window count, and anchor.
    """
    hashes = data.astype(np.uint64)
    for level, step in enumerate(_doubling_shifts(anchor_length)):
        hashes = (
            hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, 1 << level, 1 << 64))
            + hashes[step:]
        )
    hashes *= np.uint64(_HASH_MULTIPLIER)
    anchors = hashes
    for step in _doubling_shifts(window_size - anchor_length + 1):
        anchors = np.minimum(anchors[:-step], anchors[step:])

    is_run_start = np.ones(len(anchors), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
        anchors[:-1] == hashes[: len(anchors) - 1]
    )
    is_run_start[bounds[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    text_indices = np.searchsorted(bounds, starts, "right") - 1

    is_first = differs_from_previous(anchors[starts], text_indices)
    keep_mask = (
        is_first
        | np.roll(is_first, 1)
        | differs_from_previous((starts - bounds[text_indices]) // _MAX_RUN_LENGTH)
    )
    starts = starts[keep_mask]
    text_indices = text_indices[keep_mask]
    lengths = (
        np.minimum(
            np.append(starts[1:], len(anchors)),
            bounds[text_indices + 1] - window_size + 1,
        )
        - starts
    )
    runs = (
        text_indices,
        starts - bounds[text_indices],
        lengths,
        anchors[starts].view(np.int64),
    )
    return tuple(column[lengths > 0] for column in runs)


def differs_from_previous(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a sparse suffix array, sorted on the first ``depth`` bytes, as indices into ``starts``.

    Also returns the longest common prefix (LCP) length of each suffix and its predecessor.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    order = np.argsort(prefixes.view(f"V{depth}").ravel(), kind="stable")
    prefixes = prefixes.take(order, axis=0)
    differs = np.ones((len(order), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=differs[1:, :depth])
    return order, differs.argmax(axis=1)


def longest_previous_factors(
    order: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and position of the longest earlier match for each position.

    That match is the previous or the next smaller position in suffix order (Crochemore and Ilie
    2008). Matches shorter than ``min_length`` are reported as length 0 at position -1.
    """
    prev_lengths, prev_positions = _nearest_smaller(order, lcp, min_length)
    reversed_matches = _nearest_smaller(order[::-1], np.roll(lcp, -1)[::-1], min_length)
    next_lengths, next_positions = (column[::-1] for column in reversed_matches)
    lengths = np.empty_like(order)
    match_positions = np.empty_like(order)
    lengths[order] = np.maximum(prev_lengths, next_lengths)
    match_positions[order] = np.where(
        prev_lengths >= next_lengths, prev_positions, next_positions
    )
    return lengths, match_positions


def _nearest_smaller(
    order: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Match each suffix to the previous smaller position in suffix order, using pointer jumping."""
    pointers = np.arange(len(order)) - 1
    lengths = lcp.copy()
    active = np.flatnonzero(lengths >= min_length)
    while len(active := active[order[pointers[active]] > order[active]]):
        skipped = pointers[active]
        lengths[active] = np.minimum(lengths[active], lengths[skipped])
        pointers[active] = pointers[skipped]
        active = active[lengths[active] >= min_length]
    has_match = lengths >= min_length
    return np.where(has_match, lengths, 0), np.where(has_match, order[pointers], -1)


def _doubling_shifts(window_size: int) -> Iterator[int]:
    """Yield doubling shifts that aggregate per-position values over windows of ``window_size``."""
    covered = 1
    while covered < window_size:
        yield (step := min(covered, window_size - covered))
        covered += step
