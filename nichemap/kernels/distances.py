"""Euclidean distances between two blocks of vectors.

Matrix multiplication computes all distances quickly but loses precision for nearby vectors. It is
only used as a prefilter; distances that determine a result are recomputed by direct subtraction.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from nichemap.kernels.arrow import iter_chunk_slices

Pairs = tuple[np.ndarray, np.ndarray]

# Bounds are widened by this factor to cover the rounding error of any distance computed here.
TOLERANCE_FACTOR = 1 + 1e-8

_PAIRS_PER_BATCH = 1 << 19


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """Return each row's squared L2 norm. Equal rows give equal results regardless of position."""
    return np.einsum("ij,ij->i", matrix, matrix)


def approximate_median(matrix: np.ndarray) -> np.ndarray:
    """Estimate the per-column median from a small sample of rows."""
    sample = np.sort(matrix[:: len(matrix) // 16 + 1], axis=0)
    return sample[len(sample) // 2]


def rough_squared_distances(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise squared distances via a matrix product, and each row's rounding error scale."""
    left, right = _recentre(left, right)
    left_norms = squared_norms(left)[:, None]
    sq_dists = left @ (-2 * right.T)
    sq_dists += left_norms
    sq_dists += squared_norms(right)
    return sq_dists, left_norms


def paired_squares(
    left: np.ndarray,
    right: np.ndarray,
    pairs: Pairs,
    widths: tuple[int, ...] | None = None,
) -> np.ndarray:
    """Compute exact squared distances for the given pairs of row indices.

    Returns one row per entry in ``widths``, computed over that many leading dimensions.
    """
    widths = widths or (left.shape[1],)
    sq_dists = np.empty((len(widths), len(pairs[0])))
    for chunk in iter_chunk_slices(len(pairs[0]), left.shape[1], cells=1 << 15):
        diffs = left.take(pairs[0][chunk], axis=0)
        diffs -= right.take(pairs[1][chunk], axis=0)
        for row, width in enumerate(widths):
            sq_dists[row, chunk] = squared_norms(diffs[:, :width])
    return sq_dists


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the distance from every left row to every right row, accurate to ten digits."""
    sq_dists, error_scale = rough_squared_distances(left, right)
    imprecise_pairs = _nonzero_indices(sq_dists < 1e-5 * error_scale)
    sq_dists[imprecise_pairs] = paired_squares(left, right, imprecise_pairs)[0]
    return np.sqrt(sq_dists, out=sq_dists)


def nearest_centre(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each row's nearest centre, breaking ties by lowest index."""
    labels = np.empty(len(matrix), np.int64)
    for chunk in iter_chunk_slices(len(matrix), len(centres)):
        points = matrix[chunk]
        labels[chunk] = nearest_centre_from_squared_distances(
            points, centres, *rough_squared_distances(points, centres)
        )
    return labels


def nearest_centre_from_squared_distances(
    matrix: np.ndarray,
    centres: np.ndarray,
    sq_dists: np.ndarray,
    error_scale: np.ndarray,
) -> np.ndarray:
    """Find nearest centres from :func:`rough_squared_distances`, recomputing near-ties exactly."""
    labels = sq_dists.argmin(axis=1)
    min_sq_dists = np.take_along_axis(sq_dists, labels[:, None], axis=1)
    is_candidate = sq_dists <= min_sq_dists + 1e-12 * (
        error_scale + np.abs(min_sq_dists)
    )
    if np.count_nonzero(is_candidate) > len(matrix):
        is_candidate &= is_candidate.sum(axis=1, keepdims=True) > 1
        tied_pairs = _nonzero_indices(is_candidate)
        sq_dists[tied_pairs] = paired_squares(matrix, centres, tied_pairs)[0]
        labels = sq_dists.argmin(axis=1)
    return labels


class NearestCentreSearch:
    """Reusable :func:`nearest_centre` search for one block of rows against many sets of centres.

    Rows are centred once and stored transposed, so the search vectorizes well with few centres.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        self._matrix = matrix
        self._origin = approximate_median(matrix)
        centred = matrix - self._origin
        self._norms = squared_norms(centred)
        self._columns = np.column_stack(
            [centred, self._norms, np.ones(len(matrix))]
        ).T.copy()

    def nearest(self, centres: np.ndarray) -> np.ndarray:
        """Return the index of each row's nearest centre, breaking ties by lowest index."""
        centred = centres - self._origin
        centre_terms = np.column_stack(
            [-2 * centred, np.ones(len(centres)), squared_norms(centred)]
        )
        chunks = iter_chunk_slices(len(self._matrix), len(centres))
        return np.concatenate(
            [self._nearest_in(chunk, centres, centre_terms) for chunk in chunks]
        )

    def _nearest_in(
        self, chunk: slice, centres: np.ndarray, centre_terms: np.ndarray
    ) -> np.ndarray:
        sq_dists = centre_terms @ self._columns[:, chunk]
        min_sq_dists = sq_dists.min(axis=0)
        is_candidate = sq_dists <= min_sq_dists + 1e-12 * (
            self._norms[chunk] + np.abs(min_sq_dists)
        )
        labels = is_candidate.argmax(axis=0)
        if np.count_nonzero(is_candidate) > len(labels):
            is_tied = is_candidate.sum(axis=0) > 1
            labels[is_tied] = nearest_centre(self._matrix[chunk][is_tied], centres)
        return labels


class Screen:
    """Single-precision bounds on the squared distances between two blocks."""

    def __init__(self, left: np.ndarray, right: np.ndarray) -> None:
        left, right = _recentre(left, right)
        self._unit = max(np.abs(left).max(), np.abs(right).max()) or 1.0
        left = left / self._unit
        right = right / self._unit
        self._error = 2 * (left.shape[1] + 8) * float(np.finfo(np.float32).eps)
        self._left_norms = squared_norms(left)
        # Append the norms as two extra components so one matrix product gives the lower bound.
        shrink_factor = 1 - self._error
        underflow_margin = 1e-30
        left_terms = [
            left,
            shrink_factor * self._left_norms - underflow_margin,
            np.ones(len(left)),
        ]
        right_terms = [
            -2 * right,
            np.ones(len(right)),
            shrink_factor * squared_norms(right),
        ]
        self._left = np.column_stack(left_terms).astype(np.float32)
        self._right = np.column_stack(right_terms).astype(np.float32).T.copy()

    def within(
        self,
        radii: np.ndarray | float,
        k: int | None = None,
        blocks: Iterable[tuple[np.ndarray, slice]] | None = None,
    ) -> Iterator[Pairs]:
        """Yield batches of candidate pairs, including every pair within its left row's radius.

        If ``k`` is set, pairs that cannot be among a left row's ``k`` nearest may be pruned.
        ``blocks`` restricts the search to the given (left row indices, right row slice) tuples.
        """
        limits = _round_up_to_float32(
            np.broadcast_to(np.square(radii / self._unit), len(self._left))
        )
        if blocks is None:
            blocks = [(np.arange(len(self._left)), slice(0, self._right.shape[1]))]
        buffer, n_buffered = [], 0
        for rows, columns in blocks:
            for chunk in iter_chunk_slices(len(rows), columns.stop - columns.start):
                buffer.append(self._hits(rows[chunk], columns, limits, k))
                if (n_buffered := n_buffered + len(buffer[-1][0])) >= _PAIRS_PER_BATCH:
                    yield tuple(map(np.concatenate, zip(*buffer)))
                    buffer, n_buffered = [], 0
        if buffer:
            yield tuple(map(np.concatenate, zip(*buffer)))

    def _hits(
        self, rows: np.ndarray, columns: slice, limits: np.ndarray, k: int | None
    ) -> Pairs:
        lower_bounds = self._left.take(rows, axis=0) @ self._right[:, columns]
        is_candidate = lower_bounds <= limits.take(rows, axis=0)
        if k is not None and np.count_nonzero(is_candidate) > 4 * k * len(lower_bounds):
            # An upper bound on the k-th nearest distance from this block also prunes later blocks.
            upper_bounds = _round_up_to_float32(
                self._kth_upper_bound(rows, lower_bounds, k)
            )
            limits[rows] = np.minimum(limits[rows], upper_bounds)
            is_candidate &= lower_bounds <= upper_bounds
        row_indices, column_indices = _nonzero_indices(is_candidate)
        return rows[row_indices], column_indices + columns.start

    def _kth_upper_bound(
        self, rows: np.ndarray, lower_bounds: np.ndarray, k: int
    ) -> np.ndarray:
        if lower_bounds.shape[1] < k:
            return np.full(len(lower_bounds), np.inf)
        kth = np.maximum(
            np.partition(lower_bounds, k - 1, axis=1)[:, k - 1].astype(float), 0
        )
        return kth + 8 * self._error * (self._left_norms[rows] + kth) + 1e-29


def top_k_per_row(
    rows: np.ndarray, order: np.ndarray, k: np.ndarray | int
) -> np.ndarray:
    """Return the first ``k`` indices in ``order`` for each row id. ``order`` must sort ``rows``."""
    sorted_rows = rows[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_rows, sorted_rows) < k]


def _recentre(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centre both blocks on the approximate median of ``right``, as error grows with the norm."""
    origin = approximate_median(right)
    return left - origin, right - origin


def _round_up_to_float32(limits: np.ndarray) -> np.ndarray:
    return (np.minimum(limits, 1e30) * (1 + 1e-6)).astype(np.float32)[:, None]


def _nonzero_indices(mask: np.ndarray) -> Pairs:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])
