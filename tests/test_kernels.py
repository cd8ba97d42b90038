"""Properties of the NumPy routines that run inside tasks."""

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from nichemap.kernels.distances import (
    NearestCentreSearch,
    Screen,
    pairwise_distances,
    nearest_centre,
    paired_squares,
)
from nichemap.kernels.forest import union_edges
from nichemap.kernels.lloyd import init_centres
from nichemap.kernels.pivots import nearest_pivot, find_candidate_partitions
from tests import brute_force as brute

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)


@st.composite
def lattices(draw):
    """Points with many ties and copies, at any scale and far from the origin."""
    rng = np.random.default_rng(draw(st.integers(0, 10_000)))
    grid = rng.integers(
        4, size=(draw(st.integers(1, 40)), draw(st.integers(1, 6)))
    ).astype(float)
    grid[0] *= draw(st.sampled_from([1, 2**20]))
    return (grid + draw(st.sampled_from([0, 2**24]))) * 2.0 ** draw(
        st.integers(-80, 80)
    )


@deterministic_settings
@given(lattices(), st.integers(1, 5))
def test_screening_never_loses_a_pair(matrix, k):
    gaps = brute.distances(matrix)
    screen = Screen(matrix, matrix)
    kth = np.sort(gaps, axis=1)[:, min(k, len(matrix)) - 1]
    wanted = set(map(tuple, np.argwhere(gaps <= kth[:, None])))
    blocks = [
        (np.arange(len(matrix)), slice(n, n + 7)) for n in range(0, len(matrix), 7)
    ]
    for batches in (
        screen.within(kth),
        screen.within(np.inf, k),
        screen.within(kth, k, blocks),
    ):
        assert wanted <= {
            pair for rows, columns in batches for pair in zip(rows, columns)
        }


@deterministic_settings
@given(lattices())
def test_products_agree_with_subtraction(matrix):
    gaps = brute.distances(matrix, matrix[::3])
    assert pairwise_distances(matrix, matrix[::3]) == pytest.approx(
        gaps, rel=1e-9, abs=0
    )
    assert list(nearest_centre(matrix, matrix[::3])) == list(gaps.argmin(axis=1))


@deterministic_settings
@given(lattices())
def test_of_two_close_points_one_visits_the_other(matrix):
    gaps = brute.distances(matrix)
    pivots = matrix[::4]
    radius = np.median(gaps)
    homes = nearest_pivot(matrix, pivots)
    own_parts, rows, parts = find_candidate_partitions(matrix, pivots, radius / 2)
    visits = set(zip(rows, parts))
    assert list(own_parts) == list(homes)
    for a, b in np.argwhere(gaps <= radius):
        assert (b, homes[a]) in visits or (a, homes[b]) in visits


@deterministic_settings
@given(lattices(), st.integers(1, 12))
def test_every_starting_centre_has_a_row(matrix, k):
    centres = init_centres(matrix, np.ones(len(matrix)), k, np.random.default_rng(0))
    assert len(set(nearest_centre(matrix, centres))) == min(
        k, len(np.unique(matrix, axis=0))
    )


@deterministic_settings
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
def test_roots_are_the_smallest_connected_nodes(edges):
    roots = np.arange(30)
    linked = np.eye(30, dtype=bool)
    for a, b in edges:
        linked[a, b] = linked[b, a] = True
    union_edges(roots, *np.array(edges).T)
    assert list(roots) == list(np.linalg.matrix_power(linked, 30).argmax(axis=1))


def test_a_pair_has_one_distance_wherever_it_stands():
    matrix = np.random.default_rng(0).normal(size=(9, 50))
    widths = (10, 30, 50)
    for other in range(1, 9):
        alone = paired_squares(
            matrix, matrix, (np.array([0]), np.array([other])), widths
        )
        many = paired_squares(
            matrix, matrix, (np.full(3001, other), np.full(3001, 0)), widths
        )
        assert np.all(many == alone)


@deterministic_settings
@given(lattices(), st.integers(1, 8))
def test_prepared_rows_find_the_nearest_centre_and_the_lowest_on_ties(matrix, k):
    search = NearestCentreSearch(matrix)
    for centres in (matrix[:k], matrix[-k:]):
        squares = np.square(matrix[:, None] - centres).sum(axis=2)
        assert list(search.nearest(centres)) == list(squares.argmin(axis=1))
