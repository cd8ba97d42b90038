"""Union-find over arrays of edges."""

import numpy as np


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components connected by each edge, updating ``roots`` in place.

    On entry and on return, ``roots[i]`` is the smallest node in node ``i``'s connected component.
    """
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
