"""Task-local union-find, which lets a task emit one edge per node regardless of graph density."""

from __future__ import annotations

import numpy as np


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each ``left``, ``right`` pair and return the updated ``roots`` (minimum node of each node's set)."""
    while True:
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        if not is_disjoint.any():
            return roots
        left = left[is_disjoint]
        right = right[is_disjoint]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
