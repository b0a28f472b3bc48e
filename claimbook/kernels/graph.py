"""Connected components of the graph edges within a single task."""

import numpy as np


def least_connected(node_count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node in ``range(node_count)`` with the smallest node ID in its connected component."""
    parent = np.arange(node_count)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[left] != parent[right]
        left = parent[left[is_unmerged]]
        right = parent[right[is_unmerged]]
    return parent
