"""In-memory connected components for the edges within a single task."""

from __future__ import annotations

import numpy as np


def label_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the lowest node ID in their component, given edges ``(src, dst)``."""
    root = np.arange(num_nodes)
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root[root], root):
            root = root[root]
    return root
