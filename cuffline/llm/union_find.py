"""Connected components of the edges within a single task."""

import numpy as np
import pyarrow as pa


class UnionFind:
    """Disjoint sets over `range(size)`. The root of each component is its smallest element."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self.roots[left], self.roots[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def stars(self, node_ids: np.ndarray) -> pa.Table:
        """Return one edge from each non-root node to its root, labeled with `node_ids`."""
        is_non_root = self.roots != np.arange(len(self.roots))
        return pa.table(
            {"node": node_ids[is_non_root], "parent": node_ids[self.roots[is_non_root]]}
        )
