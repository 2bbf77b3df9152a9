"""Vectorized Burkhard-Keller (BK) trees for Hamming distance, built and searched breadth-first."""

from collections.abc import Iterator

import numpy as np

from cuffline.llm import arrays

# Distances range from 0 to 64, so an edge key is `parent * _MAX_CHILDREN + distance`.
_MAX_CHILDREN = 65


class BKForest:
    """A forest of BK-trees over 64-bit `values`, with one tree per distinct id in `tree_ids`.

    `tree_ids` must be sorted ascending. Node `i` holds `values[i]`. The subtree under a node's edge
    `d` contains all of that node's descendants at a Hamming distance of exactly `d` from it.
    """

    def __init__(self, values: np.ndarray, tree_ids: np.ndarray) -> None:
        self._values = values
        self._roots, sizes = arrays.find_runs(tree_ids)
        self._trees = tree_ids[self._roots]
        edges = [np.empty((2, 0), np.int64)]
        nodes = np.arange(len(values))
        parents = np.repeat(self._roots, sizes)
        while (is_pending := nodes != parents).any():
            nodes = nodes[is_pending]
            parents = parents[is_pending]
            keys = parents * _MAX_CHILDREN + np.bitwise_count(
                values[nodes] ^ values[parents]
            )
            edge_keys, first_idx, edge_idx = np.unique(
                keys, return_index=True, return_inverse=True
            )
            edges.append(np.stack([edge_keys, nodes[first_idx]]))
            parents = nodes[first_idx][edge_idx]
        edge_keys, children = np.concatenate(edges, axis=1)
        order = np.argsort(edge_keys)
        self._edges = edge_keys[order]
        self._children = children[order]

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query indices, node indices) of matches within `radius`, one level at a time.

        Each query searches only its own tree. By the triangle inequality, a query at distance `d`
        from a node can prune all edges whose distance differs from `d` by more than `radius`.
        """
        query_idx = np.flatnonzero(np.isin(tree_ids, self._trees))
        nodes = self._roots[np.searchsorted(self._trees, tree_ids[query_idx])]
        while len(query_idx):
            distances = np.bitwise_count(
                queries[query_idx] ^ self._values[nodes]
            ).astype(np.int64)
            is_match = distances <= radius
            yield query_idx[is_match], nodes[is_match]
            start_keys = nodes * _MAX_CHILDREN + np.maximum(distances - radius, 0)
            stop_keys = nodes * _MAX_CHILDREN + np.minimum(
                distances + radius + 1, _MAX_CHILDREN
            )
            starts = np.searchsorted(self._edges, start_keys)
            counts = np.searchsorted(self._edges, stop_keys) - starts
            query_idx = np.repeat(query_idx, counts)
            nodes = self._children[arrays.concat_ranges(starts, counts)]
