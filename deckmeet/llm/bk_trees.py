"""Vectorized BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), batched in flat arrays.

Each tree is a contiguous range of distinct points, root first. Every other point is linked to its parent by an
*edge*, encoded as ``65 * parent + distance``. A parent has at most one child at each Hamming distance.
"""

from collections.abc import Iterator

import numpy as np

from deckmeet.llm.arrays import concat_ranges, slice_by_budget

_NUM_DISTANCES = 65
# Budget for the (query, node) pairs that a search holds in memory at once.
_MAX_FRONTIER_SIZE = 1 << 19


def build_trees(points: np.ndarray, tree_sizes: np.ndarray) -> np.ndarray:
    """Build trees of the given sizes and return each point's parent edge, using tree-local indices (0 for roots)."""
    roots = np.repeat(np.cumsum(tree_sizes) - tree_sizes, tree_sizes)
    edges = roots * _NUM_DISTANCES
    pending = np.flatnonzero(roots != np.arange(len(points)))
    parents = roots[pending]
    while len(pending):
        edges[pending] = parents * _NUM_DISTANCES + _hamming_distance(
            points[pending], points[parents]
        )
        _, first_indices, inverse = np.unique(
            edges[pending], return_index=True, return_inverse=True
        )
        children = pending[first_indices][inverse]
        pending, parents = pending[children != pending], children[children != pending]
    return edges - roots * _NUM_DISTANCES


def search(
    points: np.ndarray,
    edges: np.ndarray,
    tree_sizes: np.ndarray,
    queries: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each query's tree, given by ``tree_ids``, and yield query and point indices of matches within ``radius``.

    By the triangle inequality, only edges within ``radius`` of the query's distance to a node can lead to a match.
    """
    roots = np.cumsum(tree_sizes) - tree_sizes
    edges = edges + np.repeat(roots, tree_sizes) * _NUM_DISTANCES
    children = np.argsort(edges)
    edges = edges[children]
    for chunk in slice_by_budget(tree_sizes[tree_ids], _MAX_FRONTIER_SIZE):
        query_ids = np.arange(chunk.start, chunk.stop)
        nodes = roots[tree_ids[chunk]]
        while len(nodes):
            distances = _hamming_distance(queries[query_ids], points[nodes])
            yield query_ids[distances <= radius], nodes[distances <= radius]
            starts = np.searchsorted(
                edges, nodes * _NUM_DISTANCES + np.maximum(distances - radius, 1)
            )
            stops = np.searchsorted(
                edges,
                nodes * _NUM_DISTANCES
                + np.minimum(distances + radius + 1, _NUM_DISTANCES),
            )
            query_ids = np.repeat(query_ids, stops - starts)
            nodes = children[concat_ranges(starts, stops - starts)]


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)
