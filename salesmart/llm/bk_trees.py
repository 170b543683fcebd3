"""BK-trees over 64-bit fingerprints, built and searched one level at a time for all trees in a shard.

A node has at most one child per Hamming distance, and that child's entire subtree lies at this
distance from the node. By the triangle inequality, a search only needs to follow edges whose
distance is within the radius of the query's distance to the node.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from salesmart.llm.arrays import concat_ranges, is_run_start

FINGERPRINT_BITS = 64
MAX_FRONTIER = 100_000


class BKForest(NamedTuple):
    """One BK-tree per bucket. Nodes are sorted by bucket, and a bucket's first node is its root.

    ``edges`` holds ``parent * (FINGERPRINT_BITS + 1) + distance`` in ascending order, and ``children``
    holds each edge's child node.
    """

    buckets: np.ndarray
    fingerprints: np.ndarray
    edges: np.ndarray
    children: np.ndarray


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits."""
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_forest(buckets: np.ndarray, fingerprints: np.ndarray) -> BKForest:
    """Build a BK-tree for each bucket with more than one fingerprint."""
    order = np.lexsort((fingerprints, buckets))
    is_bucket_start = is_run_start(buckets[order])
    order = order[~(is_bucket_start & np.roll(is_bucket_start, -1))]
    buckets = buckets[order]
    fingerprints = fingerprints[order]
    pending = np.flatnonzero(~is_run_start(buckets))
    parents = np.searchsorted(buckets, buckets[pending])
    edge_to = np.full(len(buckets), -1)
    while len(pending):
        edge_keys = parents * (FINGERPRINT_BITS + 1) + hamming_distance(
            fingerprints[pending], fingerprints[parents]
        )
        edges, first_indices, inverse_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        edge_to[pending[first_indices]] = edges
        parents = pending[first_indices][inverse_indices]
        pending, parents = pending[pending != parents], parents[pending != parents]
    children = np.argsort(edge_to)[np.count_nonzero(edge_to < 0) :]
    return BKForest(buckets, fingerprints, edge_to[children], children)


def search(
    forest: BKForest, buckets: np.ndarray, fingerprints: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query indices, node indices) for matches within ``radius`` in the same bucket."""
    queries = np.flatnonzero(np.isin(buckets, forest.buckets))
    frontiers = [(queries, np.searchsorted(forest.buckets, buckets[queries]))]
    while frontiers:
        queries, nodes = frontiers.pop()
        distances = hamming_distance(fingerprints[queries], forest.fingerprints[nodes])
        yield queries[distances <= radius], nodes[distances <= radius]
        edge_starts = np.searchsorted(
            forest.edges,
            nodes * (FINGERPRINT_BITS + 1) + np.maximum(distances - radius, 0),
        )
        edge_ends = np.searchsorted(
            forest.edges,
            nodes * (FINGERPRINT_BITS + 1)
            + np.minimum(distances + radius, FINGERPRINT_BITS),
            "right",
        )
        queries = np.repeat(queries, edge_ends - edge_starts)
        nodes = forest.children[concat_ranges(edge_starts, edge_ends - edge_starts)]
        for start in range(0, len(queries), MAX_FRONTIER):
            frontiers.append(
                (
                    queries[start : start + MAX_FRONTIER],
                    nodes[start : start + MAX_FRONTIER],
                )
            )
