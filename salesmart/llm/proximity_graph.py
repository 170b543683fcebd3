"""A flat proximity graph over one shard's unit vectors, built with robust pruning and searched greedily.

The method is from Subramanya et al., "DiskANN" (2019). Points are inserted and searched in batches, so
each search step is vectorized across queries. Adjacency lists are stored as the rows of an array,
padded with -1.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from salesmart.llm.arrays import lengths_to_offsets, concat_ranges, is_run_start

MAX_DEGREE = 24
BEAM_WIDTH = 32
ALPHA = 1.2
QUERY_BATCH_SIZE = 256
MAX_BLOCK_ELEMENTS = 1 << 20


def find_medoid(points: np.ndarray) -> int:
    """Return the index of the point nearest to the centroid, used as the entry point for every search."""
    return int(np.argmax(points @ points.mean(axis=0)))


def dot_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute ``left[i] @ right[j]`` for each index pair, in blocks to bound memory usage."""
    products = np.empty(len(left_indices), left.dtype)
    block_size = max(1, MAX_BLOCK_ELEMENTS // left.shape[1])
    for start in range(0, len(left_indices), block_size):
        block = slice(start, start + block_size)
        products[block] = np.einsum(
            "ij,ij->i",
            left.take(left_indices[block], axis=0),
            right.take(right_indices[block], axis=0),
        )
    return products


def to_padded_rows(rows: np.ndarray, values: np.ndarray, row_count: int) -> np.ndarray:
    """Group ``values`` by row index into a 2D array padded with -1. The input must be sorted by ``rows``."""
    counts = np.bincount(rows, minlength=row_count)
    padded = np.full((row_count, counts.max(initial=1)), -1)
    padded[rows, concat_ranges(np.zeros_like(counts), counts)] = values
    return padded


def build_graph(points: np.ndarray) -> np.ndarray:
    """Build the graph by inserting points in batches of increasing size. The points should be in random order.

    Each new point is linked to the pruned set of nodes on its search path. Reverse edges are then added,
    and neighbours that exceed ``MAX_DEGREE`` are pruned.
    """
    graph = np.full((len(points), MAX_DEGREE), -1)
    start = find_medoid(points)
    remaining = np.delete(np.arange(len(points)), start)
    while len(remaining):
        batch_size = min(len(points) - len(remaining), QUERY_BATCH_SIZE)
        batch = remaining[:batch_size]
        remaining = remaining[batch_size:]
        graph[batch] = robust_prune(
            points, batch, greedy_search(points, graph, start, points[batch])
        )
        sources, targets = _edges(graph[batch])
        order = np.argsort(targets, kind="stable")
        neighbours, rows = np.unique(targets[order], return_inverse=True)
        candidates = np.hstack(
            [
                graph[neighbours],
                to_padded_rows(rows, batch[sources[order]], len(neighbours)),
            ]
        )
        exceeds_degree = np.count_nonzero(candidates >= 0, axis=1) > MAX_DEGREE
        graph[neighbours] = -np.sort(-candidates)[:, :MAX_DEGREE]
        graph[neighbours[exceeds_degree]] = robust_prune(
            points, neighbours[exceeds_degree], candidates[exceeds_degree]
        )
    return graph


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Select up to ``MAX_DEGREE`` neighbours for each node.

    Repeatedly selects the nearest candidate and prunes those ``ALPHA`` times closer to it than to the node.
    """
    rows, columns = np.nonzero(candidates >= 0)
    distances = np.full(candidates.shape, np.inf, points.dtype)
    distances[rows, columns] = 1 - dot_products(
        points, nodes[rows], points, candidates[rows, columns]
    )
    neighbours = np.full((len(nodes), MAX_DEGREE), -1)
    all_rows = np.arange(len(nodes))
    for slot in range(MAX_DEGREE):
        nearest = distances.argmin(axis=1)
        neighbours[:, slot] = np.where(
            np.isfinite(distances[all_rows, nearest]), candidates[all_rows, nearest], -1
        )
        distances[all_rows, nearest] = np.inf
        is_candidate = np.isfinite(distances[rows, columns])
        rows = rows[is_candidate]
        columns = columns[is_candidate]
        distances_to_selected = 1 - dot_products(
            points, neighbours[rows, slot], points, candidates[rows, columns]
        )
        should_prune = ALPHA**2 * distances_to_selected < distances[rows, columns]
        distances[rows[should_prune], columns[should_prune]] = np.inf
    return neighbours


def greedy_search(
    points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray
) -> np.ndarray:
    """Run a beam search for each query and return the expanded nodes as padded rows.

    Each step expands the nearest unexpanded node among the query's ``BEAM_WIDTH`` best candidates.
    """
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, [start, -1]] = True
    beam = np.full((len(queries), 1), start)
    distances, is_unexpanded = 1 - queries @ points[start, :, None], np.ones(
        beam.shape, bool
    )
    active, path = np.arange(len(queries)), []
    while len(active):
        all_rows = np.arange(len(active))
        nearest = is_unexpanded.argmax(axis=1)
        is_unexpanded[all_rows, nearest] = False
        path.append(np.full(len(queries), -1))
        path[-1][active] = beam[all_rows, nearest]
        neighbours = graph[beam[all_rows, nearest]]
        is_unvisited = ~visited[active[:, None], neighbours]
        visited[active[:, None], neighbours] = True
        new_distances = np.full(neighbours.shape, np.inf, points.dtype)
        new_distances[is_unvisited] = 1 - dot_products(
            queries,
            active[np.nonzero(is_unvisited)[0]],
            points,
            neighbours[is_unvisited],
        )
        beam, distances, is_unexpanded = map(
            np.hstack,
            (
                [beam, neighbours],
                [distances, new_distances],
                [is_unexpanded, is_unvisited],
            ),
        )
        top_k = (
            all_rows[:, None],
            np.argsort(distances, axis=1, kind="stable")[:, :BEAM_WIDTH],
        )
        still_active = is_unexpanded[top_k].any(axis=1)
        beam, distances, is_unexpanded = (
            array[top_k][still_active] for array in (beam, distances, is_unexpanded)
        )
        active = active[still_active]
    return np.column_stack(path)


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    min_similarity: float,
    is_self_join: bool = False,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield unique (query, node) pairs with a dot product of at least ``min_similarity``, in batches of bounded size.

    Each query is seeded by a greedy search from the medoid, plus its own node in a self-join (where the queries
    are the points). The search then follows edges in both directions for as long as it finds nodes in range.
    """
    sources, targets = _edges(graph)
    undirected_edges = np.unique(
        np.concatenate(
            [sources * len(points) + targets, targets * len(points) + sources]
        )
    )
    degrees = np.bincount(undirected_edges // len(points), minlength=len(points))
    neighbours = undirected_edges % len(points)
    edge_offsets = lengths_to_offsets(degrees)
    start = find_medoid(points)
    for offset in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = queries[offset : offset + QUERY_BATCH_SIZE]
        reached, visited = np.zeros((2, len(batch), len(points)), bool)
        reached[_edges(greedy_search(points, graph, start, batch))] = True
        if is_self_join:
            np.fill_diagonal(reached[:, offset:], True)
        while (frontier := reached & ~visited).any():
            visited |= frontier
            rows, nodes = np.nonzero(frontier)
            in_range = dot_products(batch, rows, points, nodes) >= min_similarity
            rows, nodes = rows[in_range], nodes[in_range]
            yield rows + offset, nodes
            block_starts = np.flatnonzero(
                is_run_start(np.cumsum(degrees[nodes]) // MAX_BLOCK_ELEMENTS)
            )
            for begin, end in pairwise([*block_starts, len(nodes)]):
                counts = degrees[nodes[begin:end]]
                reached[
                    np.repeat(rows[begin:end], counts),
                    neighbours[concat_ranges(edge_offsets[nodes[begin:end]], counts)],
                ] = True


def _edges(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(adjacency >= 0)[0], adjacency[adjacency >= 0]
