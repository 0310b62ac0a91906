"""A hierarchical navigable small-world (HNSW) index for one shard, built and searched in batches.

Nodes are expected in random order, and each layer contains a prefix of the nodes in the layer
below. A layer is a matrix of neighbour ids padded with -1. Node 0 is every layer's entry point.
"""

import numpy as np

from ridetide.llm.kernels.blocks import positions_in_group

_BATCH_COMPONENTS = 2**14


def layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return the node count and maximum degree of each layer, bottom layer first."""
    shapes = [(n_nodes, 2 * degree)]
    while shapes[-1][0] >= 2 * degree:
        shapes.append((shapes[-1][0] // degree, degree))
    return shapes


def build(vectors: np.ndarray, degree: int, beam_width: int) -> list[np.ndarray]:
    """Build the index, linking each vector bidirectionally to up to ``degree`` diverse neighbours."""
    layers = [
        np.full(shape, -1, np.int32) for shape in layer_shapes(len(vectors), degree)
    ]
    n_inserted = 1
    while n_inserted < len(vectors):
        batch_size = min(
            n_inserted, _get_batch_size(vectors), len(vectors) - n_inserted
        )
        nodes = np.arange(n_inserted, n_inserted + batch_size, dtype=np.int32)
        candidates = np.zeros((batch_size, 1), np.int32)
        for links in reversed(layers):
            layer_nodes = nodes[nodes < len(links)]
            width = max(beam_width, degree) if len(layer_nodes) else 1
            candidates = _search_layer(
                vectors, links, vectors[nodes], candidates, width
            )
            if len(layer_nodes):
                _insert_nodes(
                    vectors, links, layer_nodes, candidates[: len(layer_nodes)], degree
                )
        n_inserted += batch_size
    return layers


def search(
    vectors: np.ndarray, layers: list, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return ``beam_width`` approximate neighbours per query, nearest first, padded with -1."""
    results = []
    for start in range(0, len(queries), _get_batch_size(vectors)):
        batch = queries[start : start + _get_batch_size(vectors)]
        candidates = np.zeros((len(batch), 1), np.int32)
        for links in reversed(layers):
            width = beam_width if links is layers[0] else links.shape[1]
            candidates = _search_layer(vectors, links, batch, candidates, width)
        results.append(candidates)
    return np.concatenate(results)


def squared_distances(
    vectors: np.ndarray, points: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    """Compute squared L2 distances from each point to the nodes in its row, or infinity for -1."""
    distances = np.full(nodes.shape, np.inf, vectors.dtype)
    is_valid = nodes >= 0
    differences = vectors.take(nodes[is_valid], 0)
    differences -= np.repeat(points, is_valid.sum(1), 0)
    distances[is_valid] = np.einsum("ij,ij->i", differences, differences)
    return distances


def _get_batch_size(vectors: np.ndarray) -> int:
    return int(np.clip(_BATCH_COMPONENTS // vectors.shape[1], 8, 256))


def _search_layer(vectors, links, queries, entry_points, beam_width: int) -> np.ndarray:
    """Search one layer best-first, expanding each query's nearest frontier node at every step."""
    candidates = np.full(
        (len(queries), max(beam_width, entry_points.shape[1])), -1, np.int32
    )
    candidates[:, : entry_points.shape[1]] = entry_points
    candidates, distances = _select_nearest(vectors, queries, candidates, beam_width)
    visited = np.zeros((len(queries), len(links) + 1), bool)
    np.put_along_axis(visited, candidates, True, 1)
    in_frontier = candidates >= 0
    while (rows := np.flatnonzero(in_frontier.any(1))).size:
        nearest = in_frontier[rows].argmax(1)
        in_frontier[rows, nearest] = False
        neighbours = links[candidates[rows, nearest]]
        neighbours[visited[rows[:, None], neighbours]] = -1
        visited[rows[:, None], neighbours] = True
        merged = np.hstack(
            [distances[rows], squared_distances(vectors, queries[rows], neighbours)]
        )
        order = np.argsort(merged, 1, kind="stable")[:, :beam_width]
        order += np.arange(len(rows))[:, None] * merged.shape[1]
        distances[rows] = merged.take(order)
        in_frontier[rows] = np.hstack([in_frontier[rows], neighbours >= 0]).take(order)
        candidates[rows] = np.hstack([candidates[rows], neighbours]).take(order)
    return candidates


def _select_nearest(vectors, points, nodes, k: int) -> tuple[np.ndarray, np.ndarray]:
    distances = squared_distances(vectors, points, nodes)
    order = np.argsort(distances, 1, kind="stable")[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(distances, order, 1)


def _insert_nodes(vectors, links, nodes, candidates, degree: int) -> None:
    """Link a batch of new nodes into a layer.

    The search cannot find nodes from the same batch, so earlier ones are added as candidates here.
    """
    earlier_nodes = np.where(nodes[None, :] < nodes[:, None], nodes[None, :], -1)
    neighbours = _select_diverse_neighbours(
        vectors,
        nodes,
        np.hstack([candidates, earlier_nodes]),
        candidates.shape[1],
        degree,
    )
    links[nodes, :degree] = neighbours

    sources = np.repeat(nodes, (neighbours >= 0).sum(1))
    targets = neighbours[neighbours >= 0]
    sources = sources[np.argsort(targets, kind="stable")]
    targets, counts = np.unique(targets, return_counts=True)
    reverse_links = np.full((len(targets), counts.max()), -1, np.int32)
    reverse_links[
        np.repeat(np.arange(len(targets)), counts), positions_in_group(counts)
    ] = sources
    max_degree = links.shape[1]
    merged = -np.sort(-np.hstack([links[targets], reverse_links]), 1)
    links[targets] = merged[:, :max_degree]
    overflows = merged[:, max_degree] >= 0
    links[targets[overflows]] = _select_diverse_neighbours(
        vectors, targets[overflows], merged[overflows], 2 * max_degree, max_degree
    )


def _select_diverse_neighbours(
    vectors, nodes, candidates, max_candidates: int, k: int
) -> np.ndarray:
    """Select candidates nearest first, pruning any closer to a selected neighbour than to the node.

    Pruned candidates backfill the remaining slots. Otherwise the near-duplicates of a vector would
    all link only to that vector, and since it cannot link back to them all, most would be
    unreachable.
    """
    candidates, distances = _select_nearest(
        vectors, vectors[nodes], candidates, max_candidates
    )
    remaining = candidates.copy()
    is_selected = np.zeros(candidates.shape, bool)
    for _ in range(k):
        rows = np.flatnonzero((remaining >= 0).any(1))
        nearest = (remaining[rows] >= 0).argmax(1)
        remaining[rows, nearest], is_selected[rows, nearest] = -1, True
        dist_to_selected = squared_distances(
            vectors, vectors[candidates[rows, nearest]], remaining[rows]
        )
        remaining[rows] = np.where(
            dist_to_selected < distances[rows], -1, remaining[rows]
        )
    return np.take_along_axis(
        candidates, np.argsort(~is_selected, 1, kind="stable")[:, :k], 1
    )
