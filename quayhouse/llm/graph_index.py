"""Per-shard Vamana graph index (Subramanya et al., "DiskANN", 2019), built and searched in batches.

The graph is built on vectors inverted in the unit sphere, x / |x|^2. This clusters the high-norm vectors, which
dominate inner product search (Zhou et al., "Mobius Transformation for Fast Inner Product Search on Graph", 2019).
A graph is stored as a matrix with one adjacency list per row, padded with -1.
"""

from dataclasses import dataclass

import numpy as np

# Searches start from the first nodes, which are the vectors with the largest norms.
NUM_ENTRY_POINTS = 16

_BATCH_SIZE = 256

# The first nodes a search expands, which are far from the query, are also used as neighbour candidates.
_SEARCH_PATH_LENGTH = 8


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Each node keeps `degree` of its `build_beam` candidate neighbours and is pruned again once it exceeds `degree`
    by half. An edge is dropped if a selected neighbour is closer to its target by a factor of `relaxation`.
    """

    degree: int = 32
    build_beam: int = 64
    relaxation: float = 1.2


def beam_search(
    points: np.ndarray,
    bias: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per query, the top `beam_width` nodes found by dot(query, point) + bias, and the first nodes expanded.

    Each step expands the best unexpanded node in each query's beam, until none remain.
    """
    active_queries = np.arange(len(queries))
    visited = np.zeros((len(queries), len(graph) + 1), bool)
    visited[:, -1] = True
    beam = np.full((len(queries), beam_width), -1, np.int32)
    scores = np.full(beam.shape, -np.inf, points.dtype)
    unexpanded = np.zeros(beam.shape, bool)
    search_path = []
    candidates = np.tile(
        np.arange(min(NUM_ENTRY_POINTS, len(graph)), dtype=np.int32), (len(queries), 1)
    )
    while len(active_queries):
        unvisited = ~visited[active_queries[:, None], candidates]
        query_indices = np.repeat(active_queries, unvisited.sum(axis=1))
        nodes = candidates[unvisited]
        visited[query_indices, nodes] = True
        candidate_scores = np.full(candidates.shape, -np.inf, points.dtype)
        candidate_scores[unvisited] = (
            np.einsum(
                "ij,ij->i",
                queries.take(query_indices, axis=0),
                points.take(nodes, axis=0),
            )
            + bias[nodes]
        )

        merged_scores = np.hstack([scores[active_queries], candidate_scores])
        top_indices = (
            np.argpartition(-merged_scores, beam_width - 1, axis=1)[:, :beam_width]
            + np.arange(len(active_queries))[:, None] * merged_scores.shape[1]
        )
        scores[active_queries] = merged_scores.take(top_indices)
        beam[active_queries] = np.hstack(
            [beam[active_queries], np.where(unvisited, candidates, -1)]
        ).take(top_indices)
        unexpanded[active_queries] = np.hstack(
            [unexpanded[active_queries], unvisited]
        ).take(top_indices)

        active_queries = active_queries[unexpanded[active_queries].any(axis=1)]
        next_slots = np.where(
            unexpanded[active_queries], scores[active_queries], -np.inf
        ).argmax(axis=1)
        unexpanded[active_queries, next_slots] = False
        candidates = graph[beam[active_queries, next_slots]]
        if len(search_path) < _SEARCH_PATH_LENGTH:
            search_path.append(np.full(len(queries), -1, np.int32))
            search_path[-1][active_queries] = beam[active_queries, next_slots]
    return beam, np.column_stack(search_path)


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select up to `degree` directionally diverse neighbours per node from its `candidates`, nearest first.

    The strict pass runs first so that long edges are selected before the relaxed pass fills the list with short ones.
    """
    offsets = points[candidates] - points[nodes, None]
    sq_dists = np.einsum("ijk,ijk->ij", offsets, offsets)
    sq_dists[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    rows = np.arange(len(nodes))[:, None]
    order = np.argsort(sq_dists, axis=1, kind="stable")
    candidates = candidates[rows, order]
    offsets = offsets[rows, order]
    sq_dists = sq_dists[rows, order]
    pairwise_sq_dists = (
        sq_dists[:, :, None]
        + sq_dists[:, None, :]
        - 2 * (offsets @ offsets.transpose(0, 2, 1))
    )

    selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(nodes), config.degree)
    sq_dists_to_selected = np.full(candidates.shape, np.inf, sq_dists.dtype)
    for factor in (1, config.relaxation**2):
        for column in range(candidates.shape[1]):
            not_occluded = (
                factor * sq_dists_to_selected[:, column] > sq_dists[:, column]
            )
            update_rows = np.flatnonzero(
                (free_slots > 0) & ~selected[:, column] & not_occluded
            )
            selected[update_rows, column] = True
            free_slots[update_rows] -= 1
            sq_dists_to_selected[update_rows] = np.minimum(
                sq_dists_to_selected[update_rows],
                pairwise_sq_dists[update_rows, column],
            )
    neighbours = np.full((len(nodes), config.degree), -1, np.int32)
    neighbours[np.nonzero(selected)[0], np.cumsum(selected, axis=1)[selected] - 1] = (
        candidates[selected]
    )
    return neighbours


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, new_nodes: np.ndarray, config: GraphConfig
) -> None:
    """Add each new node to its neighbours' adjacency lists in place, pruning any lists that overflow."""
    sources = np.repeat(new_nodes, graph.shape[1])
    targets = graph[new_nodes].ravel()
    order = np.argsort(targets, kind="stable")[np.count_nonzero(targets < 0) :]
    unique_targets, first_indices, target_rows = np.unique(
        targets[order], return_index=True, return_inverse=True
    )
    slots = (
        np.count_nonzero(graph[unique_targets] >= 0, axis=1)[target_rows]
        + np.arange(len(order))
        - first_indices[target_rows]
    )
    adjacency_lists = np.pad(
        graph[unique_targets], [(0, 0), (0, config.degree // 2 + 1)], constant_values=-1
    )
    in_bounds = slots < adjacency_lists.shape[1]
    adjacency_lists[target_rows[in_bounds], slots[in_bounds]] = sources[order][
        in_bounds
    ]
    graph[unique_targets] = adjacency_lists[:, : graph.shape[1]]
    overflow_rows = np.flatnonzero(adjacency_lists[:, graph.shape[1]] >= 0)
    for start in range(0, len(overflow_rows), _BATCH_SIZE):
        batch = overflow_rows[start : start + _BATCH_SIZE]
        graph[unique_targets[batch]] = -1
        graph[unique_targets[batch], : config.degree] = robust_prune(
            points, unique_targets[batch], adjacency_lists[batch], config
        )


def scale_to_unit_ball(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale vectors into the unit ball, globally or independently along `axis`, and cast to float32 without overflow."""
    return (
        vectors
        / np.abs(vectors).max(axis=axis, keepdims=True)
        / vectors.shape[1] ** 0.5
    ).astype(np.float32)


def insertion_order(vectors: np.ndarray) -> np.ndarray:
    """Return indices that sort vectors by descending norm, breaking near-ties with a seeded shuffle."""
    norms = np.linalg.norm(scale_to_unit_ball(vectors), axis=1)
    return np.lexsort(
        [
            np.random.default_rng(0).permutation(len(vectors)),
            -np.round(norms / norms.max(), 2),
        ]
    )


def build_graph(vectors: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Build the graph from distinct vectors already sorted by `insertion_order`.

    Each node also links to the next, so every node stays reachable regardless of pruning.
    """
    scaled = scale_to_unit_ball(vectors)
    points = scaled / np.maximum(np.einsum("ij,ij->i", scaled, scaled), 1e-12)[:, None]
    points -= np.median(points, axis=0)
    bias = -np.einsum("ij,ij->i", points, points) / 2
    graph = np.full((len(points), config.degree * 3 // 2), -1, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        new_nodes = np.arange(
            num_inserted,
            min(num_inserted + min(num_inserted // 4 + 1, _BATCH_SIZE), len(points)),
        )
        candidates = np.hstack(
            beam_search(
                points, bias, graph[:num_inserted], points[new_nodes], config.build_beam
            )
        )
        graph[new_nodes, : config.degree] = robust_prune(
            points, new_nodes, candidates, config
        )
        _add_reverse_edges(points, graph, new_nodes, config)
        num_inserted += len(new_nodes)
    return np.column_stack([graph, np.roll(np.arange(len(points), dtype=np.int32), -1)])


def search_graph(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's final beam nodes and their inner products, accumulated in dimension order as float64."""
    points = scale_to_unit_ball(vectors)
    bias = np.zeros(len(vectors), np.float32)
    batches = np.array_split(
        scale_to_unit_ball(queries, axis=1), -(-len(queries) // _BATCH_SIZE)
    )
    nodes = np.vstack(
        [beam_search(points, bias, graph, batch, beam_width)[0] for batch in batches]
    )
    scores = np.zeros(nodes.shape)
    for query_components, vector_components in zip(
        queries.T, np.ascontiguousarray(vectors.T)
    ):
        scores += query_components[:, None] * vector_components[nodes]
    return nodes, scores
