"""Directed proximity graph with robust pruning over one shard's unit vectors (Subramanya et al. 2019).

The graph is stored as a matrix with one adjacency list per row. Unused slots are padded with the node's own index.
The metric is cosine distance, which equals half the squared Euclidean distance for unit vectors.
"""

from dataclasses import dataclass

import numpy as np

from kerbside.llm.ragged import run_start_mask, stable_argsort

ENTRY_NODES = 16
BATCH_NODES = 256

# Each beam entry packs the distance bits, node index and expanded flag into one sortable integer.
EXPANDED_FLAG = 1
EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class GraphConfig:
    """Graph build parameters. Pruning keeps up to ``degree`` edges per node; reverse edges may double that."""

    degree: int = 24
    build_beam: int = 64
    relaxation: float = 1.2


def build_graph(vectors: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Build the graph by inserting vectors in batches of increasing size. The input order should be random."""
    graph = np.repeat(
        np.arange(len(vectors), dtype=np.int32)[:, None], 2 * config.degree, axis=1
    )
    n_inserted = 1
    while n_inserted < len(vectors):
        nodes = np.arange(
            n_inserted, min(n_inserted + min(n_inserted, BATCH_NODES), len(vectors))
        )
        entry_nodes = np.arange(min(n_inserted, ENTRY_NODES))
        candidates = beam_search(
            vectors, graph, entry_nodes, vectors[nodes], config.build_beam
        )
        neighbours = robust_prune(
            vectors, nodes, np.where(candidates < 0, nodes[:, None], candidates), config
        )
        graph[nodes, : config.degree] = neighbours
        _add_edges(
            vectors, graph, neighbours.ravel(), np.repeat(nodes, config.degree), config
        )
        n_inserted += len(nodes)
    return graph


def find_entry_nodes(graph: np.ndarray) -> np.ndarray:
    """Return search entry points: the first nodes, which have long-range edges, and any unreachable from them."""
    is_seed = np.arange(len(graph)) < ENTRY_NODES
    visited = is_seed.copy()
    frontier = np.flatnonzero(is_seed)
    while len(frontier):
        neighbours = graph[frontier]
        frontier = np.unique(neighbours[~visited[neighbours]])
        visited[frontier] = True
    return np.flatnonzero(is_seed | ~visited)


def beam_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_nodes: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Return the ``beam_width`` nearest nodes found for each query, sorted by distance and padded with -1.

    The search is vectorised across queries. Each iteration expands the nearest unexpanded node in every beam.
    """
    beam = np.full((len(queries), beam_width), EMPTY_SLOT)
    visited = np.zeros((len(queries), len(vectors)), dtype=bool)
    active = np.arange(len(queries))
    candidates = np.tile(entry_nodes, (len(queries), 1))
    while len(active):
        row, column = np.nonzero(~visited[active[:, None], candidates])
        query, node = active[row], candidates[row, column]
        visited[query, node] = True
        distance = np.maximum(
            1
            - np.einsum(
                "ij,ij->i", vectors.take(node, axis=0), queries.take(query, axis=0)
            ),
            0,
        )
        new_entries = np.full(candidates.shape, EMPTY_SLOT)
        new_entries[row, column] = (
            distance.view(np.int32).astype(np.int64) << 32 | node << 1
        )
        beam[active] = top_entries = np.sort(
            np.hstack([beam[active], new_entries]), axis=1
        )[:, :beam_width]

        slot = (top_entries & EXPANDED_FLAG).argmin(axis=1)
        has_unexpanded = beam[active, slot] & EXPANDED_FLAG == 0
        active = active[has_unexpanded]
        slot = slot[has_unexpanded]
        beam[active, slot] |= EXPANDED_FLAG
        candidates = graph[(beam[active, slot] & 0xFFFFFFFF) >> 1]
    return np.where(beam == EMPTY_SLOT, -1, (beam & 0xFFFFFFFF) >> 1)


def robust_prune(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each node's neighbours from its row of candidates, nearest first.

    A candidate is skipped if it is closer to a selected neighbour than to the node. Remaining slots are filled with
    skipped candidates within a factor of ``relaxation``. This keeps a dense cluster from using up all the edges.
    """
    rows = np.arange(len(nodes))
    distances = np.maximum(
        1 - np.einsum("ncd,nd->nc", vectors[candidates], vectors[nodes]), 1e-7
    )
    order = distances.argsort(axis=1, kind="stable")
    candidates = candidates[rows[:, None], order]
    distances = distances[rows[:, None], order]
    points = vectors[candidates]

    dist_to_selected = np.where(candidates == nodes[:, None], np.float32(0), np.inf)
    selected = np.empty((len(nodes), config.degree), dtype=np.int32)
    for slot in range(config.degree):
        priority = (dist_to_selected > distances).astype(np.int8) + (
            config.relaxation**2 * dist_to_selected > distances
        )
        best_idx = priority.argmax(axis=1)
        selected[:, slot] = np.where(
            priority[rows, best_idx] > 0, candidates[rows, best_idx], nodes
        )
        dist_to_selected = np.minimum(
            dist_to_selected, 1 - (points @ points[rows, best_idx, :, None])[:, :, 0]
        )
        dist_to_selected[rows, best_idx] = 0
    return selected


def _add_edges(
    vectors: np.ndarray,
    graph: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    config: GraphConfig,
) -> None:
    """Append edges to their source adjacency lists. On overflow, prune the list and append the remaining edges."""
    order = stable_argsort(sources)
    order = order[sources[order] != targets[order]]
    sources, targets = sources[order], targets[order]
    while len(sources):
        index = np.arange(len(sources))
        out_degrees = (graph[sources] != sources[:, None]).sum(axis=1)
        slots = (
            out_degrees + index - np.maximum.accumulate(index * run_start_mask(sources))
        )
        in_bounds = slots < graph.shape[1]
        graph[sources[in_bounds], slots[in_bounds]] = targets[in_bounds]
        sources = sources[~in_bounds]
        targets = targets[~in_bounds]
        overflow_nodes = np.unique(sources)
        for start in range(0, len(overflow_nodes), BATCH_NODES):
            nodes = overflow_nodes[start : start + BATCH_NODES]
            graph[nodes, : config.degree] = robust_prune(
                vectors, nodes, graph[nodes], config
            )
            graph[nodes, config.degree :] = nodes[:, None]
