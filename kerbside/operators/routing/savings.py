"""Merge a bounded set of stop chains into length-limited tours with the Clarke-Wright savings algorithm (1964).

Chain ``c`` has endpoints ``2c`` and ``2c + 1``. A tour is represented by the entry endpoint of each of its chains.
"""

from collections.abc import Iterator

import numpy as np

PAIRS_PER_BATCH = 2048


def join_chains(
    distance_matrix: np.ndarray,
    depot_distances: np.ndarray,
    chain_lengths: np.ndarray,
    max_length_m: int,
) -> list[list[int]]:
    """Greedily link open endpoints in descending order of savings, keeping merged tours within ``max_length_m``.

    ``distance_matrix`` and ``depot_distances`` are indexed by endpoint, ``chain_lengths`` by chain. All are in metres.
    """
    endpoints = np.arange(len(depot_distances))
    # Per endpoint, track the endpoint it links to and, while unlinked, its tour's opposite endpoint and length.
    links = np.full(len(endpoints), -1)
    opposite_end = endpoints ^ 1
    tour_lengths = (
        depot_distances + depot_distances[opposite_end] + np.repeat(chain_lengths, 2)
    )
    # Both endpoints of a closed chain have the same savings. Only the first is used in candidate pairs; once
    # linked, it resolves to the second.
    is_loop = np.repeat(
        (distance_matrix[::2] == distance_matrix[1::2]).all(axis=1)
        & (depot_distances[::2] == depot_distances[1::2]),
        2,
    )
    resolved_endpoints = endpoints.copy()

    for first, second, savings in _iter_pairs_by_savings(
        endpoints[~is_loop | (endpoints % 2 == 0)], distance_matrix, depot_distances
    ):
        while len(first):
            a = resolved_endpoints[first]
            b = resolved_endpoints[second]
            merged_lengths = tour_lengths[a] + tour_lengths[b] - savings
            [feasible] = np.nonzero(
                (links[a] < 0)
                & (links[b] < 0)
                & (opposite_end[a] != b)
                & (merged_lengths <= max_length_m)
            )
            if len(feasible):
                a = a[feasible[0]]
                b = b[feasible[0]]
                total_length = merged_lengths[feasible[0]]
                head, tail = opposite_end[a], opposite_end[b]
                links[a], links[b] = b, a
                opposite_end[head], opposite_end[tail] = tail, head
                tour_lengths[head] = tour_lengths[tail] = total_length
                resolved_endpoints[a], resolved_endpoints[b] = (
                    a | is_loop[a],
                    b | is_loop[b],
                )
            remaining = feasible[1:]
            first = first[remaining]
            second = second[remaining]
            savings = savings[remaining]
    return [
        _traverse_links(links, int(endpoint))
        for endpoint in endpoints[(links < 0) & (endpoints < opposite_end)]
    ]


def _iter_pairs_by_savings(
    endpoints: np.ndarray, distance_matrix: np.ndarray, depot_distances: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of endpoint pairs and their savings in descending order, skipping negative savings."""
    savings = (
        depot_distances[endpoints, None]
        + depot_distances[endpoints]
        - distance_matrix[endpoints].take(endpoints, axis=1)
    )
    candidate_indices = np.flatnonzero(np.triu(savings >= 0, 1))
    # Pack each pair's saving and index into one integer key for a fast sort with deterministic tie-breaking.
    sorted_keys = np.sort(
        candidate_indices - savings.take(candidate_indices) * savings.size
    )
    for start in range(0, len(sorted_keys), PAIRS_PER_BATCH):
        negated_savings, pair_indices = np.divmod(
            sorted_keys[start : start + PAIRS_PER_BATCH], savings.size
        )
        yield endpoints[pair_indices // len(endpoints)], endpoints[
            pair_indices % len(endpoints)
        ], -negated_savings


def _traverse_links(links: np.ndarray, entry: int) -> list[int]:
    entries = []
    while entry >= 0:
        entries.append(entry)
        entry = int(links[entry ^ 1])
    return entries
