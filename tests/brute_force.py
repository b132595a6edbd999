"""Brute-force reference implementations of the more complex algorithms, independent of the library."""

import heapq
import math
from collections import defaultdict
from itertools import pairwise

import numpy as np

CENTER = (30.0444, 31.2357)
A, FLATTENING = 6378137.0, 1 / 298.257223563
E2 = FLATTENING * (2 - FLATTENING)


def haversine(a, b):
    """Return the great-circle distance in metres between two ``(lat, lon)`` points. Coordinates may be arrays."""
    dlat = np.radians(b[0] - a[0])
    dlon = np.radians(b[1] - a[1])
    h = (
        np.sin(dlat / 2) ** 2
        + np.cos(np.radians(a[0])) * np.cos(np.radians(b[0])) * np.sin(dlon / 2) ** 2
    )
    return 2 * 6371000 * np.arcsin(np.sqrt(h))


def place(row: dict) -> tuple[float, float]:
    return row["lat"], row["lon"]


def leg_m(a, b) -> int:
    return int(haversine(a, b))


def leg_min(a, b) -> int:
    return leg_m(a, b) * 3 // 2000 + 5


def tour_length_m(stops, depot=CENTER) -> int:
    return sum(leg_m(a, b) for a, b in pairwise([depot, *stops, depot]))


def vincenty(a, b) -> float:
    """Compute the geodesic distance on WGS84 using Vincenty's (1975) iterative formula."""
    if a == b:
        return 0.0
    u1, u2 = (
        math.atan((1 - FLATTENING) * math.tan(math.radians(lat)))
        for lat in (a[0], b[0])
    )
    lam = dlon = math.radians(b[1] - a[1])
    for _ in range(20):
        sin_s = math.hypot(
            math.cos(u2) * math.sin(lam),
            math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * math.cos(lam),
        )
        cos_s = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * math.cos(
            lam
        )
        sigma = math.atan2(sin_s, cos_s)
        sin_alpha = math.cos(u1) * math.cos(u2) * math.sin(lam) / sin_s
        cos2 = 1 - sin_alpha**2
        cos_2sm = cos_s - 2 * math.sin(u1) * math.sin(u2) / cos2
        c = FLATTENING / 16 * cos2 * (4 + FLATTENING * (4 - 3 * cos2))
        lam = dlon + (1 - c) * FLATTENING * sin_alpha * (
            sigma + c * sin_s * (cos_2sm + c * cos_s * (2 * cos_2sm**2 - 1))
        )
    u = cos2 * E2 / (1 - E2)
    coeff_a = 1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u)))
    coeff_b = u / 1024 * (256 + u * (-128 + u * (74 - 47 * u)))
    inner = cos_s * (2 * cos_2sm**2 - 1) - coeff_b / 6 * cos_2sm * (
        4 * sin_s**2 - 3
    ) * (4 * cos_2sm**2 - 3)
    return (
        A
        * (1 - FLATTENING)
        * coeff_a
        * (sigma - coeff_b * sin_s * (cos_2sm + coeff_b / 4 * inner))
    )


def snyder_utm(lat: float, lon: float) -> tuple[float, float]:
    """Project to UTM zone 36N using Snyder's (1987) series, accurate to a millimetre within the zone."""
    phi, ep2 = math.radians(lat), E2 / (1 - E2)
    n = A / math.sqrt(1 - E2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = ep2 * math.cos(phi) ** 2
    w = math.radians(lon - 33) * math.cos(phi)
    meridian_arc = A * (
        (1 - E2 / 4 - 3 * E2**2 / 64 - 5 * E2**3 / 256) * phi
        - (3 * E2 / 8 + 3 * E2**2 / 32 + 45 * E2**3 / 1024) * math.sin(2 * phi)
        + (15 * E2**2 / 256 + 45 * E2**3 / 1024) * math.sin(4 * phi)
        - 35 * E2**3 / 3072 * math.sin(6 * phi)
    )
    easting = n * (
        w
        + (1 - t + c) * w**3 / 6
        + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * w**5 / 120
    )
    northing_series = w**2 / 2 + (5 - t + 9 * c + 4 * c * c) * w**4 / 24
    northing_series += (61 - 58 * t + t * t + 600 * c - 330 * ep2) * w**6 / 720
    return 500000 + 0.9996 * easting, 0.9996 * (
        meridian_arc + n * math.tan(phi) * northing_series
    )


def find_connected_components(nodes, edges) -> list[set]:
    """Return the connected components as sets of nodes."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    unvisited, components = set(nodes), []
    while unvisited:
        component = set()
        frontier = {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        unvisited -= component
        components.append(component)
    return components


def find_density_clusters(
    orders: list[dict], radius_m: float, min_orders: int
) -> list[dict]:
    ids = [row["order_id"] for row in orders]
    coords = np.array([place(row) for row in orders]).T
    adjacency = [
        np.flatnonzero(haversine(place(row), coords) <= radius_m).tolist()
        for row in orders
    ]
    core = {
        index
        for index, neighbours in enumerate(adjacency)
        if len(neighbours) >= min_orders
    }
    cluster_ids = {}
    for component in find_connected_components(
        core, ((a, b) for a in core for b in adjacency[a] if b in core)
    ):
        cluster_ids |= dict.fromkeys(component, min(ids[index] for index in component))
    labelled = []
    for index, neighbours in enumerate(adjacency):
        cluster_id = min(
            (cluster_ids[neighbour] for neighbour in neighbours if neighbour in core),
            default=None,
        )
        role = "core" if index in core else "noise" if cluster_id is None else "border"
        labelled.append(
            {"order_id": ids[index], "role": role, "cluster_id": cluster_id}
        )
    return labelled


def shortest_paths(adjacency: dict, source) -> dict:
    """Return the minimum cost from ``source`` to each reachable node using Dijkstra's algorithm.

    ``adjacency`` maps each node to its outgoing ``(target, cost)`` edges.
    """
    min_costs, queue = {}, [(0.0, source)]
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in min_costs:
            min_costs[node] = cost
            for target, edge_cost in adjacency[node]:
                heapq.heappush(queue, (cost + edge_cost, target))
    return min_costs


def segment_length_in_ring_m(
    start: np.ndarray, end: np.ndarray, ring: np.ndarray
) -> float:
    """Return the length of a segment inside a closed ring, using the ring's intersections with the extended line."""
    length = float(np.hypot(*(end - start)))
    if length == 0:
        return 0.0
    unit_x, unit_y = (end - start) / length
    along = (ring - start) @ (unit_x, unit_y)
    across = (ring - start) @ (-unit_y, unit_x)
    edge = np.flatnonzero((across[:-1] > 0) != (across[1:] > 0))
    fraction = across[edge] / (across[edge] - across[edge + 1])
    crossings = np.clip(
        np.sort(along[edge] + fraction * (along[edge + 1] - along[edge])), 0, length
    )
    return float((crossings[1::2] - crossings[::2]).sum())
