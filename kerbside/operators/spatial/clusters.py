"""Exact density clustering (DBSCAN) of delivery positions, without enumerating all neighbour pairs.

Uses the grid method of Gan and Tao (2015). Cells are small enough that all points in a cell are neighbours,
so all points in a dense cell are core points of the same cluster. Neighbours are counted only for points in
sparse cells, and clusters are the connected components of cells rather than of points.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geodesy import EARTH_RADIUS_M, haversine_m
from kerbside.operators.components import connected_components
from kerbside.operators.keyed import skew_safe_join, union_all
from kerbside.operators.spatial.cells import CELL, Grid, neighbour_offsets
from kerbside.session import materialize, stage_table
from kerbside.settings import SERVICE_AREA, BoundingBox

POSITION = ["lat", "lon"]

# Compare two patches by brute force if either has at most this many points; otherwise subdivide both 4x4.
BRUTE_FORCE_MAX_POINTS = 64
PATCH_SPLIT_FACTOR = 4


def cluster_by_density(
    orders: DataFrame,
    radius_m: float = 200.0,
    min_orders: int = 10,
    area: BoundingBox = SERVICE_AREA,
    direct_points: int = BRUTE_FORCE_MAX_POINTS,
) -> DataFrame:
    """Assign each order a ``role`` (core, border or noise) and a ``cluster_id`` (its cluster's lowest core order id)."""
    neighbourhood = _NeighbourhoodGrid(radius_m, area)
    orders = materialize(
        neighbourhood.grid.locate(orders.select("order_id", *POSITION), "lon", "lat")
    )
    positions = materialize(
        orders.groupBy(*POSITION, *CELL).agg(
            F.count("*").alias("weight"), F.min("order_id").alias("least_id")
        )
    )
    non_core_points = stage_table(
        _find_non_core_positions(positions, neighbourhood, min_orders)
    )
    core_points = positions.join(non_core_points, POSITION, "left_anti")
    clusters = stage_table(
        _assign_cell_clusters(core_points, neighbourhood, direct_points)
    )

    border_points = (
        neighbourhood.near(
            non_core_points, skew_safe_join(core_points, clusters, CELL, "inner")
        )
        .groupBy("center.lat", "center.lon")
        .agg(F.min("cluster_id").alias("border_of"))
    )
    non_core_role = F.when(F.col("border_of").isNull(), "noise").otherwise("border")
    non_core_labels = stage_table(
        non_core_points.join(border_points, POSITION, "left").withColumn(
            "role", non_core_role
        )
    )
    return skew_safe_join(
        skew_safe_join(orders, non_core_labels, POSITION), clusters, CELL
    ).select(
        "order_id",
        F.coalesce("role", F.lit("core")).alias("role"),
        F.when(F.col("role").isNull(), F.col("cluster_id"))
        .otherwise(F.col("border_of"))
        .alias("cluster_id"),
    )


class _NeighbourhoodGrid:
    """Grid for fixed-radius neighbour search. The radius exceeds the cell diagonal and spans up to ``reach`` cells."""

    def __init__(self, radius_m: float, area: BoundingBox):
        lat_nearest_equator = min(max(0, area.south), area.north)
        cosines = [
            math.cos(math.radians(lat))
            for lat in (area.south, area.north, lat_nearest_equator)
        ]
        radius_degrees = math.degrees(radius_m / EARTH_RADIUS_M)
        cell_height = 0.999 * radius_degrees / math.sqrt(2)
        self.radius_m = radius_m
        self.lat_reach = 1.001 * radius_degrees
        self.lon_reach = 1.001 * radius_degrees / min(cosines)
        self.grid = Grid(cell_height / max(cosines), cell_height, area)
        self.reach = math.ceil(self.lon_reach / self.grid.width)

    def are_near(self, a: str, b: str) -> Column:
        return (
            haversine_m(f"{a}.lat", f"{a}.lon", f"{b}.lat", f"{b}.lon") <= self.radius_m
        )

    def near(self, centers: DataFrame, points: DataFrame) -> DataFrame:
        """Join ``points`` to each ``center`` within the radius. Centres are in sparse cells, so fan-out is small."""
        grid = Grid(2 * self.lon_reach, 2 * self.lat_reach, self.grid.extent)
        lat = F.col("lat")
        lon = F.col("lon")
        probes = grid.spread_rows(centers, lat - self.lat_reach, lat + self.lat_reach)
        probes = grid.spread_columns(probes, lon - self.lon_reach, lon + self.lon_reach)
        return (
            grid.locate(points, "lon", "lat")
            .join(
                probes.select(*CELL, F.struct(*POSITION).alias("center")).hint(
                    "shuffle_hash"
                ),
                CELL,
            )
            .filter(haversine_m("center.lat", "center.lon", lat, lon) <= self.radius_m)
        )


def _find_non_core_positions(
    positions: DataFrame, neighbourhood: _NeighbourhoodGrid, min_orders: int
) -> DataFrame:
    """Return positions with fewer than ``min_orders`` orders within the radius."""
    is_sparse = F.col("held") < min_orders
    sparse_cells = (
        positions.groupBy(*CELL).agg(F.sum("weight").alias("held")).filter(is_sparse)
    )
    return (
        neighbourhood.near(
            skew_safe_join(positions, sparse_cells, CELL, "left_semi"), positions
        )
        .groupBy("center.lat", "center.lon")
        .agg(F.sum("weight").alias("held"))
        .filter(is_sparse)
        .select(*POSITION)
    )


def _assign_cell_clusters(
    core_points: DataFrame, neighbourhood: _NeighbourhoodGrid, direct_points: int
) -> DataFrame:
    """Assign a ``cluster_id`` to every cell that contains core points.

    Comparing the most central points of adjacent cells finds most links. The remaining points are compared
    only for cells that are still in different components.
    """
    cell_id = F.shiftleft("cell_row", 32) + F.col("cell_column")
    cells = stage_table(
        _build_patches(core_points, neighbourhood.grid).withColumn("component", cell_id)
    )
    cells = _merge_components(
        cells,
        _find_candidate_pairs(cells, 1).filter(
            neighbourhood.are_near("a.middle", "b.middle")
        ),
    )
    disconnected_pairs = _find_candidate_pairs(cells, neighbourhood.reach).filter(
        F.col("src") != F.col("dst")
    )
    cells = _merge_components(
        cells,
        _find_exact_links(
            disconnected_pairs, core_points, neighbourhood, direct_points
        ),
    )
    cluster_ids = cells.groupBy("component").agg(F.min("least_id").alias("cluster_id"))
    return skew_safe_join(cells, cluster_ids, ["component"]).select(*CELL, "cluster_id")


def _build_patches(points: DataFrame, grid: Grid) -> DataFrame:
    """Summarize each cell of ``grid`` as a ``patch`` struct: point count, bounding box and most central point."""
    y_offset = F.col("lat") / grid.height - F.col("cell_row") - 0.5
    x_offset = F.col("lon") / grid.width - F.col("cell_column") - 0.5
    patch = F.struct(
        F.struct(*CELL).alias("key"),
        F.count("*").alias("size"),
        *(F.min(axis).alias(f"min_{axis}") for axis in POSITION),
        *(F.max(axis).alias(f"max_{axis}") for axis in POSITION),
        F.min_by(F.struct(*POSITION), y_offset**2 + x_offset**2).alias("middle"),
    )
    points_by_cell = grid.locate(points, "lon", "lat").groupBy(*CELL)
    return points_by_cell.agg(patch.alias("patch"), F.min("least_id").alias("least_id"))


def _find_candidate_pairs(cells: DataFrame, max_offset: int) -> DataFrame:
    """Pair cells up to ``max_offset`` apart, returning patches ``a`` and ``b`` and components ``src`` and ``dst``."""
    origins = cells.select(
        "*", neighbour_offsets(max_offset, max_offset, forward_only=True)
    ).select(
        (F.col("cell_row") + F.col("row_step")).alias("cell_row"),
        (F.col("cell_column") + F.col("column_step")).alias("cell_column"),
        F.col("component").alias("src"),
        F.col("patch").alias("a"),
    )
    targets = cells.select(
        *CELL, F.col("component").alias("dst"), F.col("patch").alias("b")
    )
    return origins.join(targets.hint("shuffle_hash"), CELL).drop(*CELL)


def _merge_components(cells: DataFrame, links: DataFrame) -> DataFrame:
    """Relabel cells so that components connected by ``links`` share one component id."""
    component_mapping = connected_components(links).select(
        F.col("node").alias("component"), F.col("component").alias("merged")
    )
    relabelled = skew_safe_join(cells, component_mapping, ["component"]).withColumn(
        "component", F.coalesce("merged", "component")
    )
    return stage_table(relabelled.drop("merged"))


def _find_exact_links(
    pairs: DataFrame,
    core_points: DataFrame,
    neighbourhood: _NeighbourhoodGrid,
    direct_points: int,
) -> DataFrame:
    """Return ``src`` and ``dst`` for patch pairs that have core points within the radius of each other.

    Bounding box distance prunes most pairs. Unresolved pairs are compared by brute force if either patch is
    small, and subdivided into smaller patches otherwise.
    """
    grid, links = neighbourhood.grid, []
    while True:
        pairs = stage_table(
            pairs.filter(
                _bbox_distance_m(F.col("a"), F.col("b"))
                <= 1.0001 * neighbourhood.radius_m
            ).select(
                "src",
                "dst",
                F.col("a.key").alias("a_key"),
                F.col("b.key").alias("b_key"),
                neighbourhood.are_near("a.middle", "b.middle").alias("is_linked"),
                (F.least("a.size", "b.size") <= direct_points).alias("is_small"),
            )
        )
        confirmed_links = pairs.filter("is_linked").select("src", "dst").distinct()
        unresolved_pairs = pairs.join(confirmed_links, ["src", "dst"], "left_anti")
        points = grid.locate(core_points, "lon", "lat").select(
            F.struct(*CELL), F.struct(*POSITION)
        )
        point_matches = _join_pair_members(
            unresolved_pairs.filter("is_small"), points
        ).filter(neighbourhood.are_near("a", "b"))
        links += [confirmed_links, point_matches.select("src", "dst").distinct()]
        large_pairs = unresolved_pairs.filter(~F.col("is_small"))
        if large_pairs.isEmpty():
            return union_all(*links)
        # Floating-point division by a power of two is exact, so child patches nest within their parents.
        grid = Grid(grid.width / PATCH_SPLIT_FACTOR, grid.height / PATCH_SPLIT_FACTOR)
        parent_key = F.struct(
            *(F.floor(F.col(axis) / PATCH_SPLIT_FACTOR).alias(axis) for axis in CELL)
        )
        pairs = _join_pair_members(
            large_pairs, _build_patches(core_points, grid).select(parent_key, "patch")
        )


def _join_pair_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand each patch pair into all member pairs ``a`` and ``b``. ``members`` has a key and a value column."""
    for side in ("a", "b"):
        pairs = pairs.join(members.toDF(f"{side}_key", side), f"{side}_key")
    return pairs


def _bbox_distance_m(a: Column, b: Column) -> Column:
    """Return the distance between two patches' bounding boxes, measured where degrees of longitude are shortest."""
    lat_gap, lon_gap = (
        F.greatest(
            a[f"min_{axis}"] - b[f"max_{axis}"],
            b[f"min_{axis}"] - a[f"max_{axis}"],
            F.lit(0.0),
        )
        for axis in POSITION
    )
    max_abs_lat = F.greatest(
        *(F.abs(patch[bound]) for patch in (a, b) for bound in ("min_lat", "max_lat"))
    )
    return EARTH_RADIUS_M * F.radians(
        F.hypot(lat_gap, lon_gap * F.cos(F.radians(max_abs_lat)))
    )
