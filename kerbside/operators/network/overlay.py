"""Spatial overlay of roads and service zones to compute road length per zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geodesy import line_to_utm
from kerbside.functions.geometry import (
    LENGTH_TOLERANCE_M,
    planar_distance,
    segment_ends,
    segments,
)
from kerbside.operators.keyed import broadcast_if_small
from kerbside.operators.network.ways import projected_segments
from kerbside.operators.spatial.cells import CELL, Grid
from kerbside.operators.spatial.zones import ZoneIndex
from kerbside.session import run_concurrently, materialize

SEGMENT_KEY = ["road_id", "segment_no"]
CROSSING_GRID = Grid(width=500.0, height=500.0)
CONTAINMENT_GRID = Grid(width=2000.0, height=100.0)

# A subsegment within this distance of a zone's edge counts as lying on the boundary.
ON_EDGE_M = 1e-6


def road_lengths_by_zone(network: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the road count and length in metres per zone and road type, including roads along the boundary.

    Each segment is split wherever it intersects a zone boundary. Every subsegment is then entirely inside
    or outside each zone, so a point-in-polygon test on its midpoint is enough.
    """
    edges = zones.withColumn("projected", line_to_utm("ring")).select(
        "zone_id", F.inline(segment_ends("projected"))
    )
    road_segments, edge_cells, zone_index = run_concurrently(
        network.sparkSession,
        lambda: materialize(projected_segments(network)),
        lambda: _edges_by_cell(edges),
        lambda: ZoneIndex.of_edges(edges, CONTAINMENT_GRID, ON_EDGE_M),
    )
    return (
        zone_index.join(_split_segments(road_segments, edge_cells), x="x", y="y")
        .groupBy("zone_id", "road_id", "road_type")
        .agg(F.sum("metres").alias("metres"))
        .filter(F.col("metres") >= LENGTH_TOLERANCE_M)
        .groupBy("zone_id", "road_type")
        .agg(F.count("*").alias("road_count"), F.sum("metres").alias("length_m"))
    )


def _edges_by_cell(edges: DataFrame) -> DataFrame:
    cells = CROSSING_GRID.cover_segments(edges).select(
        *CELL, F.struct("x1", "y1", "x2", "y2").alias("edge")
    )
    return broadcast_if_small(materialize(cells), extra_bytes=40)


def _split_segments(road_segments: DataFrame, edge_cells: DataFrame) -> DataFrame:
    """Split segments at zone boundaries and return each subsegment's midpoint ``x, y`` and length in ``metres``."""
    dx = F.col("x2") - F.col("x1")
    dy = F.col("y2") - F.col("y1")
    edge_dx = F.col("edge.x2") - F.col("edge.x1")
    edge_dy = F.col("edge.y2") - F.col("edge.y1")
    offset_x = F.col("edge.x1") - F.col("x1")
    offset_y = F.col("edge.y1") - F.col("y1")
    determinant = dx * edge_dy - dy * edge_dx
    road_fraction = F.try_divide(offset_x * edge_dy - offset_y * edge_dx, determinant)
    edge_fraction = F.try_divide(offset_x * dy - offset_y * dx, determinant)
    # Extend the edges slightly to avoid missing an intersection at a vertex; an extra split is harmless.
    intersections = (
        CROSSING_GRID.cover_segments(road_segments)
        .join(edge_cells, CELL)
        .filter(road_fraction.between(0, 1) & edge_fraction.between(-1e-6, 1 + 1e-6))
        .groupBy(*SEGMENT_KEY)
        .agg(F.sort_array(F.collect_set(road_fraction)).alias("cuts"))
    )
    bounds = F.concat(
        F.array(F.lit(0.0)), F.coalesce("cuts", F.array()), F.array(F.lit(1.0))
    )
    mid_fraction = (F.col("a") + F.col("b")) / 2
    return (
        road_segments.join(intersections, SEGMENT_KEY, "left")
        .withColumn("bounds", bounds)
        .select("*", F.inline(segments("bounds")))
        .select(
            "road_id",
            "road_type",
            (F.col("x1") + mid_fraction * dx).alias("x"),
            (F.col("y1") + mid_fraction * dy).alias("y"),
            ((F.col("b") - F.col("a")) * planar_distance(dx, dy)).alias("metres"),
        )
    )
