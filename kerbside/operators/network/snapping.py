"""Snapping orders to their nearest road and finding gaps in road network coverage."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import arrays
from kerbside.functions.geodesy import with_utm
from kerbside.functions.geometry import (
    LENGTH_TOLERANCE_M,
    distance_to_segment,
    planar_distance,
    snap_to_zero,
)
from kerbside.functions.grids import snapped_cell
from kerbside.operators.keyed import top_n_per_key
from kerbside.operators.network.ways import projected_segments
from kerbside.operators.spatial.cells import CELL, SEGMENT, Grid
from kerbside.operators.spatial.tiles import SITES_PER_TILE, Metric, cogroup_nearby

MAX_ROAD_DISTANCE_M = 500.0

# Initial cell width as a multiple of the search radius, so that few segments are replicated across cells.
CELL_SIZE_FACTOR = 8

SEGMENT_METRIC = Metric(
    x="x",
    y="y",
    between=lambda x1, y1, x2, y2: planar_distance(x2 - x1, y2 - y1),
    to_site=distance_to_segment,
    tie_m=LENGTH_TOLERANCE_M,
)


def add_nearest_road(
    orders: DataFrame,
    network: DataFrame,
    max_distance_m: float = MAX_ROAD_DISTANCE_M,
    segments_per_tile: int = SITES_PER_TILE,
) -> DataFrame:
    """Add the nearest road's ``road_id``, ``road_type`` and ``distance_m``, or nulls beyond ``max_distance_m``.

    Roads within a millimetre of the minimum distance are tied, and ties are broken by lowest road ID.
    """
    order_cols = orders.columns

    def find_nearest_roads(tile_orders: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("road_id")
        endpoints = np.stack([candidates[name].to_numpy() for name in SEGMENT])
        distances, indices = arrays.nearest_segments(
            tile_orders["x"].to_numpy(),
            tile_orders["y"].to_numpy(),
            endpoints,
            LENGTH_TOLERANCE_M,
        )
        out_of_range = distances > max_distance_m
        roads = candidates.take(pa.array(indices, mask=out_of_range))
        return (
            tile_orders.select(order_cols)
            .append_column("road_id", roads["road_id"])
            .append_column("road_type", roads["road_type"])
            .append_column("distance_m", pa.array(distances, mask=out_of_range))
        )

    grid = Grid(CELL_SIZE_FACTOR * max_distance_m, CELL_SIZE_FACTOR * max_distance_m)
    distinct_segments = top_n_per_key(projected_segments(network), SEGMENT, ["road_id"])
    segments = grid.cover_segments(
        distinct_segments, max_distance_m + 2 * LENGTH_TOLERANCE_M
    )
    groups = cogroup_nearby(
        grid.locate(with_utm(orders)),
        segments,
        SEGMENT_METRIC,
        1,
        CELL,
        segments_per_tile,
    )
    schema = f"{orders.schema.toNullable().toDDL()}, road_id bigint, road_type string, distance_m double"
    return groups.applyInArrow(find_nearest_roads, schema).withColumn(
        "distance_m", snap_to_zero("distance_m")
    )


def find_coverage_gaps(
    orders: DataFrame, network: DataFrame, max_distance_m: float = MAX_ROAD_DISTANCE_M
) -> DataFrame:
    """Return grid cells containing orders with no road in range, and the most common district among those orders."""
    snapped = add_nearest_road(
        orders.select("order_id", "lat", "lon", "district"), network, max_distance_m
    )
    district_counts = snapped.groupBy(*snapped_cell(), "district").agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("road_id").isNull()).alias("uncovered"),
    )
    is_candidate = F.col("district").isNotNull() & (F.col("uncovered") > 0)
    return (
        district_counts.groupBy("lat_index", "lon_index")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("uncovered").alias("uncovered_orders"),
            (F.sum("uncovered") / F.sum("orders")).alias("uncovered_share"),
            F.min_by(
                "district",
                F.when(is_candidate, F.struct(-F.col("uncovered"), "district")),
            ).alias("top_district"),
        )
        .filter(F.col("uncovered_orders") > 0)
    )
