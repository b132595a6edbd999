"""Radius searches around a single point."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import compute_once
from kerbside.functions.geodesy import (
    bounding_box_around,
    geodesic_m,
    line_to_utm,
    to_utm,
)
from kerbside.functions.geometry import (
    distance_to_segment,
    in_box,
    segment_ends,
    snap_to_zero,
)
from kerbside.operators.keyed import bloom_prefilter
from kerbside.operators.orders import loaded_orders
from kerbside.settings import Position

# A straight segment in UTM curves outside its lat/lon bounding box by less than this fraction of its extent.
CURVATURE_MARGIN_RATIO = 0.25


def filter_orders_by_radius(
    orders: DataFrame, center: Position, radius_m: float
) -> DataFrame:
    """Return orders within geodesic distance ``radius_m`` of ``center``, nearest first.

    A bounding box prefilter avoids most of the trigonometry and enables Parquet row group skipping on stored tables.
    """
    return (
        orders.filter(in_box(bounding_box_around(center, radius_m)))
        .withColumn("metres", geodesic_m("lat", "lon", center.lat, center.lon))
        .filter(F.col("metres") <= radius_m)
        .select(
            "order_id", "district", (F.col("metres") / 1000).alias("km_from_center")
        )
        .orderBy("km_from_center", "order_id")
    )


def filter_raw_orders_by_radius(
    raw_orders: DataFrame, center: Position, radius_m: float
) -> DataFrame:
    """Apply :func:`filter_orders_by_radius` to the orders that loading ``raw_orders`` would retain.

    The record kept by deduplication may be outside the bounding box while a duplicate is inside. The box therefore
    only selects candidate ids, and all records with those ids are deduplicated.
    """
    candidate_ids = raw_orders.filter(
        in_box(bounding_box_around(center, radius_m))
    ).select("order_id")
    return filter_orders_by_radius(
        loaded_orders(bloom_prefilter(raw_orders, candidate_ids)), center, radius_m
    )


def filter_routes_by_radius(
    routes: DataFrame, center: Position, radius_m: float
) -> DataFrame:
    """Return routes that pass within the radius on the UTM plane, including between stops.

    Routes are prefiltered by bounding box before projection, and each vertex is projected only once.
    """
    bbox = bounding_box_around(center, radius_m)
    center_utm = to_utm(center.lat, center.lon)
    (south, north), (west, east) = (
        (F.array_min(f"route_geometry.{axis}"), F.array_max(f"route_geometry.{axis}"))
        for axis in ("lat", "lon")
    )
    bbox_gap = F.greatest(
        south - bbox.north, bbox.south - north, west - bbox.east, bbox.west - east
    )
    distances = F.transform(
        segment_ends("line"),
        lambda endpoints: distance_to_segment(
            center_utm["x"], center_utm["y"], endpoints
        ),
    )
    return (
        routes.withColumn("route_geometry", compute_once(F.col("route_geometry")))
        .filter(bbox_gap <= CURVATURE_MARGIN_RATIO * (north - south + east - west))
        .withColumn("line", compute_once(line_to_utm("route_geometry")))
        .withColumn("least_m", compute_once(F.array_min(distances)))
        .select(
            "run_date",
            "driver_id",
            "plan_id",
            snap_to_zero("least_m").alias("distance_m"),
        )
        .filter(F.col("distance_m") <= radius_m)
    )
