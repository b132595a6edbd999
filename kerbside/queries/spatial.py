"""Spatial searches, joins and aggregations over orders, drivers, routes and zones."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.days import distinct_run_dates
from kerbside.operators.fleet import available_drivers
from kerbside.operators.orders import clean_orders, loaded_orders
from kerbside.operators.routing.problems import order_terms, vehicles
from kerbside.operators.routing.saved_plans import current_plans, to_serving_routes
from kerbside.operators.spatial import (
    clusters,
    density,
    hotspots,
    nearest,
    radius,
    zones,
)
from kerbside.session import materialize
from kerbside.settings import CITY_CENTER, Position
from kerbside.sources.inputs import InputReader


def orders_near_center(
    spark: SparkSession,
    data_dir: str,
    lat: float = CITY_CENTER.lat,
    lon: float = CITY_CENTER.lon,
    radius_m: float = 5000.0,
) -> DataFrame:
    """Return all loaded orders within ``radius_m`` of a point, nearest first."""
    return radius.filter_raw_orders_by_radius(
        InputReader(spark, data_dir).orders, Position(lat, lon), radius_m
    )


def nearest_available_drivers(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Find the ``k`` nearest available drivers for each clean order on its run date."""
    inputs = InputReader(spark, data_dir)
    return nearest.nearest_drivers(
        clean_orders(inputs.orders), available_drivers(inputs.drivers), k
    )


def nearest_depot_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean order to its nearest depot and flag whether the round trip is within the route limit."""
    inputs = InputReader(spark, data_dir)
    return nearest.assign_depots(clean_orders(inputs.orders), inputs.depots)


def zone_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service zones with their ring, area and perimeter, flagging invalid geometries."""
    return zones.import_zones(InputReader(spark, data_dir).zones)


def order_zone_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each clean order to the service zones that cover it, distinguishing interior from boundary matches."""
    inputs = InputReader(spark, data_dir)
    return zones.assign_zones(
        clean_orders(inputs.orders), zones.valid_zones(inputs.zones)
    )


def zone_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily order volume with the available drivers located in each service zone."""
    inputs = InputReader(spark, data_dir)
    return zones.compute_zone_demand(
        clean_orders(inputs.orders),
        available_drivers(inputs.drivers),
        zones.valid_zones(inputs.zones),
        distinct_run_dates(inputs.orders, inputs.drivers),
    )


def routes_near_point(
    spark: SparkSession,
    data_dir: str,
    lat: float = 30.06,
    lon: float = 31.24,
    radius_m: float = 2000.0,
) -> DataFrame:
    """Return the current routes whose geometry passes within ``radius_m`` of a point."""
    routes = to_serving_routes(current_plans(InputReader(spark, data_dir).plans))
    return radius.filter_routes_by_radius(routes, Position(lat, lon), radius_m)


def routes_near_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the same-day routes that pass within 2 km of each district hotspot."""
    inputs = InputReader(spark, data_dir)
    routes = to_serving_routes(current_plans(inputs.plans))
    return hotspots.routes_near_hotspots(
        hotspots.district_hotspots(clean_orders(inputs.orders)), routes
    )


def hotspot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of its district's demand each coverage area contains, and count the other orders within it."""
    orders = materialize(
        clean_orders(InputReader(spark, data_dir).orders).select(
            "run_date", "district", "lat", "lon"
        )
    )
    return hotspots.hotspot_coverage(hotspots.district_hotspots(orders), orders)


def district_point_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each district's daily delivery points into a multipoint, with centroids of distinct and all points."""
    return hotspots.district_point_sets(
        clean_orders(InputReader(spark, data_dir).orders)
    )


def district_point_pages(
    spark: SparkSession, data_dir: str, page_size: int = hotspots.POINTS_PER_PAGE
) -> DataFrame:
    """Paginate each district's daily delivery points into numbered pages of at most ``page_size`` points."""
    return hotspots.district_point_pages(
        clean_orders(InputReader(spark, data_dir).orders), page_size
    )


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily deliveries per grid cell (about 500 m) and rank the cells by descending count."""
    return density.density_grid(loaded_orders(InputReader(spark, data_dir).orders))


def heat_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed daily delivery density for the heat map."""
    return density.compute_heat_surface(
        loaded_orders(InputReader(spark, data_dir).orders)
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each day's unusually dense grid cells into connected regions."""
    return density.find_hotspot_regions(
        loaded_orders(InputReader(spark, data_dir).orders)
    )


def grid_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delivery demand with available vehicle capacity per day and 0.1 degree grid cell."""
    inputs = InputReader(spark, data_dir)
    orders = order_terms(clean_orders(inputs.orders))
    fleet = vehicles(available_drivers(inputs.drivers))
    return density.compute_supply_and_demand(orders, fleet)


def demand_clusters(
    spark: SparkSession, data_dir: str, radius_m: float = 200.0, min_orders: int = 10
) -> DataFrame:
    """Cluster delivery positions by density across all run dates, regardless of district."""
    return clusters.cluster_by_density(
        loaded_orders(InputReader(spark, data_dir).orders), radius_m, min_orders
    )
