"""Road network queries, including spatial joins with orders, zones and depots."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.network import graph, overlay, snapping, ways
from kerbside.operators.orders import loaded_orders
from kerbside.operators.spatial.zones import valid_zones
from kerbside.sources.inputs import InputReader


def road_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's drivable ways that intersect the city's road bounding box."""
    return ways.select_roads(InputReader(spark, data_dir).roads)


def current_road_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each road, with its length and drive time."""
    return ways.current_network(InputReader(spark, data_dir).roads)


def road_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the roads added, removed or changed between consecutive daily snapshots."""
    return ways.snapshot_changes(InputReader(spark, data_dir).roads)


def zone_road_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total road length per road class within each service zone."""
    inputs = InputReader(spark, data_dir)
    return overlay.road_lengths_by_zone(
        ways.current_network(inputs.roads), valid_zones(inputs.zones)
    )


def order_nearest_road(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest road within 500 m of each loaded order."""
    inputs = InputReader(spark, data_dir)
    orders = loaded_orders(inputs.orders).select("order_id", "lat", "lon")
    return snapping.add_nearest_road(orders, ways.current_network(inputs.roads)).drop(
        "lat", "lon"
    )


def road_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid cells containing orders with no known road nearby."""
    inputs = InputReader(spark, data_dir)
    return snapping.find_coverage_gaps(
        loaded_orders(inputs.orders), ways.current_network(inputs.roads)
    )


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the road network's connected components to identify unreachable subgraphs."""
    return graph.road_components(
        ways.current_network(InputReader(spark, data_dir).roads)
    )


def depot_drive_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the drive time over the road network from the nearest depot to each road vertex."""
    inputs = InputReader(spark, data_dir)
    return graph.depot_drive_times(ways.current_network(inputs.roads), inputs.depots)
