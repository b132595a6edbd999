"""Rebuild the live tables by replaying the input tables as streams until all rows are processed."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.spatial.zones import valid_zones
from kerbside.session import create_scratch_dir
from kerbside.sources.inputs import TABLE_SCHEMAS, InputReader
from kerbside.streaming import drivers, kpis, orders
from kerbside.streaming.arrivals import replay_table


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver orders, deduplicated across micro-batches."""
    return orders.clean_orders(
        _replay_table(spark, data_dir, "bronze_orders"), create_scratch_dir(spark)
    ).catch_up()


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs incrementally as orders and plan revisions arrive."""
    raw_orders = _replay_table(spark, data_dir, "bronze_orders")
    plans = _replay_table(spark, data_dir, "route_plans")
    return kpis.daily_kpis(raw_orders, plans, create_scratch_dir(spark)).catch_up()


def stream_district_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming orders per district and hour of creation."""
    return orders.district_demand(
        _replay_table(spark, data_dir, "bronze_orders"), create_scratch_dir(spark)
    ).catch_up()


def stream_order_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each order's delivery state from the order and delivery scan streams."""
    raw_orders = _replay_table(spark, data_dir, "bronze_orders")
    scans = _replay_table(spark, data_dir, "delivery_scans")
    return orders.order_tracking(
        raw_orders, scans, create_scratch_dir(spark)
    ).catch_up()


def stream_driver_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position and status for each driver."""
    return drivers.positions(
        _replay_table(spark, data_dir, "driver_pings"), create_scratch_dir(spark)
    ).catch_up()


def stream_driver_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drivers per grid cell over a 30-minute window that slides every 10 minutes."""
    return drivers.density(
        _replay_table(spark, data_dir, "driver_pings"), create_scratch_dir(spark)
    ).catch_up()


def stream_driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize driver pings into shifts and compute the distance driven per shift."""
    return drivers.shifts(
        _replay_table(spark, data_dir, "driver_pings"), create_scratch_dir(spark)
    ).catch_up()


def stream_zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry and exit times of driver visits to service zones."""
    pings = _replay_table(spark, data_dir, "driver_pings")
    zones = valid_zones(InputReader(spark, data_dir).zones)
    return drivers.zone_visits(pings, zones, create_scratch_dir(spark)).catch_up()


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return replay_table(
        spark, InputReader(spark, data_dir).path(table), TABLE_SCHEMAS[table]
    )
