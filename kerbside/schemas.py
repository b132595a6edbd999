"""Explicit Spark DDL schemas for all stored datasets. Schema inference is never used."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LINE = "array<struct<lon:double,lat:double>>"
STOPS = "array<struct<order_id:string,lat:double,lon:double,sequence:int>>"
ROAD_TAGS = "struct<highway:string,maxspeed:string,name:string,oneway:string>"

RAW_ORDERS = (
    "run_date date, order_id string, lat double, lon double, district string, priority string, "
    "weight_kg double, created_at string, delivery_window_start string, delivery_window_end string"
)
RAW_DRIVERS = (
    "run_date date, driver_id string, lat double, lon double, capacity_kg double, status string, "
    "district string"
)
RAW_ROADS = f"run_date date, extract_id bigint, elements array<struct<id:bigint,tags:{ROAD_TAGS},geometry:{LINE}>>"
ROAD_IDS = "run_date date, extract_id bigint, elements array<struct<id:bigint>>"
MANIFESTS = "run_date date, manifest_id bigint, source string, record_count bigint"
UPLOADS = "upload_id bigint, dataset string, run_date date, source string, body string"
STORED_DRIVERS = (
    "driver_id string, location string, home_district string, capacity_kg decimal(6,2), status string, "
    "last_updated_at timestamp"
)
ROUTE_PLANS = (
    f"plan_id bigint, run_date date, driver_id string, stops {STOPS}, total_distance_m bigint, "
    "saved_at timestamp"
)
SCANS = (
    "scan_id bigint, order_id string, driver_id string, run_date date, scanned_at timestamp, "
    "received_at timestamp, outcome string"
)
PINGS = (
    "ping_id bigint, driver_id string, pinged_at timestamp, received_at timestamp, lat double, lon double, "
    "status string"
)
ZONES = "zone_id bigint, zone_name string, boundary string"
DEPOTS = "depot_id bigint, depot_name string, lat double, lon double"

LANDINGS = "run_date date, source string, record_count bigint"
REJECTED_UPLOADS = (
    "run_date date, upload_id bigint, source string, reason string, body string"
)
REJECTED_LOADS = "run_date date, table_name string, reason string, record string"
QUARANTINED_ORDERS = f"{RAW_ORDERS}, violations array<string>"
QUARANTINED_DRIVERS = f"{RAW_DRIVERS}, violations array<string>"
VIOLATION_COUNTS = "run_date date, invalid_orders bigint, invalid_drivers bigint, invalid_road_extracts bigint"

SILVER_ORDERS = (
    "run_date date, order_id string, lat double, lon double, district string, priority string, "
    "weight_kg double, created_at timestamp, delivery_window_start string, delivery_window_end string"
)
PSEUDONYMIZED_ORDERS = (
    "run_date date, order_pseudonym string, lat double, lon double, district string, priority string, "
    "weight_kg double, created_at timestamp"
)
SILVER_ROADS = (
    "run_date date, road_id bigint, road_type string, maxspeed_raw string, road_name string, "
    f"is_oneway string, geometry_nodes {LINE}, speed_kmh int"
)

GOLD_ORDERS = (
    "run_date date, order_id string, district string, priority string, lat double, lon double, "
    "weight_kg double, delivery_window_start string, delivery_window_end string, "
    "dist_from_center_km double, grid_cell string"
)
HOTSPOTS = (
    "run_date date, district string, order_count bigint, centroid_lat double, centroid_lon double, "
    "center_x double, center_y double, srid int, coverage_area_wkt string"
)
ASSIGNMENTS = "run_date date, order_id string, driver_id string, sequence int, leg_m bigint, arrival_min int"
ROUTES = f"run_date date, driver_id string, stops {STOPS}, total_distance_m bigint, total_distance_km double"
UPLOADED_ROUTES = f"upload_id bigint, record_no int, {ROUTES}"
ROUTE_LINES = "run_date date, driver_id string, wkt string, geojson string, vertex_count int, length_m double"

SERVING_DRIVERS = (
    "driver_id string, lat double, lon double, home_district string, capacity_kg double, status string, "
    "last_updated_at timestamp, last_report_date date"
)
SERVING_ORDERS = (
    "order_id string, run_date date, lat double, lon double, district string, priority string, "
    "weight_kg double, created_at timestamp, window_start timestamp, window_end timestamp"
)
SERVING_ROUTES = (
    "run_date date, driver_id string, route_id string, plan_id bigint, stop_count int, stop_sequence string, "
    f"route_geometry {LINE}, total_distance_m bigint, total_duration_min bigint"
)
DAILY_KPIS = (
    "run_date date, total_orders bigint, active_drivers bigint, avg_route_km double, total_km_driven double, "
    "avg_orders_per_driver double"
)


@cache
def parse_schema(schema: str) -> StructType:
    """Parse a DDL schema into a StructType. The result is cached and must not be mutated."""
    return StructType.fromDDL(schema)


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema, in order."""
    return list(parse_schema(schema).names)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in parse_schema(schema)
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
