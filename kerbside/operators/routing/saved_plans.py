"""Saved route plans: select the latest versions, build serving rows and find unassigned orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.formats import line_to_geojson, line_to_wkt
from kerbside.functions.geodesy import line_to_utm
from kerbside.functions.geometry import line_length, make_line, filter_valid_positions
from kerbside.functions.numbers import metres_to_kilometres
from kerbside.functions.travel import array_sum, leg_minutes, tour_legs
from kerbside.operators.keyed import top_n_per_key, disable_broadcast
from kerbside.operators.orders import ORDER_KEY
from kerbside.schemas import STOPS
from kerbside.settings import (
    CITY_CENTER,
    ROUTE_SPAN_COST_WEIGHT,
    TRAVEL_RULES,
    Position,
    TravelRules,
)

ROUTE_KEY = ("run_date", "driver_id")


def get_latest_plans(plans: DataFrame) -> DataFrame:
    """Return the latest saved plan per driver and day, breaking ties by highest ``plan_id``."""
    assigned_plans = plans.filter(F.col("driver_id").isNotNull())
    return top_n_per_key(
        assigned_plans, ROUTE_KEY, [F.desc("saved_at"), F.desc("plan_id")]
    )


def current_plans(plans: DataFrame) -> DataFrame:
    """Return the latest plans with a ``stop_count``, replacing null ``stops`` with an empty array."""
    stops = F.coalesce("stops", F.array())
    return get_latest_plans(
        plans.withColumns({"stops": stops, "stop_count": F.array_size(stops)})
    )


def to_serving_routes(
    routes: DataFrame, depot: Position = CITY_CENTER, rules: TravelRules = TRAVEL_RULES
) -> DataFrame:
    """Build serving table rows. ``route_id`` is a hash of date and driver, so it is stable across reloads."""
    leg_durations = F.transform(
        tour_legs("line", depot), lambda distance_m: leg_minutes(distance_m, rules)
    )
    return routes.withColumn("line", make_line("stops")).select(
        *ROUTE_KEY,
        F.substring(F.sha2(F.concat_ws(":", *ROUTE_KEY), 256), 1, 32).alias("route_id"),
        "plan_id",
        F.array_size("stops").alias("stop_count"),
        F.to_json("stops", {"ignoreNullFields": "false"}).alias("stop_sequence"),
        F.when(F.array_size("line") >= 2, F.col("line")).alias("route_geometry"),
        "total_distance_m",
        array_sum(leg_durations).alias("total_duration_min"),
    )


def with_stops(serving_routes: DataFrame) -> DataFrame:
    """Parse the serving table's ``stop_sequence`` JSON into a ``stops`` column."""
    return serving_routes.withColumn("stops", F.from_json("stop_sequence", STOPS))


def export_lines(serving_routes: DataFrame) -> DataFrame:
    """Return each non-null route geometry as WKT and GeoJSON, with its projected length."""
    return (
        serving_routes.filter(F.col("route_geometry").isNotNull())
        .withColumn("projected", line_to_utm("route_geometry"))
        .select(
            *ROUTE_KEY,
            line_to_wkt("route_geometry").alias("wkt"),
            line_to_geojson("route_geometry").alias("geojson"),
            F.array_size("route_geometry").alias("vertex_count"),
            line_length("projected").alias("length_m"),
        )
    )


def planned_orders(routes: DataFrame) -> DataFrame:
    """Return the distinct ``(run_date, order_id)`` pairs in the routes' stops."""
    stops = routes.select("run_date", F.explode("stops.order_id").alias("order_id"))
    return stops.filter(F.col("order_id").isNotNull()).distinct()


def flag_planned(orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``is_planned``, which is true if the order is on a route with the same run date."""
    planned = planned_orders(routes).withColumn("is_planned", F.lit(True))
    return orders.join(disable_broadcast(planned), list(ORDER_KEY), "left").fillna(
        {"is_planned": False}
    )


def find_unassigned_orders(orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Return orders that are not on any route for their run date, with their next planned date, if any."""
    planned = planned_orders(routes).withColumn("planned_date", F.col("run_date"))
    # Each order_id has at most two rows per day, so window partition size is bounded by the date range.
    lookahead_window = Window.partitionBy("order_id").orderBy(F.desc("run_date"))
    return (
        orders.select(*ORDER_KEY, "district", "priority", "weight_kg")
        .unionByName(planned, allowMissingColumns=True)
        .withColumn("next_planned_date", F.min("planned_date").over(lookahead_window))
        .filter(~F.col("next_planned_date").eqNullSafe(F.col("run_date")))
        .drop("planned_date")
    )


def compute_plan_totals(routes: DataFrame, depot: Position = CITY_CENTER) -> DataFrame:
    """Aggregate daily route and stop counts, recomputed distance, and cost under the balanced objective."""
    tours = (
        routes.filter(F.array_size(filter_valid_positions("stops")) > 0)
        .withColumn("line", make_line("stops"))
        .select(
            "run_date",
            F.array_size("line").alias("stops"),
            array_sum(tour_legs("line", depot)).alias("metres"),
        )
    )
    return tours.groupBy("run_date").agg(
        F.count("*").alias("route_count"),
        F.sum("stops").alias("stop_count"),
        metres_to_kilometres(F.sum("metres"), 1).alias("total_km"),
        F.max("metres").alias("longest_m"),
        (F.sum("metres") + ROUTE_SPAN_COST_WEIGHT * F.max("metres")).alias(
            "balanced_cost"
        ),
    )
