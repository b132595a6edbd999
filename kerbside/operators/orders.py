"""Cleaning and enriching orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import (
    clock_minutes,
    timestamp_from_minutes,
    parse_timestamp,
)
from kerbside.functions.geodesy import to_utm, with_utm
from kerbside.functions.geometry import in_box, planar_distance
from kerbside.functions.grids import grid_cell
from kerbside.operators.keyed import top_n_per_key
from kerbside.schemas import (
    GOLD_ORDERS,
    PSEUDONYMIZED_ORDERS,
    SERVING_ORDERS,
    column_names,
)
from kerbside.settings import CITY_CENTER, SERVICE_AREA, BoundingBox, Position

ORDER_KEY = ("run_date", "order_id")

# Deduplication keeps the first row by these columns (ascending, nulls last), regardless of input order.
DEDUP_SORT_COLUMNS = (
    "created_at",
    "lat",
    "lon",
    "district",
    "priority",
    "weight_kg",
    "delivery_window_start",
    "delivery_window_end",
)
PSEUDONYM_DIGITS = 16


def dedup_sort_order() -> list[Column]:
    """Return the sort order that determines which duplicate of an order is kept."""
    return [F.asc_nulls_last(name) for name in DEDUP_SORT_COLUMNS]


def usable_orders(raw_orders: DataFrame, area: BoundingBox = SERVICE_AREA) -> DataFrame:
    """Return rows with an order ID and coordinates inside ``area``. An unparseable ``created_at`` becomes null."""
    valid_orders = raw_orders.filter(F.col("order_id").isNotNull() & in_box(area))
    return valid_orders.withColumn("created_at", parse_timestamp("created_at"))


def clean_orders(raw_orders: DataFrame, area: BoundingBox = SERVICE_AREA) -> DataFrame:
    """Return valid orders, deduplicated by run date and order ID."""
    return top_n_per_key(usable_orders(raw_orders, area), ORDER_KEY, dedup_sort_order())


def clean_order_keys(
    raw_orders: DataFrame, area: BoundingBox = SERVICE_AREA
) -> DataFrame:
    """Return the run date and ID of each clean order. No sort is needed, as duplicates share the same key."""
    return usable_orders(raw_orders, area).select(*ORDER_KEY).distinct()


def loaded_orders(raw_orders: DataFrame, area: BoundingBox = SERVICE_AREA) -> DataFrame:
    """Return the serving table's contents after loading all days: the clean order from each ID's earliest run date."""
    earliest_orders = top_n_per_key(
        usable_orders(raw_orders, area), ["order_id"], ["run_date", *dedup_sort_order()]
    )
    return to_serving_orders(earliest_orders)


def first_order_days(
    raw_orders: DataFrame, area: BoundingBox = SERVICE_AREA
) -> DataFrame:
    """Return the ID and earliest run date of each loaded order, without ranking its duplicates."""
    return (
        usable_orders(raw_orders, area)
        .groupBy("order_id")
        .agg(F.min("run_date").alias("run_date"))
    )


def to_serving_orders(orders: DataFrame) -> DataFrame:
    """Convert the delivery windows of clean orders to timestamps on their run date. Invalid times become null."""
    window_cols = {
        f"window_{bound}": timestamp_from_minutes(
            "run_date", clock_minutes(f"delivery_window_{bound}")
        )
        for bound in ("start", "end")
    }
    return orders.withColumns(window_cols).select(column_names(SERVING_ORDERS))


def to_gold_orders(orders: DataFrame, center: Position = CITY_CENTER) -> DataFrame:
    """Enrich clean orders with their projected distance from ``center`` and their grid cell."""
    origin = to_utm(center.lat, center.lon)
    distance_m = planar_distance(F.col("x") - origin["x"], F.col("y") - origin["y"])
    return (
        with_utm(orders)
        .withColumns(
            {"dist_from_center_km": distance_m / 1000, "grid_cell": grid_cell()}
        )
        .select(column_names(GOLD_ORDERS))
    )


def pseudonymize(orders: DataFrame, salt: str) -> DataFrame:
    """Replace each order ID with a salted hash that is stable across run dates."""
    digest = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("order_id")), 256)
    return orders.withColumn(
        "order_pseudonym", F.substring(digest, 1, PSEUDONYM_DIGITS)
    ).select(column_names(PSEUDONYMIZED_ORDERS))


def reconcile(raw_orders: DataFrame, area: BoundingBox = SERVICE_AREA) -> DataFrame:
    """Reconcile daily row counts, counting each raw row as loaded or under its first rejection reason."""
    rejection_rules = {
        "missing_position": F.col("lat").isNull() | F.col("lon").isNull(),
        "outside_box": ~in_box(area),
        "missing_id": F.col("order_id").isNull(),
    }
    is_valid = F.col("fault").isNull()
    row_counts = (
        raw_orders.withColumn(
            "fault",
            F.coalesce(
                *(
                    F.when(condition, reason)
                    for reason, condition in rejection_rules.items()
                )
            ),
        )
        .groupBy(
            "run_date", "fault", F.when(is_valid, F.col("order_id")).alias("order_id")
        )
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "is_first_day",
            F.col("run_date") == F.min("run_date").over(Window.partitionBy("order_id")),
        )
    )
    return row_counts.groupBy("run_date").agg(
        F.sum("copies").alias("raw_rows"),
        *(
            F.sum(F.when(F.col("fault") == reason, F.col("copies")).otherwise(0)).alias(
                reason
            )
            for reason in rejection_rules
        ),
        F.sum(F.when(is_valid, F.col("copies") - 1).otherwise(0)).alias(
            "same_day_copies"
        ),
        F.count_if(is_valid & ~F.col("is_first_day")).alias("already_loaded"),
        F.count_if(is_valid & F.col("is_first_day")).alias("loaded"),
    )
