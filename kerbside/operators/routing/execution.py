"""Route execution checks: compare delivery scans with route plans and GPS fixes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import minutes_between
from kerbside.functions.geodesy import haversine_m
from kerbside.operators.keyed import skew_safe_join, disable_broadcast, union_all
from kerbside.operators.orders import ORDER_KEY
from kerbside.operators.routing.assembly import VISIT_ORDER, first_scans
from kerbside.operators.routing.saved_plans import ROUTE_KEY
from kerbside.operators.tracking import (
    MAX_MOVE_MINUTES,
    MAX_SPEED_KMH,
    PERIOD_KEY,
    in_periods,
)

# Distance tolerance between a vehicle and the delivery address, allowing for GPS error and walking distance.
DOORSTEP_REACH_M = 200


def compute_plan_adherence(routes: DataFrame, scans: DataFrame) -> DataFrame:
    """Count each route's distinct orders by outcome. Routes without orders are omitted.

    An order is ``visited`` by the assigned driver, ``handed_over`` to another driver or ``skipped``. A visited
    order is also ``brought_forward`` if the driver scanned it before an order planned earlier in the route.
    """
    exploded_orders = F.posexplode(F.array_distinct(F.array_compact("stops.order_id")))
    stops = routes.select(*ROUTE_KEY, exploded_orders.alias("position", "order_id"))
    order_scans = first_scans(scans).select(
        *ORDER_KEY, F.col("driver_id").alias("by"), F.struct(*VISIT_ORDER).alias("at")
    )
    is_assigned_driver = F.col("by") == F.col("driver_id")
    running_window = Window.partitionBy(*ROUTE_KEY).orderBy("position")
    return (
        skew_safe_join(stops, disable_broadcast(order_scans), ORDER_KEY)
        .withColumn(
            "latest_so_far",
            F.max(F.when(is_assigned_driver, F.col("at"))).over(running_window),
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            F.count("*").alias("planned"),
            F.count_if(is_assigned_driver).alias("visited"),
            F.count_if(~is_assigned_driver).alias("handed_over"),
            F.count_if(F.col("by").isNull()).alias("skipped"),
            F.count_if(
                is_assigned_driver & (F.col("at") < F.col("latest_so_far"))
            ).alias("brought_forward"),
        )
    )


def audit_visit_positions(
    visits: DataFrame, fixes: DataFrame, gap_minutes: int = MAX_MOVE_MINUTES
) -> DataFrame:
    """Validate each visit's position against the driver's GPS fixes.

    ``before_m`` and ``after_m`` are the distances in whole metres from the address to the last fix at or before the
    scan and the first fix after it, if within ``gap_minutes``. The ``verdict`` is ``untracked`` if both are null,
    ``plausible`` if the address is reachable from either fix in the elapsed time, and ``implausible`` otherwise.
    """
    visits_with_fixes = _with_adjacent_fixes(visits, fixes, gap_minutes)

    def minutes_to_fix(side: str) -> Column:
        return F.abs(minutes_between("scanned_at", f"{side}.pinged_at"))

    def metres_to_fix(side: str) -> Column:
        return F.when(
            minutes_to_fix(side) <= gap_minutes,
            F.floor(haversine_m("lat", "lon", f"{side}.lat", f"{side}.lon")),
        )

    def is_reachable(side: str) -> Column:
        return (
            F.col(f"{side}_m")
            <= DOORSTEP_REACH_M + minutes_to_fix(side) * MAX_SPEED_KMH * 1000 / 60
        )

    verdict = (
        F.when(F.coalesce("before_m", "after_m").isNull(), "untracked")
        .when(is_reachable("before") | is_reachable("after"), "plausible")
        .otherwise("implausible")
    )
    with_distances = visits_with_fixes.withColumns(
        {"before_m": metres_to_fix("before"), "after_m": metres_to_fix("after")}
    )
    return with_distances.select(
        *ORDER_KEY,
        "driver_id",
        "scanned_at",
        "before_m",
        "after_m",
        verdict.alias("verdict"),
    )


def _with_adjacent_fixes(
    visits: DataFrame, fixes: DataFrame, gap_minutes: int
) -> DataFrame:
    """As-of join visits to their previous and next fixes by sorting both together per driver and period."""
    fix_events = fixes.select(
        "driver_id",
        "pinged_at",
        "ping_id",
        F.struct("pinged_at", "lat", "lon").alias("fix"),
    )
    visit_events = visits.select(
        *ORDER_KEY,
        "driver_id",
        "scanned_at",
        "lat",
        "lon",
        F.col("scanned_at").alias("pinged_at"),
    )
    events = union_all(
        in_periods(fix_events, gap_minutes),
        in_periods(visit_events, gap_minutes).filter(~F.col("is_guest")),
    )
    period_window = Window.partitionBy(*PERIOD_KEY).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    asc_window = period_window.orderBy("pinged_at", F.asc_nulls_last("ping_id"))
    desc_window = period_window.orderBy(
        F.desc("pinged_at"), F.desc_nulls_first("ping_id")
    )
    last_fix = F.last("fix", ignorenulls=True)
    return events.withColumns(
        {"before": last_fix.over(asc_window), "after": last_fix.over(desc_window)}
    ).filter(F.col("fix").isNull())
