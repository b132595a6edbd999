"""Dashboard reports computed directly from the input tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.days import distinct_run_dates
from kerbside.operators import reports
from kerbside.operators.fleet import clean_drivers, final_fleet, build_vehicle_history
from kerbside.operators.orders import clean_orders, first_order_days, loaded_orders
from kerbside.operators.routing import execution, saved_plans
from kerbside.operators.routing.assembly import visits
from kerbside.operators.routing.saved_plans import current_plans
from kerbside.operators.tracking import distinct_fixes, speed_grid
from kerbside.sources.inputs import InputReader


def latest_kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's KPIs with display labels."""
    inputs = InputReader(spark, data_dir)
    return reports.latest_overview(
        reports.daily_kpis(first_order_days(inputs.orders), current_plans(inputs.plans))
    )


def driver_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all drivers by route length for each day, including idle drivers."""
    return reports.driver_ranking(*_fleet_routes_and_days(InputReader(spark, data_dir)))


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, assigned and idle drivers per day."""
    return reports.fleet_utilization(
        *_fleet_routes_and_days(InputReader(spark, data_dir))
    )


def district_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by order count for each day."""
    return reports.district_volume(loaded_orders(InputReader(spark, data_dir).orders))


def route_map_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled stop markers for the route map."""
    return reports.stop_markers(current_plans(InputReader(spark, data_dir).plans))


def plan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's route count, stop count, distance in kilometres and cost under the balanced objective."""
    return saved_plans.compute_plan_totals(
        current_plans(InputReader(spark, data_dir).plans)
    )


def delivery_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders planned, delivered, and delivered within their window, per day and priority."""
    inputs = InputReader(spark, data_dir)
    return reports.punctuality(
        clean_orders(inputs.orders), current_plans(inputs.plans), inputs.scans
    )


def plan_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visited, reassigned, skipped and out-of-sequence orders for each current plan."""
    inputs = InputReader(spark, data_dir)
    return execution.compute_plan_adherence(current_plans(inputs.plans), inputs.scans)


def delivery_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the driver's GPS position was within range of the delivery address at each order's first scan."""
    inputs = InputReader(spark, data_dir)
    order_visits = visits(inputs.scans, clean_orders(inputs.orders))
    return execution.audit_visit_positions(order_visits, distinct_fixes(inputs.pings))


def driver_vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's history of reported vehicle capacity and district, with validity periods (SCD Type 2)."""
    return build_vehicle_history(clean_drivers(InputReader(spark, data_dir).drivers))


def traffic_speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate driving speeds from GPS fixes by grid cell and hour of day."""
    return speed_grid(distinct_fixes(InputReader(spark, data_dir).pings))


def _fleet_routes_and_days(
    inputs: InputReader,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    fleet = final_fleet(inputs.stored_drivers, inputs.drivers)
    return (
        fleet,
        current_plans(inputs.plans),
        distinct_run_dates(inputs.drivers, inputs.plans),
    )
