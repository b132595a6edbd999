"""Clean drivers' morning reports and upsert them into the fleet table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import timestamp_from_minutes
from kerbside.functions.formats import point_from_wkt
from kerbside.functions.geometry import in_box
from kerbside.operators.keyed import top_n_per_key
from kerbside.settings import AVAILABLE, SERVICE_AREA, BoundingBox

# Deduplication keeps the first report per driver and day, sorted ascending by these columns with nulls last.
REPORT_PREFERENCE = ("lat", "lon", "capacity_kg", "status", "district")


def clean_drivers(
    raw_reports: DataFrame, area: BoundingBox = SERVICE_AREA
) -> DataFrame:
    """Keep reports with an id and a position in ``area``, one per driver and day. Null status defaults to available."""
    valid_reports = raw_reports.filter(F.col("driver_id").isNotNull() & in_box(area))
    sort_order = [F.asc_nulls_last(name) for name in REPORT_PREFERENCE]
    return top_n_per_key(valid_reports, ["run_date", "driver_id"], sort_order).fillna(
        {"status": AVAILABLE}
    )


def available_drivers(
    raw_reports: DataFrame, area: BoundingBox = SERVICE_AREA
) -> DataFrame:
    """Return the cleaned reports of drivers who are available for route assignment."""
    return clean_drivers(raw_reports, area).filter(F.col("status") == AVAILABLE)


def import_fleet(fleet_dump: DataFrame) -> DataFrame:
    """Build a fleet table from a database dump that stores positions as WKT."""
    location = point_from_wkt("location")
    return fleet_dump.select(
        "driver_id",
        location["lat"].alias("lat"),
        location["lon"].alias("lon"),
        "home_district",
        F.col("capacity_kg").cast("double").alias("capacity_kg"),
        "status",
        "last_updated_at",
        F.lit(None).cast("date").alias("last_report_date"),
    )


def upsert_fleet(
    fleet: DataFrame, reports: DataFrame, updated_at: datetime | None = None
) -> DataFrame:
    """Upsert any number of days of cleaned reports into the fleet table, as if applied in date order.

    New drivers get their home district and capacity from their first report. The latest report sets position
    and status unless a later one has already been applied, so replaying an old day is a no-op. Updated rows
    are timestamped with ``updated_at``, which defaults to the start of the report's day.
    """
    driver_updates = reports.groupBy("driver_id").agg(
        F.min_by(
            F.struct(F.col("district").alias("home_district"), "capacity_kg"),
            "run_date",
        ).alias("first"),
        F.max_by(F.struct("lat", "lon", "status", "run_date"), "run_date").alias(
            "last"
        ),
    )
    report_date = F.col("last.run_date")
    is_newer = report_date >= F.coalesce("last_report_date", report_date)

    def update_if_newer(name: str, value: Column) -> Column:
        return F.when(is_newer, value).otherwise(F.col(name)).alias(name)

    def set_on_insert(name: str) -> Column:
        return (
            F.when(F.col("is_known"), F.col(name))
            .otherwise(F.col("first")[name])
            .alias(name)
        )

    return (
        fleet.withColumn("is_known", F.lit(True))
        .join(driver_updates, "driver_id", "full")
        .select(
            "driver_id",
            update_if_newer("lat", F.col("last.lat")),
            update_if_newer("lon", F.col("last.lon")),
            set_on_insert("home_district"),
            set_on_insert("capacity_kg"),
            update_if_newer("status", F.col("last.status")),
            update_if_newer(
                "last_updated_at",
                (
                    timestamp_from_minutes(report_date)
                    if updated_at is None
                    else F.lit(updated_at)
                ),
            ),
            update_if_newer("last_report_date", report_date),
        )
    )


def final_fleet(fleet_dump: DataFrame, raw_reports: DataFrame) -> DataFrame:
    """Return the fleet table after importing a database dump, then cleaning and upserting all raw reports."""
    return upsert_fleet(import_fleet(fleet_dump), clean_drivers(raw_reports))


def find_new_drivers(fleet: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the reported driver ids that are not yet in the fleet table, each with its first report date."""
    first_report_dates = reports.groupBy("driver_id").agg(
        F.min("run_date").alias("run_date")
    )
    return first_report_dates.join(fleet.select("driver_id"), "driver_id", "left_anti")


def build_vehicle_history(reports: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each driver's capacity and district from cleaned reports.

    The fleet table keeps only the initial values. Each version runs from ``valid_from`` (inclusive) to ``valid_until``
    (exclusive), which is null for the current version. Expects at most one report per driver and day.
    """
    driver_window = Window.partitionBy("driver_id").orderBy("run_date")
    tracked_cols = F.struct("capacity_kg", "district")
    changes = reports.withColumn(
        "is_repeat", tracked_cols.eqNullSafe(F.lag(tracked_cols).over(driver_window))
    ).filter(~F.col("is_repeat"))
    return changes.select(
        "driver_id",
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(driver_window).alias("valid_until"),
        "capacity_kg",
        "district",
    )
