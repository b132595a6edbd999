"""Data contract checks, quality gates and audits for the raw data."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.days import collect_run_dates
from kerbside.operators import gates, validation
from kerbside.operators.fleet import final_fleet
from kerbside.operators.orders import clean_order_keys, reconcile
from kerbside.operators.routing.problems import input_checks
from kerbside.operators.routing.saved_plans import current_plans
from kerbside.plans.bronze import split_by_contract
from kerbside.sources.inputs import InputReader
from kerbside.sources.lake import Lake


def order_contract_violations(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Split raw orders into valid and quarantined rows, and return the latter with their failing columns."""
    raw_orders = InputReader(spark, data_dir).orders
    lake = lake or Lake.temporary(spark)
    split_by_contract(lake, "orders", raw_orders, collect_run_dates(raw_orders))
    return lake.quarantine("orders").read().select("run_date", "order_id", "violations")


def driver_contract_violations(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Split driver reports into valid and quarantined rows, and return the latter with their failing columns."""
    raw_drivers = InputReader(spark, data_dir).drivers
    lake = lake or Lake.temporary(spark)
    split_by_contract(lake, "drivers", raw_drivers, collect_run_dates(raw_drivers))
    return (
        lake.quarantine("drivers").read().select("run_date", "driver_id", "violations")
    )


def road_extract_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each raw road extract has elements and that every element has an ID."""
    return validation.validate_road_extracts(InputReader(spark, data_dir).roads)


def bronze_volume_gate(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that each day's road count meets the minimum and its order count matches the manifest.

    Failed days are logged as errors. With ``strict`` they raise ``GateFailure`` with the report attached.
    """
    inputs = InputReader(spark, data_dir)
    return _run_hard_gate(
        "volume",
        gates.volume_checks(inputs.orders, inputs.roads, inputs.manifests),
        strict,
    )


def silver_quality_gates(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check each day's drop rate, null coordinate rate and count of out-of-bounds clean orders.

    Failed checks are logged as errors. With ``strict`` they raise ``GateFailure`` with the report attached.
    """
    return _run_hard_gate(
        "silver", gates.silver_checks(InputReader(spark, data_dir).orders), strict
    )


def gold_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn about days with unassigned orders or a route of 200 km or more."""
    inputs = InputReader(spark, data_dir)
    checks = gates.gold_checks(
        clean_order_keys(inputs.orders), current_plans(inputs.plans)
    )
    return gates.enforce("route", checks, gates.SOFT)


def serving_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows that would violate each serving table constraint: primary key, not-null, check and foreign key."""
    inputs = InputReader(spark, data_dir)
    fleet = final_fleet(inputs.stored_drivers, inputs.drivers)
    return validation.audit_constraints(
        inputs.orders, inputs.drivers, inputs.plans, fleet
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's raw order count with the rows loaded and the rows dropped for each reason."""
    return reconcile(InputReader(spark, data_dir).orders)


def routing_input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with no orders, no drivers, or more drivers than orders."""
    inputs = InputReader(spark, data_dir)
    return input_checks(inputs.orders, inputs.drivers)


def _run_hard_gate(name: str, checks: DataFrame, strict: bool) -> DataFrame:
    try:
        return gates.enforce(name, checks)
    except gates.GateFailure as exc:
        if strict:
            raise
        return exc.report
