"""Tests for auditing delivery scans against route plans and GPS pings, using synthetic data."""

from kerbside import schemas
from kerbside.operators.routing.execution import (
    audit_visit_positions,
    compute_plan_adherence,
)
from kerbside.operators.routing.saved_plans import current_plans
from tests.support import RUN_DATE, create_df, plan, rows, make_scan, stop


def test_every_planned_order_is_visited_handed_over_or_skipped(spark):
    stops = [*map(stop, ("A", "B", "A", None, "C", "D", "E")), None]
    plans_df = current_plans(
        create_df(
            spark, schemas.ROUTE_PLANS, [plan(1, stops), plan(2, None, driver_id="D2")]
        )
    )
    scans = [
        make_scan(1, "B", 5, "failed"),
        make_scan(2, "A", 9),
        make_scan(3, "B", 30),
        make_scan(4, "E", 20),
        make_scan(5, "unplanned", 1),
    ]
    scans += [
        make_scan(6, "C", 99) | {"driver_id": "D2"},
        make_scan(7, None, 2),
        scans[0],
    ]
    expected_counts = {
        "planned": 5,
        "visited": 3,
        "handed_over": 1,
        "skipped": 1,
        "brought_forward": 1,
    }
    assert rows(
        compute_plan_adherence(plans_df, create_df(spark, schemas.SCANS, scans))
    ) == [{"run_date": RUN_DATE, "driver_id": "D1"} | expected_counts]
