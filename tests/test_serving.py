"""Tests for serving tables: merge rules, atomic loads, SQL access, reports and the database copy."""

import pytest

from kerbside import schemas
from kerbside.operators.fleet import (
    clean_drivers,
    final_fleet,
    upsert_fleet,
    build_vehicle_history,
)
from kerbside.operators.orders import clean_orders
from kerbside.operators.routing.saved_plans import (
    current_plans,
    to_serving_routes,
    find_unassigned_orders,
    with_stops,
)
from kerbside.plans.analyst_sql import read_serving_tables
from tests.support import (
    RUN_DATE,
    NAN,
    at,
    by,
    day,
    create_df,
    order,
    plan,
    report,
    rows,
    stop,
)


def collect_serving_tables(lake) -> dict[str, list[str]]:
    return {
        name: sorted(map(repr, rows(table)))
        for name, table in read_serving_tables(lake.serving).items()
    }


def test_upsert_updates_only_position_status_and_time_for_existing_driver(spark):
    stored_drivers = [
        {
            "driver_id": "known",
            "location": "POINT(31.1 30.1)",
            "status": "busy",
            "last_updated_at": at(10**6),
        },
        {"driver_id": "retired", "location": "somewhere", "home_district": "South"},
    ]
    reports = [
        report("known", status=None),
        report("new", district=None),
        report("new", run_date=day(1), lat=30.2),
    ]
    fleet_df = final_fleet(
        create_df(spark, schemas.STORED_DRIVERS, stored_drivers),
        create_df(spark, schemas.RAW_DRIVERS, reports),
    )
    expected = {
        ("known", 30.04, 31.23, None, None, "available", at(0), RUN_DATE),
        ("new", 30.2, 31.23, None, 30.0, "available", at(1440), day(1)),
        ("retired", None, None, "South", None, None, None, None),
    }
    assert {tuple(row.values()) for row in rows(fleet_df)} == expected
    stale_reports_df = clean_drivers(create_df(spark, schemas.RAW_DRIVERS, reports[:2]))
    assert {
        tuple(row.values()) for row in rows(upsert_fleet(fleet_df, stale_reports_df))
    } == expected


def test_concurrent_loads_publish_only_first_to_finish(lake):
    with pytest.raises(FileExistsError), lake.serving.loading(), lake.serving.loading():
        pass


def test_serving_routes(spark):
    stops = [stop("A"), stop("B", lat=NAN), None, stop(None, 30.06, 31.22, None)]
    plans = [plan(9, [], saved_at=at(-1)), plan(1, []), plan(2, stops)]
    plans += [plan(3, None, driver_id="D2"), plan(4, [], driver_id=None)]
    routes = by(
        with_stops(
            to_serving_routes(
                current_plans(create_df(spark, schemas.ROUTE_PLANS, plans))
            )
        ),
        "plan_id",
    )
    assert routes.keys() == {2, 3}
    assert repr(routes[2]["stops"]) == repr(stops)
    assert routes[2]["route_geometry"] == [
        {"lon": 31.25, "lat": 30.05},
        {"lon": 31.22, "lat": 30.06},
    ]
    assert (routes[2]["stop_count"], routes[2]["total_duration_min"]) == (4, 7 + 9 + 8)
    assert [
        routes[3][name] for name in ("stops", "route_geometry", "total_duration_min")
    ] == [[], None, None]


def test_validity_interval_ends_only_when_vehicle_or_district_changes(spark):
    capacities = {0: None, 1: None, 4: 30.0, 9: 30.0, 10: None}
    reports = [
        report(run_date=day(offset), capacity_kg=kg, district=None)
        for offset, kg in capacities.items()
    ]
    history_df = build_vehicle_history(
        clean_drivers(create_df(spark, schemas.RAW_DRIVERS, reports * 2))
    )
    assert by(history_df, "valid_from", "valid_until", "capacity_kg").keys() == {
        (day(0), day(4), None),
        (day(4), day(10), 30.0),
        (day(10), None, None),
    }


def test_unassigned_orders_use_only_later_current_plans_for_next_planned_date(spark):
    orders_df = clean_orders(
        create_df(
            spark,
            schemas.RAW_ORDERS,
            [order(order_id) for order_id in ("served", "draft", "later")],
        )
    )
    plans = [
        plan(1, [stop("draft")]),
        plan(2, [stop("served", None, None), stop(None)]),
    ]
    plans += [
        plan(10 + offset, [stop("later")], run_date=day(offset))
        for offset in (-1, 2, 3)
    ]
    unassigned_df = find_unassigned_orders(
        orders_df, current_plans(create_df(spark, schemas.ROUTE_PLANS, plans))
    )
    assert {
        row["order_id"]: row["next_planned_date"] for row in rows(unassigned_df)
    } == {"draft": None, "later": day(2)}
