"""Boundary-value tests for report queries, using small tables with hand-computed expected results."""

import json
import math

import pytest

from kerbside.queries import quality, reports, roads, spatial
from tests.support import (
    RUN_DATE,
    NAN,
    day,
    make_extract,
    order,
    make_ping,
    plan,
    report,
    rows,
    make_scan,
    stop,
    make_way,
    window,
    write_inputs,
    make_zone,
)

METRES_PER_DEGREE = math.pi * 6_371_000 / 180
MINUTES_PER_SECOND = 1 / 60


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns row tuples sorted by ``str``."""
    return lambda query, **tables: sorted(
        (
            tuple(row.values())
            for row in rows(query(spark, write_inputs(tmp_path, **tables)))
        ),
        key=str,
    )


def test_delivery_on_either_window_boundary_is_on_time(run):
    scan_minutes = {
        "opens": 540,
        "closes": 660,
        "early": 540 - MINUTES_PER_SECOND,
        "late": 660.5,
        "later": 661.5,
    }
    orders = [
        order(order_id, **window("09:00", "11:00"))
        for order_id in (*scan_minutes, "failed")
    ]
    orders += [order("reversed", priority=None, **window("12:00", "10:00"))]
    scans = [
        make_scan(scan_id, order_id, minute)
        for scan_id, (order_id, minute) in enumerate(scan_minutes.items())
    ]
    scans += [
        make_scan(7, "closes", 700),
        make_scan(8, "failed", 600, "Delivered"),
        make_scan(9, "reversed", 660),
    ]
    scans += [make_scan(10, "failed", 600) | {"run_date": day(1)}]
    plans = [
        plan(1, [stop("opens"), stop("late")]),
        plan(2, [stop("failed"), stop("failed")]),
    ]
    assert run(
        reports.delivery_punctuality,
        bronze_orders=orders,
        delivery_scans=scans,
        route_plans=plans,
    ) == [
        (RUN_DATE, "low", 6, 1, 5, 1, 2, 2, 1.0),
        (RUN_DATE, None, 1, 0, 1, 0, 0, 1, 60.0),
    ]


def test_speed_grid_groups_moves_up_to_600_seconds_by_start_hour_and_cell(run):
    moves = [
        (600, 60),
        (601, 60),
        (60, 3.01),
        (60, 2.99),
        (60, 129.9),
        (60, 130.1),
        (0, 60),
    ]
    pings = [
        make_ping(
            2 * driver_index + endpoint,
            59.5 + endpoint * seconds / 60,
            30.04 + endpoint * kmh / 3.6 * seconds / METRES_PER_DEGREE,
        )
        | {"driver_id": f"D{driver_index}"}
        for driver_index, (seconds, kmh) in enumerate(moves)
        for endpoint in (0, 1, 1)
    ]
    expected_speed = pytest.approx((600 * 60 + 60 * 3.01 + 60 * 129.9) / 720)
    assert run(reports.traffic_speed_grid, driver_pings=pings) == [
        ("300_312", 0, 3, 3, expected_speed)
    ]


def test_zone_demand_counts_shared_edge_in_both_zones_and_keeps_empty_days(run):
    zones = [
        make_zone(n, [(x, 30.0), (x + 0.25, 30.0), (x + 0.25, 30.25), (x, 30.25)])
        for n, x in ((1, 31.0), (2, 31.25))
    ]
    orders = [
        order("edge", priority="high"),
        order("corner", lat=30.25, lon=31.5),
        order("out", lat=30.2501),
    ]
    drivers = [
        report("D1", status=None),
        report("D2"),
        report("D3", lon=31.3, status="busy"),
    ]
    drivers += [report(run_date=day(1), lat=29.6)]
    tables = {
        "service_zones": [*zones, {"zone_id": 3}],
        "bronze_orders": orders * 2,
        "bronze_drivers": drivers,
    }
    assert run(spatial.zone_daily_demand, **tables) == [
        (RUN_DATE, 1, 1, 1, 2, 0.5),
        (RUN_DATE, 2, 2, 1, 0, None),
        (day(1), 1, 0, 0, 0, None),
        (day(1), 2, 0, 0, 0, None),
    ]


def test_loads_are_floored_and_grid_coordinates_round_half_up(run):
    orders = [
        order("A", lat=30.0, lon=31.25, weight_kg=2.59),
        order("B", lat=30.0, lon=31.3, weight_kg=None),
    ]
    orders += [order("C", lat=30.0, lon=31.2499, weight_kg=0.0)]
    drivers = [report("D1", lon=31.3, capacity_kg=7.49), report("D2", lat=30.3)]
    drivers += [
        report(str(capacity), capacity_kg=capacity) for capacity in (0.0, NAN, None)
    ]
    assert run(
        spatial.grid_supply_demand, bronze_orders=orders, bronze_drivers=drivers
    ) == [
        (RUN_DATE, "300_312", 1, 0, 0, 0, 0),
        (RUN_DATE, "300_313", 2, 1, 75, 74, 1),
        (RUN_DATE, "303_312", 0, 1, 0, 300, 0),
    ]


def test_order_is_uncovered_beyond_500_metres_and_district_ties_break_by_code_point(
    run,
):
    # A degree of latitude is 110,850 m on the UTM plane here, so the threshold is between 0.00450 and 0.00452 degrees.
    orders = [order("near", lat=30.0045, district="a"), order("on the road", lat=30.0)]
    orders += [
        order(str(n), lat=30.00452, district=district)
        for n, district in enumerate(("a", "Z", None, None))
    ]
    orders += [order("far", lat=30.1, district=None)]
    extracts = [make_extract([make_way(1, [(31.249, 30.0), (31.251, 30.0)])])]
    assert run(
        roads.road_coverage_gaps, bronze_orders=orders, bronze_roads=extracts
    ) == [
        (6001, 6250, 5, 4, 0.8, "Z"),
        (6020, 6250, 1, 1, 1.0, None),
    ]


def test_way_is_selected_if_it_intersects_road_bounding_box(run):
    included_ways = [
        make_way(1, [(31.5, 30.2)], "motorway_link"),
        make_way(2, [(31.0, 30.0), (None, 30.0), (31.6, 30.0)], "service"),
        make_way(3, [(31.0, 29.9), (31.6, 29.9)], "trunk"),
    ]
    excluded_ways = [
        make_way(4, [(31.5001, 30.2)]),
        make_way(5, [(31.4, 30.4), (31.7, 30.1)]),
        make_way(6, []),
        make_way(7, [(31.2, NAN)]),
    ]
    excluded_ways += [
        make_way(8, [(31.2, 30.0)], "Primary"),
        make_way(9, [(31.2, 30.0)], "tertiary"),
        make_way(None, [(31.2, 30.0)]),
    ]
    actual = run(
        roads.road_selection,
        bronze_roads=[
            make_extract(included_ways + excluded_ways),
            make_extract(included_ways, 2),
        ],
    )
    assert actual == [
        (RUN_DATE, 1, "motorway_link"),
        (RUN_DATE, 2, "service"),
        (RUN_DATE, 3, "trunk"),
    ]


def test_constraint_audit_allows_50_code_point_district_and_treats_nan_as_non_null(run):
    orders = [
        order("A", district="🚚" * 50, lat=NAN, priority=None),
        order("A", run_date=day(1), district="é" * 51),
    ]
    orders += [order(None, lon=None, priority="High"), order(None), order("a")]
    drivers = [
        report(),
        report(),
        report(run_date=day(1)),
        report(None, lat=None),
        report("outside", lat=0.0),
    ]
    plans = [
        plan(n, [], driver_id=driver_id)
        for n, driver_id in enumerate(
            ("D1", "stored", None, "D1 ", "outside", "outside")
        )
    ]
    stored_drivers = [{"driver_id": "stored", "location": "POINT(31 30)"}]
    tables = {
        "bronze_orders": orders,
        "bronze_drivers": drivers,
        "route_plans": plans,
        "stored_drivers": stored_drivers,
    }
    assert run(quality.serving_constraint_audit, **tables) == [
        ("drivers", "location_not_null", 5, 1),
        ("drivers", "primary_key", 5, 2),
        ("orders", "district_length", 5, 1),
        ("orders", "location_not_null", 5, 1),
        ("orders", "primary_key", 5, 3),
        ("orders", "priority_check", 5, 1),
        ("routes", "driver_reference", 6, 3),
    ]


def test_plan_totals_truncate_each_leg_and_round_the_sum_half_up(run):
    def make_stop_north_of_depot(metres: float) -> dict:
        return stop("A", 30.0444 + metres / METRES_PER_DEGREE, 31.2357)

    plans = [
        plan(1, [make_stop_north_of_depot(9000)]),
        plan(
            2,
            [
                make_stop_north_of_depot(1000.9),
                stop("B", None),
                make_stop_north_of_depot(1000.9),
            ],
        ),
    ]
    plans += [
        plan(3, [make_stop_north_of_depot(125.9)], driver_id="D2"),
        plan(4, [stop("C", NAN)], driver_id="D3"),
    ]
    plans += [plan(5, [], run_date=day(1))]
    assert run(reports.plan_totals, route_plans=plans) == [
        (RUN_DATE, 2, 3, 2.3, 2000, 202_250)
    ]
