"""Tests that route planners satisfy all constraints, reach known optima, and beat a nearest-neighbor baseline."""

import random

import pytest

from kerbside.operators.routing import balanced
from kerbside.operators.routing.balanced import plan_balanced_routes
from kerbside.queries.shared_sql import statement
from kerbside.schemas import DEPOTS
from tests.brute_force import CENTER
from tests.plan_rules import (
    generate_mixed_orders,
    check_balanced_day,
    create_input_dfs,
    with_order_constraints,
)
from tests.support import by, day, order, report, rows, window

SAMPLE_ORDERS = [
    order("O1", lat=30.05, lon=31.25),
    order("O2", lat=30.06, lon=31.22),
    order("O3", lat=30.04, lon=31.28),
]


@pytest.fixture(scope="module")
def terms(sql):
    return sql(
        statement(
            "SELECT run_date, order_id, lat, lon, demand, start_min, end_min FROM order_terms"
        )
    )


@pytest.fixture(scope="module")
def drivers(sql):
    return sql(statement("FROM available_reports"))


def test_balanced_routes_are_optimal_for_sample_orders(spark):
    plan = rows(
        plan_balanced_routes(
            *create_input_dfs(spark, SAMPLE_ORDERS, [report("D1"), report("D2")])
        )
    )
    assert {stop["order_id"]: stop["route_m"] for stop in plan} == {
        "O1": 6904,
        "O2": 6904,
        "O3": 8584,
    }


def test_unsolved_day_does_not_block_other_days(spark):
    orders = [
        row | {"run_date": day(offset)}
        for row in [*SAMPLE_ORDERS, order("far", lat=30.2)]
        for offset in range(3)
    ]
    fleet = [report("D1"), report("D2"), report("D1", run_date=day(1))]
    plan = rows(
        plan_balanced_routes(*create_input_dfs(spark, orders, fleet), max_route_m=8584)
    )
    assert {
        (stop["run_date"], stop["status"]) for stop in plan if stop["order_id"] != "far"
    } == {
        (day(0), "routed"),
        (day(1), "unsolved"),
        (day(2), "unsolved"),
    }
    assert {stop["status"] for stop in plan if stop["order_id"] == "far"} == {
        "out_of_reach"
    }


def test_balanced_routes_span_small_tiles(spark):
    orders = generate_mixed_orders(900)
    fleet = [report(f"D{i}") for i in range(40)]
    plan = with_order_constraints(
        plan_balanced_routes(*create_input_dfs(spark, orders, fleet), tile_size=25),
        orders,
    )
    assert check_balanced_day(plan, {row["driver_id"] for row in fleet}) <= 1.05


def make_order_grid(size: int, step: float) -> list[dict]:
    """Build a dense grid of orders that one driver can serve, but only with a near-optimal route."""
    positions = [
        (CENTER[0] + row * step, CENTER[1] + column * step)
        for row in range(size)
        for column in range(size)
    ]
    return [
        order(f"{i:04d}", lat=lat, lon=lon) for i, (lat, lon) in enumerate(positions)
    ]


@pytest.mark.parametrize(
    "tile_size, pieces", [(1000, 1400), (100, 1400), (1000, 800), (300, 800)]
)
def test_tile_boundary_detours_do_not_leave_day_unsolved(
    spark, monkeypatch, tile_size, pieces
):
    monkeypatch.setattr(balanced, "PIECES_PER_BUNDLE", pieces)
    orders = make_order_grid(33, 0.00045)
    plan = with_order_constraints(
        plan_balanced_routes(
            *create_input_dfs(spark, orders, [report()]), tile_size=tile_size
        ),
        orders,
    )
    assert check_balanced_day(plan, {"D1"}) <= 1.02


def test_balanced_plan_is_independent_of_other_days(spark):
    orders = generate_mixed_orders(150) + [
        row | {"run_date": day(1)} for row in make_order_grid(25, 0.001)
    ]
    fleet = [report(f"D{i}", run_date=day(i % 2)) for i in range(60)]
    inputs = create_input_dfs(spark, orders[:150], fleet), create_input_dfs(
        spark, orders, fleet
    )
    single_day_df, multi_day_df = (
        plan_balanced_routes(*input_dfs, tile_size=12) for input_dfs in inputs
    )
    assert by(single_day_df, "order_id") == by(
        multi_day_df.filter(f"run_date = '{day(0)}'"), "order_id"
    )
