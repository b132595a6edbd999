"""Constraint checks for route plans, and nearest-neighbour baselines for measuring plan quality."""

import random
from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np

from kerbside import schemas
from tests.brute_force import CENTER, haversine, leg_m, leg_min, place, tour_length_m
from tests.support import by, create_df, order, window

TIME_WINDOWS = [
    ("9:0", "21:0"),
    ("9:0", "11:0"),
    ("12:0", "14:0"),
    ("17:30", "21:0"),
    ("21:0", "9:0"),
    ("0:0", "0:4"),
]
cached_leg_min = cache(leg_min)


@dataclass
class PlanQualityMetrics:
    """Totals for a plan and the nearest-neighbour baseline, accumulated across routing problems."""

    served: int = 0
    minutes: int = 0
    most_that_fit: int = 0
    simple_served: int = 0
    simple_minutes: int = 0

    @property
    def served_share(self) -> float:
        return self.served / self.most_that_fit

    @property
    def minutes_ratio(self) -> float:
        return (self.minutes / self.served) / (self.simple_minutes / self.simple_served)


def create_input_dfs(spark, orders, drivers):
    return create_df(spark, schemas.RAW_ORDERS, orders), create_df(
        spark, schemas.RAW_DRIVERS, drivers
    )


def with_order_constraints(plan, constraints: list[dict]) -> list[dict]:
    """Join plan rows to their order constraints, asserting exactly one row per order."""
    stops = by(plan, "run_date", "order_id")
    orders = by(constraints, "run_date", "order_id")
    assert stops.keys() == orders.keys()
    return [orders[key] | stop for key, stop in stops.items()]


def get_driver_capacities(drivers: list[dict]) -> dict[str, int]:
    return {
        row["driver_id"]: int(row["capacity_kg"] * 10)
        for row in drivers
        if (row["capacity_kg"] or 0) > 0
    }


def generate_mixed_orders(count: int) -> list[dict]:
    """Generate orders with varied weights and time windows, a third of them at the same address."""
    rng, orders = random.Random(19), []
    for i in range(count):
        lat, lon = (
            (30.1, 31.3)
            if i % 3 == 0
            else (rng.gauss(30.05, 0.07), rng.gauss(31.25, 0.07))
        )
        time_window = rng.choices(TIME_WINDOWS, (30, 6, 6, 6, 1, 1))[0]
        weight = rng.choices(
            (rng.uniform(0.5, 12), 0.0, None, 90.0, 1e300), (40, 1, 1, 1, 1)
        )[0]
        orders.append(
            order(
                f"{i:04d}", lat=lat, lon=lon, weight_kg=weight, **window(*time_window)
            )
        )
    return orders


def group_records(records: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for record in records:
        groups[tuple(record[key] for key in keys)].append(record)
    return groups


def get_trips_by_driver(stops: list[dict]) -> dict[str, list[dict]]:
    """Return each driver's stops in order, asserting that sequence numbers are contiguous from 1."""
    trips = {}
    for (driver_id,), trip in group_records(
        [stop for stop in stops if stop["driver_id"] is not None], "driver_id"
    ).items():
        trips[driver_id] = sorted(trip, key=lambda stop: stop["sequence"])
        assert [stop["sequence"] for stop in trips[driver_id]] == list(
            range(1, len(trip) + 1)
        )
    return trips


def check_depot_plan(
    stops: list[dict],
    capacities: dict[str, int],
    metrics: PlanQualityMetrics,
    depot=CENTER,
) -> None:
    """Validate one depot's daily plan and update ``metrics``. ``stops`` must have both plan and order columns."""
    trips = get_trips_by_driver(stops)
    for driver_id, trip in trips.items():
        assert sum(stop["demand"] for stop in trip) <= capacities[driver_id]
        location, prev_arrival = depot, None
        for stop in trip:
            minutes = leg_min(location, place(stop))
            arrival = stop["arrival_min"]
            assert stop["leg_m"] == leg_m(location, place(stop))
            assert stop["start_min"] <= arrival <= stop["end_min"]
            assert (
                arrival >= minutes
                if prev_arrival is None
                else minutes <= arrival - prev_arrival <= minutes + 30
            )
            location, prev_arrival, metrics.minutes = (
                place(stop),
                arrival,
                metrics.minutes + minutes,
            )
        assert prev_arrival + leg_min(location, depot) <= 1440
        metrics.minutes += leg_min(location, depot)
        metrics.served += len(trip)

    max_idle_capacity = max(
        (
            capacity
            for driver_id, capacity in capacities.items()
            if driver_id not in trips
        ),
        default=-1,
    )
    for stop in stops:
        if stop["driver_id"] is None:
            assert (stop["sequence"], stop["leg_m"], stop["arrival_min"]) == (
                None,
                None,
                None,
            )
            minutes = leg_min(depot, place(stop))
            is_time_feasible = max(stop["start_min"], minutes) <= min(
                stop["end_min"], 1440 - minutes
            )
            assert not (
                is_time_feasible and stop["demand"] <= max_idle_capacity
            ), f"an idle driver could serve {stop}"

    if capacities:
        loads = accumulate(sorted(stop["demand"] for stop in stops))
        total_capacity = sum(capacities.values())
        metrics.most_that_fit += sum(load <= total_capacity for load in loads)
    _plan_nearest_first(stops, capacities, metrics, depot)


def trip_minutes(trip: list[dict], capacity: int, depot=CENTER) -> int | None:
    """Return the total minutes of all legs, or None if the trip exceeds capacity or has no feasible schedule."""
    if sum(stop["demand"] for stop in trip) > capacity:
        return None
    location = depot
    earliest = 0
    latest = 1440
    total = 0
    for stop in (
        [*trip, {"lat": depot[0], "lon": depot[1], "start_min": 0, "end_min": 1440}]
        if trip
        else ()
    ):
        minutes = cached_leg_min(location, location := place(stop))
        earliest = max(earliest + minutes, stop["start_min"])
        latest = min(latest + minutes + 30, stop["end_min"])
        total += minutes
        if earliest > latest:
            return None
    return total


def check_no_feasible_insertion(
    stops: list[dict], capacities: dict[str, int], depot=CENTER
) -> None:
    """Assert that no unassigned order can be feasibly inserted at any position in any trip."""
    unassigned = [stop for stop in stops if stop["driver_id"] is None]
    for driver_id, trip in get_trips_by_driver(stops).items():
        spare_capacity = capacities[driver_id] - sum(stop["demand"] for stop in trip)
        for stop in (stop for stop in unassigned if stop["demand"] <= spare_capacity):
            for pos in range(len(trip) + 1):
                assert (
                    trip_minutes(
                        [*trip[:pos], stop, *trip[pos:]], capacities[driver_id], depot
                    )
                    is None
                )


def check_balanced_day(
    stops: list[dict], driver_ids: set[str], max_route_m: int = 50_000
) -> float | None:
    """Validate one day's plan and return the ratio of its cost to the nearest-neighbour baseline's.

    Return None if no orders are reachable or the baseline cannot serve them all with the available drivers.
    """
    reachable = [
        stop for stop in stops if 2 * leg_m(CENTER, place(stop)) <= max_route_m
    ]
    assert sum(stop["status"] == "out_of_reach" for stop in stops) == len(stops) - len(
        reachable
    )
    statuses = {stop["status"] for stop in reachable}
    assert statuses in (set(), {"routed"}, {"unsolved"})
    for stop in stops:
        assert {
            stop[name] is None for name in ("driver_id", "sequence", "route_m")
        } == {stop["status"] != "routed"}

    lengths = []
    for driver_id, trip in get_trips_by_driver(stops).items():
        lengths.append(tour_length_m(map(place, trip)))
        assert (
            driver_id in driver_ids
            and lengths[-1] <= max_route_m
            and {stop["route_m"] for stop in trip} == {lengths[-1]}
        )

    baseline_lengths = _nearest_first_lengths(
        sorted(reachable, key=lambda stop: stop["order_id"]), max_route_m
    )
    if not reachable or len(baseline_lengths) > len(driver_ids):
        return None
    assert statuses == {"routed"}
    return (sum(lengths) + 100 * max(lengths) + 1) / (
        sum(baseline_lengths) + 100 * max(baseline_lengths) + 1
    )


def _plan_nearest_first(
    stops: list[dict], capacities: dict[str, int], metrics: PlanQualityMetrics, depot
) -> None:
    coords = np.array([place(stop) for stop in stops]).T
    demand, start, end = (
        np.array([stop[name] for stop in stops])
        for name in ("demand", "start_min", "end_min")
    )
    return_min = haversine(depot, coords).astype(int) * 3 // 2000 + 5
    unassigned = np.ones(len(stops), bool)
    for _, spare_capacity in sorted(capacities.items()):
        location = depot
        earliest = 0
        latest = 1440
        stop_idx = None
        while True:
            metres = haversine(location, coords).astype(int)
            minutes = metres * 3 // 2000 + 5
            low = np.maximum(earliest + minutes, start)
            high = np.minimum(latest + minutes + 30, end)
            candidates = np.flatnonzero(
                unassigned
                & (demand <= spare_capacity)
                & (low <= high)
                & (low + return_min <= 1440)
            )
            if not len(candidates):
                break
            stop_idx = candidates[metres[candidates].argmin()]
            location = coords[:, stop_idx]
            earliest = low[stop_idx]
            latest = high[stop_idx]
            spare_capacity = spare_capacity - demand[stop_idx]
            unassigned[stop_idx] = False
            metrics.simple_served += 1
            metrics.simple_minutes += int(minutes[stop_idx])
        metrics.simple_minutes += 0 if stop_idx is None else int(return_min[stop_idx])


def _nearest_first_lengths(stops: list[dict], max_route_m: int) -> list[int]:
    coords = np.array([place(stop) for stop in stops]).reshape(-1, 2).T
    return_m = haversine(CENTER, coords).astype(int)
    lengths = []
    while len(return_m):
        location, route_m = CENTER, 0
        while len(
            candidates := np.flatnonzero(
                route_m + (legs := haversine(location, coords).astype(int)) + return_m
                <= max_route_m
            )
        ):
            stop_idx = candidates[legs[candidates].argmin()]
            location = coords[:, stop_idx]
            route_m = route_m + legs[stop_idx]
            final_leg_m = return_m[stop_idx]
            coords = np.delete(coords, stop_idx, axis=1)
            return_m = np.delete(return_m, stop_idx)
        lengths.append(int(route_m + final_leg_m))
    return lengths
