"""Planning short, balanced tours that serve all of a day's orders within a distance limit.

Each order starts as a single-stop chain. A day's chains are partitioned into compact tiles of bounded size, and
each tile's chains are merged in one task. The merged chains are then tiled and merged again, so tours grow across
tile boundaries. Only a chain's endpoints and length are passed to the next level; order positions are resolved
afterwards with joins. Each day is attempted with several length caps, and the lowest-cost plan that its drivers
can cover is selected. The cost is the total distance in metres plus 100 times the longest tour.

Tours merged from several tiles have detours at tile boundaries. If that leaves a day with too many tours, they are
split into short subchains, and bundles of neighbouring tours are re-optimized until they stop improving. Decisions
are made independently per day and cap from a few summary statistics, whose size is bounded by the number of days.
"""

import math
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.geodesy import haversine_m
from kerbside.functions.numbers import integer_divide
from kerbside.operators.keyed import (
    skew_safe_join,
    disable_broadcast,
    add_row_number,
    repartition_and_group,
    union_all,
)
from kerbside.operators.orders import ORDER_KEY
from kerbside.operators.routing.chain_tasks import Chains
from kerbside.operators.spatial.cells import quantize_degrees, z_order
from kerbside.session import materialize_all, stage_table
from kerbside.settings import CITY_CENTER, ROUTE_SPAN_COST_WEIGHT, MAX_ROUTE_M, Position

CHAINS_PER_TILE = 1000
ATTEMPT = ["run_date", "cap"]

# Candidate caps lie at these fractions between the longest round trip and the limit, rounded up to CAP_STEP_M.
CAP_FRACTIONS = (0, 1 / 8, 1 / 3, 1)
CAP_STEP_M = 1000

# An attempt has converged once a merge step leaves at least this fraction of its chains; most are then near the cap.
SETTLED_SHARE = 0.9

# Re-optimization continues while an iteration saves this fraction of the total distance or eliminates a tour.
LEAST_SAVING = 0.005
TOURS_PER_BUNDLE = 8
PIECES_PER_BUNDLE = 1400

CHAIN = ["chain_id", "head_lat", "head_lon", "tail_lat", "tail_lon", "inner_m", "stops"]
PARTS_SCHEMA = (
    "run_date date, cap bigint, part_id string, start bigint, direction bigint, chain_id string, head_lat double, "
    "head_lon double, tail_lat double, tail_lon double, inner_m bigint, stops bigint, route_m bigint"
)


class RoutingAttempt(NamedTuple):
    """Solver state for one day and length cap. ``chains`` is the number of tours at the current ``level``."""

    run_date: date
    cap: int
    drivers: int
    orders: int
    chains: int
    level: int = -1
    total_m: int = 0
    longest_m: int = 0


def plan_balanced_routes(
    orders: DataFrame,
    drivers: DataFrame,
    max_route_m: int = MAX_ROUTE_M,
    depot: Position = CITY_CENTER,
    tile_size: int = CHAINS_PER_TILE,
) -> DataFrame:
    """Return one row per order with its ``status``, plus its driver, sequence and tour length if ``routed``.

    An order whose own round trip exceeds ``max_route_m`` is ``out_of_reach``. If no plan is found in which a day's
    drivers cover all its reachable orders, those are all marked ``unsolved``. Other days are unaffected.
    """
    round_trip = 2 * F.floor(haversine_m(depot.lat, depot.lon, "lat", "lon"))
    orders, drivers = materialize_all(
        orders.select(*ORDER_KEY, "lat", "lon", round_trip.alias("round_trip_m")),
        drivers.select("run_date", "driver_id"),
    )
    is_reachable = F.col("round_trip_m") <= max_route_m
    reachable = orders.filter(is_reachable)
    levels, attempts = _build_tours(
        reachable,
        _build_initial_attempts(reachable, drivers, max_route_m),
        depot,
        tile_size,
    )

    def sort_key(attempt: RoutingAttempt) -> tuple:
        is_infeasible = attempt.chains > attempt.drivers
        cost = attempt.total_m + ROUTE_SPAN_COST_WEIGHT * attempt.longest_m
        return is_infeasible, -attempt.cap if is_infeasible else cost, attempt.cap

    best_attempts = {
        attempt.run_date: attempt
        for attempt in sorted(attempts, key=sort_key, reverse=True)
    }.values()
    solved = [attempt for attempt in best_attempts if attempt.chains <= attempt.drivers]
    positions = _resolve_tour_positions(levels, solved)
    if to_reoptimize := [
        attempt
        for attempt in best_attempts
        if attempt.chains > attempt.drivers and attempt.orders > tile_size
    ]:
        positions = union_all(
            positions,
            *_rejoin_tours(
                _resolve_tour_positions(levels, to_reoptimize),
                reachable,
                to_reoptimize,
                depot,
            ),
        )

    max_drivers = max((attempt.drivers for attempt in best_attempts), default=0)
    positions = stage_table(positions)
    tours = positions.filter(F.col("start") == 0).select(
        "run_date", "chain_id", "route_m"
    )
    tours = add_row_number(
        tours,
        ["run_date"],
        [F.desc("route_m"), "chain_id"],
        "tour_no",
        largest=max_drivers,
    )
    drivers = drivers.filter(
        F.col("run_date").isin([attempt.run_date for attempt in best_attempts])
    )
    drivers = add_row_number(
        drivers, ["run_date"], ["driver_id"], "tour_no", largest=max_drivers
    )
    assignments = tours.join(drivers, ["run_date", "tour_no"])
    stops = skew_safe_join(
        positions, assignments.drop("route_m"), ["run_date", "chain_id"], "inner"
    ).withColumns(
        {"order_id": F.col("part_id"), "sequence": (F.col("start") + 1).cast("int")}
    )
    status = (
        F.when(~is_reachable, "out_of_reach")
        .when(F.col("driver_id").isNull(), "unsolved")
        .otherwise("routed")
    )
    return orders.join(disable_broadcast(stops), list(ORDER_KEY), "left").select(
        *ORDER_KEY, status.alias("status"), "driver_id", "sequence", "route_m"
    )


def _build_initial_attempts(
    orders: DataFrame, drivers: DataFrame, max_route_m: int
) -> list[RoutingAttempt]:
    by_day = union_all(orders, drivers).groupBy("run_date")
    daily_stats = by_day.agg(
        F.count("driver_id"), F.count("order_id"), F.max("round_trip_m")
    )
    return [
        RoutingAttempt(run_date, cap, driver_count, order_count, order_count)
        for run_date, driver_count, order_count, max_trip_m in daily_stats.collect()
        if driver_count and order_count
        for cap in {
            min(
                math.ceil(
                    (max_trip_m + (max_route_m - max_trip_m) * fraction) / CAP_STEP_M
                )
                * CAP_STEP_M,
                int(max_route_m),
            )
            for fraction in CAP_FRACTIONS
        }
    ]


def _join_attempts(rows: DataFrame, attempts: Iterable[RoutingAttempt]) -> DataFrame:
    """Inner-join rows to the attempts' statistics. Without a ``cap`` column, rows repeat for each cap of their day."""
    values_sql = ", ".join(
        "(DATE '{}', {}, {}, {}, {})".format(*attempt) for attempt in attempts
    )
    fields = (
        "run_date: date, cap: bigint, drivers: bigint, orders: bigint, chains: bigint"
    )
    attempt_stats = rows.sparkSession.sql(
        f"SELECT inline(CAST(array({values_sql}) AS array<struct<{fields}>>))"
    )
    return rows.join(
        F.broadcast(attempt_stats), [key for key in ATTEMPT if key in rows.columns]
    )


def _matches_attempts(attempts: Iterable[RoutingAttempt]) -> Column:
    return F.concat_ws(" ", *ATTEMPT).isin(
        [f"{attempt.run_date} {attempt.cap}" for attempt in attempts]
    )


def _is_lead_part() -> Column:
    return F.col("part_id") == F.col("chain_id")


def _update_attempt_stats(
    parts: DataFrame, attempts: list[RoutingAttempt]
) -> list[RoutingAttempt]:
    """Return the attempts advanced by one level, with their statistics recomputed from ``parts``."""
    stats = (
        parts.filter(_is_lead_part())
        .groupBy(*ATTEMPT)
        .agg(F.count("*"), F.sum("route_m"), F.max("route_m"))
    )
    stats_by_attempt = {
        row[:2]: dict(zip(("chains", "total_m", "longest_m"), row[2:]))
        for row in stats.collect()
    }
    return [
        attempt._replace(level=attempt.level + 1, **stats_by_attempt[attempt[:2]])
        for attempt in attempts
    ]


def _build_tours(
    orders: DataFrame,
    active_attempts: list[RoutingAttempt],
    depot: Position,
    tile_size: int,
) -> tuple[list[DataFrame], list[RoutingAttempt]]:
    """Merge chains level by level until convergence. Return each level's parts and the finished attempts."""

    def merge_tile_chains(tile: pa.Table) -> pa.Table:
        return Chains(tile, depot).joined()

    chains = orders.select(
        "run_date",
        F.col("order_id").alias("chain_id"),
        *(
            F.col(axis).alias(f"{end}_{axis}")
            for end in ("head", "tail")
            for axis in ("lat", "lon")
        ),
        F.lit(0).cast("bigint").alias("inner_m"),
        F.lit(1).cast("bigint").alias("stops"),
    )
    levels, finished_attempts = [], []
    while active_attempts or not levels:
        max_chains = max((attempt.chains for attempt in active_attempts), default=0)
        tiles = repartition_and_group(
            _assign_tiles(
                _join_attempts(chains, active_attempts), depot, tile_size, max_chains
            ),
            [*ATTEMPT, "tile"],
        )
        levels.append(stage_table(tiles.applyInArrow(merge_tile_chains, PARTS_SCHEMA)))
        transitions, active_attempts = (
            zip(active_attempts, _update_attempt_stats(levels[-1], active_attempts)),
            [],
        )
        for before, after in transitions:
            needs_merge = (
                before.chains > tile_size
                and after.chains < SETTLED_SHARE * before.chains
            )
            (active_attempts if needs_merge else finished_attempts).append(after)
        chains = levels[-1].filter(_is_lead_part()).select(*ATTEMPT, *CHAIN)
    return levels, finished_attempts


def _assign_tiles(
    chains: DataFrame, depot: Position, tile_size: int, largest: int
) -> DataFrame:
    """Partition each attempt's chains evenly along a Z-order curve, adding the ``tiles`` count and ``tile`` index."""
    chains = chains.withColumn("tiles", F.ceil(F.col("chains") / tile_size))
    if largest <= tile_size:
        return chains.withColumn("tile", F.lit(0))
    # With the depot as the origin, the curve visits the four quadrants around it in turn.
    z_index = z_order(
        quantize_degrees(F.col("head_lon") - depot.lon),
        quantize_degrees(F.col("head_lat") - depot.lat),
    )
    ranked = add_row_number(
        chains.withColumn("curve", z_index),
        ATTEMPT,
        ["curve", "chain_id"],
        "place",
        largest=largest,
    )
    return ranked.withColumn(
        "tile", F.floor((F.col("place") - 1) / F.col("chains") * F.col("tiles"))
    )


def _resolve_tour_positions(
    levels: list[DataFrame], attempts: list[RoutingAttempt]
) -> DataFrame:
    """Map each order in ``attempts`` to its final tour and its 0-based position (``start``) in that tour."""
    used_levels = levels[: max((attempt.level for attempt in attempts), default=0) + 1]
    positions, *lower_levels = (
        parts.filter(_matches_attempts(attempts)) for parts in reversed(used_levels)
    )
    for parts in lower_levels:
        positions = _map_to_next_level(parts, positions)
    return positions.select(*ATTEMPT, "part_id", "chain_id", "start", "route_m")


def _map_to_next_level(parts: DataFrame, next_level: DataFrame) -> DataFrame:
    """Map each part's position and direction into its parent chain at the next level."""
    position = F.struct("chain_id", "start", "direction", "route_m")
    parents = next_level.select(
        *ATTEMPT, F.col("part_id").alias("chain_id"), position.alias("outer")
    )
    direction = F.coalesce("outer.direction", F.lit(1))
    return skew_safe_join(parts, parents, [*ATTEMPT, "chain_id"]).select(
        *ATTEMPT,
        "part_id",
        F.coalesce("outer.chain_id", "chain_id").alias("chain_id"),
        (F.coalesce("outer.start", F.lit(0)) + direction * F.col("start")).alias(
            "start"
        ),
        (direction * F.col("direction")).alias("direction"),
        F.coalesce("outer.route_m", "route_m").alias("route_m"),
    )


def _rejoin_tours(
    places: DataFrame,
    orders: DataFrame,
    attempts: list[RoutingAttempt],
    depot: Position,
) -> list[DataFrame]:
    """Re-optimize tours and return the stop positions of attempts that end up with no more tours than drivers."""

    def reoptimize_bundle(bundle: pa.Table) -> pa.Table:
        return Chains(bundle, depot).rejoined()

    coordinates = disable_broadcast(
        orders.select("run_date", F.col("order_id").alias("part_id"), "lat", "lon")
    )
    solved = []
    while attempts:
        parts, subchains = _split_tours(
            places.join(coordinates, ["run_date", "part_id"]),
            attempts,
            depot,
            len(solved) % 2,
        )
        reoptimized = stage_table(
            repartition_and_group(subchains, [*ATTEMPT, "tile"]).applyInArrow(
                reoptimize_bundle, PARTS_SCHEMA
            )
        )
        places = stage_table(_map_to_next_level(parts, reoptimized).drop("direction"))
        transitions = list(zip(attempts, _update_attempt_stats(reoptimized, attempts)))
        solved.append(
            places.filter(
                _matches_attempts(
                    after for _, after in transitions if after.chains <= after.drivers
                )
            )
        )
        attempts = [
            after
            for before, after in transitions
            if after.drivers < after.chains
            and (
                after.chains < before.chains
                or after.total_m < (1 - LEAST_SAVING) * before.total_m
            )
        ]
    return solved


def _split_tours(
    stops: DataFrame, attempts: list[RoutingAttempt], depot: Position, parity: int
) -> tuple[DataFrame, DataFrame]:
    """Split tours into short subchains. Return the stops as subchain parts, and the subchains with their ``tile``.

    Tours are bundled by bearing, one bundle per ``tile``. A ``parity`` of 1 shifts the boundaries by half a bundle.
    """
    tour_key = [*ATTEMPT, "tour_id"]
    stops = stage_table(stops.filter(_matches_attempts(attempts)))
    stops = stops.withColumnRenamed("chain_id", "tour_id")
    bearing = F.atan2(
        F.max("lat") + F.min("lat") - 2 * depot.lat,
        F.max("lon") + F.min("lon") - 2 * depot.lon,
    )
    tours = stops.groupBy(*tour_key).agg(
        bearing.alias("bearing"), F.count("*").alias("size")
    )
    max_chains = max(attempt.chains for attempt in attempts)
    tours = add_row_number(
        _join_attempts(tours, attempts),
        ATTEMPT,
        ["bearing", "tour_id"],
        "place",
        largest=max_chains,
    )
    tile_count = F.ceil(
        F.least(F.col("orders") / PIECES_PER_BUNDLE, F.col("chains") / TOURS_PER_BUNDLE)
    )
    tile = (
        F.floor((F.col("place") - 1) / F.col("chains") * tile_count + parity / 2)
        % tile_count
    )
    bundle_size = F.sum("size").over(Window.partitionBy(*ATTEMPT, "tile"))
    # A multi-stop subchain counts twice because it has two endpoints.
    stride = F.when(bundle_size <= PIECES_PER_BUNDLE, 1).otherwise(
        F.ceil(2 * bundle_size / PIECES_PER_BUNDLE)
    )
    bundled = tours.withColumns({"tiles": tile_count, "tile": tile}).withColumn(
        "stride", stride
    )
    bundled = bundled.select(
        *tour_key,
        "tiles",
        "tile",
        "stride",
        integer_divide("drivers", "tiles").alias("drivers"),
    )

    subchain_window = Window.partitionBy(
        *tour_key, integer_divide("start", "stride")
    ).orderBy("start")
    leg_m = F.floor(
        haversine_m(
            F.lag("lat").over(subchain_window),
            F.lag("lon").over(subchain_window),
            "lat",
            "lon",
        )
    )
    stops = skew_safe_join(stops, bundled, tour_key).withColumns(
        {"chain_id": F.first("part_id").over(subchain_window), "leg_m": leg_m}
    )
    stops = stage_table(stops)
    subchains = stops.groupBy(*tour_key, "tiles", "tile", "drivers", "chain_id").agg(
        *(F.min_by(axis, "start").alias(f"head_{axis}") for axis in ("lat", "lon")),
        *(F.max_by(axis, "start").alias(f"tail_{axis}") for axis in ("lat", "lon")),
        F.sum(
            F.when(F.col("start") % F.col("stride") > 0, F.col("leg_m")).otherwise(0)
        ).alias("inner_m"),
        F.count("*").alias("stops"),
        F.min("start").alias("start"),
    )
    return (
        stops.withColumns(
            {"start": F.col("start") % F.col("stride"), "direction": F.lit(1)}
        ),
        subchains,
    )
