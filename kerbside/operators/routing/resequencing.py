"""Reduce tour distance by resequencing stops."""

from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import arrays
from kerbside.functions.geometry import make_line, filter_valid_positions
from kerbside.functions.travel import array_sum, tour_legs
from kerbside.schemas import STOPS
from kerbside.session import register_pickle_by_value, task_count
from kerbside.settings import CITY_CENTER, Position

EXHAUSTIVE_STOPS = 7
MATRIX_STOPS = 1500
MOVES_PER_BLOCK = 4096

# A large negative distance, so no improving move can remove the leg between tied stops.
TIED_LEG_M = -(10**8)

_ALL_TOURS = {
    count: np.array(
        [(0, *order, 0) for order in permutations(range(1, count + 1))], np.int8
    )
    for count in range(1, EXHAUSTIVE_STOPS + 1)
}


def resequence(plans: DataFrame, depot: Position = CITY_CENTER) -> DataFrame:
    """Optimize the stop order of each plan.

    Return one row per stop with valid coordinates, with its old and new sequence numbers and the plan's distance
    in metres before and after.
    """
    register_pickle_by_value()

    def add_stop_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stops, end_offsets = batch["stops"].flatten(), np.cumsum(
                pc.list_value_length(batch["stops"]).to_numpy()
            )
            lats, lons = (
                np.split(stops.field(axis).to_numpy(), end_offsets)[:-1]
                for axis in ("lat", "lon")
            )
            stop_orders = [
                optimize_tour(np.append(depot.lat, lat), np.append(depot.lon, lon))
                for lat, lon in zip(lats, lons)
            ]
            yield batch.append_column(
                "order", pa.array(stop_orders, pa.list_(pa.int32()))
            )

    reordered_line = F.transform(
        "order", lambda leg_no: F.element_at("old_line", leg_no)
    )
    return (
        plans.select("plan_id", filter_valid_positions("stops").alias("stops"))
        .filter(F.array_size("stops") > 0)
        .repartition(task_count(plans.sparkSession), "plan_id")
        .mapInArrow(add_stop_order, f"plan_id bigint, stops {STOPS}, order array<int>")
        .withColumn("old_line", make_line("stops"))
        .withColumn("new_line", reordered_line)
        .withColumn("before_m", array_sum(tour_legs("old_line", depot)))
        .withColumn("after_m", array_sum(tour_legs("new_line", depot)))
        .select("*", F.posexplode("order").alias("position", "leg_no"))
        .select(
            "plan_id",
            "leg_no",
            F.element_at("stops", F.col("leg_no"))["order_id"].alias("order_id"),
            (F.col("position") + 1).alias("new_sequence"),
            "before_m",
            "after_m",
        )
    )


def optimize_tour(
    lat: np.ndarray, lon: np.ndarray, tied_stops: Sequence[int] = ()
) -> list[int]:
    """Return a visit order for stops 1..n, starting and ending at index 0, that is never longer than the input tour.

    Small tours are solved exactly. Larger ones use local search until no 2-opt or single-stop relocate move improves them.
    Each stop ``i`` in ``tied_stops`` stays adjacent to stop ``i + 1``.
    """
    num_stops = len(lat) - 1
    if num_stops <= 2:
        return list(range(1, num_stops + 1))
    distance_matrix = (
        arrays.metre_matrix(lat, lon)
        if num_stops <= MATRIX_STOPS or len(tied_stops)
        else None
    )
    for stop in tied_stops:
        distance_matrix[stop, stop + 1] = distance_matrix[stop + 1, stop] = TIED_LEG_M
    if num_stops <= EXHAUSTIVE_STOPS:
        tours = _ALL_TOURS[num_stops]
        lengths = distance_matrix.take(tours[:, :-1] * len(lat) + tours[:, 1:]).sum(
            axis=1
        )
        return tours[lengths.argmin(), 1:-1].tolist()

    def get_distances(origins: np.ndarray, destinations: np.ndarray) -> np.ndarray:
        if distance_matrix is None:
            return arrays.leg_metres(
                lat[origins], lon[origins], lat[destinations], lon[destinations]
            )
        return distance_matrix[origins, destinations]

    tour = np.append(np.arange(num_stops + 1), 0)
    blocks = np.array_split(
        np.arange(1, num_stops + 1),
        min(-(-num_stops * num_stops // MOVES_PER_BLOCK), num_stops // 8),
    )
    block_idx = num_unimproved = 0
    while num_unimproved < len(blocks):
        if _apply_best_move(tour, blocks[block_idx], get_distances):
            num_unimproved = 0
        else:
            block_idx = (block_idx + 1) % len(blocks)
            num_unimproved = num_unimproved + 1
    return tour[1:-1].tolist()


def _apply_best_move(tour: np.ndarray, places: np.ndarray, distance_fn) -> bool:
    """Apply the best improving 2-opt move in place, falling back to the best single-stop relocate move.

    Only moves starting at ``places``, a run of consecutive tour indices, are considered. Return whether the tour changed.
    """
    leg_lengths = distance_fn(tour[:-1], tour[1:])
    leg_indices = np.arange(len(tour) - 1)
    distances = distance_fn(tour[places[0] - 1 : places[-1] + 1, None], tour)
    prev_distances = distances[:-1]
    stop_distances = distances[1:]
    offsets = leg_indices - places[:, None]

    gains = (
        leg_lengths[places - 1, None]
        + leg_lengths
        - prev_distances[:, :-1]
        - stop_distances[:, 1:]
    ) * (offsets > 0)
    row, segment_end = divmod(int(gains.argmax()), len(leg_indices))
    if gains[row, segment_end] > 0:
        tour[places[row] : segment_end + 1] = tour[
            segment_end : places[row] - 1 : -1
        ].copy()
        return True

    removal_gains = (
        leg_lengths[places - 1]
        + leg_lengths[places]
        - prev_distances[np.arange(len(places)), places + 1]
    )
    gains = (
        removal_gains[:, None]
        + leg_lengths
        - stop_distances[:, :-1]
        - stop_distances[:, 1:]
    ) * ((offsets > 0) | (offsets < -1))
    row, insertion_leg = divmod(int(gains.argmax()), len(leg_indices))
    if gains[row, insertion_leg] > 0:
        source_idx = places[row]
        tour[:] = np.insert(
            np.delete(tour, source_idx),
            insertion_leg + (insertion_leg < source_idx),
            tour[source_idx],
        )
        return True
    return False
