"""Tests for the legs, schedules and resequencing of existing route plans, against known values and exhaustive search."""

import random
from itertools import pairwise, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbside import schemas
from kerbside.operators.routing import resequencing
from kerbside.queries.shared_sql import statement
from tests.brute_force import CENTER, haversine, tour_length_m
from tests.support import NAN, create_df, order, plan, report, stop, window

SAMPLE_STOPS = [
    stop("O1", 30.05, 31.25),
    stop("lost", NAN),
    stop("O2", 30.06, 31.22),
    None,
    stop("O3", 30.04, 31.28),
]


def plans(spark, *records):
    return create_df(spark, schemas.ROUTE_PLANS, list(records))


def assert_cannot_be_shortened(points: list[tuple]) -> None:
    """Assert that the tour is optimal or, above seven stops, that no 2-opt or single-stop relocate move shortens it."""
    coordinates = np.array([CENTER, *points]).T
    distance_matrix = (
        haversine(coordinates[:, :, None], coordinates).astype(int).tolist()
    )
    stops = list(range(1, len(points) + 1))
    if len(stops) <= 7:
        candidate_tours = permutations(stops)
    else:
        index_pairs = [(i, j) for i in range(len(stops)) for j in range(len(stops))]
        reversals = [
            stops[:i] + stops[i : j + 1][::-1] + stops[j + 1 :]
            for i, j in index_pairs
            if i < j
        ]
        candidate_tours = reversals + [
            (rest := stops[:i] + stops[i + 1 :])[:j] + [stops[i]] + rest[j:]
            for i, j in index_pairs
        ]
    assert min(
        sum(distance_matrix[a][b] for a, b in pairwise([0, *tour, 0]))
        for tour in candidate_tours
    ) == tour_length_m(points)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40)), min_size=1, max_size=16)
)
def test_optimized_tour_is_local_optimum(cells):
    points = [(30 + north / 200, 31.1 + east / 200) for north, east in cells]
    stop_sequence = resequencing.optimize_tour(*np.array([CENTER, *points]).T)
    reordered = [points[stop_number - 1] for stop_number in stop_sequence]
    assert sorted(stop_sequence) == list(range(1, len(points) + 1)) and tour_length_m(
        reordered
    ) <= tour_length_m(points)
    assert_cannot_be_shortened(reordered)


def test_optimized_tour_above_distance_matrix_limit_is_local_optimum(monkeypatch):
    monkeypatch.setattr(resequencing, "MATRIX_STOPS", 50)
    rng = random.Random(17)
    points = [(rng.uniform(30, 30.2), rng.uniform(31.1, 31.4)) for _ in range(120)]
    assert_cannot_be_shortened(
        [
            points[n - 1]
            for n in resequencing.optimize_tour(*np.array([CENTER, *points]).T)
        ]
    )
