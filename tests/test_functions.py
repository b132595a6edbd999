"""Tests for column expressions against known values and independent formulas. Malformed inputs are synthetic."""

import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from kerbside.functions import clock, formats, geodesy, geometry, numbers, travel
from kerbside.functions.sql import register_spatial_functions
from kerbside.schemas import LINE
from kerbside.settings import BoundingBox, Position
from tests import brute_force
from tests.support import NAN, create_df, rows

COORDINATE_PAIR_COLUMNS = "lat1", "lon1", "lat2", "lon2"


def evaluate_expression(spark, expression, data_type: str, values) -> list:
    df = create_df(spark, f"value {data_type}", [{"value": value} for value in values])
    return [
        row["result"]
        for row in rows(df.select(expression(F.col("value")).alias("result")))
    ]


def check(spark, expression, data_type: str, expected: dict) -> None:
    assert (
        dict(zip(expected, evaluate_expression(spark, expression, data_type, expected)))
        == expected
    )


def line(*points) -> list[dict]:
    return [{"lon": lon, "lat": lat} for lon, lat in points]


@pytest.fixture(scope="module")
def pairs(spark):
    rng = random.Random(1)
    points = [(rng.uniform(29.5, 30.5), rng.uniform(31.0, 31.8)) for _ in range(200)]
    point_pairs = [
        *zip(points[::2], points[1::2]),
        ((29.5, 31.0), (30.5, 31.8)),
        (points[0], points[0]),
    ]
    return create_df(
        spark,
        ", ".join(f"{name} double" for name in COORDINATE_PAIR_COLUMNS),
        [dict(zip(COORDINATE_PAIR_COLUMNS, a + b)) for a, b in point_pairs],
    )


def test_known_distances_and_coordinates(spark):
    point = geodesy.to_utm(30.05, 31.25)
    depot = geodesy.to_utm(30.0444, 31.2357)
    result_df = spark.range(1).select(
        depot["x"],
        depot["y"],
        geodesy.haversine_m(30.05, 31.25, 30.0444, 31.2357),
        geometry.planar_distance(point["x"] - depot["x"], point["y"] - depot["y"]),
        geodesy.geodesic_m(30.05, 31.25, 30.0444, 31.2357),
    )
    assert list(result_df.first()) == pytest.approx(
        [329899.643, 3325016.736, 1510.703, 1512.307, 1512.377], abs=1e-3
    )


def test_geodesic_matches_vincenty(pairs):
    for row in pairs.withColumn(
        "metres", geodesy.geodesic_m(*COORDINATE_PAIR_COLUMNS)
    ).collect():
        assert row.metres == pytest.approx(
            brute_force.vincenty(row[:2], row[2:4]), abs=1e-4
        )


def test_utm_projection_matches_snyder(pairs):
    projected_vertex = geodesy.line_to_utm(F.array(geometry.point("lon1", "lat1")))[0]
    for row in (
        geodesy.with_utm(pairs, "lat1", "lon1")
        .withColumn("vertex", projected_vertex)
        .collect()
    ):
        assert (row.x, row.y) == pytest.approx(
            brute_force.snyder_utm(row.lat1, row.lon1), abs=1e-3
        )
        assert tuple(row.vertex) == (row.x, row.y)


def test_sql_line_functions_match_column_expressions(spark):
    register_spatial_functions(spark)
    lines = [
        line((31.1, 30.06), (31.4, 30.06), (31.4, 30.06), (31.4, 30.2)),
        line((31.24, 30.07)),
        None,
    ]
    query_point = geodesy.to_utm(30.07, 31.24)
    projected_line = geodesy.line_to_utm("value")
    segment_distances = F.transform(
        geometry.segment_ends(projected_line),
        lambda segment: geometry.distance_to_segment(
            query_point["x"], query_point["y"], segment
        ),
    )

    def evaluate_sql(sql_expr: str) -> list:
        return evaluate_expression(spark, lambda _: F.expr(sql_expr), LINE, lines)

    [length] = evaluate_expression(
        spark, lambda _: geometry.line_length(projected_line), LINE, lines[:1]
    )
    [distance] = evaluate_expression(
        spark, lambda _: F.array_min(segment_distances), LINE, lines[:1]
    )
    assert evaluate_sql("line_length_m(value)") == pytest.approx([length, 0, None])
    assert evaluate_sql("line_distance_m(value, 30.07, 31.24)") == pytest.approx(
        [distance, 0, None], abs=1e-6
    )
    assert evaluate_sql("line_wkt(value)") == evaluate_expression(
        spark, formats.line_to_wkt, LINE, lines
    )


def test_bounding_box_covers_radius():
    box = geodesy.bounding_box_around(Position(30.0, 31.0), 5000)
    for edge_point in (
        (box.south, 31.0),
        (box.north, 31.0),
        (30.0, box.west),
        (30.0, box.east),
    ):
        assert 5000 < brute_force.vincenty((30.0, 31.0), edge_point) < 5200


def test_timestamps_are_parsed_strictly_to_utc(spark):
    six_am = datetime(2025, 3, 3, 6)
    valid = (
        "2025-03-03T06:00:00",
        "2025-03-03 06:00",
        "2025-03-03T06:00Z",
        "2025-03-03T08:00:00+02:00",
    )
    invalid = (
        "2025-03-03",
        "17/03/2025 06:40",
        "",
        " 2025-03-03T06:00:00",
        "2025-02-30T06:00:00",
        "06:00",
        None,
    )
    expected = dict.fromkeys(valid, six_am) | dict.fromkeys(invalid)
    expected |= {
        "2025-03-03T04:30:00-0130": six_am,
        "2025-03-03T06:00:00.25": six_am.replace(microsecond=250_000),
    }
    check(spark, clock.parse_timestamp, "string", expected)


def test_clock_minutes_parses_only_valid_times(spark):
    invalid = dict.fromkeys(
        (
            "24:00",
            "18:60",
            "09:00:00",
            " 09:00",
            "09:00\n",
            "morning",
            "",
            "٩:٠٠",
            "009:00",
            None,
        )
    )
    check(
        spark,
        clock.clock_minutes,
        "string",
        {"9:5": 545, "00:00": 0, "23:59": 1439} | invalid,
    )


def test_ratios_are_rounded_half_up_on_the_exact_quotient(spark):
    metres = [*range(-30, 30), 1005, 2675, 10**15 + 5]
    expected = [
        float((Decimal(value) / 1000).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for value in metres
    ]
    assert (
        evaluate_expression(
            spark,
            lambda value: numbers.metres_to_kilometres(value, 2),
            "bigint",
            metres,
        )
        == expected
    )
    check(
        spark,
        lambda value: numbers.rounded_ratio(1, value, 1),
        "bigint",
        {4: 0.3, 3: 0.3, 0: None, None: None},
    )


def test_format_decimal_uses_fixed_decimal_places(spark):
    expected = {
        0.0: "0.0",
        0.15: "0.2",
        1.45: "1.5",
        1e9: "1000000000.0",
        1e-4: "0.0",
        None: None,
    }
    check(spark, lambda value: numbers.format_decimal(value, 1), "double", expected)


def test_only_plain_numbers_are_parsed(spark):
    check(
        spark,
        numbers.parse_double,
        "string",
        {"30.5": 30.5, "-1e2": -100.0, "NaN": None, "1f": None, "n/a": None},
    )
    check(
        spark,
        numbers.parse_whole,
        "string",
        {"12": 12, "12.0": 12, "12.5": None, "9" * 20: None, "": None},
    )


def test_load_units_and_leg_minutes(spark):
    check(
        spark,
        travel.load_units,
        "double",
        {2.39: 23, 0.0: 0, -1.0: -10, NAN: None, None: None},
    )
    check(
        spark, travel.leg_minutes, "bigint", {0: 5, 666: 5, 667: 6, 2000: 8, 6188: 14}
    )


def test_distance_to_segment(spark):
    segments_df = spark.sql(
        "VALUES (-1, 2, 1, 2), (3, 4, 9, 4), (3, 4, 3, 4), (-1, -1, 1, 1) AS t(x1, y1, x2, y2)"
    )
    assert [
        row[0]
        for row in segments_df.select(geometry.distance_to_segment(0.0, 0.0)).collect()
    ] == [2, 5, 5, 0]


def test_line_intersects_box(spark):
    intersecting = [
        line((-1, 0.5), (2, 0.5)),
        line((1, 1)),
        line((0, 2), (2, 0)),
        line((5, 5), (6, 6), (0.5, -3), (0.5, 3)),
    ]
    disjoint = [line((0, 2.1), (2.1, 0)), line((2, 2)), line((2, 0), (2, 1)), []]
    actual = evaluate_expression(
        spark,
        lambda value: geometry.line_intersects_box(value, BoundingBox(0, 1, 0, 1)),
        LINE,
        intersecting + disjoint,
    )
    assert actual == [True] * len(intersecting) + [False] * len(disjoint)


def test_buffer_approximates_circle_with_regular_polygon(spark):
    ring = geometry.buffer_ring(330_000.0, 3_325_000.0, 1000.0)
    measurements = (
        spark.range(1)
        .select(geometry.ring_area(ring), geometry.line_length(ring))
        .first()
    )
    assert list(measurements) == pytest.approx([3_121_445.152, 6273.097], abs=1e-3)

    def make_buffer_predicate(angle: float):
        return lambda metres: geometry.in_buffer(
            metres * math.cos(angle), metres * math.sin(angle), 1000.0
        )

    check(
        spark,
        make_buffer_predicate(0),
        "double",
        {0.0: True, 1000.0: True, 1000.01: False},
    )
    check(
        spark,
        make_buffer_predicate(-math.pi / 32),
        "double",
        {995.1: True, 995.3: False},
    )


def test_lines_round_trip_through_wkt_and_geojson(spark):
    lines = [line((31.25, 30.05), (0.0001, -2.0), (0.0001, -2.0)), None]

    def round_trip_geojson(value):
        return formats.line_from_geojson(
            formats.parse_json_document(formats.line_to_geojson(value))
        )

    assert (
        evaluate_expression(
            spark,
            lambda value: formats.line_from_wkt(formats.line_to_wkt(value)),
            LINE,
            lines,
        )
        == lines
    )
    assert evaluate_expression(spark, round_trip_geojson, LINE, lines) == lines
    [wkt] = evaluate_expression(spark, formats.line_to_wkt, LINE, [lines[0][:2]])
    assert wkt == "LINESTRING(31.250000 30.050000, 0.000100 -2.000000)"


def test_point_from_wkt(spark):
    invalid = dict.fromkeys(
        ("POINT(31.2)", "POINT(a b)", "POINT EMPTY", "POINT(1 2", ""),
        {"lon": None, "lat": None},
    )
    check(
        spark,
        formats.point_from_wkt,
        "string",
        {" point ( 31.2  -3e1 ) ": {"lon": 31.2, "lat": -30.0}} | invalid,
    )
