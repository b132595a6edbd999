"""Tests for spatial joins and clustering against brute-force results. Malformed boundaries are synthetic."""

import json
import math
import random
from itertools import product

import numpy as np
import pytest

from kerbside import schemas
from kerbside.operators.spatial import clusters, density, radius, zones
from kerbside.operators.spatial.cells import Grid
from kerbside.queries import spatial
from kerbside.queries.shared_sql import statement
from kerbside.settings import BoundingBox
from tests import brute_force
from tests.support import (
    NAN,
    assert_same_rows,
    by,
    day,
    create_df,
    order,
    plan,
    report,
    rows,
    stop,
    make_zone,
)

DEGREES_PER_METRE = 1 / 111_194.93


def generate_positions(rng: random.Random, count: int) -> list[tuple[float, float]]:
    """Generate positions in a tight cluster, at a single address, across the city and at bounding box corners."""
    samplers = (
        lambda: (rng.gauss(30.05, 0.001), rng.gauss(31.25, 0.001)),
        lambda: (30.0511, 31.2507),
        lambda: (rng.uniform(29.9, 30.2), rng.uniform(31.1, 31.5)),
    )
    return [rng.choice(samplers)() for _ in range(count - 2)] + [
        (29.5, 31.0),
        (30.5, 31.8),
    ]


def make_orders_at(positions, **overrides) -> list[dict]:
    return [
        order(f"{i * 7919 % 10007:05d}", lat=lat, lon=lon, **overrides)
        for i, (lat, lon) in enumerate(positions)
    ]


def test_cover_segments_includes_all_nearby_cells_with_few_false_positives(spark):
    endpoints = [
        (0.5, 0.5, 40.5, 39.0),
        (3.0, 2.0, -7.5, 2.0),
        (4.0, 9.0, 4.0, 1.0),
        (2.0, 2.0, 2.0, 2.0),
    ]
    invalid_endpoints = [(0.0, 0.0, 1e12, 5.0), (NAN, 1.0, NAN, 2.0)]
    records = [
        dict(zip(("id", "x1", "y1", "x2", "y2"), (i, *coords)))
        for i, coords in enumerate(endpoints + invalid_endpoints)
    ]
    segments_df = create_df(
        spark, "id int, x1 double, y1 double, x2 double, y2 double", records
    )
    cells = by(
        Grid(1.0, 1.0, BoundingBox(-50, 50, -50, 50)).cover_segments(segments_df, 0.3),
        "id",
        "cell_column",
        "cell_row",
    )
    for segment_id, (x1, y1, x2, y2) in enumerate(endpoints):
        for fraction, dx, dy in product(
            np.linspace(0, 1, 400), (-0.3, 0.3), (-0.3, 0.3)
        ):
            assert (
                segment_id,
                math.floor(x1 + fraction * (x2 - x1) + dx),
                math.floor(y1 + fraction * (y2 - y1) + dy),
            ) in cells
    assert len(cells) < 350


def test_zone_import_requires_single_closed_ring(spark):
    ring = [[31.2, 30.0], [31.3, 30.0], [31.3, 30.1], [31.2, 30.0]]
    valid = [
        " polygon ( ( 31.2 30,31.3 30.1 , 31.3 30,3.12e1 30 ) ) ",
        json.dumps({"coordinates": [ring], "type": "Polygon"}),
    ]
    invalid = [
        None,
        "POLYGON((31.2 30, 31.3 30, 31.3 30.1, 31.2 30.1))",
        "POLYGON((31.2 30, 31.3 30, 31.2 30))",
        "POLYGON((31.2 30, 31.3 30, x y, 31.2 30))",
        "POLYGON((31.2 30, 31.3 30, 31.3 30.1, 31.2 30), (1 1, 2 2, 1 2, 1 1))",
        "POLYGON((31.2 30, 31.3 30, 31.3 30.1, 31.2 30)",
        json.dumps({"type": "Polygon", "coordinates": [ring, ring]}),
        json.dumps({"type": "MultiLineString", "coordinates": [ring]}),
        json.dumps({"type": "Polygon", "coordinates": [ring]})[:-1],
        json.dumps({"type": "Polygon", "coordinates": ring}),
    ]
    zones_df = create_df(
        spark,
        schemas.ZONES,
        [{"zone_id": i, "boundary": text} for i, text in enumerate(valid + invalid)],
    )
    wkt, geojson, *rejected = rows(zones.import_zones(zones_df).orderBy("zone_id"))
    assert (wkt["area_m2"], wkt["perimeter_m"]) == pytest.approx(
        (geojson["area_m2"], geojson["perimeter_m"])
    )
    assert wkt["area_m2"] == pytest.approx(9648 * 11085 / 2, rel=1e-3)
    assert {tuple(row.values())[2:] for row in rejected} == {(False, None, None, None)}


def test_points_in_concave_overlapping_and_adjacent_zones(spark):
    concave_zone = make_zone(
        1,
        [
            (31.125, 30),
            (31.375, 30),
            (31.375, 30.25),
            (31.25, 30.125),
            (31.25, 30.125),
            (31.125, 30.25),
        ],
    )
    adjacent_zone = make_zone(
        2, [(31.375, 30.0), (31.375, 30.25), (31.5, 30.25), (31.5, 30.0)]
    )
    oversized_zone = make_zone(
        3, [(-170.0, 30.2), (170.0, 30.2), (170.0, 80.0), (-170.0, 80.0)]
    )
    rings_df = zones.valid_zones(
        create_df(spark, schemas.ZONES, [concave_zone, adjacent_zone, oversized_zone])
    )
    cases = {
        "level with the notch": (31.15, 30.125, {(1, "inside")}),
        "in the notch": (31.25, 30.15, {(None, "none")}),
        "on a slope": (31.3125, 30.1875, {(1, "edge")}),
        "on a corner": (31.25, 30.125, {(1, "edge")}),
        "on a shared edge": (31.375, 30.1, {(1, "edge"), (2, "edge")}),
        "in line with an edge": (31.1, 30.0, {(None, "none")}),
        "in an overlap": (31.4, 30.22, {(2, "inside"), (3, "inside")}),
    }
    points_df = create_df(
        spark,
        schemas.RAW_ORDERS,
        [order(name, lon=lon, lat=lat) for name, (lon, lat, _) in cases.items()],
    )
    expected = {
        (name, *zone_match) for name, case in cases.items() for zone_match in case[2]
    }
    assert (
        by(
            zones.assign_zones(points_df, rings_df), "order_id", "zone_id", "relation"
        ).keys()
        == expected
    )
    index = zones.ZoneIndex.of_rings(rings_df)
    assert [
        index.join(points_df, predicate).count()
        for predicate in ("intersects", "contains", "touches")
    ] == [7, 3, 4]


def test_orders_near_center_are_sorted_by_distance(spark, data_dir):
    nearby_orders = rows(
        spatial.orders_near_center(spark, data_dir, 30.06, 31.24, 3000.0)
    )
    distances = [row["km_from_center"] for row in nearby_orders]
    assert distances == sorted(distances) and 2.9 < distances[-1] <= 3


def test_heat_surface_preserves_total_intensity(spark):
    surface = rows(
        density.compute_heat_surface(
            create_df(spark, schemas.RAW_ORDERS, make_orders_at([(29.5, 31.0)] * 256))
        )
    )
    assert len(surface) == 25 and sum(row["intensity"] for row in surface) == 256
    assert max((row["intensity"], row["relative_intensity"]) for row in surface) == (
        36,
        1,
    )


def test_hotspot_regions_match_brute_force_connected_components(spark, data_dir, sql):
    hotspot_query = "FROM density_cells QUALIFY delivery_count >= 2 * avg(delivery_count) OVER (PARTITION BY run_date)"
    counts = {
        key: row["delivery_count"]
        for key, row in by(sql(statement(hotspot_query)), *density.DAY_CELL).items()
    }
    neighbor_pairs = (
        (cell, (cell[0], cell[1] + i, cell[2] + j))
        for cell in counts
        for i, j in product((-1, 0, 1), repeat=2)
    )
    expected = []
    for region in brute_force.find_connected_components(
        counts, (pair for pair in neighbor_pairs if pair[1] in counts)
    ):
        total = sum(counts[cell] for cell in region)
        stats = {
            "cell_count": len(region),
            "order_count": total,
            "peak_count": max(counts[cell] for cell in region),
        }
        lat, lon = (
            sum(counts[cell] * cell[axis] * 0.005 for cell in region) / total
            for axis in (1, 2)
        )
        expected.append(
            dict(zip(density.DAY_CELL, min(region)))
            | stats
            | {"center_lat": lat, "center_lon": lon}
        )
    assert max(row["cell_count"] for row in expected) > 1
    assert_same_rows(spatial.hotspot_regions(spark, data_dir), expected)


def test_demand_clusters_match_brute_force_on_sample_data(spark, data_dir, sql):
    expected = brute_force.find_density_clusters(
        sql(statement("FROM loaded_orders")), 200, 10
    )
    assert {row["role"] for row in expected} == {"core", "border", "noise"}
    assert_same_rows(spatial.demand_clusters(spark, data_dir), expected)


@pytest.mark.parametrize("direct_points", [64, 2])
def test_clusters_match_brute_force_near_radius_threshold(spark, direct_points):
    """Cluster pairs of parallel diagonal lines about one radius apart, a long chain, and many duplicate points."""
    rng, positions = random.Random(7), []
    for pair_index, gap in enumerate((200.5, 201.5, 202.5, 204.0)):
        for side, _ in product((0, 1), range(120)):
            along = rng.uniform(0, 150)
            across = side * gap + rng.uniform(-1, 1)
            north = 0.92 * along - 0.392 * across
            east = 0.392 * along + 0.92 * across
            positions.append(
                (
                    30 + north * DEGREES_PER_METRE,
                    31.1
                    + pair_index / 50
                    + east * DEGREES_PER_METRE / math.cos(math.radians(30)),
                )
            )
    positions += (
        [(30.2 + step * 38 * DEGREES_PER_METRE, 31.3) for step in range(300)]
        + [(30.1, 31.5)] * 9
        + [(30.1, 31.6)] * 500
    )
    expected = brute_force.find_density_clusters(make_orders_at(positions), 200, 10)
    assert len({row["cluster_id"] for row in expected}) == 9
    orders_df = create_df(spark, schemas.RAW_ORDERS, make_orders_at(positions))
    assert_same_rows(
        clusters.cluster_by_density(orders_df, direct_points=direct_points), expected
    )


def test_concatenated_district_pages_match_full_point_set(spark, data_dir):
    point_sets = by(
        spatial.district_point_sets(spark, data_dir), "run_date", "district"
    )
    paged_points = {}
    for page in rows(
        spatial.district_point_pages(spark, data_dir, page_size=4).orderBy("page_no")
    ):
        points = paged_points.setdefault((page["run_date"], page["district"]), [])
        assert len(points) == 4 * (page["page_no"] - 1)
        points += page["points"]
    assert paged_points == {key: row["points"] for key, row in point_sets.items()}
