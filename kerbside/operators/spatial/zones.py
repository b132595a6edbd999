"""Service zone boundary parsing and point-in-polygon joins."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.days import explode_by_run_date
from kerbside.functions.columns import compute_once
from kerbside.functions.formats import (
    parse_json_document,
    ring_from_geojson,
    ring_from_wkt,
)
from kerbside.functions.geodesy import line_to_utm
from kerbside.functions.geometry import (
    distance_to_segment,
    line_length,
    ring_area,
    segment_ends,
)
from kerbside.operators.keyed import broadcast_if_small, sum_by_key
from kerbside.operators.spatial.cells import CELL, SEGMENT, Grid
from kerbside.session import materialize
from kerbside.settings import SERVICE_AREA, BoundingBox

INSIDE, EDGE, NONE = "inside", "edge", "none"

# The relations that satisfy each spatial predicate between a zone and a point.
PREDICATES = {
    "intersects": (INSIDE, EDGE),
    "contains": (INSIDE,),
    "within": (INSIDE,),
    "touches": (EDGE,),
}

# Grid cell size of the spatial index: about 100 m high and 1 km wide.
BAND_DEGREES = 0.001
COLUMN_DEGREES = 0.01


def import_zones(raw_zones: DataFrame) -> DataFrame:
    """Parse WKT or GeoJSON boundaries and compute area and perimeter. A valid zone is a single closed ring."""
    return (
        _with_ring(raw_zones)
        .withColumn("projected", line_to_utm("ring"))
        .select(
            "zone_id",
            "zone_name",
            F.col("ring").isNotNull().alias("valid"),
            "ring",
            ring_area("projected").alias("area_m2"),
            line_length("projected").alias("perimeter_m"),
        )
    )


def valid_zones(raw_zones: DataFrame) -> DataFrame:
    """Return ``zone_id`` and ``ring`` for the zones that :func:`import_zones` marks as valid."""
    return (
        _with_ring(raw_zones)
        .filter(F.col("ring").isNotNull())
        .select("zone_id", "ring")
    )


@dataclass(frozen=True)
class ZoneIndex:
    """A spatial index that maps each grid cell to the west-to-east zone spans overlapping it.

    A span either lies entirely inside its zone or lists the few edges that intersect it, so the cost per
    point does not grow with a zone's vertex count. Lookups use a single equi-join and never aggregate the
    points, so dense locations cause no aggregation skew.
    """

    grid: Grid
    cells: DataFrame
    tolerance: float

    @classmethod
    def of_rings(
        cls, zones: DataFrame, area: BoundingBox = SERVICE_AREA
    ) -> "ZoneIndex":
        """Build an exact index from ``zone_id, ring`` in planar lon/lat coordinates, for points in ``area``."""
        edges = zones.select("zone_id", F.inline(segment_ends("ring", "lon", "lat")))
        return cls.of_edges(edges, Grid(COLUMN_DEGREES, BAND_DEGREES, area))

    @classmethod
    def of_edges(
        cls, edges: DataFrame, grid: Grid, tolerance: float = 0.0
    ) -> "ZoneIndex":
        """Build an index from ``zone_id, x1, y1, x2, y2``. Points within ``tolerance`` of an edge count as on it."""
        cells = (
            grid.spread_columns(
                _build_spans(edges, grid, tolerance), F.col("west"), F.col("east")
            )
            .groupBy(*CELL)
            .agg(
                F.collect_list(
                    F.struct("zone_id", "west", "east", "ends_inside", "edges")
                ).alias("spans")
            )
        )
        span_bytes = F.aggregate(
            "spans", F.lit(0), lambda acc, span: acc + 64 + 48 * F.size(span["edges"])
        )
        return cls(grid, broadcast_if_small(materialize(cells), span_bytes), tolerance)

    def locate(self, points: DataFrame, x: str = "lon", y: str = "lat") -> DataFrame:
        """Add a ``zones`` array with a ``struct<zone_id, relation>`` for each zone that the point intersects."""

        def with_relation(span: Column) -> Column:
            relation = self._relation(F.col(x), F.col(y), span)
            return F.struct(
                span["zone_id"].alias("zone_id"), relation.alias("relation")
            )

        candidate_spans = F.filter(
            "spans", lambda span: (span["west"] <= F.col(x)) & (F.col(x) < span["east"])
        )
        zones = F.filter(
            F.transform(candidate_spans, with_relation),
            lambda zone: zone["relation"].isNotNull(),
        )
        return (
            self.grid.locate(points, x, y)
            .join(self.cells, CELL, "left")
            .select(*points.columns, F.coalesce(zones, F.array()).alias("zones"))
        )

    def join(
        self,
        points: DataFrame,
        predicate: str = "intersects",
        x: str = "lon",
        y: str = "lat",
    ) -> DataFrame:
        """Return one row, with ``zone_id`` and ``relation``, per point-zone pair that satisfies the predicate."""
        pairs = self.locate(points, x, y).select(
            *points.columns, F.inline_outer("zones")
        )
        return pairs.filter(F.col("relation").isin(*PREDICATES[predicate]))

    def _relation(self, x: Column, y: Column, span: Column) -> Column:
        """Classify a point as ``EDGE``, ``INSIDE`` or null, using even-odd ray casting to the span's eastern end."""

        def cross_product(edge: Column) -> Column:
            return (edge["x2"] - edge["x1"]) * (y - edge["y1"]) - (
                edge["y2"] - edge["y1"]
            ) * (x - edge["x1"])

        def is_on_edge(edge: Column) -> Column:
            if self.tolerance:
                return distance_to_segment(x, y, edge) <= self.tolerance
            return (
                (cross_product(edge) == 0)
                & x.between(
                    F.least(edge["x1"], edge["x2"]), F.greatest(edge["x1"], edge["x2"])
                )
                & y.between(
                    F.least(edge["y1"], edge["y2"]), F.greatest(edge["y1"], edge["y2"])
                )
            )

        def crosses_ray(edge: Column) -> Column:
            ends_above = edge["y2"] > y
            return ((edge["y1"] > y) != ends_above) & (
                (cross_product(edge) > 0) == ends_above
            )

        has_odd_crossings = F.size(F.filter(span["edges"], crosses_ray)) % 2 == 1
        return F.when(F.exists(span["edges"], is_on_edge), EDGE).when(
            span["ends_inside"] != has_odd_crossings, INSIDE
        )


def assign_zones(orders: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per intersecting order and zone. Unmatched orders get one row with the relation ``none``."""
    located = ZoneIndex.of_rings(zones).locate(orders)
    return located.select("run_date", "order_id", F.inline_outer("zones")).fillna(
        {"relation": NONE}
    )


def compute_zone_demand(
    orders: DataFrame, drivers: DataFrame, zones: DataFrame, days: DataFrame
) -> DataFrame:
    """Count orders and drivers per zone for each date in ``days``, filling missing counts with zero."""
    points = orders.select(
        "run_date",
        "lat",
        "lon",
        F.lit(1).alias("order_count"),
        (F.col("priority") == "high").cast("int").alias("high_priority_orders"),
    ).unionByName(
        drivers.select("run_date", "lat", "lon", F.lit(1).alias("available_drivers")),
        True,
    )
    matched_points = (
        ZoneIndex.of_rings(zones).join(points).drop("lat", "lon", "relation")
    )
    counts = sum_by_key(
        ["run_date", "zone_id"],
        matched_points,
        explode_by_run_date(zones.select("zone_id"), days),
    )
    return counts.withColumn(
        "orders_per_driver", F.try_divide("order_count", "available_drivers")
    )


def _with_ring(raw_zones: DataFrame) -> DataFrame:
    """Parse the boundary into ``ring``, which is null unless it is a single closed ring of at least four positions."""
    positions = F.coalesce(ring_from_wkt("boundary"), ring_from_geojson("document"))
    is_closed = (F.array_size("ring") >= 4) & (
        F.get("ring", 0) == F.try_element_at("ring", F.lit(-1))
    )
    return (
        raw_zones.withColumn("document", parse_json_document("boundary"))
        .withColumn("ring", compute_once(positions))
        .withColumn("ring", F.when(is_closed, F.col("ring")))
    )


def _build_spans(edges: DataFrame, grid: Grid, tolerance: float) -> DataFrame:
    """Split each zone, per grid row, into boundary spans of overlapping edges and the interior gaps between them.

    No edge intersects a gap, so a gap that is inside the zone at the row's midline is inside it over the full height.
    """
    west_to_east_window = Window.partitionBy("zone_id", "cell_row").orderBy("west")
    prev_max_east = F.max("east").over(
        west_to_east_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    midline_y = (F.col("cell_row") + 0.5) * grid.height
    boundary_spans = (
        grid.cut_into_rows(edges, tolerance)
        .withColumn("follows_gap", F.col("west") > prev_max_east)
        .withColumn("span_no", F.count_if("follows_gap").over(west_to_east_window))
        .groupBy("zone_id", "cell_row", "span_no")
        .agg(
            F.min("west").alias("west"),
            F.max("east").alias("east"),
            F.collect_list(F.struct(*SEGMENT)).alias("edges"),
            F.count_if((F.col("y1") > midline_y) != (F.col("y2") > midline_y)).alias(
                "crossings"
            ),
        )
        .withColumn(
            "ends_inside", F.sum("crossings").over(west_to_east_window) % 2 == 1
        )
        .withColumn("next_west", F.lead("west").over(west_to_east_window))
    )
    boundary_span = F.struct("west", "east", "edges")
    gap_span = F.struct(
        F.col("east").alias("west"),
        F.col("next_west").alias("east"),
        F.array().alias("edges"),
    )
    spans = F.when(F.col("ends_inside"), F.array(boundary_span, gap_span)).otherwise(
        F.array(boundary_span)
    )
    return boundary_spans.select("zone_id", "cell_row", "ends_inside", F.inline(spans))
