"""Points, lines and rings represented as plain structs and arrays.

Geographic coordinates use ``struct<lon, lat>`` (degrees) and projected coordinates use ``struct<x, y>`` (metres),
so mixing them fails during query analysis instead of producing incorrect results.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.columns import ColumnLike, as_column
from kerbside.functions.numbers import is_number
from kerbside.settings import SERVICE_AREA, BoundingBox

BUFFER_VERTICES = 32

# Lengths under a millimetre are numerical noise from the projection and are treated as zero.
LENGTH_TOLERANCE_M = 0.001


def point(lon: ColumnLike = "lon", lat: ColumnLike = "lat") -> Column:
    """Build a ``struct<lon, lat>`` point from coordinates in degrees."""
    return F.struct(as_column(lon).alias("lon"), as_column(lat).alias("lat"))


def in_box(
    box: BoundingBox = SERVICE_AREA, lat: ColumnLike = "lat", lon: ColumnLike = "lon"
) -> Column:
    """Check whether a point is in the bounding box, boundary included. NaN and null coordinates never match."""
    return as_column(lat).between(box.south, box.north) & as_column(lon).between(
        box.west, box.east
    )


def filter_valid_positions(items: ColumnLike) -> Column:
    """Drop array elements with a null or NaN ``lat`` or ``lon``. Return an empty array for null input."""
    valid_items = F.filter(
        as_column(items), lambda item: is_number(item["lat"]) & is_number(item["lon"])
    )
    return F.coalesce(valid_items, F.array())


def make_line(items: ColumnLike) -> Column:
    """Build a line from the valid positions in an array of stops or vertices, preserving order."""
    return F.transform(
        filter_valid_positions(items), lambda item: point(item["lon"], item["lat"])
    )


def segments(line: ColumnLike) -> Column:
    """Pair consecutive elements as ``struct<a, b>``. Return an empty array if there are fewer than two."""
    line = as_column(line)
    num_segments = F.greatest(F.array_size(line) - 1, F.lit(0))
    return F.arrays_zip(
        F.slice(line, 1, num_segments).alias("a"),
        F.slice(line, 2, num_segments).alias("b"),
    )


def segment_ends(line: ColumnLike, x: str = "x", y: str = "y") -> Column:
    """Return a line's segments as flat ``struct<x1, y1, x2, y2>`` values for use with ``inline``."""
    return F.transform(
        segments(line),
        lambda seg: F.struct(
            seg["a"][x].alias("x1"),
            seg["a"][y].alias("y1"),
            seg["b"][x].alias("x2"),
            seg["b"][y].alias("y2"),
        ),
    )


def planar_distance(dx: Column, dy: Column) -> Column:
    """Compute the Euclidean distance for an offset ``(dx, dy)``."""
    return F.sqrt(dx**2 + dy**2)


def line_length(line: ColumnLike) -> Column:
    """Compute the length of a projected line or the perimeter of a closed ring."""
    return F.aggregate(
        segments(line),
        F.lit(0.0),
        lambda acc, seg: acc
        + planar_distance(seg["b"]["x"] - seg["a"]["x"], seg["b"]["y"] - seg["a"]["y"]),
    )


def ring_area(ring: ColumnLike) -> Column:
    """Compute the unsigned area of a closed, projected ring by the trapezoid formula, relative to its first vertex."""
    base_y = F.get(as_column(ring), 0)["y"]
    twice_signed_area = F.aggregate(
        segment_ends(ring),
        F.lit(0.0),
        lambda acc, edge: acc
        + (edge["x2"] - edge["x1"]) * ((edge["y1"] - base_y) + (edge["y2"] - base_y)),
    )
    return F.abs(twice_signed_area) / 2


def distance_to_segment(
    x: ColumnLike, y: ColumnLike, segment: Column | None = None
) -> Column:
    """Compute a point's minimum distance to a ``struct<x1, y1, x2, y2>``, defaulting to columns with those names."""
    x1, y1, x2, y2 = (
        F.col(name) if segment is None else segment[name]
        for name in ("x1", "y1", "x2", "y2")
    )
    dx = x2 - x1
    dy = y2 - y1
    px = as_column(x) - x1
    py = as_column(y) - y1
    # For a zero-length segment, ``try_divide`` returns null, which ``greatest`` ignores.
    fraction = F.least(
        F.greatest(F.try_divide(px * dx + py * dy, dx * dx + dy * dy), F.lit(0.0)),
        F.lit(1.0),
    )
    return planar_distance(px - fraction * dx, py - fraction * dy)


def snap_to_zero(length_m: ColumnLike) -> Column:
    """Replace lengths below ``LENGTH_TOLERANCE_M`` with zero."""
    length_m = as_column(length_m)
    return F.when(length_m < LENGTH_TOLERANCE_M, 0.0).otherwise(length_m)


def line_intersects_box(line: ColumnLike, box: BoundingBox) -> Column:
    """Check whether a line in degrees intersects the box, even with no vertex inside. One vertex counts as a point."""

    def overlaps_box(
        west: Column, east: Column, south: Column, north: Column
    ) -> Column:
        return (
            (west <= box.east)
            & (east >= box.west)
            & (south <= box.north)
            & (north >= box.south)
        )

    def intersects_box(seg: Column) -> Column:
        x1 = seg["a"]["lon"]
        y1 = seg["a"]["lat"]
        x2 = seg["b"]["lon"]
        y2 = seg["b"]["lat"]
        cross_products = [
            (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            for x in (box.west, box.east)
            for y in (box.south, box.north)
        ]
        straddles_line = (F.least(*cross_products) <= 0) & (
            F.greatest(*cross_products) >= 0
        )
        return (
            overlaps_box(
                F.least(x1, x2), F.greatest(x1, x2), F.least(y1, y2), F.greatest(y1, y2)
            )
            & straddles_line
        )

    line = as_column(line)
    lons, lats = line["lon"], line["lat"]
    bounds_overlap = overlaps_box(
        F.array_min(lons), F.array_max(lons), F.array_min(lats), F.array_max(lats)
    )
    return F.when(
        bounds_overlap,
        (F.array_size(line) == 1) | F.exists(segments(line), intersects_box),
    ).otherwise(False)


def buffer_ring(
    x: ColumnLike, y: ColumnLike, radius: float, num_vertices: int = BUFFER_VERTICES
) -> Column:
    """Build a closed regular polygon around a projected point, starting due east."""

    def make_vertex(index: Column) -> Column:
        angle = (index % num_vertices) * (math.tau / num_vertices)
        return F.struct(
            (as_column(x) + radius * F.cos(angle)).alias("x"),
            (as_column(y) + radius * F.sin(angle)).alias("y"),
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_vertices)), make_vertex)


def in_buffer(
    dx: Column, dy: Column, radius: float, num_vertices: int = BUFFER_VERTICES
) -> Column:
    """Check whether an offset from the centre is inside :func:`buffer_ring` or on its boundary.

    Only the edge in the point's sector can exclude it, so one projection onto its normal avoids testing every edge.
    """
    sector_angle = math.tau / num_vertices
    normal_angle = (F.floor(F.atan2(dy, dx) / sector_angle) + 0.5) * sector_angle
    return (
        dx * F.cos(normal_angle) + dy * F.sin(normal_angle)
        <= radius * math.cos(sector_angle / 2) + 1e-9
    )
