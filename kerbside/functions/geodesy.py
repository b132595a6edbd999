"""Distances on the earth and the UTM projection, as native expressions.

Three metrics are in use, and they are not interchangeable: routing uses the sphere, radius searches use
the ellipsoid, and shapes are measured on the UTM plane. Across a city they differ by up to 0.3%.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import ColumnLike, as_column, compute_once
from kerbside.settings import UTM_ZONE, BoundingBox, Position

# The sphere, the WGS84 ellipsoid and the northern UTM grid.
EARTH_RADIUS_M = 6_371_000.0
SEMI_MAJOR_M = 6_378_137.0
FLATTENING = 1 / 298.257223563
UTM_SCALE = 0.9996
FALSE_EASTING_M = 500_000.0

ECCENTRICITY_SQ = FLATTENING * (2 - FLATTENING)
ECCENTRICITY = math.sqrt(ECCENTRICITY_SQ)
SECOND_ECCENTRICITY_SQ = ECCENTRICITY_SQ / (1 - ECCENTRICITY_SQ)

# Krueger's series in the third flattening, to fourth order (Karney 2011, equations 14 and 35).
_N = FLATTENING / (2 - FLATTENING)
UTM_RADIUS_M = UTM_SCALE * SEMI_MAJOR_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
KRUEGER_TERMS = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)


def central_meridian(zone: int) -> int:
    """The longitude of the middle of a UTM zone."""
    return zone * 6 - 183


def haversine_m(
    lat1: ColumnLike, lon1: ColumnLike, lat2: ColumnLike, lon2: ColumnLike
) -> Column:
    """Unrounded great-circle metres."""
    lat1, lon1, lat2, lon2 = map(as_column, (lat1, lon1, lat2, lon2))
    north = F.sin(F.radians(lat2 - lat1) / 2) ** 2
    east = (
        F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * F.sin(F.radians(lon2 - lon1) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(north + east))


def geodesic_m(
    lat1: ColumnLike, lon1: ColumnLike, lat2: ColumnLike, lon2: ColumnLike
) -> Column:
    """Metres along the WGS84 ellipsoid, right to 0.1 mm up to 150 km.

    The exact chord is bent over the ellipsoid's radius of curvature in the direction of travel. That
    needs no iteration, but it is meant for regional distances, not continental ones.
    """
    phi1 = F.radians(as_column(lat1))
    phi2 = F.radians(as_column(lat2))
    turn = F.radians(as_column(lon2) - as_column(lon1))
    axis1, axis2 = (_normal_radius(phi) * F.cos(phi) for phi in (phi1, phi2))
    height1, height2 = (
        _normal_radius(phi) * (1 - ECCENTRICITY_SQ) * F.sin(phi) for phi in (phi1, phi2)
    )
    chord = F.sqrt(
        (axis1 - axis2) ** 2
        + (height1 - height2) ** 2
        + 4 * axis1 * axis2 * F.sin(turn / 2) ** 2
    )
    middle = (phi1 + phi2) / 2
    azimuth = F.atan2(turn * F.cos(middle), phi2 - phi1)
    radius = _normal_radius(middle) / (
        1 + SECOND_ECCENTRICITY_SQ * (F.cos(middle) * F.cos(azimuth)) ** 2
    )
    return 2 * radius * F.asin(chord / (2 * radius))


def bounding_box_around(center: Position, radius_m: float) -> BoundingBox:
    """A box of degrees that holds the whole circle in any of the three metrics."""
    lat_reach = math.degrees(1.02 * radius_m / EARTH_RADIUS_M)
    narrowest = math.cos(math.radians(min(abs(center.lat) + lat_reach, 90)))
    lon_reach = min(lat_reach / narrowest, 360)
    return BoundingBox(
        center.lat - lat_reach,
        center.lat + lat_reach,
        center.lon - lon_reach,
        center.lon + lon_reach,
    )


def to_utm(lat: ColumnLike, lon: ColumnLike, zone: int = UTM_ZONE) -> Column:
    """``struct<x, y>`` in metres. For whole tables :func:`with_utm` gives a much smaller plan."""
    return _apply_krueger_series(*_transverse_angles(lat, lon, zone))


def with_utm(
    frame: DataFrame,
    lat: ColumnLike = "lat",
    lon: ColumnLike = "lon",
    names: tuple[str, str] = ("x", "y"),
    zone: int = UTM_ZONE,
) -> DataFrame:
    """Add the easting and the northing under the given ``names``."""
    xi, eta = _transverse_angles(lat, lon, zone)
    return (
        frame.withColumns({"_xi": xi, "_eta": eta})
        .withColumn(
            "_metres", compute_once(_apply_krueger_series(F.col("_xi"), F.col("_eta")))
        )
        .withColumns({names[0]: F.col("_metres.x"), names[1]: F.col("_metres.y")})
        .drop("_xi", "_eta", "_metres")
    )


def line_to_utm(line: ColumnLike, zone: int = UTM_ZONE) -> Column:
    """Project an array of ``struct<lon, lat>`` to an array of ``struct<x, y>``."""

    def angles(vertex: Column) -> Column:
        xi, eta = _transverse_angles(vertex["lat"], vertex["lon"], zone)
        return F.struct(xi.alias("xi"), eta.alias("eta"))

    return F.transform(
        F.transform(as_column(line), angles),
        lambda vertex: _apply_krueger_series(vertex["xi"], vertex["eta"]),
    )


def _normal_radius(phi: Column) -> Column:
    return SEMI_MAJOR_M / F.sqrt(1 - ECCENTRICITY_SQ * F.sin(phi) ** 2)


def _transverse_angles(
    lat: ColumnLike, lon: ColumnLike, zone: int
) -> tuple[Column, Column]:
    """Transverse Mercator coordinates on the conformal sphere."""
    sin_lat = F.sin(F.radians(as_column(lat)))
    turn = F.radians(as_column(lon) - central_meridian(zone))
    isometric = F.atanh(sin_lat) - ECCENTRICITY * F.atanh(ECCENTRICITY * sin_lat)
    return F.atan2(F.sinh(isometric), F.cos(turn)), F.atanh(
        F.sin(turn) / F.cosh(isometric)
    )


def _apply_krueger_series(xi: Column, eta: Column) -> Column:
    """From the conformal sphere to the grid's ``struct<x, y>``."""
    east, north = eta, xi
    for order, weight in enumerate(KRUEGER_TERMS, start=1):
        east = east + weight * F.cos(2 * order * xi) * F.sinh(2 * order * eta)
        north = north + weight * F.sin(2 * order * xi) * F.cosh(2 * order * eta)
    return F.struct(
        (FALSE_EASTING_M + UTM_RADIUS_M * east).alias("x"),
        (UTM_RADIUS_M * north).alias("y"),
    )
