"""Spatial SQL UDFs. Spark inlines their bodies, so they run as generated code."""

from pyspark.sql import SparkSession

from kerbside.functions import geodesy
from kerbside.schemas import LINE
from kerbside.settings import UTM_ZONE

_POSITION_PARAMS = "lat DOUBLE, lon DOUBLE"
_POSITION_PAIR_PARAMS = "lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE"
_PROJECTED_LINE_TYPE = "array<struct<x:double,y:double>>"


def register_spatial_functions(spark: SparkSession, zone: int = UTM_ZONE) -> None:
    """Register the spatial SQL UDFs in the session. Positions are always passed as ``lat, lon``.

    - Single position: ``utm_easting``, ``utm_northing``, ``grid_cell`` and ``point_wkt``.
    - Two positions: ``haversine_m``, ``utm_m`` and ``geodesic_m``.
    - Lines: ``line_length_m(line)``, ``line_distance_m(line, lat, lon)`` and ``line_wkt(line)``.
    - ``snap_to_grid(degrees, size)``.
    """
    for signature, body in (
        _projection_udfs(zone) | _distance_udfs() | _line_measure_udfs() | _label_udfs()
    ).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")


def _projection_udfs(zone: int) -> dict[str, str]:
    eccentricity = f"{geodesy.ECCENTRICITY!r}D"
    radius = f"{geodesy.UTM_RADIUS_M!r}D"

    def build_angles_sql(lat: str, lon: str) -> tuple[str, str]:
        delta_lon = f"radians({lon} - {geodesy.central_meridian(zone)})"
        sin_lat = f"sin(radians({lat}))"
        isometric_lat = (
            f"(atanh({sin_lat}) - {eccentricity} * atanh({eccentricity} * {sin_lat}))"
        )
        return (
            f"atan2(sinh({isometric_lat}), cos({delta_lon}))",
            f"atanh(sin({delta_lon}) / cosh({isometric_lat}))",
        )

    def build_utm_sql(xi: str, eta: str) -> tuple[str, str]:
        east, north = eta, xi
        for order, coefficient in enumerate(geodesy.KRUEGER_TERMS, start=1):
            east += f" + {coefficient!r}D * cos({2 * order} * {xi}) * sinh({2 * order} * {eta})"
            north += f" + {coefficient!r}D * sin({2 * order} * {xi}) * cosh({2 * order} * {eta})"
        return (
            f"{geodesy.FALSE_EASTING_M!r}D + {radius} * ({east})",
            f"{radius} * ({north})",
        )

    easting, northing = build_utm_sql("xi", "eta")
    angle_args = ", ".join(build_angles_sql("lat", "lon"))
    vertex_angles = "named_struct('xi', {}, 'eta', {})".format(
        *build_angles_sql("vertex.lat", "vertex.lon")
    )
    vertex_utm = "named_struct('x', {}, 'y', {})".format(
        *build_utm_sql("turned.xi", "turned.eta")
    )
    return {
        "krueger_east(xi DOUBLE, eta DOUBLE) RETURNS DOUBLE": easting,
        "krueger_north(xi DOUBLE, eta DOUBLE) RETURNS DOUBLE": northing,
        f"utm_easting({_POSITION_PARAMS}) RETURNS DOUBLE": f"krueger_east({angle_args})",
        f"utm_northing({_POSITION_PARAMS}) RETURNS DOUBLE": f"krueger_north({angle_args})",
        f"utm_line(line {LINE}) RETURNS {_PROJECTED_LINE_TYPE}": f"""
            transform(transform(line, vertex -> {vertex_angles}), turned -> {vertex_utm})""",
    }


def _distance_udfs() -> dict[str, str]:
    def normal_radius_sql(lat: str) -> str:
        return f"{geodesy.SEMI_MAJOR_M!r}D / sqrt(1 - {geodesy.ECCENTRICITY_SQ!r}D * pow(sin(radians({lat})), 2))"

    r1, r2 = (
        f"({normal_radius_sql(lat)} * cos(radians({lat})))" for lat in ("lat1", "lat2")
    )
    unscaled_dz = " - ".join(
        f"{normal_radius_sql(lat)} * sin(radians({lat}))" for lat in ("lat1", "lat2")
    )
    mid_lat = "(lat1 + lat2) / 2"
    azimuth = f"atan2((lon2 - lon1) * cos(radians({mid_lat})), lat2 - lat1)"
    return {
        f"haversine_m({_POSITION_PAIR_PARAMS}) RETURNS DOUBLE": f"""
            2 * {geodesy.EARTH_RADIUS_M!r}D * asin(sqrt(
                pow(sin(radians(lat2 - lat1) / 2), 2)
                + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)))""",
        f"utm_m({_POSITION_PAIR_PARAMS}) RETURNS DOUBLE": """
            hypot(utm_easting(lat1, lon1) - utm_easting(lat2, lon2),
                  utm_northing(lat1, lon1) - utm_northing(lat2, lon2))""",
        "arc_over_chord(chord DOUBLE, radius DOUBLE) RETURNS DOUBLE": "2 * radius * asin(chord / (2 * radius))",
        f"geodesic_m({_POSITION_PAIR_PARAMS}) RETURNS DOUBLE": f"""
            arc_over_chord(
                sqrt(pow({r1} - {r2}, 2) + pow({1 - geodesy.ECCENTRICITY_SQ!r}D * ({unscaled_dz}), 2)
                     + 4 * {r1} * {r2} * pow(sin(radians(lon2 - lon1) / 2), 2)),
                {normal_radius_sql(mid_lat)}
                / (1 + {geodesy.SECOND_ECCENTRICITY_SQ!r}D * pow(cos(radians({mid_lat})) * cos({azimuth}), 2)))""",
    }


def _line_measure_udfs() -> dict[str, str]:
    segments_type = "array<struct<x:double,y:double,dx:double,dy:double>>"
    fraction = "least(greatest(try_divide((x - s.x) * s.dx + (y - s.y) * s.dy, s.dx * s.dx + s.dy * s.dy), 0), 1)"
    return {
        f"line_steps(points {_PROJECTED_LINE_TYPE}) RETURNS {segments_type}": """
            zip_with(points, slice(points, 2, array_size(points)), (a, b) -> named_struct(
                'x', a.x, 'y', a.y, 'dx', coalesce(b.x - a.x, 0), 'dy', coalesce(b.y - a.y, 0)))""",
        f"distance_to_steps(steps {segments_type}, x DOUBLE, y DOUBLE) RETURNS DOUBLE": f"""
            array_min(transform(steps, s -> hypot(x - s.x - {fraction} * s.dx, y - s.y - {fraction} * s.dy)))""",
        f"line_length_m(line {LINE}) RETURNS DOUBLE": """
            aggregate(line_steps(utm_line(line)), 0D, (total, s) -> total + hypot(s.dx, s.dy))""",
        f"line_distance_m(line {LINE}, {_POSITION_PARAMS}) RETURNS DOUBLE": """
            distance_to_steps(line_steps(utm_line(line)), utm_easting(lat, lon), utm_northing(lat, lon))""",
    }


def _label_udfs() -> dict[str, str]:
    return {
        f"grid_cell({_POSITION_PARAMS}) RETURNS STRING": "floor(lat * 10 + 0.5D) || '_' || floor(lon * 10 + 0.5D)",
        "snap_to_grid(degrees DOUBLE, size DOUBLE) RETURNS DOUBLE": "rint(degrees / size) * size",
        f"point_wkt({_POSITION_PARAMS}) RETURNS STRING": """
            CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN format_string('POINT(%.6f %.6f)', lon, lat) END""",
        f"line_wkt(line {LINE}) RETURNS STRING": """
            'LINESTRING(' || array_join(transform(line, v -> format_string('%.6f %.6f', v.lon, v.lat)), ', ') || ')'""",
    }
