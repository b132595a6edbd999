"""Parse and serialize geometries as WKT and GeoJSON. Malformed input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.columns import ColumnLike, as_column
from kerbside.functions.geometry import point
from kerbside.functions.numbers import DECIMAL_NUMBER, parse_double

_WKT_POSITION = rf"\A\s*({DECIMAL_NUMBER})\s+({DECIMAL_NUMBER})\s*\z"
_WKT_LIST = r"\(([^()]*)\)"
_END_SENTINEL = "kerbside:end-of-document"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_json(text: ColumnLike, schema: str) -> Column:
    """Parse JSON with the given schema. Non-string values in string fields are returned as JSON text."""
    return F.from_json(as_column(text), schema, STRICT_JSON_OPTIONS)


def parse_json_document(text: ColumnLike) -> Column:
    """Return the text if it is one complete JSON value of any size, or null if it is truncated or has trailing data.

    Spark's parser stops after the first value, so the text is wrapped in an array that ends with a sentinel.
    """
    elements = read_json(
        F.concat(F.lit("["), as_column(text), F.lit(f',"{_END_SENTINEL}"]')),
        "array<string>",
    )
    return F.when(
        F.slice(elements, 2, 2) == F.array(F.lit(_END_SENTINEL)), as_column(text)
    )


def point_from_wkt(text: ColumnLike) -> Column:
    """Parse a WKT ``POINT`` into ``struct<lon, lat>``. Both fields are null for any other input."""
    return _parse_wkt_position(_extract_wkt_body(text, rf"POINT\s*{_WKT_LIST}"))


def line_from_wkt(text: ColumnLike) -> Column:
    """Parse a WKT ``LINESTRING`` into an array of vertices."""
    return _parse_wkt_positions(_extract_wkt_body(text, rf"LINESTRING\s*{_WKT_LIST}"))


def ring_from_wkt(text: ColumnLike) -> Column:
    """Parse a WKT ``POLYGON`` without holes into an array of vertices."""
    return _parse_wkt_positions(
        _extract_wkt_body(text, rf"POLYGON\s*\(\s*{_WKT_LIST}\s*\)")
    )


def line_from_geojson(document: ColumnLike) -> Column:
    """Extract the vertices of a ``LineString`` from the output of :func:`parse_json_document`."""
    return _parse_geojson_positions(
        _extract_geojson_coordinates(document, "LineString", "array<array<string>>")
    )


def ring_from_geojson(document: ColumnLike) -> Column:
    """Extract the vertices of a ``Polygon`` without holes from the output of :func:`parse_json_document`."""
    rings = _extract_geojson_coordinates(
        document, "Polygon", "array<array<array<string>>>"
    )
    return _parse_geojson_positions(F.when(F.array_size(rings) == 1, F.get(rings, 0)))


def point_to_wkt(
    lon: ColumnLike = "lon", lat: ColumnLike = "lat", decimals: int = 6
) -> Column:
    """Format a point as fixed-precision ``POINT(lon lat)``. Return null if either coordinate is null."""
    return F.concat(
        F.lit("POINT("),
        _format_position(as_column(lon), as_column(lat), decimals),
        F.lit(")"),
    )


def line_to_wkt(line: ColumnLike, decimals: int = 6) -> Column:
    """Format a line in degrees as a fixed-precision WKT ``LINESTRING``."""
    positions = F.transform(
        as_column(line),
        lambda vertex: _format_position(vertex["lon"], vertex["lat"], decimals),
    )
    return F.concat(F.lit("LINESTRING("), F.array_join(positions, ", "), F.lit(")"))


def projected_ring_to_wkt(ring: ColumnLike, decimals: int = 4) -> Column:
    """Format a closed ring in metres as a fixed-precision WKT ``POLYGON``."""
    positions = F.transform(
        as_column(ring),
        lambda vertex: _format_position(vertex["x"], vertex["y"], decimals),
    )
    return F.concat(F.lit("POLYGON(("), F.array_join(positions, ", "), F.lit("))"))


def line_to_geojson(line: ColumnLike) -> Column:
    """Serialize a line in degrees as a GeoJSON ``LineString``."""
    line = as_column(line)
    coordinates = F.transform(
        line, lambda vertex: F.array(vertex["lon"], vertex["lat"])
    )
    geometry = F.struct(
        F.lit("LineString").alias("type"), coordinates.alias("coordinates")
    )
    return F.when(line.isNotNull(), F.to_json(geometry))


def _format_position(x: Column, y: Column, decimals: int) -> Column:
    return F.when(
        x.isNotNull() & y.isNotNull(),
        F.format_string(f"%.{decimals}f %.{decimals}f", x, y),
    )


def _extract_wkt_body(text: ColumnLike, pattern: str) -> Column:
    return F.regexp_extract(as_column(text), rf"(?i)\A\s*{pattern}\s*\z", 1)


def _parse_wkt_position(text: Column) -> Column:
    return point(
        *(
            F.regexp_extract(text, _WKT_POSITION, group).try_cast("double")
            for group in (1, 2)
        )
    )


def _parse_wkt_positions(body: Column) -> Column:
    return _null_if_any_invalid(F.transform(F.split(body, ","), _parse_wkt_position))


def _extract_geojson_coordinates(
    document: ColumnLike, geometry_type: str, coordinates_type: str
) -> Column:
    geometry = read_json(
        document, f"struct<type:string,coordinates:{coordinates_type}>"
    )
    return F.when(geometry["type"] == geometry_type, geometry["coordinates"])


def _parse_geojson_positions(pairs: Column) -> Column:
    return _null_if_any_invalid(
        F.transform(
            pairs,
            lambda pair: point(
                parse_double(F.get(pair, 0)), parse_double(F.get(pair, 1))
            ),
        )
    )


def _null_if_any_invalid(line: Column) -> Column:
    return F.when(
        F.forall(
            line, lambda vertex: vertex["lon"].isNotNull() & vertex["lat"].isNotNull()
        ),
        line,
    )
