"""Integer measures for route planning: load units, distance in metres and duration in minutes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.columns import ColumnLike, as_column
from kerbside.functions.geodesy import haversine_m
from kerbside.functions.geometry import point
from kerbside.functions.numbers import is_number, integer_divide
from kerbside.settings import (
    CITY_CENTER,
    LOAD_UNITS_PER_KG,
    TRAVEL_RULES,
    Position,
    TravelRules,
)


def load_units(kilograms: ColumnLike) -> Column:
    """Convert kilograms to 100 g load units, rounding down. Returns null for null or NaN input."""
    return F.when(
        is_number(kilograms), F.floor(as_column(kilograms) * LOAD_UNITS_PER_KG)
    )


def leg_metres(start: Column, end: Column) -> Column:
    """Return the great-circle distance between two ``lat``/``lon`` structs, truncated to whole metres."""
    return F.floor(haversine_m(start["lat"], start["lon"], end["lat"], end["lon"]))


def leg_minutes(metres: ColumnLike, rules: TravelRules = TRAVEL_RULES) -> Column:
    """Return driving time plus service time in whole minutes. Service time also applies to depot legs."""
    return (
        integer_divide(as_column(metres) * 60, rules.speed_kmh * 1000)
        + rules.service_min
    )


def tour_legs(line: ColumnLike, depot: Position = CITY_CENTER) -> Column:
    """Return the leg distances in metres of a round trip from the depot along ``line``, or null if it is empty."""
    line = as_column(line)
    depot_array = F.array(point(depot.lon, depot.lat))
    return F.when(
        F.array_size(line) > 0,
        F.zip_with(
            F.concat(depot_array, line), F.concat(line, depot_array), leg_metres
        ),
    )


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
