"""Exact rounding, number formatting and strict numeric parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.functions.columns import ColumnLike, as_column

DECIMAL_NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def is_number(value: ColumnLike) -> Column:
    """Check that a value is neither null nor NaN. Spark orders NaN above every number, so ``> 0`` alone accepts it."""
    value = as_column(value)
    return value.isNotNull() & ~F.isnan(value)


def integer_divide(dividend: ColumnLike, divisor: ColumnLike) -> Column:
    """Perform integer division without casting to double."""
    return F.call_function("div", as_column(dividend), as_column(divisor))


def rounded_ratio(
    numerator: ColumnLike, denominator: ColumnLike, decimals: int
) -> Column:
    """Divide an integer by a positive integer, rounding the exact quotient half up. Return null on division by zero."""
    numerator = as_column(numerator).cast("decimal(30,0)")
    denominator = F.nullif(as_column(denominator), F.lit(0))
    half_units = integer_divide(numerator * (2 * 10**decimals), denominator)
    return (
        integer_divide(half_units + F.when(numerator < 0, -1).otherwise(1), 2)
        / 10**decimals
    )


def metres_to_kilometres(metres: ColumnLike, decimals: int) -> Column:
    """Convert integer metres to kilometres, rounding half up."""
    return rounded_ratio(metres, 1000, decimals)


def format_decimal(value: ColumnLike, decimals: int) -> Column:
    """Format a number to exactly ``decimals`` places, rounded half up, with no exponent or thousands separators."""
    return as_column(value).cast(f"decimal(30,{decimals})").cast("string")


def parse_double(text: ColumnLike) -> Column:
    """Parse a decimal string as a double. Unlike Spark's cast, this rejects ``NaN``, ``1f`` and hexadecimal."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A\s*{DECIMAL_NUMBER}\s*\z"), text.try_cast("double"))


def parse_whole(text: ColumnLike, data_type: str = "bigint") -> Column:
    """Parse an integer, accepting forms such as ``12.0``. Return null for fractional values or on overflow."""
    return F.regexp_extract(
        as_column(text), r"\A\s*([+-]?[0-9]+)(?:\.0*)?\s*\z", 1
    ).try_cast(data_type)
