"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str | float


def as_column(value: ColumnLike) -> Column:
    """Convert a value to a Column, treating strings as column names and numbers as literals."""
    if isinstance(value, Column):
        return value
    return F.col(value) if isinstance(value, str) else F.lit(value)


def compute_once(value: Column) -> Column:
    """Wrap an expensive expression so it is evaluated once. Use as a top-level ``select`` or ``withColumn`` column.

    Spark inlines a regular column's expression into every filter on it, including the null checks it
    infers for joins. Generator output is not inlined.
    """
    return F.explode(F.array(value))
