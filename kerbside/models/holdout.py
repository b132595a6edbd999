"""Split historical data into training and test sets by date."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.days import day_range

HOLDOUT_DAYS = 7


def last_days(df: DataFrame, num_days: int = HOLDOUT_DAYS) -> list[date]:
    """Return the ``num_days`` calendar days ending on the latest ``run_date``, or an empty list if ``df`` is empty."""
    start_date, end_date = df.agg(
        F.date_sub(F.max("run_date"), num_days - 1), F.max("run_date")
    ).first()
    return day_range(start_date, end_date) if end_date else []


def before(df: DataFrame, days: list[date]) -> DataFrame:
    """Return the rows dated before the earliest of ``days``, or all rows if ``days`` is empty."""
    return df.filter(F.col("run_date") < min(days)) if days else df
