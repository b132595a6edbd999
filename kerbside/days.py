"""Run date helpers. Date lists hold one entry per calendar day, so they stay small regardless of table size."""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

Day = date | str
Days = Day | Iterable[Day]


def as_day(day: Day) -> date:
    """Convert a date, datetime or ISO string to a date."""
    return (
        date.fromisoformat(day)
        if isinstance(day, str)
        else date(day.year, day.month, day.day)
    )


def as_days(days: Days) -> list[date]:
    """Normalize one or more dates or ISO strings to a sorted, deduplicated list of dates."""
    return sorted(
        {as_day(day) for day in ([days] if isinstance(days, (date, str)) else days)}
    )


def day_range(start: Day, end: Day) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    start, end = as_day(start), as_day(end)
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def run_date_filter(days: Days) -> Column:
    """Build a ``run_date`` filter that supports predicate pushdown and partition pruning."""
    literals = ", ".join(f"DATE '{day}'" for day in as_days(days))
    return F.expr(f"run_date IN ({literals})") if literals else F.lit(False)


def create_days_df(spark: SparkSession, days: Days) -> DataFrame:
    """Create a DataFrame with one ``run_date`` row per date."""
    literals = ", ".join(f"DATE '{day}'" for day in as_days(days))
    return spark.sql(
        f"SELECT explode(CAST(array({literals}) AS ARRAY<DATE>)) AS run_date"
    )


def distinct_run_dates(*dfs: DataFrame) -> DataFrame:
    """Return the distinct ``run_date`` values across the DataFrames."""
    return reduce(DataFrame.union, (df.select("run_date") for df in dfs)).distinct()


def collect_run_dates(*dfs: DataFrame) -> list[date]:
    """Collect the distinct run dates across the DataFrames into a sorted list."""
    return sorted(row.run_date for row in distinct_run_dates(*dfs).collect())


def collect_date_range(*dfs: DataFrame) -> list[date]:
    """Return every date from the earliest ``run_date`` to the latest, including dates with no rows."""
    run_dates = collect_run_dates(*dfs)
    return day_range(run_dates[0], run_dates[-1]) if run_dates else []


def explode_by_run_date(df: DataFrame, days_df: DataFrame) -> DataFrame:
    """Replicate each row once per distinct ``run_date`` in ``days_df``, without joining or shuffling ``df``."""
    run_dates = days_df.agg(F.collect_set("run_date")).scalar()
    return df.withColumn("run_date", run_dates).withColumn(
        "run_date", F.explode("run_date")
    )
