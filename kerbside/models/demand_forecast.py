"""Forecast daily orders per district as the citywide daily volume times the district's share."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.days import create_days_df, explode_by_run_date
from kerbside.models.holdout import before
from kerbside.session import materialize

# Days whose relative error exceeds this, such as holiday peaks, are downweighted more as the error grows.
TYPICAL_DEVIATION = 0.03
FIT_ITERATIONS = 30

# Ridge penalties, which shrink a coefficient towards zero when there are too few days to estimate it.
WEEKDAY_PENALTY = 0.01
TREND_PENALTY = 2.0


def forecast_district_demand(orders: DataFrame, days: list[date]) -> DataFrame:
    """Return actual, baseline (daily mean) and forecast orders for each of ``days`` and each district seen earlier."""
    daily_counts = materialize(
        orders.groupBy("run_date", "district").agg(F.count("*").alias("actual_orders"))
    )
    history = before(daily_counts, days)
    city_totals = dict(
        history.groupBy("run_date").agg(F.sum("actual_orders")).collect()
    )
    volume_ratios = forecast_volume(city_totals, days) / max(
        sum(city_totals.values()), 1
    )
    volume_ratio = F.lit(volume_ratios)[
        F.array_position(F.lit(days).cast("array<date>"), F.col("run_date")) - 1
    ]
    district_totals = (
        history.dropna(subset="district")
        .groupBy("district")
        .agg(F.sum("actual_orders").alias("past"))
    )
    return (
        explode_by_run_date(district_totals, create_days_df(orders.sparkSession, days))
        .join(daily_counts, ["run_date", "district"], "left")
        .select(
            "run_date",
            "district",
            F.coalesce("actual_orders", F.lit(0)).alias("actual_orders"),
            F.try_divide("past", F.lit(len(city_totals))).alias("baseline_orders"),
            (F.col("past") * volume_ratio).alias("forecast_orders"),
        )
    )


def forecast_volume(history: dict[date, int], days: list[date]) -> np.ndarray:
    """Forecast daily totals from a log-linear trend and weekday seasonality, fitted with Huber weights."""
    if not history or not days:
        return np.zeros(len(days))
    train_days = sorted(history)

    def build_design_matrix(dates: list[date]) -> np.ndarray:
        return np.array(
            [
                [1, (day - train_days[-1]).days / 7, *(day.weekday() == np.arange(7))]
                for day in dates
            ]
        )

    features = build_design_matrix(train_days)
    target = np.log([history[day] for day in train_days])
    penalty = np.diag([0, TREND_PENALTY, *[WEEKDAY_PENALTY] * 7])
    weights = np.ones(len(train_days))
    # Widen the threshold for small counts, so that sampling noise is not mistaken for an outlier.
    huber_threshold = np.hypot(TYPICAL_DEVIATION, np.exp(-target.mean() / 2))
    for _ in range(FIT_ITERATIONS):
        coefficients = np.linalg.solve(
            features.T * weights @ features + penalty, features.T * weights @ target
        )
        weights = huber_threshold / np.maximum(
            np.abs(target - features @ coefficients), huber_threshold
        )
    return np.exp(build_design_matrix(days) @ coefficients)
