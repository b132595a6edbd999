"""Predict the actual time in minutes between consecutive delivery stops."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.days import run_date_filter
from kerbside.functions.clock import minutes_between
from kerbside.functions.geodesy import haversine_m
from kerbside.functions.travel import leg_minutes
from kerbside.models.features import (
    feature_vector,
    plausible_weight_kg,
    ridge_regression,
)
from kerbside.models.holdout import before
from kerbside.operators.routing.assembly import VISIT_ORDER
from kerbside.operators.routing.saved_plans import ROUTE_KEY
from kerbside.session import materialize
from kerbside.settings import CITY_CENTER, Position

log = logging.getLogger(__name__)

CONGESTION_RANGES_KM = (3, 8)
RIDGE_PENALTY = 1e-3

# The second fit downweights legs whose residual in the first fit exceeds this, e.g. because of a driver's break.
TYPICAL_ERROR_MINUTES = 1.5


def extract_observed_legs(
    visits: DataFrame, center: Position = CITY_CENTER
) -> DataFrame:
    """Return one row per pair of consecutive visits on a route, keyed by the destination order."""
    previous = F.lag(F.struct("lat", "lon", "scanned_at")).over(
        Window.partitionBy(*ROUTE_KEY).orderBy(*VISIT_ORDER)
    )
    midpoint = [
        (F.col(axis) + F.col(f"previous.{axis}")) / 2 for axis in ("lat", "lon")
    ]
    return (
        visits.withColumn("previous", previous)
        .filter(F.col("previous").isNotNull())
        .select(
            "run_date",
            "order_id",
            F.floor(haversine_m("previous.lat", "previous.lon", "lat", "lon")).alias(
                "leg_m"
            ),
            minutes_between("previous.scanned_at", "scanned_at").alias("actual_min"),
            F.pmod(F.unix_seconds("previous.scanned_at") / 3600, F.lit(24)).alias(
                "start_hour"
            ),
            (haversine_m(*midpoint, center.lat, center.lon) / 1000).alias("center_km"),
            plausible_weight_kg().alias("weight_kg"),
        )
        .withColumn("baseline_min", leg_minutes("leg_m"))
    )


def predict_leg_times(visits: DataFrame, days: list[date]) -> DataFrame:
    """Return the legs on ``days`` with the planner's baseline and the prediction of a model trained on earlier days.

    Service time increases with parcel weight; driving time is distance times a pace that depends on the hour and
    on proximity to the city centre. If there are no earlier legs, log a warning and fall back to the baseline.
    """
    legs = materialize(extract_observed_legs(visits)).withColumn(
        "features", _build_features()
    )
    train_df = before(legs, days)
    test_df = legs.filter(run_date_filter(days))
    if train_df.isEmpty():
        log.warning(
            "There is no earlier leg to learn from, so the predictions are the planner's minutes"
        )
        scored_df = test_df.withColumn("prediction", F.col("baseline_min"))
    else:
        regression = ridge_regression("actual_min", "prediction", RIDGE_PENALTY)
        abs_error = F.abs(F.col("actual_min") - F.col("prediction"))
        weighted_df = (
            regression.fit(train_df)
            .transform(train_df)
            .select(
                "features",
                "actual_min",
                (
                    TYPICAL_ERROR_MINUTES
                    / F.greatest(abs_error, F.lit(TYPICAL_ERROR_MINUTES))
                ).alias("trust"),
            )
        )
        scored_df = regression.setWeightCol("trust").fit(weighted_df).transform(test_df)
    predicted_min = F.greatest("prediction", F.lit(0.0)).alias("predicted_min")
    return scored_df.select(
        "run_date", "order_id", "leg_m", "actual_min", "baseline_min", predicted_min
    )


def _build_features() -> Column:
    km = F.col("leg_m") / 1000

    def triangular_basis(hour: int) -> Column:
        return F.greatest(1 - F.abs(F.col("start_hour") - hour), F.lit(0.0))

    return feature_vector(
        F.col("weight_kg"),
        km,
        *(
            km * F.exp(-F.col("center_km") / range_km)
            for range_km in CONGESTION_RANGES_KM
        ),
        km * (triangular_basis(0) + triangular_basis(24)),
        *(km * triangular_basis(hour) for hour in range(1, 24)),
    )
