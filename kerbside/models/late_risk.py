"""Predict at dispatch time which planned orders will arrive after their delivery window."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.days import run_date_filter
from kerbside.functions.clock import timestamp_from_minutes, minutes_between
from kerbside.functions.numbers import is_number
from kerbside.models.features import feature_vector, ridge_regression
from kerbside.models.holdout import before
from kerbside.operators.keyed import top_n_per_key, disable_broadcast, union_all
from kerbside.operators.orders import ORDER_KEY
from kerbside.operators.routing.legs import along_plan, explode_legs, with_order_terms
from kerbside.operators.routing.problems import with_demand_and_window
from kerbside.session import materialize
from kerbside.settings import DEFAULT_WEIGHT_KG, LOAD_UNITS_PER_KG, MAX_WEIGHT_KG

log = logging.getLogger(__name__)

RIDGE_PENALTY = 1e-2
MIN_SPREAD_MINUTES = 5.0
DEFAULT_SPREAD_MINUTES = 60.0


def build_plan_features(plans: DataFrame, orders: DataFrame) -> DataFrame:
    """Build dispatch-time features for each planned order: running totals up to its stop and the trip's time window.

    All features are null for an order whose stop has no coordinates.
    """
    trip_window = Window.partitionBy("plan_id")
    cumulative_window = along_plan()
    has_time_window = ~F.col("is_return") & (F.col("start_min") <= F.col("end_min"))
    load_kg = F.when(
        F.col("demand") < MAX_WEIGHT_KG * LOAD_UNITS_PER_KG,
        F.col("demand") / LOAD_UNITS_PER_KG,
    )
    # The narrowest delivery window is the best predictor of the trip's dispatch time.
    width_sort_key = F.when(
        has_time_window, F.struct(F.col("end_min") - F.col("start_min"), "leg_no")
    )
    stops = with_order_terms(explode_legs(plans), orders).select(
        *ORDER_KEY,
        "plan_id",
        "leg_no",
        (F.sum("leg_m").over(cumulative_window) / 1000).alias("km_so_far"),
        F.sum(load_kg.otherwise(DEFAULT_WEIGHT_KG))
        .over(cumulative_window)
        .alias("kg_so_far"),
        F.sum("leg_min").over(cumulative_window).alias("planned_min"),
        F.min_by("start_min", width_sort_key).over(trip_window).alias("trip_opens"),
        F.min_by("end_min", width_sort_key).over(trip_window).alias("trip_closes"),
    )
    stops_without_coords = plans.select("run_date", F.inline("stops")).filter(
        ~(is_number("lat") & is_number("lon"))
    )
    planned_orders = union_all(stops, stops_without_coords.select(*ORDER_KEY)).filter(
        F.col("order_id").isNotNull()
    )
    return top_n_per_key(
        planned_orders, ORDER_KEY, [F.asc_nulls_last("planned_min"), "plan_id"]
    )


def predict_lateness(
    visits: DataFrame, plans: DataFrame, orders: DataFrame, days: list[date]
) -> DataFrame:
    """Return whether each planned visit on ``days`` was late, and the probability predicted from earlier days.

    One regression predicts the arrival minute and a second predicts the absolute error of the first (the spread).
    The probability is a logistic function of the predicted delay divided by that spread. Regressing on arrival time
    rather than a binary label makes use of every past visit, even though few were late. If there are no earlier
    visits, log a warning and fall back to the planned times.
    """
    examples = materialize(
        with_demand_and_window(visits)
        .select(
            *ORDER_KEY,
            "start_min",
            "end_min",
            minutes_between(timestamp_from_minutes("run_date"), "scanned_at").alias(
                "minute"
            ),
        )
        .join(disable_broadcast(build_plan_features(plans, orders)), list(ORDER_KEY))
        .withColumn("trip_opens", F.coalesce("trip_opens", "start_min"))
        .withColumn("trip_closes", F.coalesce("trip_closes", "end_min"))
        .fillna(0)
    ).withColumn("features", _build_features())
    train_df = before(examples, days)
    test_df = examples.filter(run_date_filter(days))
    if train_df.isEmpty():
        log.warning(
            "There is no earlier visit to learn from, so the risks follow from the planned times alone"
        )
        fallback_cols = {
            "arrival": F.col("trip_opens") + F.col("planned_min"),
            "spread": F.lit(DEFAULT_SPREAD_MINUTES),
        }
        scored_df = test_df.withColumns(fallback_cols)
    else:
        arrival_model = ridge_regression("minute", "arrival", RIDGE_PENALTY).fit(
            train_df
        )
        residuals = arrival_model.transform(train_df).withColumn(
            "miss", F.abs(F.col("minute") - F.col("arrival"))
        )
        scored_df = (
            ridge_regression("miss", "spread", RIDGE_PENALTY)
            .fit(residuals)
            .transform(arrival_model.transform(test_df))
        )
    # A logistic distribution's mean absolute deviation is 2 ln 2 times its scale.
    log_odds = (
        (F.col("arrival") - F.col("end_min"))
        * F.log(F.lit(4.0))
        / F.greatest("spread", F.lit(MIN_SPREAD_MINUTES))
    )
    return scored_df.select(
        *ORDER_KEY,
        (F.col("minute") > F.col("end_min")).alias("was_late"),
        (1 / (1 + F.exp(-log_odds))).alias("late_probability"),
    )


def _build_features() -> Column:
    window_width = F.col("trip_closes") - F.col("trip_opens")
    return feature_vector(
        *map(F.col, ("leg_no", "km_so_far", "kg_so_far", "trip_opens")),
        window_width,
        window_width**2,
    )
