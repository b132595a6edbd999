"""Approximate aggregates, samples and ML models. Models are evaluated on the last seven days of the input."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.geometry import in_box
from kerbside.models.demand_forecast import forecast_district_demand
from kerbside.models.depot_sites import choose_depot_sites
from kerbside.models.district_labels import predict_districts
from kerbside.models.holdout import last_days
from kerbside.models.late_risk import predict_lateness
from kerbside.models.leg_times import predict_leg_times
from kerbside.operators import profiles
from kerbside.operators.orders import clean_orders, loaded_orders, to_gold_orders
from kerbside.operators.routing.assembly import visits
from kerbside.operators.routing.saved_plans import current_plans
from kerbside.sources.inputs import InputReader


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct addresses served per day, per district and overall."""
    return profiles.estimate_distinct_addresses(
        InputReader(spark, data_dir).orders.filter(in_box())
    )


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of distance from the centre, per day and priority."""
    return profiles.estimate_distance_quantiles(
        to_gold_orders(clean_orders(InputReader(spark, data_dir).orders))
    )


def approx_top_addresses(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter addresses, such as towers and malls, that account for a large share of all orders."""
    return profiles.find_top_addresses(
        loaded_orders(InputReader(spark, data_dir).orders), min_share
    )


def heatmap_point_sample(
    spark: SparkSession, data_dir: str, per_day: int = 200
) -> DataFrame:
    """Return a uniform, deterministic sample of each day's orders, small enough for a browser heat map."""
    return profiles.sample_points(
        loaded_orders(InputReader(spark, data_dir).orders), per_day
    )


def depot_siting(spark: SparkSession, data_dir: str, count: int = 12) -> DataFrame:
    """Select depot sites by clustering delivery locations with k-means."""
    return choose_depot_sites(loaded_orders(InputReader(spark, data_dir).orders), count)


def district_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily order counts per district for the last week."""
    raw_orders = InputReader(spark, data_dir).orders
    return forecast_district_demand(clean_orders(raw_orders), last_days(raw_orders))


def leg_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted, planner-estimated and actual times between consecutive deliveries."""
    inputs = InputReader(spark, data_dir)
    return predict_leg_times(
        visits(inputs.scans, clean_orders(inputs.orders)), last_days(inputs.orders)
    )


def late_delivery_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planned order's probability of arriving after its delivery window, with the actual outcome."""
    inputs = InputReader(spark, data_dir)
    orders = clean_orders(inputs.orders)
    return predict_lateness(
        visits(inputs.scans, orders),
        current_plans(inputs.plans),
        orders,
        last_days(inputs.orders),
    )


def district_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the district from coordinates for orders that are in the last week or have no district."""
    raw_orders = InputReader(spark, data_dir).orders
    return predict_districts(clean_orders(raw_orders), last_days(raw_orders))
