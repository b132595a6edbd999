"""Demand profiling with bounded memory per group, using sketches and sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.numbers import integer_divide
from kerbside.operators.keyed import top_n_per_key, skew_safe_join

# 2**14 registers give a standard error of 0.8%; the quantile rank error is at most 1 in 10,000.
SKETCH_PRECISION = 14
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50_km": 0.5, "p90_km": 0.9, "p99_km": 0.99}

STRATUM = ["run_date", "district"]


def estimate_distinct_addresses(orders: DataFrame) -> DataFrame:
    """Estimate distinct locations per day, per district and overall in one pass, using HyperLogLog sketches."""
    scope = (
        F.when(F.grouping("run_date") == 0, "day")
        .when(F.grouping("district") == 0, "district")
        .otherwise("all")
    )
    return (
        orders.select("run_date", "district", F.xxhash64("lat", "lon").alias("address"))
        .groupingSets([["run_date"], ["district"], []], "run_date", "district")
        .agg(
            scope.alias("scope"),
            F.count("*").alias("row_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("address", SKETCH_PRECISION)).alias(
                "addresses"
            ),
        )
        .select("scope", "run_date", "district", "row_count", "addresses")
    )


def estimate_distance_quantiles(gold_orders: DataFrame) -> DataFrame:
    """Return approximate quantiles and the exact maximum of the distance from the centre, per day and priority."""
    estimates = F.percentile_approx(
        "dist_from_center_km", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return gold_orders.groupBy("run_date", "priority").agg(
        F.count("*").alias("order_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        F.max("dist_from_center_km").alias("max_km"),
    )


def find_top_addresses(orders: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the locations that account for at least ``min_share`` of all orders.

    The counts are exact: partial aggregation reduces a frequent address to one row per task, so a sketch
    would save little.
    """
    counts = orders.groupBy("lat", "lon").agg(F.count("*").alias("estimated_orders"))
    total = counts.agg(F.sum("estimated_orders")).scalar()
    share = F.col("estimated_orders") / F.col("total_orders")
    return counts.withColumn("total_orders", total).filter(share >= min_share)


def sample_points(
    orders: DataFrame, samples_per_day: int = 200, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of each day's orders, stratified proportionally by district.

    Each district's quota is filled with its lowest-hash orders. Each task emits at most ``samples_per_day``
    orders per stratum, so only a small fraction of a large table is shuffled.
    """
    hash_order = [F.xxhash64("order_id", "run_date", F.lit(seed)), "order_id"]
    candidates = top_n_per_key(
        orders.select("order_id", "lat", "lon", *STRATUM),
        STRATUM,
        hash_order,
        samples_per_day,
    )
    ranked = candidates.withColumn(
        "place", F.row_number().over(Window.partitionBy(*STRATUM).orderBy(*hash_order))
    )
    return (
        skew_safe_join(
            ranked, _allocate_quotas(orders, samples_per_day, seed), STRATUM, "inner"
        )
        .filter(F.col("place") <= F.col("quota"))
        .select("order_id", "run_date", "lat", "lon", "weight")
    )


def _allocate_quotas(orders: DataFrame, samples_per_day: int, seed: int) -> DataFrame:
    """Compute each district's ``quota`` of the daily sample and the ``weight`` of a sampled order.

    Uses systematic sampling over the day's orders sorted by district, starting at a hashed offset. Every order has
    the same inclusion probability, and a district's quota differs from its exact share by less than one.
    """
    day_window = Window.partitionBy("run_date")
    total = F.sum("count").over(day_window)
    cumulative_count = F.sum("count").over(day_window.orderBy("district"))
    sample_size = F.least(total, F.lit(samples_per_day))
    offset = F.pmod(F.xxhash64("run_date", F.lit(seed)), total)

    def count_samples_up_to(position: Column) -> Column:
        return integer_divide(position * sample_size + offset, total)

    quota = count_samples_up_to(cumulative_count) - count_samples_up_to(
        cumulative_count - F.col("count")
    )
    return (
        orders.groupBy(*STRATUM)
        .count()
        .select(*STRATUM, quota.alias("quota"), (total / sample_size).alias("weight"))
    )
