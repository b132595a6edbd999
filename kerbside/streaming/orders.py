"""Live tables built from the order stream. Each function takes streams and a path and returns an unstarted job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside import schemas
from kerbside.days import collect_run_dates, run_date_filter
from kerbside.operators.keyed import top_n_per_key, union_all
from kerbside.operators.orders import ORDER_KEY, dedup_sort_order, usable_orders
from kerbside.operators.reports import DELIVERED
from kerbside.sources.folders import Folder
from kerbside.streaming.distinct_counts import (
    running_distinct_counts,
    deduplicate_within_partitions,
)
from kerbside.streaming.live_table import LiveJob, LiveTable


def clean_orders(raw_orders: DataFrame, root: str) -> LiveJob:
    """Maintain silver orders, deduplicated by day and ID. The top-ranked record is kept even if it arrives late.

    The target table also serves as the deduplication state: each batch looks up its keys in the affected days
    and writes only new or higher-ranked rows, which avoids a second copy of all orders in a state store.
    """
    folder = Folder(raw_orders.sparkSession, str(root))
    table = LiveTable(folder / "table", schemas.SILVER_ORDERS, ORDER_KEY)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = table.read(
            batch_id,
            batch_df.select(*ORDER_KEY),
            run_date_filter(collect_run_dates(batch_df)),
        )
        versions = union_all(
            existing_df.withColumn("is_new", F.lit(False)),
            batch_df.withColumn("is_new", F.lit(True)),
        )
        table.upsert(
            top_n_per_key(versions, ORDER_KEY, [*dedup_sort_order(), "is_new"]).filter(
                "is_new"
            ),
            batch_id,
        )

    return LiveJob(usable_orders(raw_orders), merge_batch, table, folder / "checkpoint")


def district_demand(raw_orders: DataFrame, root: str) -> LiveJob:
    """Count distinct orders and distinct high-priority orders per district and creation hour."""
    orders = usable_orders(raw_orders).filter(F.col("created_at").isNotNull())
    hourly_df = orders.withColumn(
        "window_start", F.window("created_at", "1 hour")["start"]
    )
    keys = ("window_start", "district")
    counts_df = running_distinct_counts(
        hourly_df,
        keys,
        order_count=F.col("order_id"),
        high_priority_orders=F.when(F.col("priority") == "high", F.col("order_id")),
    )
    return LiveJob.upserting(counts_df, root, keys)


def order_tracking(raw_orders: DataFrame, scans: DataFrame, root: str) -> LiveJob:
    """Track each order's state: ``open``, ``attempted`` or ``delivered``. A scan may arrive before its order.

    Both streams feed one aggregation instead of a stream-stream join, so the state per order has a fixed size.
    """
    order_events = usable_orders(raw_orders).select(
        *ORDER_KEY, F.lit(True).alias("is_order")
    )
    valid_scans = scans.dropna(subset="order_id").select(
        *ORDER_KEY, "scan_id", "scanned_at", "driver_id", "outcome"
    )
    scan_events = deduplicate_within_partitions(valid_scans).dropDuplicates(["scan_id"])
    delivery = F.when(
        F.col("outcome") == DELIVERED, F.struct("scanned_at", "scan_id", "driver_id")
    )
    undelivered_state = F.when(F.col("scan_count") > 0, "attempted").otherwise("open")
    order_states = (
        union_all(order_events, scan_events)
        .groupBy(*ORDER_KEY)
        .agg(
            F.bool_or("is_order").alias("is_order"),
            F.count("scan_id").alias("scan_count"),
            F.min(delivery).alias("delivery"),
        )
        .filter("is_order")
        .select(
            *ORDER_KEY,
            F.when(F.col("delivery").isNotNull(), DELIVERED)
            .otherwise(undelivered_state)
            .alias("state"),
            "scan_count",
            F.col("delivery.scanned_at").alias("delivered_at"),
            "delivery.driver_id",
        )
    )
    return LiveJob.upserting(order_states, root, ORDER_KEY)
