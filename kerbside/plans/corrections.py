"""Propagate silver order corrections to downstream tables."""

from pyspark.sql import functions as F

from kerbside.days import Days, as_days
from kerbside.operators.keyed import disable_broadcast, bloom_prefilter
from kerbside.plans.gold import build_gold
from kerbside.plans.serving import load_orders, refresh_kpis
from kerbside.sources.lake import Lake


def propagate_corrections(lake: Lake, days: Days) -> None:
    """Rebuild the gold orders, hotspots, serving orders and KPIs from silver for the given days.

    Only existing partitions of each layer are rebuilt, so no day is published here for the first time. A day
    without serving orders, such as a withdrawn one, stays empty until a new load. Routes are left unchanged because
    they may already have been driven. Safe to retry after a failure.
    """
    days = set(as_days(days))
    if gold_days := days.intersection(lake.gold_orders.days()):
        build_gold(lake, as_days(gold_days))
    if serving_days := days.intersection(lake.serving.current().days("orders")):
        _reload_orders(lake, as_days(serving_days))


def _reload_orders(lake: Lake, days: Days) -> None:
    """Overwrite the days' serving orders in one release, reassigning each removed ID to the next day containing it."""
    with lake.serving.loading() as release:
        existing_ids = release.read("orders", days).select("order_id")
        release.clear_days("orders", days)
        other_days = as_days(
            set(release.days("orders")).intersection(lake.silver_orders.days())
        )
        candidate_orders = bloom_prefilter(
            lake.silver_orders.read(other_days), existing_ids
        )
        candidate_orders = candidate_orders.join(
            disable_broadcast(existing_ids), "order_id", "left_semi"
        )
        counts = load_orders(
            release,
            lake.silver_orders.read(days).unionByName(candidate_orders),
            [*days, *other_days],
        )
        days_with_inserts = [
            row.run_date
            for row in counts.filter(F.col("orders_inserted") > 0).collect()
        ]
        refresh_kpis(release, [*days, *days_with_inserts])
