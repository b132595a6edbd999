"""Daily KPIs, updated incrementally as orders and plan revisions arrive."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside import schemas
from kerbside.operators.keyed import sum_by_key, union_all
from kerbside.operators.orders import usable_orders
from kerbside.operators.reports import kpi_totals, kpis_from_totals
from kerbside.operators.routing.saved_plans import ROUTE_KEY
from kerbside.session import run_concurrently
from kerbside.sources.folders import Folder
from kerbside.streaming.live_table import LiveJob, LiveTable

# State per order and per driver-day: the current value (``counted``) and the previous value (``replaced``).
PLAN_STRUCT = "struct<saved_at:timestamp,plan_id:bigint,total_distance_m:bigint>"
ORDER_FIRST_DAY_SCHEMA = "order_id string, counted date, replaced date"
LATEST_PLANS_SCHEMA = (
    f"run_date date, driver_id string, counted {PLAN_STRUCT}, replaced {PLAN_STRUCT}"
)
DAILY_TOTALS_SCHEMA = "run_date date, total_orders bigint, active_drivers bigint, measured_routes bigint, total_m bigint"


def daily_kpis(raw_orders: DataFrame, plans: DataFrame, root: str) -> LiveJob:
    """Maintain KPIs for each day with orders, matching a batch load of all data received so far.

    A duplicate with an earlier date moves an order to that day, and a revision replaces a plan. Each batch
    therefore retracts the previous contributions of its keys from the daily totals and adds the new ones.
    """
    folder = Folder(raw_orders.sparkSession, str(root))
    first_days = LiveTable(folder / "first_days", ORDER_FIRST_DAY_SCHEMA, ("order_id",))
    latest_plans = LiveTable(folder / "plans", LATEST_PLANS_SCHEMA, ROUTE_KEY)
    totals = LiveTable(folder / "totals", DAILY_TOTALS_SCHEMA)
    kpis = LiveTable(folder / "table", schemas.DAILY_KPIS)

    def get_totals(column: str, batch_id: int) -> DataFrame:
        orders, routes = (
            table.written_by(batch_id).dropna(subset=column)
            for table in (first_days, latest_plans)
        )
        return kpi_totals(
            orders.select(F.col(column).alias("run_date")),
            routes.select("run_date", f"{column}.*"),
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        plan = F.struct("saved_at", "plan_id", "total_distance_m")
        run_concurrently(
            folder.spark,
            lambda: _upsert_best_values(
                first_days,
                batch_df.withColumn("counted", F.col("run_date")),
                F.min,
                batch_id,
            ),
            lambda: _upsert_best_values(
                latest_plans, batch_df.withColumn("counted", plan), F.max, batch_id
            ),
        )
        old_totals = get_totals("replaced", batch_id)
        retractions = old_totals.withColumns(
            {name: -F.col(name) for name in old_totals.columns if name != "run_date"}
        )
        totals.upsert(
            sum_by_key(
                ["run_date"],
                totals.read(batch_id),
                get_totals("counted", batch_id),
                retractions,
            ),
            batch_id,
        )
        kpis.upsert(kpis_from_totals(totals.written_by(batch_id)), batch_id)

    combined_df = union_all(
        usable_orders(raw_orders).select("run_date", "order_id"), plans.drop("stops")
    )
    return LiveJob(combined_df, merge_batch, kpis, folder / "checkpoint")


def _upsert_best_values(
    table: LiveTable,
    source_df: DataFrame,
    agg_fn: Callable[[str], Column],
    batch_id: int,
) -> None:
    """Upsert keys for which ``agg_fn`` selects a new ``counted`` value, storing the previous one in ``replaced``."""
    source_df = source_df.select(*table.keys, "counted").dropna(subset=list(table.keys))
    existing_df = table.read(batch_id, source_df.select(*table.keys)).withColumn(
        "replaced", F.col("counted")
    )
    merged = union_all(existing_df, source_df).groupBy(*table.keys)
    merged = merged.agg(
        agg_fn("counted").alias("counted"), agg_fn("replaced").alias("replaced")
    )
    table.upsert(
        merged.filter(~F.col("counted").eqNullSafe(F.col("replaced"))), batch_id
    )
