"""Predict districts from coordinates to impute missing labels and flag likely mislabelled orders."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.days import run_date_filter
from kerbside.models.holdout import before
from kerbside.operators.keyed import broadcast_if_small, top_n_per_key
from kerbside.operators.spatial.cells import CELL, Grid
from kerbside.operators.spatial.nearest import nearest_sites
from kerbside.session import materialize
from kerbside.settings import SERVICE_AREA

# Cells of about 200 m: the service area has at most 200,000 of them, regardless of order volume.
LABEL_GRID = Grid(0.002, 0.002, SERVICE_AREA)
NUM_NEIGHBOUR_CELLS = 5


def predict_districts(orders: DataFrame, days: list[date]) -> DataFrame:
    """Return ``predicted_district`` for the orders on ``days`` and for all orders without a district.

    Earlier labelled orders are aggregated into grid cells, and each target cell is classified by a weighted
    vote of its k nearest labelled cells. The prediction is null only if there are no labelled training orders.
    """
    orders = materialize(
        LABEL_GRID.locate(orders, "lon", "lat").select(
            "run_date", "order_id", "district", *CELL
        )
    )
    target_orders = orders.filter(run_date_filter(days) | F.col("district").isNull())
    label_counts = materialize(
        before(orders, days)
        .filter(F.col("district").isNotNull())
        .groupBy(*CELL, "district")
        .count()
    )
    labelled_cells = label_counts.select(
        F.struct(*CELL).alias("site_id"), *_cell_center("site_")
    ).distinct()
    neighbours = nearest_sites(
        target_orders.select(*CELL, *_cell_center()).distinct(),
        labelled_cells,
        NUM_NEIGHBOUR_CELLS,
    )

    cell_distance_sq = sum((F.col(axis) - F.col("site_id")[axis]) ** 2 for axis in CELL)
    weighted_votes = (
        neighbours.join(
            label_counts.select(F.struct(*CELL).alias("site_id"), "district", "count"),
            "site_id",
        )
        .groupBy(*CELL, "district")
        .agg(
            F.sum(F.floor(1e6 * F.sqrt("count") / (cell_distance_sq + 0.25))).alias(
                "support"
            )
        )
    )
    predictions = top_n_per_key(
        weighted_votes, CELL, [F.desc("support"), "district"]
    ).select(*CELL, F.col("district").alias("predicted_district"))
    return target_orders.join(
        broadcast_if_small(materialize(predictions)), CELL, "left"
    ).drop(*CELL)


def _cell_center(prefix: str = "") -> list[Column]:
    return [
        ((F.col("cell_row") + 0.5) * LABEL_GRID.height).alias(f"{prefix}lat"),
        ((F.col("cell_column") + 0.5) * LABEL_GRID.width).alias(f"{prefix}lon"),
    ]
