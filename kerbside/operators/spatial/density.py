"""Grid-based delivery density: counts, smoothed heatmaps, hotspots, and supply versus demand.

After the first aggregation, each day has at most one row per cell of the service area (32,361 at the default
cell size) regardless of order volume, so it is safe to partition windows by day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.grids import DENSITY_CELL_DEGREES, grid_cell, snapped_cell
from kerbside.operators.components import connected_components
from kerbside.operators.keyed import sum_by_key
from kerbside.operators.spatial.cells import neighbour_offsets
from kerbside.session import materialize

DAY_CELL = ["run_date", "lat_index", "lon_index"]

# The binomial approximation of a Gaussian, applied along each axis.
HEAT_KERNEL = (1, 4, 6, 4, 1)


def count_orders_by_cell(
    orders: DataFrame, cell_size: float = DENSITY_CELL_DEGREES
) -> DataFrame:
    """Return the daily ``delivery_count`` for each non-empty cell."""
    return orders.groupBy("run_date", *snapped_cell(cell_size)).agg(
        F.count("*").alias("delivery_count")
    )


def density_grid(
    orders: DataFrame, cell_size: float = DENSITY_CELL_DEGREES
) -> DataFrame:
    """Count deliveries per day and cell, and rank each day's cells by descending count."""
    rank_window = Window.partitionBy("run_date").orderBy(
        F.desc("delivery_count"), "lat_index", "lon_index"
    )
    return count_orders_by_cell(orders, cell_size).select(
        *DAY_CELL,
        (F.col("lat_index") * cell_size).alias("cell_lat"),
        (F.col("lon_index") * cell_size).alias("cell_lon"),
        "delivery_count",
        F.row_number().over(rank_window).cast("bigint").alias("day_rank"),
    )


def compute_heat_surface(
    orders: DataFrame,
    cell_size: float = DENSITY_CELL_DEGREES,
    kernel: tuple[int, ...] = HEAT_KERNEL,
) -> DataFrame:
    """Smooth cell counts by convolving them with ``kernel``. Each day's intensities sum to its order count."""
    kernel_radius = len(kernel) // 2
    weights = F.lit(list(kernel))
    cell_weight = (
        weights[F.col("row_step") + kernel_radius]
        * weights[F.col("column_step") + kernel_radius]
    )
    return (
        count_orders_by_cell(orders, cell_size)
        .select("*", neighbour_offsets(kernel_radius, kernel_radius))
        .groupBy("run_date", *_offset_cell())
        .agg(
            (F.sum(F.col("delivery_count") * cell_weight) / sum(kernel) ** 2).alias(
                "intensity"
            )
        )
        .withColumn(
            "relative_intensity",
            F.col("intensity")
            / F.max("intensity").over(Window.partitionBy("run_date")),
        )
    )


def find_hotspot_regions(
    orders: DataFrame,
    cell_size: float = DENSITY_CELL_DEGREES,
    threshold_factor: int = 2,
) -> DataFrame:
    """Group cells with at least ``threshold_factor`` times the daily mean count into connected regions."""
    day_window = Window.partitionBy("run_date")
    count = F.col("delivery_count")
    cell_number = F.row_number().over(day_window.orderBy("lat_index", "lon_index"))
    hotspot_cells = materialize(
        count_orders_by_cell(orders, cell_size)
        .withColumn(
            "is_hot",
            count * F.count("*").over(day_window)
            >= threshold_factor * F.sum(count).over(day_window),
        )
        .filter("is_hot")
        .withColumn(
            "node",
            F.shiftleft(F.unix_date("run_date").cast("bigint"), 32) + cell_number,
        )
    )
    edges = (
        hotspot_cells.select("*", neighbour_offsets(1, 1, forward_only=True))
        .select("run_date", *_offset_cell(), F.col("node").alias("src"))
        .join(hotspot_cells.select(*DAY_CELL, F.col("node").alias("dst")), DAY_CELL)
    )
    return (
        hotspot_cells.join(connected_components(edges), "node", "left")
        .groupBy("run_date", F.coalesce("component", "node").alias("region"))
        .agg(
            F.min_by("lat_index", "node").alias("lat_index"),
            F.min_by("lon_index", "node").alias("lon_index"),
            F.count("*").alias("cell_count"),
            F.sum(count).alias("order_count"),
            F.max(count).alias("peak_count"),
            (F.sum(count * F.col("lat_index")) / F.sum(count) * cell_size).alias(
                "center_lat"
            ),
            (F.sum(count * F.col("lon_index")) / F.sum(count) * cell_size).alias(
                "center_lon"
            ),
        )
        .drop("region")
    )


def compute_supply_and_demand(orders: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Compare total order ``demand`` with total vehicle ``capacity`` per day and 0.1 degree cell."""
    cell = grid_cell().alias("grid_cell")
    return sum_by_key(
        ["run_date", "grid_cell"],
        orders.select(
            "run_date",
            cell,
            F.lit(1).alias("order_count"),
            F.lit(0).alias("vehicle_count"),
            "demand",
        ),
        vehicles.select("run_date", cell, F.lit(1).alias("vehicle_count"), "capacity"),
    ).withColumn("shortfall", F.greatest(F.col("demand") - F.col("capacity"), F.lit(0)))


def _offset_cell() -> list[Column]:
    return [
        (F.col("lat_index") + F.col("row_step")).alias("lat_index"),
        (F.col("lon_index") + F.col("column_step")).alias("lon_index"),
    ]
