"""Choose depot sites close to demand using k-means clustering."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geodesy import with_utm
from kerbside.operators.keyed import repartition_and_group
from kerbside.operators.spatial.cells import CELL, Grid
from kerbside.schemas import empty_frame
from kerbside.session import materialize

SITES_SCHEMA = "site_id int, easting double, northing double, order_count bigint, squared_m2 double"

# The service area has about 55,000 cells of this size, regardless of order volume.
SUMMARY_GRID = Grid(400.0, 400.0)
NUM_RESTARTS = 24
TRIALS_PER_SITE = 5
CONVERGENCE_TOLERANCE_M = 50.0

Site = tuple[float, float]


def choose_depot_sites(orders: DataFrame, num_sites: int = 12) -> DataFrame:
    """Return sites in projected metres, each with the count and sum of squared distances of its nearest orders.

    The search runs on orders aggregated into grid cells, so the cost of its iterations does not grow with the
    data. A few passes over the exact positions then move each site to the centroid of its orders. Fewer than
    ``num_sites`` sites are returned only if the orders have fewer distinct positions.
    """
    points = materialize(with_utm(orders).select("x", "y"))
    sites = _find_best_sites(points, num_sites)
    if not sites:
        return empty_frame(orders.sparkSession, SITES_SCHEMA)
    while True:
        sites = _fill_missing_sites(points, sorted(set(sites)), num_sites)
        site_stats = materialize(_aggregate_by_site(points, sites))
        centroids = [
            (site.mean_x, site.mean_y) for site in sorted(site_stats.collect())
        ]
        if (
            len(centroids) == len(sites)
            and max(map(math.dist, sites, centroids)) <= CONVERGENCE_TOLERANCE_M
        ):
            return site_stats.drop("mean_x", "mean_y")
        sites = centroids


def _find_best_sites(points: DataFrame, num_sites: int) -> list[Site]:
    """Run seeded k-means restarts in parallel, each on its own copy of the cells, and return the lowest-cost sites."""
    cells = SUMMARY_GRID.locate(points).groupBy(*CELL)
    cells = cells.agg(
        *(F.rint(F.avg(axis)).alias(axis) for axis in "xy"),
        F.count("*").alias("orders"),
    )
    cells_by_seed = repartition_and_group(
        cells.withColumn("seed", F.explode(F.sequence(F.lit(1), F.lit(NUM_RESTARTS)))),
        ["seed"],
    )
    results = cells_by_seed.applyInArrow(
        lambda group: _run_weighted_kmeans(group, num_sites),
        "cost double, sites array<array<double>>",
    )
    return [
        (x, y)
        for best in results.orderBy("cost", "sites").take(1)
        for x, y in best.sites
    ]


def _run_weighted_kmeans(cells: pa.Table, num_sites: int) -> pa.Table:
    """Run weighted k-means with greedy k-means++ seeding (Arthur and Vassilvitskii 2007)."""
    cells = cells.sort_by([(name, "ascending") for name in CELL])
    rng = np.random.default_rng(cells["seed"][0].as_py())
    x, y, weight = (cells[name].to_numpy() for name in ("x", "y", "orders"))

    def squared_distances(site_x: np.ndarray, site_y: np.ndarray) -> np.ndarray:
        return (x - site_x[:, None]) ** 2 + (y - site_y[:, None]) ** 2

    center_idx = [rng.choice(len(x), p=weight / weight.sum())]
    min_sq_dist = squared_distances(x[center_idx], y[center_idx])[0]
    while len(center_idx) < num_sites and min_sq_dist.any():
        candidates = rng.choice(
            len(x), TRIALS_PER_SITE, p=weight * min_sq_dist / (weight @ min_sq_dist)
        )
        candidate_sq_dist = np.minimum(
            min_sq_dist, squared_distances(x[candidates], y[candidates])
        )
        best = (candidate_sq_dist @ weight).argmin()
        center_idx = [*center_idx, candidates[best]]
        min_sq_dist = candidate_sq_dist[best]

    sites = (x[center_idx], y[center_idx])
    cost = np.inf
    while (
        new_cost := (sq_dist := squared_distances(*sites)).min(axis=0) @ weight
    ) < cost * (1 - 1e-5):
        cost, (_, cluster_ids) = new_cost, np.unique(
            sq_dist.argmin(axis=0), return_inverse=True
        )
        sites = tuple(
            np.bincount(cluster_ids, weight * axis) / np.bincount(cluster_ids, weight)
            for axis in (x, y)
        )
    return pa.table({"cost": [new_cost], "sites": [np.column_stack(sites).tolist()]})


def _with_nearest_site(points: DataFrame, sites: list[Site]) -> DataFrame:
    squared_distances = F.array(
        *((F.col("x") - x) ** 2 + (F.col("y") - y) ** 2 for x, y in sites)
    )
    return points.withColumn("squares", squared_distances).withColumns(
        {
            "square": F.array_min("squares"),
            "site_id": F.array_position("squares", F.array_min("squares")).cast("int"),
        }
    )


def _aggregate_by_site(points: DataFrame, sites: list[Site]) -> DataFrame:
    eastings, northings = (F.lit(list(axis)) for axis in zip(*sites))
    return (
        _with_nearest_site(points, sites)
        .groupBy("site_id")
        .agg(
            F.element_at(eastings, F.col("site_id")).alias("easting"),
            F.element_at(northings, F.col("site_id")).alias("northing"),
            F.count("*").alias("order_count"),
            F.sum("square").alias("squared_m2"),
            F.avg("x").alias("mean_x"),
            F.avg("y").alias("mean_y"),
        )
    )


def _fill_missing_sites(
    points: DataFrame, sites: list[Site], num_sites: int
) -> list[Site]:
    """Fill in missing sites by repeatedly adding the point farthest from its nearest site."""
    while len(sites) < num_sites:
        farthest = (
            _with_nearest_site(points, sites)
            .agg(F.max(F.struct("square", "x", "y")))
            .first()[0]
        )
        if farthest.square < 1e-6:
            break
        sites = sorted([*sites, (farthest.x, farthest.y)])
    return sites
