"""Live tables built from the GPS ping stream. Each function takes a stream and a path and returns an unstarted job."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.grids import grid_cell
from kerbside.operators import tracking
from kerbside.operators.spatial.zones import ZoneIndex
from kerbside.settings import AVAILABLE
from kerbside.sources.folders import Folder
from kerbside.streaming.distinct_counts import deduplicate_within_partitions
from kerbside.streaming.live_table import LiveJob, LiveTable

DENSITY_MEASURES = ("fix_count", "driver_count", "available_drivers")
PERIOD_FIXES = (
    "driver_id string, period bigint, ping_id bigint, is_guest boolean, pinged_at timestamp, lat double, "
    "lon double, labels array<bigint>"
)
RUN_PIECES = (
    "driver_id string, period bigint, label bigint, piece bigint, first struct<pinged_at:timestamp,ping_id:bigint>, "
    "last_at timestamp, closes boolean, next_at timestamp, fix_count bigint, distance_m bigint"
)


def positions(pings: DataFrame, root: str) -> LiveJob:
    """Track each driver's latest GPS fix and status. An out-of-order fix never overwrites a newer one."""
    fix = F.struct("ping_id", "pinged_at", "lat", "lon", "status")
    latest_df = (
        tracking.usable_pings(pings)
        .fillna({"status": AVAILABLE})
        .groupBy("driver_id")
        .agg(F.max_by(fix, F.struct(*tracking.FIX_ORDER)).alias("fix"))
    )
    return LiveJob.upserting(
        latest_df.select("driver_id", "fix.*"), root, ("driver_id",)
    )


def density(
    pings: DataFrame, root: str, length_min: int = 30, every_min: int = 10
) -> LiveJob:
    """Count GPS fixes, distinct drivers and distinct available drivers per grid cell and sliding window.

    Pings are deduplicated before being exploded into windows, so each needs one state entry. A driver has one
    entry per measure, window and cell, regardless of ping count. Windows are indexed by start time.
    """
    minute = F.unix_seconds("pinged_at") / 60
    window_range = {
        "first": F.floor((minute - length_min) / every_min) + 1,
        "last": F.floor(minute / every_min),
    }
    fixes = (
        tracking.usable_pings(pings)
        .withColumns(window_range)
        .filter(F.col("first") <= F.col("last"))
    )

    def build_entry(
        measure: str, value: Column, first_window: Column, last_window: Column
    ) -> Column:
        fields = {
            "measure": F.lit(measure),
            "value": value.cast("string"),
            "first": first_window,
            "last": last_window,
        }
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    def build_window_entries(measure: str, value: Column) -> Column:
        return F.transform(
            F.sequence("first", "last"),
            lambda window: build_entry(measure, value, window, window),
        )

    is_available = F.coalesce("status", F.lit(AVAILABLE)) == AVAILABLE
    entries = F.concat(
        F.array(
            build_entry("fix_count", F.col("ping_id"), F.col("first"), F.col("last"))
        ),
        build_window_entries("driver_count", F.col("driver_id")),
        build_window_entries(
            "available_drivers", F.when(is_available, F.col("driver_id"))
        ),
    )
    counts_df = (
        deduplicate_within_partitions(
            fixes.select(grid_cell().alias("grid_cell"), F.inline(entries)).dropna()
        )
        .dropDuplicates()
        .withColumn("window", F.explode(F.sequence("first", "last")))
        .groupBy(
            F.timestamp_seconds(F.col("window") * every_min * 60).alias("window_start"),
            "grid_cell",
        )
        .agg(
            *(
                F.count_if(F.col("measure") == name).alias(name)
                for name in DENSITY_MEASURES
            )
        )
    )
    return LiveJob.upserting(counts_df, root, ("window_start", "grid_cell"))


def shifts(
    pings: DataFrame, root: str, gap_minutes: int = tracking.MAX_GAP_MINUTES
) -> LiveJob:
    """Sessionize pings into driver shifts with distance driven. A late fix can extend a shift or merge two."""
    return _maintain_runs(
        pings, root, gap_minutes, tracking.label_all, tracking.as_shifts
    )


def zone_visits(
    pings: DataFrame,
    zones: DataFrame,
    root: str,
    gap_minutes: int = tracking.MAX_GAP_MINUTES,
) -> LiveJob:
    """Sessionize pings into zone visits per driver. A late fix can extend a visit, split it or merge two."""
    label = partial(tracking.label_by_zone, zones=ZoneIndex.of_rings(zones))
    return _maintain_runs(pings, root, gap_minutes, label, tracking.as_zone_visits)


def _maintain_runs(
    pings: DataFrame,
    root: str,
    gap_minutes: int,
    label: Callable[[DataFrame], DataFrame],
    finalize: Callable[[DataFrame], DataFrame],
) -> LiveJob:
    """Incrementally sessionize labelled fixes, storing partial sessions per period and merging them on read.

    Each batch recomputes only the periods in which a driver has a new fix. A fix that is days late therefore
    costs no more than an on-time one, and no watermark is needed to bound the work.
    """
    folder = Folder(pings.sparkSession, str(root))
    fixes = LiveTable(folder / "fixes", PERIOD_FIXES, (*tracking.PERIOD_KEY, "ping_id"))
    segments = LiveTable(folder / "table", RUN_PIECES, tracking.PERIOD_KEY)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        fixes.upsert(
            tracking.in_periods(label(tracking.distinct_fixes(batch_df)), gap_minutes),
            batch_id,
        )
        changed_keys_df = fixes.written_by(batch_id).select(*tracking.PERIOD_KEY)
        # There are only a few periods per day, and a literal filter lets predicate pushdown skip other files.
        periods = [
            row.period for row in changed_keys_df.select("period").distinct().collect()
        ]
        affected_df = fixes.read(
            batch_id + 1, changed_keys_df, F.col("period").isin(periods)
        )
        segments.upsert(tracking.run_pieces(affected_df, gap_minutes), batch_id)

    return LiveJob(
        pings,
        merge_batch,
        segments,
        folder / "checkpoint",
        lambda df: finalize(tracking.stitch_runs(df)),
    )
