"""Tests for live tables with late data, restarts and crashes. The stream restarts after each set of new files."""

import random
from dataclasses import replace
from functools import partial
from itertools import count
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from kerbside import schemas
from kerbside.cli import main
from kerbside.operators.spatial.zones import valid_zones
from kerbside.queries import live_sql
from kerbside.sources.folders import Folder
from kerbside.streaming import drivers, kpis, orders
from kerbside.streaming.arrivals import read_file_stream, replay_table
from kerbside.streaming.distinct_counts import deduplicate_within_partitions
from kerbside.streaming.live_table import LiveJob, LiveTable
from tests.support import (
    RUN_DATE,
    assert_same_rows,
    at,
    day,
    create_df,
    order,
    make_ping,
    plan,
    rows,
    make_scan,
    table,
    write_table,
    make_zone,
)


class LandingDirectory:
    """A directory of Parquet files used as a streaming source."""

    def __init__(self, spark, folder: Path, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.numbers = count()

    def receive(self, *records: dict):
        write_table(
            self.folder / f"{next(self.numbers)}.parquet", self.schema, list(records)
        )
        return read_file_stream(self.spark, self.folder, self.schema)


@pytest.fixture
def inbox(spark, tmp_path):
    directory_ids = count()
    return lambda schema: LandingDirectory(
        spark, tmp_path / f"inbox{next(directory_ids)}", schema
    )


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "live")


def values(df) -> list[tuple]:
    return sorted(tuple(row.values()) for row in rows(df))


def crash_before_commit(job: LiveJob) -> None:
    """Process a micro-batch, then fail before Spark commits it so that it is replayed on restart."""

    def write_and_crash(batch_df, batch_id: int) -> None:
        job.on_batch(batch_df, batch_id)
        raise RuntimeError("a crash made up for the test")

    with pytest.raises(StreamingQueryException, match="made up"):
        replace(job, on_batch=write_and_crash).catch_up()


def test_live_table_upserts_and_compacts(spark, root):
    live_table = LiveTable(
        Folder(spark, root), "key string, value int", ("key",), batches_per_snapshot=3
    )

    def make_batch(*entries):
        return create_df(
            spark,
            live_table.schema,
            [{"key": key, "value": value} for key, value in entries],
        )

    live_table.upsert(make_batch(("a", 0), ("a", 5), ("c", 0)), 0)
    live_table.upsert(make_batch(("a", 1)), 1)
    live_table.upsert(make_batch(("a", 99)), 1)
    for uncommitted_dir in (
        "generation=00000000/batch=2",
        "generation=00000001/batch=3",
    ):
        write_table(
            Path(root) / uncommitted_dir / "half-written.parquet",
            live_table.schema,
            [{"key": "e", "value": 99}],
        )
    assert values(live_table.read()) == [("a", 1), ("c", 0)]
    assert values(live_table.read(before_batch=1)) == [("a", 0), ("a", 5), ("c", 0)]
    for batch_id in (2, 3, 4):
        live_table.upsert(make_batch(("d", batch_id)), batch_id)
    assert values(live_table.read()) == [("a", 1), ("c", 0), ("d", 4)]
    assert values(live_table.written_by(3)) == [("d", 3)]
    assert {Path(path).parent.name for path in live_table.read().inputFiles()} == {
        "batch=3",
        "batch=4",
    }


def test_compaction_skips_older_larger_snapshots(spark, root):
    live_table = LiveTable(
        Folder(spark, root), "key int, value int", ("key",), batches_per_snapshot=2
    )
    expected = {}
    for batch_id in range(16):
        changes = {batch_id: batch_id, batch_id // 3: batch_id}
        live_table.upsert(
            create_df(
                spark,
                live_table.schema,
                [{"key": key, "value": batch_id} for key in changes],
            ),
            batch_id,
        )
        expected |= changes
        assert values(live_table.read()) == sorted(expected.items())
    assert {Path(path).parent.name for path in live_table.read().inputFiles()} == {
        f"batch={n}" for n in (8, 12, 14, 15)
    }
    latest_snapshot_df = spark.read.parquet(f"{root}/generation=00000007/batch=14")
    assert values(latest_snapshot_df.select("key", "value")) == [
        (4, 14),
        (13, 13),
        (14, 14),
    ]
    assert values(live_table.written_by(14)) == [(4, 14), (14, 14)]


def test_table_without_keys_keeps_only_latest_batch(spark, root):
    live_table = LiveTable(Folder(spark, root), "id bigint")
    for batch_id, row_count in enumerate((3, 1, 0)):
        live_table.upsert(spark.range(row_count), batch_id)
        assert live_table.read().count() == row_count


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_each_row_exactly_once_across_batches(
    spark, root, tmp_path, files
):
    spark.range(100, numPartitions=files).write.parquet(str(tmp_path / "history"))
    batches = []
    stream = replay_table(spark, tmp_path / "history", "id bigint")
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(checkpointLocation=root).awaitTermination()
    assert len(batches) == 3 and sorted(
        row.id for batch in batches for row in batch
    ) == list(range(100))


def test_deduplicate_within_partitions_removes_most_duplicates(spark):
    duplicates_df = spark.range(50_000, numPartitions=2).selectExpr(
        "nullif(id % 2, 0) AS value"
    )
    remaining = [
        row["value"] for row in rows(deduplicate_within_partitions(duplicates_df))
    ]
    assert set(remaining) == {1, None} and len(remaining) < 20


def test_stored_order_is_replaced_only_by_higher_ranked_duplicate(inbox, root):
    order_source = inbox(schemas.RAW_ORDERS)
    for created_at, expected_created_at in (
        (None, None),
        ("2025-03-03T06:00:00", at(360)),
        ("2025-03-03T07:00:00", at(360)),
    ):
        job = orders.clean_orders(
            order_source.receive(
                order(created_at=created_at), order(lat=None), order(None)
            ),
            root,
        )
        assert [row["created_at"] for row in rows(job.catch_up())] == [
            expected_created_at
        ]


def test_kpis_retract_moved_orders_and_superseded_plans(inbox, root):
    order_source = inbox(schemas.RAW_ORDERS)
    plan_source = inbox(schemas.ROUTE_PLANS)
    job = kpis.daily_kpis(
        order_source.receive(order("A", run_date=day(1))),
        plan_source.receive(plan(5, [])),
        root,
    )
    assert values(job.catch_up()) == [(day(1), 1, 0, None, None, None)]
    revised_plan = plan(1, [], total_distance_m=2005, saved_at=at(5))
    crash_before_commit(
        kpis.daily_kpis(
            order_source.receive(order("A"), order("B")),
            plan_source.receive(revised_plan),
            root,
        )
    )
    stale_plan = plan(9, [], total_distance_m=7000, saved_at=at(-5))
    job = kpis.daily_kpis(
        order_source.receive(order("B", run_date=day(2))),
        plan_source.receive(stale_plan),
        root,
    )
    assert values(job.catch_up()) == [(RUN_DATE, 2, 1, 2.01, 2.01, 2.0)]


def test_counts_recover_from_crash_and_include_late_data(inbox, root):
    order_source = inbox(schemas.RAW_ORDERS)
    make_null_district_order = partial(order, district=None)
    initial_stream = order_source.receive(
        make_null_district_order("A"),
        make_null_district_order("Z", created_at="2025-03-13T06:00"),
    )
    crash_before_commit(orders.district_demand(initial_stream, root))
    late_stream = order_source.receive(
        make_null_district_order("A", priority="high"),
        make_null_district_order("B"),
        make_null_district_order("C", created_at="x"),
    )
    assert values(orders.district_demand(late_stream, root).catch_up()) == [
        (at(360), None, 2, 1),
        (at(14_760), None, 1, 0),
    ]


def test_order_tracking_handles_scan_arriving_before_order(inbox, root):
    order_source = inbox(schemas.RAW_ORDERS)
    scan_source = inbox(schemas.SCANS)
    early_scans = scan_source.receive(
        make_scan(1, "A", 50), make_scan(2, "unknown", 0), make_scan(3, None, 0)
    )
    job = orders.order_tracking(order_source.receive(order("B")), early_scans, root)
    assert values(job.catch_up()) == [(RUN_DATE, "B", "open", 0, None, None)]
    later_scans = scan_source.receive(
        make_scan(1, "A", 50),
        make_scan(4, "A", 20) | {"driver_id": "D2"},
        make_scan(5, "B", 9, None),
    )
    assert values(
        orders.order_tracking(
            order_source.receive(order("A")), later_scans, root
        ).catch_up()
    ) == [
        (RUN_DATE, "A", "delivered", 2, at(20), "D2"),
        (RUN_DATE, "B", "attempted", 1, None, None),
    ]


def test_older_ping_does_not_overwrite_latest_position(spark, inbox, root):
    ping_source = inbox(schemas.PINGS)
    ping_source.receive(
        make_ping(2, 10, status=None), make_ping(1, 10), make_ping(3, 99, lat=0.0)
    )
    assert (
        main(
            ["live", "positions", "--pings", str(ping_source.folder), "--root", root],
            spark,
        )
        == 0
    )
    job = drivers.positions(ping_source.receive(make_ping(4, 5)), root)
    assert values(job.catch_up()) == [("D1", 2, at(10), 30.0, 31.2, "available")]


def test_late_ping_merges_two_shifts_across_midnight(inbox, root):
    ping_source = inbox(schemas.PINGS)
    job = drivers.shifts(
        ping_source.receive(make_ping(1, -30), make_ping(3, 30), make_ping(4, 60.02)),
        root,
    )
    assert len(values(job.catch_up())) == 3
    crash_before_commit(
        drivers.shifts(
            ping_source.receive(make_ping(2, 0, lat=30.01), make_ping(1, -30)), root
        )
    )
    assert values(
        drivers.shifts(ping_source.receive(make_ping(9, 0, lat=None)), root).catch_up()
    ) == [
        ("D1", at(-30), at(30), 3, 2 * 1111),
        ("D1", at(60.02), at(60.02), 1, 0),
    ]


@pytest.mark.parametrize("name", ["shifts", "zone_visits"])
def test_sessions_match_reference_sql_after_each_batch_with_late_pings(
    spark, inbox, root, name
):
    rng, minute, pings = random.Random(23), 0, []
    for ping_id in rng.sample(range(1000), 400):
        minute += rng.choices((0, 4, 15, 30, 31), (2, 20, 6, 2, 1))[0]
        lon = 31.2 + rng.choices((0.01, 0.03, 0.05, 0.07), (12, 12, 1, 1))[0]
        pings.append(
            make_ping(
                ping_id,
                minute,
                30.01,
                lon,
                driver_id=rng.choices(("D1", "D2"), (5, 1))[0],
            )
        )
    pings_by_arrival = sorted(
        pings + pings[::9],
        key=lambda ping: pings.index(ping) + rng.choices((0, 30, 150), (30, 2, 1))[0],
    )
    zone_records = [
        make_zone(n, [(x, 30.0), (x + 0.04, 30.0), (x + 0.04, 30.1), (x, 30.1)])
        for n, x in enumerate((31.2, 31.22))
    ]
    zone_args = (
        [valid_zones(create_df(spark, schemas.ZONES, zone_records))]
        if name == "zone_visits"
        else []
    )
    reference_sql = (
        live_sql.STREAM_ZONE_VISITS if zone_args else live_sql.STREAM_DRIVER_SHIFTS
    )

    ping_source = inbox(schemas.PINGS)
    connection = duckdb.connect()
    connection.register("service_zones", table(schemas.ZONES, zone_records))
    for start, end in ((0, 150), (150, 300), (300, 303), (303, len(pings_by_arrival))):
        job = getattr(drivers, name)(
            ping_source.receive(*pings_by_arrival[start:end]), *zone_args, root
        )
        connection.register(
            "driver_pings", table(schemas.PINGS, pings_by_arrival[:end])
        )
        assert_same_rows(
            job.catch_up(), connection.sql(reference_sql).to_arrow_table().to_pylist()
        )


def test_density_stores_one_state_entry_per_ping_in_rocksdb(spark, tmp_path):
    write_table(
        tmp_path / "pings/all.parquet",
        schemas.PINGS,
        [make_ping(n, n / 100) for n in range(500)] * 2,
    )
    job = drivers.density(
        read_file_stream(spark, tmp_path / "pings", schemas.PINGS), tmp_path / "live"
    )
    assert [row["fix_count"] for row in rows(job.catch_up())] == [500] * 3
    assert (
        spark.read.format("statestore")
        .option("operatorId", 1)
        .load(job.checkpoint.uri)
        .count()
        == 500 + 3
    )
    assert list(Path(job.checkpoint.uri).rglob("*.sst"))
