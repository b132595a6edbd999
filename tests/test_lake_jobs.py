"""Tests for the data lake batch jobs: outputs, partition overwrites and reruns."""

import math
import re
from pathlib import Path

import pytest

from kerbside import schemas
from kerbside.cli import main
from kerbside.sources.database import Database
from kerbside.sources.inputs import InputReader
from tests.support import (
    RUN_DATE,
    by,
    day,
    make_extract,
    create_df,
    order,
    report,
    rows,
    make_way,
    write_inputs,
)

FOUR_DAYS = [day(offset) for offset in range(4)]


def get_part_file_mtimes(folder) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder.uri).rglob("part-*")}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> InputReader:
    """Create four days of input: one valid, one with too many invalid rows, one without roads, one with a duplicate id."""
    orders = [
        order(f"{offset}-{n}", run_date=day(offset), lat=30 + n / 100)
        for offset in range(4)
        for n in range(3)
    ]
    orders += [
        order(None, run_date=day(1)),
        order("0-0", run_date=day(3), priority="urgent"),
    ]
    folder = write_inputs(
        tmp_path_factory.mktemp("inputs"),
        bronze_orders=orders,
        bronze_drivers=[report(run_date=run_date) for run_date in FOUR_DAYS],
        bronze_roads=[
            make_extract([make_way(n, None) for n in range(501)], offset, day(offset))
            for offset in (0, 1, 3)
        ],
        order_manifests=[
            {"manifest_id": n, "run_date": day(n), "record_count": 3 + n % 2}
            for n in range(4)
        ],
    )
    return InputReader(spark, folder)


@pytest.mark.parametrize("layer", ["bronze", "validated"])
def test_replace_overwrites_only_requested_partitions(spark, lake, layer):
    table = getattr(lake, layer)("orders")
    table.replace(
        create_df(
            spark, schemas.RAW_ORDERS, [order("old", run_date=day(n)) for n in range(3)]
        ),
        FOUR_DAYS,
    )
    original_mtimes = get_part_file_mtimes(table.folder / f"run_date={day(2)}")
    table.replace(
        create_df(
            spark, schemas.RAW_ORDERS, [order("new"), order("stray", run_date=day(2))]
        ),
        [RUN_DATE, day(1)],
    )
    assert by(table.read(), "run_date", "order_id").keys() == {
        (RUN_DATE, "new"),
        (day(2), "old"),
    }
    assert (
        original_mtimes
        and get_part_file_mtimes(table.folder / f"run_date={day(2)}") == original_mtimes
    )
    assert all(
        f"run_date={RUN_DATE}" in path for path in table.read(RUN_DATE).inputFiles()
    )


def test_missing_partition_reads_as_empty_and_warns(lake, caplog):
    assert lake.silver_orders.read("2025-03-12").count() == 0
    assert "has nothing for 2025-03-12" in caplog.text


def test_cli_runs_stages_individually(spark, inputs, lake, tmp_path, capsys):
    def run_cli(command: str, *options: str) -> int:
        return main([command, "--lake", lake.root.uri, *options], spark)

    assert (
        run_cli("ingest", "--inputs", inputs.folder, "--days", f"{RUN_DATE}..{day(2)}")
        == 1
    )
    assert run_cli("clean-orders", "--days", f"{RUN_DATE},{day(1)}") == 1
    assert [
        run_cli(stage, "--days", str(RUN_DATE))
        for stage in ("clean-roads", "gold", "plan-routes", "load")
    ] == [0] * 4
    statement = "SELECT total_orders + :extra AS answer FROM daily_kpis"
    assert (
        run_cli(
            "sql", statement, "--set", "extra=4", "--output", str(tmp_path / "answer")
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "answer")).first().answer == 7
    assert (
        run_cli(
            "report",
            "route-map",
            "--days",
            str(RUN_DATE),
            "--output",
            str(tmp_path / "markers"),
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "markers")).count() == 3
    assert (
        main(
            [
                "query",
                "orders_near_center",
                "--inputs",
                inputs.folder,
                "--set",
                "radius_m=3500",
            ],
            spark,
        )
        == 0
    )
    assert main(["query", "bronze_volume_gate", "--inputs", inputs.folder], spark) == 1
    with Database.opened(spark) as database:
        assert run_cli("export", database.url, "--days", str(RUN_DATE)) == 0
        assert database.query("SELECT * FROM kerbside.daily_kpis").first()[:3] == (
            RUN_DATE,
            3,
            1,
        )
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert (
        " 3-2|" in stdout and " 3-1|" not in stdout and "daily_kpis: Refresh" in stdout
    )
