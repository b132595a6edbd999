"""Helpers for building small input tables and comparing results. All ids, names and positions are synthetic."""

import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.sources.inputs import TABLE_SCHEMAS

RUN_DATE = date(2025, 3, 3)
NAN = float("nan")


def day(offset: int) -> date:
    return RUN_DATE + timedelta(days=offset)


def at(minutes: float) -> datetime:
    """Return the naive UTC timestamp ``minutes`` after the start of ``RUN_DATE``."""
    return datetime(RUN_DATE.year, RUN_DATE.month, RUN_DATE.day) + timedelta(
        minutes=minutes
    )


def table(schema: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table from records, filling missing fields with null."""
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(schema), timestamp_utc=False)
    )


def create_df(spark, schema: str, records: list[dict]) -> DataFrame:
    """Create a DataFrame from records, interpreting timestamps as UTC."""
    return spark.createDataFrame(
        table(schema, records).cast(to_arrow_schema(StructType.fromDDL(schema)))
    )


def write_table(path: Path, schema: str, records: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(schema, records), path)


def write_inputs(folder: Path, **records_by_table: list[dict]) -> str:
    """Write all input tables to a folder. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_table(folder / f"{name}.parquet", schema, records_by_table.get(name, []))
    return str(folder)


def open_tables(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in a folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC."""
    return [
        {name: _to_naive_utc(value) for name, value in row.items()}
        for row in df.toArrow().to_pylist()
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def by(result: DataFrame | list[dict], *keys: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    records = rows(result) if isinstance(result, DataFrame) else result
    rows_by_key = {
        tuple(row[key] for key in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in records
    }
    assert len(rows_by_key) == len(records), f"{keys} is not a key"
    return rows_by_key


def order(order_id="A", **changes) -> dict:
    return {
        "run_date": RUN_DATE,
        "order_id": order_id,
        "lat": 30.05,
        "lon": 31.25,
        "district": "North",
        "priority": "low",
        "weight_kg": 2.0,
        "created_at": "2025-03-03T06:00:00",
        "delivery_window_start": "09:00",
        "delivery_window_end": "21:00",
    } | changes


def window(start: str, end: str) -> dict:
    return {"delivery_window_start": start, "delivery_window_end": end}


def report(driver_id="D1", **changes) -> dict:
    return {
        "run_date": RUN_DATE,
        "driver_id": driver_id,
        "lat": 30.04,
        "lon": 31.23,
        "capacity_kg": 30.0,
        "status": "available",
        "district": "North",
    } | changes


def stop(order_id, lat=30.05, lon=31.25, sequence=1) -> dict:
    return {"order_id": order_id, "lat": lat, "lon": lon, "sequence": sequence}


def plan(plan_id, stops, **changes) -> dict:
    defaults = {
        "run_date": RUN_DATE,
        "driver_id": "D1",
        "total_distance_m": 1000,
        "saved_at": at(0),
    }
    return {"plan_id": plan_id, "stops": stops} | defaults | changes


def make_ping(ping_id, minutes, lat=30.0, lon=31.2, **changes) -> dict:
    timestamps = {"pinged_at": at(minutes), "received_at": at(minutes)}
    return (
        {
            "ping_id": ping_id,
            "driver_id": "D1",
            "lat": lat,
            "lon": lon,
            "status": "busy",
        }
        | timestamps
        | changes
    )


def make_scan(scan_id, order_id, minutes, outcome="delivered") -> dict:
    defaults = {
        "run_date": RUN_DATE,
        "driver_id": "D1",
        "scanned_at": at(minutes),
        "received_at": at(minutes),
    }
    return {"scan_id": scan_id, "order_id": order_id, "outcome": outcome} | defaults


def make_way(road_id, points, highway="residential", **tags) -> dict:
    geometry = (
        None if points is None else [{"lon": lon, "lat": lat} for lon, lat in points]
    )
    return {"id": road_id, "tags": {"highway": highway} | tags, "geometry": geometry}


def make_extract(elements, extract_id=1, run_date=RUN_DATE) -> dict:
    return {"extract_id": extract_id, "run_date": run_date, "elements": elements}


def make_zone(zone_id, vertices) -> dict:
    ring = ", ".join(f"{lon!r} {lat!r}" for lon, lat in [*vertices, vertices[0]])
    return {"zone_id": zone_id, "boundary": f"POLYGON(({ring}))"}


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-6
) -> None:
    """Assert that rows and columns match, ignoring row order. The tolerance applies only to floats."""
    actual = rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} instead of {expected_row}"


def _to_naive_utc(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    exact_values = [repr(value) for value in values if not isinstance(value, float)]
    return exact_values, [
        f"{value:.3f}" for value in values if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[name], expected[name], tolerance) for name in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-11, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected
