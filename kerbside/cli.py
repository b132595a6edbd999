"""Command-line interface. A command exits with status 1 if any run date fails a blocking quality gate."""

import argparse
import inspect
import json
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbside import schemas
from kerbside.days import as_days, day_range
from kerbside.operators import gates
from kerbside.operators.spatial.zones import valid_zones
from kerbside.plans import (
    bronze,
    corrections,
    database_load,
    gold,
    routes,
    serving,
    silver,
)
from kerbside.plans.analyst_sql import run_sql, read_serving_tables
from kerbside.plans.daily import DailyRun
from kerbside.plans.dashboard import PAGES, Dashboard
from kerbside.plans.uploads import land_uploads
from kerbside.queries.catalog import discover_queries
from kerbside.session import build_session, local_session
from kerbside.settings import (
    CITY_CENTER,
    QUALITY_THRESHOLDS,
    TRAVEL_RULES,
    GateThresholds,
    Position,
    TravelRules,
)
from kerbside.sources.database import Database
from kerbside.sources.inputs import InputReader
from kerbside.sources.lake import BRONZE_SCHEMAS, Lake
from kerbside.sources.uploads import read_files
from kerbside.streaming import drivers, kpis, orders
from kerbside.streaming.arrivals import read_file_stream

log = logging.getLogger(__name__)

# Input stream schemas, and each streaming job with its required inputs.
STREAM_SCHEMAS = {
    "orders": schemas.RAW_ORDERS,
    "plans": schemas.ROUTE_PLANS,
    "scans": schemas.SCANS,
    "pings": schemas.PINGS,
}
STREAMING_JOBS = {
    "clean-orders": (orders.clean_orders, ["orders"]),
    "district-demand": (orders.district_demand, ["orders"]),
    "order-tracking": (orders.order_tracking, ["orders", "scans"]),
    "daily-kpis": (kpis.daily_kpis, ["orders", "plans"]),
    "positions": (drivers.positions, ["pings"]),
    "density": (drivers.density, ["pings"]),
    "shifts": (drivers.shifts, ["pings"]),
    "zone-visits": (drivers.zone_visits, ["pings", "zones"]),
}


def run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full pipeline for the given dates, from the input tables to the serving tables."""
    lake = Lake(spark, args.lake)
    inputs = InputReader(spark, args.inputs)
    thresholds = GateThresholds(
        min_road_elements=args.min_roads, max_drop_percent=args.max_drop
    )
    run = DailyRun(
        lake, inputs, args.days, args.run_id, args.depot, thresholds, args.travel
    )
    log.info("Starting the run %s; pass that as --run-id to resume it", run.run_id)
    _write_or_show(run.run().summary().orderBy("run_date"), args)
    _raise_on_failed_days(run.failed_days(), "volume or drop rate")


def run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest orders, drivers and roads from the input tables for the given dates and run volume checks."""
    inputs = InputReader(spark, args.inputs)
    thresholds = GateThresholds(min_road_elements=args.min_roads)
    volumes_df = bronze.ingest(
        Lake(spark, args.lake),
        args.days,
        inputs.feeds,
        inputs.manifests,
        args.inputs,
        thresholds,
    )
    _write_or_show(volumes_df.orderBy("run_date"), args)
    gates.enforce("volume", volumes_df)


def run_land_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a dataset from JSON files stored in one directory per date."""
    files_df = read_files(spark, args.folder, args.dataset, args.days)
    _write_or_show(
        land_uploads(
            Lake(spark, args.lake), args.dataset, files_df, args.days, args.folder
        ),
        args,
    )


def run_clean_orders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the bronze orders and write them to the silver table."""
    results = silver.build_silver_orders(
        Lake(spark, args.lake), args.days, args.max_drop
    )
    _raise_on_failed_days(
        [result.run_date for result in results if not result.passed], "drop rate"
    )


def run_clean_roads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the silver roads table from the bronze road documents."""
    silver.build_silver_roads(Lake(spark, args.lake), args.days)


def run_gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the gold orders and hotspots from the silver orders."""
    gold.build_gold(Lake(spark, args.lake), args.days)


def run_process(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the bronze orders and roads and build the gold tables in a single job."""
    summary_df = gold.process(Lake(spark, args.lake), args.days).orderBy("run_date")
    _write_or_show(summary_df, args)
    _raise_on_failed_days(
        [
            row.run_date
            for row in summary_df.collect()
            if row.status == "drop_rate_failed"
        ],
        "drop rate",
    )


def run_plan_routes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Plan routes for the gold orders using the bronze drivers table."""
    lake = Lake(spark, args.lake)
    routes.build_routes(
        lake, args.days, lake.bronze("drivers").read(args.days), args.depot, args.travel
    )


def run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load drivers, orders and planned routes from the lake into the serving tables."""
    counts_df = serving.load_from_lake(
        Lake(spark, args.lake), args.days, args.depot, args.travel
    )
    _write_or_show(counts_df.orderBy("run_date"), args)


def run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill a date range from silver through serving, using the bronze orders that satisfy the data contract."""
    lake = Lake(spark, args.lake)
    silver.rebuild_with_quarantine(
        lake, lake.bronze("orders").read(), args.first, args.last
    )
    corrections.propagate_corrections(lake, day_range(args.first, args.last))


def run_withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Republish the given dates with their orders removed, from silver through serving."""
    lake = Lake(spark, args.lake)
    silver.withdraw_days(lake, args.days)
    corrections.propagate_corrections(lake, args.days)


def run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert drivers, orders and routes for the given dates into a relational database and refresh its KPIs."""
    database = Database(spark, args.url)
    lake = Lake(spark, args.lake)
    empty_drivers_df = schemas.empty_frame(spark, schemas.STORED_DRIVERS)
    database_load.create_tables(
        database,
        (
            InputReader(spark, args.inputs).stored_drivers
            if args.inputs
            else empty_drivers_df
        ),
    )
    load_options = {
        "depot": args.depot,
        "rules": args.travel,
        "planned_days": serving.days_planned(lake),
    }
    database_load.load_database(
        database,
        lake,
        args.days,
        *serving.offered_by_lake(lake, args.days),
        **load_options,
    )
    _write_or_show(
        database_load.summarize_days(database, lake, args.days).orderBy("run_date"),
        args,
    )


def run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query the serving tables for a dashboard page."""
    _write_or_show(
        PAGES[args.page](
            Dashboard(Lake(spark, args.lake).serving.current(), args.days)
        ),
        args,
    )


def run_statement(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement against the serving tables."""
    _write_or_show(
        run_sql(
            spark,
            read_serving_tables(Lake(spark, args.lake).serving),
            args.statement,
            dict(args.set),
        ),
        args,
    )


def run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query against the input tables."""
    query = discover_queries()[args.name]
    defaults = (
        {"strict": True} if "strict" in inspect.signature(query).parameters else {}
    )
    try:
        _write_or_show(query(spark, args.inputs, **defaults | dict(args.set)), args)
    except gates.GateFailure as exc:
        _write_or_show(exc.report, args)
        raise


def run_live(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from directories of incoming Parquet files."""
    build_job, required_inputs = STREAMING_JOBS[args.job]
    if missing := [
        f"--{name}" for name in required_inputs if getattr(args, name) is None
    ]:
        raise SystemExit(f"{args.job} needs {' and '.join(missing)}")

    def read_source(name: str) -> DataFrame:
        if name == "zones":
            return valid_zones(spark.read.schema(schemas.ZONES).parquet(args.zones))
        return read_file_stream(spark, getattr(args, name), STREAM_SCHEMAS[name])

    job = build_job(*map(read_source, required_inputs), args.root)
    job.start(args.every).awaitTermination()
    _write_or_show(job.result(), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="kerbside", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with that many cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    shared_options = {
        "lake": {"required": True, "help": "the lake's root: a path or any Hadoop URI"},
        "inputs": {"required": True, "help": "the folder of the input tables"},
        "days": {
            "required": True,
            "type": _parse_days,
            "help": "such as 2025-03-03,2025-03-10..2025-03-16",
        },
        "depot": {
            "type": _parse_position,
            "default": CITY_CENTER,
            "metavar": "LAT,LON",
        },
        "travel": {
            "type": _parse_travel_rules,
            "default": TRAVEL_RULES,
            "metavar": "KMH,SERVICE_MIN,MAX_WAIT_MIN",
        },
        "min-roads": {
            "type": int,
            "default": QUALITY_THRESHOLDS.min_road_elements,
            "help": "a day needs more than this",
        },
        "max-drop": {
            "type": float,
            "default": QUALITY_THRESHOLDS.max_drop_percent,
            "metavar": "PERCENT",
        },
        "set": {
            "type": _parse_parameter,
            "action": "append",
            "default": [],
            "metavar": "NAME=VALUE",
        },
        "output": {
            "help": "write the result to this new Parquet folder instead of showing its first rows"
        },
    }

    def add_command(name: str, handler, *options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **shared_options[option])
        return subparser

    daily = add_command(
        "daily",
        run_daily,
        "lake",
        "inputs",
        "days",
        "min-roads",
        "max-drop",
        "depot",
        "travel",
        "output",
    )
    daily.add_argument("--run-id", help="resume the run that was started under this id")
    add_command("ingest", run_ingest, "lake", "inputs", "days", "min-roads", "output")
    land_files = add_command("land-files", run_land_files, "lake", "days", "output")
    land_files.add_argument("dataset", choices=BRONZE_SCHEMAS)
    land_files.add_argument("folder")
    add_command("clean-orders", run_clean_orders, "lake", "days", "max-drop")
    add_command("clean-roads", run_clean_roads, "lake", "days")
    add_command("gold", run_gold, "lake", "days")
    add_command("process", run_process, "lake", "days", "output")
    add_command("plan-routes", run_plan_routes, "lake", "days", "depot", "travel")
    add_command("load", run_load, "lake", "days", "depot", "travel", "output")
    backfill = add_command("backfill", run_backfill, "lake")
    backfill.add_argument("first", type=date.fromisoformat)
    backfill.add_argument("last", type=date.fromisoformat)
    add_command("withdraw", run_withdraw, "lake", "days")
    export = add_command(
        "export", run_export, "lake", "days", "depot", "travel", "output"
    )
    export.add_argument("url", help="a JDBC URL")
    export.add_argument(
        "--inputs", help="the folder whose stored_drivers a new database starts with"
    )
    add_command("report", run_report, "lake", "days", "output").add_argument(
        "page", choices=PAGES
    )
    add_command("sql", run_statement, "lake", "set", "output").add_argument("statement")
    add_command("query", run_query, "inputs", "set", "output").add_argument(
        "name", choices=discover_queries(), metavar="NAME"
    )
    live = add_command("live", run_live, "output")
    live.add_argument("job", choices=STREAMING_JOBS)
    live.add_argument(
        "--root", required=True, help="the folder of the job's table and checkpoint"
    )
    live.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it the job stops when caught up",
    )
    for name in (*STREAM_SCHEMAS, "zones"):
        live.add_argument(f"--{name}", metavar="FOLDER")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        action=None
    )
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    if args.action is None:
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(
        level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("py4j").setLevel(logging.WARNING)
    try:
        args.action(
            spark or (local_session(args.local) if args.local else build_session()),
            args,
        )
    except gates.GateFailure as exc:
        log.error("%s", exc)
        return 1
    return 0


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(50, truncate=60)


def _raise_on_failed_days(failed_days: list[date], gate_name: str) -> None:
    if failed_days:
        raise gates.GateFailure(gate_name, failed_days)


def _parse_days(text: str) -> list[date]:
    date_ranges = (part.split("..") for part in text.split(","))
    return as_days(
        day for bounds in date_ranges for day in day_range(bounds[0], bounds[-1])
    )


def _parse_position(text: str) -> Position:
    return Position(*map(float, text.split(",")))


def _parse_travel_rules(text: str) -> TravelRules:
    return TravelRules(*map(int, text.split(",")))


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON to preserve numeric types and falling back to a string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
