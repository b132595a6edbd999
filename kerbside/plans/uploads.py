"""Ingest uploaded files. Invalid files are quarantined and never fail the job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.days import Days, collect_run_dates, run_date_filter
from kerbside.functions.numbers import integer_divide
from kerbside.operators.keyed import add_row_number
from kerbside.plans.bronze import land_and_record
from kerbside.sources import uploads
from kerbside.sources.lake import Lake

WAYS_PER_EXTRACT = 1000
EXTRACTS_PER_DAY = 10**10
READERS = {
    "orders": uploads.read_orders,
    "drivers": uploads.read_drivers,
    "roads": uploads.read_roads,
    "routes": uploads.read_routes,
}


def accept_uploads(lake: Lake, dataset: str, files: DataFrame, days: Days) -> DataFrame:
    """Return typed records from a dataset's valid files, and write invalid files to its rejected uploads table."""
    files = files.filter(run_date_filter(days))
    lake.rejected_uploads(dataset).replace(
        uploads.find_invalid_files(files, dataset), days
    )
    return READERS[dataset](files)


def store_uploaded_routes(lake: Lake, files: DataFrame, days: Days) -> None:
    """Write the routes from valid route files as nested JSON, partitioned by day."""
    lake.uploaded_routes.replace(accept_uploads(lake, "routes", files, days), days)


def land_uploads(
    lake: Lake, dataset: str, files: DataFrame, days: Days, source: str
) -> DataFrame:
    """Overwrite bronze partitions with valid ``orders``, ``drivers`` or ``roads`` uploads and return record counts.

    Values are ingested as received. Days with no uploaded files are left unchanged.
    """
    days = collect_run_dates(
        files.filter(run_date_filter(days) & (F.col("dataset") == dataset))
    )
    records = accept_uploads(lake, dataset, files, days)
    if dataset == "drivers":
        records = uploads.read_driver_reports(files)
    return land_and_record(
        lake,
        dataset,
        _to_extracts(records) if dataset == "roads" else records,
        days,
        source,
    )


def _to_extracts(ways: DataFrame) -> DataFrame:
    """Batch ways, in order, into nested extract documents that stay small regardless of input file size."""
    column_to_tag = {
        "road_type": "highway",
        "maxspeed_raw": "maxspeed",
        "road_name": "name",
        "is_oneway": "oneway",
    }
    element = F.struct(
        F.col("road_id").alias("id"),
        F.struct(
            *(F.col(column).alias(tag) for column, tag in column_to_tag.items())
        ).alias("tags"),
        F.col("geometry_nodes").alias("geometry"),
    )
    extract_id = F.unix_date("run_date").cast(
        "bigint"
    ) * EXTRACTS_PER_DAY + integer_divide("place", WAYS_PER_EXTRACT)
    return (
        add_row_number(ways, ["run_date"], ["upload_id", "record_no"], "place")
        .groupBy("run_date", extract_id.alias("extract_id"))
        .agg(
            F.sort_array(F.collect_list(F.struct("place", element.alias("element"))))[
                "element"
            ].alias("elements")
        )
    )
