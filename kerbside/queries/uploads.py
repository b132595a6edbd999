"""Queries that ingest JSON files uploaded by external sources."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.days import create_days_df, collect_run_dates
from kerbside.operators.keyed import sum_by_key, union_all
from kerbside.plans.uploads import accept_uploads, land_uploads, store_uploaded_routes
from kerbside.session import run_concurrently
from kerbside.sources.inputs import InputReader
from kerbside.sources.lake import BRONZE_SCHEMAS, Lake
from kerbside.sources.uploads import count_records


def upload_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON shape and record count of each uploaded file, including unparseable files."""
    return count_records(InputReader(spark, data_dir).uploads)


def order_files_read(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Parse uploaded orders into typed rows. Invalid files are quarantined."""
    return _read_accepted_uploads(spark, data_dir, "orders", lake)


def driver_files_read(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Parse uploaded driver reports into typed rows. Invalid files are quarantined."""
    return _read_accepted_uploads(spark, data_dir, "drivers", lake)


def road_files_read(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Parse uploaded road documents into OSM ways with all their tag names. Invalid files are quarantined."""
    return _read_accepted_uploads(spark, data_dir, "roads", lake)


def route_files_read(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Write uploaded routes as nested JSON partitioned by day and read them back. Invalid files are quarantined."""
    uploads_df = InputReader(spark, data_dir).uploads
    lake = lake or Lake.temporary(spark)
    store_uploaded_routes(lake, uploads_df, collect_run_dates(uploads_df))
    return lake.uploaded_routes.read()


def upload_landing(
    spark: SparkSession, data_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Ingest uploaded orders, drivers and roads into bronze and return daily record and rejected file counts."""
    uploads_df, lake = InputReader(spark, data_dir).uploads, lake or Lake.temporary(
        spark
    )
    days = collect_run_dates(uploads_df)

    def ingest(dataset: str) -> DataFrame:
        landed_df = land_uploads(
            lake, dataset, uploads_df, days, source=str(data_dir)
        ).drop("source")
        rejected_df = (
            lake.rejected_uploads(dataset)
            .read()
            .select("run_date", F.lit(1).alias("rejected_files"))
        )
        return union_all(
            landed_df, rejected_df, create_days_df(spark, days)
        ).withColumn("dataset", F.lit(dataset))

    return sum_by_key(
        ["dataset", "run_date"],
        *run_concurrently(
            spark, *(partial(ingest, dataset) for dataset in BRONZE_SCHEMAS)
        )
    )


def _read_accepted_uploads(
    spark: SparkSession, data_dir: str, dataset: str, lake: Lake | None
) -> DataFrame:
    uploads_df = InputReader(spark, data_dir).uploads
    return accept_uploads(
        lake or Lake.temporary(spark),
        dataset,
        uploads_df,
        collect_run_dates(uploads_df),
    )
