"""Readers for external JSON uploads: one document per file, often pretty-printed and sometimes malformed.

Every reader takes rows of ``upload_id, dataset, run_date, source, body``. :func:`read_files` builds these
rows from files on any file system.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.days import Days, as_days
from kerbside.functions.columns import ColumnLike
from kerbside.functions.formats import parse_json_document, read_json
from kerbside.functions.geometry import point
from kerbside.functions.numbers import parse_double, parse_whole
from kerbside.schemas import UPLOADS, empty_frame
from kerbside.settings import AVAILABLE
from kerbside.sources.day_table import warn_on_missing_days
from kerbside.sources.folders import Folder

# Record schema for each dataset. Numeric fields are read as strings because senders quote some of them.
RECORD_SCHEMAS = {
    "orders": (
        "struct<order_id:string,lat:string,lon:string,district:string,priority:string,weight_kg:string,"
        "created_at:string,delivery_window_start:string,delivery_window_end:string>"
    ),
    "drivers": "struct<driver_id:string,lat:string,lon:string,capacity_kg:string,status:string,district:string>",
    "roads": "struct<id:string,tags:map<string,string>,geometry:array<struct<lon:string,lat:string>>>",
    "routes": (
        "struct<driver_id:string,stops:array<struct<order_id:string,lat:string,lon:string,sequence:string>>,"
        "total_distance_m:string,total_distance_km:string>"
    ),
}


def read_files(spark: SparkSession, folder: str, dataset: str, days: Days) -> DataFrame:
    """Read ``<folder>/<yyyy-mm-dd>/*.json`` as upload rows. A missing day yields no rows and logs a warning."""
    root, days = Folder(spark, str(folder)), as_days(days)
    available_days = as_days(root.find("[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"))
    warn_on_missing_days(root.uri, days, available_days)
    paths = [(root / str(day)).uri for day in days if day in available_days]
    if not paths:
        return empty_frame(spark, UPLOADS)
    file_path = F.col("_metadata.file_path")
    return spark.read.text(paths, wholetext=True, pathGlobFilter="*.json").select(
        F.xxhash64(file_path).alias("upload_id"),
        F.lit(dataset).alias("dataset"),
        F.split_part(file_path, F.lit("/"), F.lit(-2)).cast("date").alias("run_date"),
        file_path.alias("source"),
        F.col("value").alias("body"),
    )


def count_records(uploads: DataFrame) -> DataFrame:
    """Return each file's shape (``array``, ``elements``, ``other`` or ``unreadable``), record count and byte size."""
    counts_df = uploads.withColumn("document", parse_json_document("body")).withColumns(
        {
            "entries": F.array_size(_parse_json_array("document", "string")),
            "elements": F.array_size(_parse_elements("document", "string")),
        }
    )
    shape = (
        F.when(F.col("document").isNull(), "unreadable")
        .when(F.col("entries").isNotNull(), "array")
        .when(F.col("elements").isNotNull(), "elements")
        .otherwise("other")
    )
    return counts_df.select(
        "upload_id",
        "dataset",
        "run_date",
        "source",
        shape.alias("shape"),
        F.coalesce("entries", "elements", F.lit(0))
        .cast("bigint")
        .alias("record_count"),
        F.coalesce(F.octet_length("body"), F.lit(0)).cast("bigint").alias("body_bytes"),
    )


def find_invalid_files(uploads: DataFrame, dataset: str) -> DataFrame:
    """Return the files that the dataset's reader skips, with the rejection reason."""
    reason = F.when(parse_json_document("body").isNull(), "unreadable").otherwise(
        "not_a_list_of_records"
    )
    return uploads.filter(
        (F.col("dataset") == dataset) & _parse_records(dataset).isNull()
    ).select("run_date", "upload_id", "source", reason.alias("reason"), "body")


def read_orders(uploads: DataFrame) -> DataFrame:
    """Parse valid order files into one typed row per record, without validating or filtering the records."""
    return _explode_records(uploads, "orders").withColumns(
        {name: parse_double(name) for name in ("lat", "lon", "weight_kg")}
    )


def read_driver_reports(uploads: DataFrame) -> DataFrame:
    """Parse valid driver files into one typed row per record, without applying defaults."""
    numeric_cols = {name: parse_double(name) for name in ("lat", "lon", "capacity_kg")}
    return _explode_records(uploads, "drivers").withColumns(numeric_cols)


def read_drivers(uploads: DataFrame) -> DataFrame:
    """Normalize :func:`read_driver_reports` output for the loader. A null status defaults to available."""
    return (
        read_driver_reports(uploads)
        .fillna({"status": AVAILABLE})
        .withColumnRenamed("district", "home_district")
    )


def read_roads(uploads: DataFrame) -> DataFrame:
    """Parse valid road documents into one row per element, including all of its tag names."""

    def get_tag(name: str) -> Column:
        """Return the tag's last value, consistent with how other duplicate keys are resolved."""
        return F.try_element_at(
            F.filter(F.map_entries("tags"), lambda entry: entry["key"] == name),
            F.lit(-1),
        )["value"]

    return _explode_records(uploads, "roads").select(
        "upload_id",
        "record_no",
        "run_date",
        parse_whole("id").alias("road_id"),
        get_tag("highway").alias("road_type"),
        get_tag("maxspeed").alias("maxspeed_raw"),
        get_tag("name").alias("road_name"),
        get_tag("oneway").alias("is_oneway"),
        F.coalesce(F.sort_array(F.array_distinct(F.map_keys("tags"))), F.array()).alias(
            "tag_names"
        ),
        F.transform("geometry", _parse_vertex).alias("geometry_nodes"),
    )


def read_routes(uploads: DataFrame) -> DataFrame:
    """Parse valid route files into one typed row per route, without recomputing any values."""
    return _explode_records(uploads, "routes").withColumns(
        {
            "stops": F.transform("stops", _parse_stop),
            "total_distance_m": parse_whole("total_distance_m"),
            "total_distance_km": parse_double("total_distance_km"),
        }
    )


def _parse_json_array(document: ColumnLike, entry: str) -> Column:
    """Parse a document only if it is a JSON array. Spark would otherwise wrap a single object in an array."""
    return F.when(
        F.col("body").rlike(r"\A\s*+\["), read_json(document, f"array<{entry}>")
    )


def _parse_elements(document: ColumnLike, entry: str) -> Column:
    return read_json(document, f"struct<elements:array<{entry}>>")["elements"]


def _parse_records(dataset: str) -> Column:
    """Parse the body into records. Return null unless the whole body is valid and every entry is an object."""
    entries = (_parse_elements if dataset == "roads" else _parse_json_array)(
        parse_json_document("body"), RECORD_SCHEMAS[dataset]
    )
    # Filtering a one-element array validates the entries without parsing the body a second time.
    return F.get(
        F.filter(F.array(entries), lambda records: F.forall(records, F.isnotnull)), 0
    )


def _explode_records(uploads: DataFrame, dataset: str) -> DataFrame:
    return (
        uploads.filter(F.col("dataset") == dataset)
        .select(
            "upload_id",
            "run_date",
            F.posexplode(_parse_records(dataset)).alias("position", "record"),
        )
        .select(
            "upload_id",
            (F.col("position") + 1).alias("record_no"),
            "run_date",
            "record.*",
        )
    )


def _parse_vertex(vertex: Column) -> Column:
    return F.when(
        vertex.isNotNull(),
        point(parse_double(vertex["lon"]), parse_double(vertex["lat"])),
    )


def _parse_stop(stop: Column) -> Column:
    return (
        stop.withField("lat", parse_double(stop["lat"]))
        .withField("lon", parse_double(stop["lon"]))
        .withField("sequence", parse_whole(stop["sequence"], "int"))
    )
