"""Tests for reading uploaded files. All payloads, including malformed ones, are synthetic."""

import json

from pyspark.sql import functions as F

from kerbside import schemas
from kerbside.cli import main
from kerbside.plans.uploads import accept_uploads, land_uploads, store_uploaded_routes
from kerbside.sources import uploads
from tests.support import RUN_DATE, by, day, create_df, rows, make_way


def files(spark, dataset: str, *bodies):
    records = [
        {"upload_id": i, "dataset": dataset, "run_date": RUN_DATE, "body": body}
        for i, body in enumerate(bodies)
    ]
    return create_df(spark, schemas.UPLOADS, records)


def test_count_records_reports_shape_count_and_size(spark):
    unreadable_bodies = (
        None,
        "",
        " ",
        '[{"a": 1}, {"a"',
        "[1] [2]",
        "[1]]",
        "[1],[2]",
        "{'a': 1}",
        "[NaN]",
        "[1,]",
        "<h1>",
    )
    expected = dict.fromkeys(unreadable_bodies, ("unreadable", 0))
    expected |= dict.fromkeys(
        ("null", "3", '"text"', "{}", '{"elements": 3}', '{"elements": "[1]"}'),
        ("other", 0),
    )
    expected |= {
        "[]": ("array", 0),
        '\n[1, null,\n {"é": []}]\n': ("array", 3),
        '{"elements":[{},2]}': ("elements", 2),
    }
    upload_stats = rows(uploads.count_records(files(spark, "orders", *expected)))
    assert (
        dict(
            zip(expected, ((row["shape"], row["record_count"]) for row in upload_stats))
        )
        == expected
    )
    assert [row["body_bytes"] for row in upload_stats] == [
        len((body or "").encode()) for body in expected
    ]


def test_parses_quoted_numbers_and_unescapes_strings(spark):
    records = [
        {"lon": "31.5", "lat": 30, "weight_kg": "n/a", "x": {}, "district": "م\n"},
        {"lat": True, "lon": [1]},
    ]
    orders_df = uploads.read_orders(files(spark, "orders", json.dumps(records)))
    assert list(
        map(
            tuple,
            orders_df.select(
                "record_no", "lat", "lon", "weight_kg", "district"
            ).collect(),
        )
    ) == [
        (1, 30.0, 31.5, None, "م\n"),
        (2, None, None, None, None),
    ]


def test_duplicate_json_keys_use_last_value(spark):
    uploads_df = files(
        spark,
        "orders",
        '[{"order_id":"A","lat":1,"lat":30.1,"note":1,"note":2},{"order_id":"B"}]',
    )
    assert by(uploads.count_records(uploads_df), "shape", "record_count").keys() == {
        ("array", 2)
    }
    assert by(uploads.read_orders(uploads_df), "order_id", "lat").keys() == {
        ("A", 30.1),
        ("B", None),
    }
    [road] = rows(
        uploads.read_roads(
            files(spark, "roads", '{"elements":[{"tags":{"name":"old","name":"new"}}]}')
        )
    )
    assert (road["road_name"], road["tag_names"]) == ("new", ["name"])


def test_counts_and_reads_150_mb_document(spark):
    element = json.dumps(make_way(1, [(31.2, 30.0)], name="x" * 15_000))
    body = F.concat(
        F.lit('{"elements":['),
        F.repeat(F.lit(f"{element},"), F.col("id").cast("int")),
        F.lit("{}]}"),
    )
    columns = {
        "upload_id": F.col("id"),
        "dataset": F.lit("roads"),
        "run_date": F.lit(RUN_DATE),
        "source": F.lit("sender"),
    }
    uploads_df = spark.range(10_000, 10_001, numPartitions=1).withColumns(
        columns | {"body": body}
    )
    [upload_stats] = rows(uploads.count_records(uploads_df))
    assert upload_stats["record_count"] == 10_001 and upload_stats["body_bytes"] > 150e6
    assert uploads.read_roads(uploads_df).filter("road_id = 1").count() == 10_000


def test_type_mismatch_nulls_only_affected_field(spark):
    body = '{"elements":[{"id":1,"tags":[],"geometry":5},{"id":2,"geometry":[{"lon":1,"lat":2}]}]}'
    roads = rows(
        uploads.read_roads(files(spark, "roads", body, '{"elements":[{"id":3},4]}'))
    )
    assert [(row["road_id"], row["geometry_nodes"]) for row in roads] == [
        (1, None),
        (2, [{"lon": 1.0, "lat": 2.0}]),
    ]
    routes = rows(
        uploads.read_routes(
            files(spark, "routes", '[{"driver_id":"D1","stops":{}},{"driver_id":"D2"}]')
        )
    )
    assert [(row["driver_id"], row["stops"]) for row in routes] == [
        ("D1", None),
        ("D2", None),
    ]


def test_landing_preserves_raw_values_assigns_unique_ids_and_ignores_missing_dir(
    spark, lake, tmp_path
):
    land_uploads(
        lake,
        "drivers",
        files(spark, "drivers", '[{"driver_id": "D1", "status": null}]'),
        RUN_DATE,
        "sender",
    )
    options = "--lake", lake.root.uri, "--days", str(RUN_DATE)
    assert (
        main(["land-files", "drivers", str(tmp_path / "mistyped"), *options], spark)
        == 0
    )
    assert by(lake.bronze("drivers").read(), "driver_id", "status").keys() == {
        ("D1", None)
    }
    uploads_df = files(spark, "roads", '{"elements": [{"id": 1}]}')
    land_uploads(
        lake,
        "roads",
        uploads_df.union(uploads_df.withColumn("run_date", F.lit(day(1)))),
        [RUN_DATE, day(1)],
        "sender",
    )
    assert len(by(lake.bronze("roads").read(), "extract_id")) == 2


def test_invalid_files_are_quarantined_in_full(spark, lake):
    bodies = (
        '[{"driver_id": "D1", "status": null}]',
        '[{"driver_id": "D2"}, 5]',
        '{"driver_id": "D3"}',
        "[{},{",
        "[]",
    )
    accepted = rows(
        accept_uploads(lake, "drivers", files(spark, "drivers", *bodies), RUN_DATE)
    )
    assert [(row["driver_id"], row["status"]) for row in accepted] == [
        ("D1", "available")
    ]
    rejected = by(lake.rejected_uploads("drivers").read(), "upload_id")
    assert {
        upload_id: (row["reason"], row["body"]) for upload_id, row in rejected.items()
    } == {
        1: ("not_a_list_of_records", bodies[1]),
        2: ("not_a_list_of_records", bodies[2]),
        3: ("unreadable", bodies[3]),
    }


def test_read_roads_preserves_unknown_tag_names(spark):
    elements = [
        {
            "id": "7",
            "tags": {"name:ar": "x", "highway": "trunk", "Z": "y"},
            "geometry": [],
        },
        {"id": "n/a"},
    ]
    first, second = rows(
        uploads.read_roads(
            files(spark, "roads", json.dumps({"elements": elements}), "[{}]")
        )
    )
    fields = ("road_id", "road_type", "tag_names", "geometry_nodes")
    assert [first[name] for name in fields] == [
        7,
        "trunk",
        ["Z", "highway", "name:ar"],
        [],
    ]
    assert [second[name] for name in fields] == [None, None, [], None]


def test_uploaded_routes_round_trip_without_data_loss(spark, lake):
    stops = [{"order_id": "B", "lat": "30.1", "sequence": 4}, None, {}]
    uploads_df = files(
        spark,
        "routes",
        json.dumps([{"stops": stops, "total_distance_m": "12"}, {"stops": []}, {}]),
    )
    store_uploaded_routes(lake, uploads_df, RUN_DATE)
    stored_routes = rows(lake.uploaded_routes.read().orderBy("record_no"))
    assert stored_routes == rows(uploads.read_routes(uploads_df))
    assert stored_routes[0]["stops"][:2] == [
        {"order_id": "B", "lat": 30.1, "lon": None, "sequence": 4},
        None,
    ]
    assert (
        stored_routes[0]["total_distance_m"],
        stored_routes[1]["stops"],
        stored_routes[2]["stops"],
    ) == (12, [], None)
