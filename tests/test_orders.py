"""Tests for order cleaning, data contracts and quality gates, using synthetic data."""

import logging

import pytest

from kerbside import schemas
from kerbside.operators import orders
from kerbside.queries.quality import bronze_volume_gate, silver_quality_gates
from tests.support import (
    RUN_DATE,
    NAN,
    at,
    by,
    day,
    create_df,
    order,
    plan,
    report,
    rows,
    stop,
)


def raw(spark, *records):
    return create_df(spark, schemas.RAW_ORDERS, list(records))


def test_clean_orders_requires_id_and_location_in_service_area(spark):
    valid_orders = [
        order("south", lat=29.5),
        order("north", lat=30.5),
        order(""),
        order("untimed", created_at="soon"),
    ]
    invalid_orders = [
        order("far", lat=30.500001),
        order("nan", lon=NAN),
        order("nowhere", lat=None),
        order(None),
    ]
    cleaned_by_id = by(
        orders.clean_orders(raw(spark, *valid_orders, *invalid_orders)), "order_id"
    )
    assert cleaned_by_id.keys() == {"south", "north", "", "untimed"}
    assert (
        cleaned_by_id["untimed"]["created_at"],
        cleaned_by_id["south"]["created_at"],
    ) == (None, at(360))


@pytest.mark.parametrize("step", [1, -1])
def test_deduplication_is_independent_of_input_order(spark, step):
    duplicates = [
        order(created_at="2025-03-03T01:00:00", lat=0.0),
        order(created_at=None, lat=29.6),
        order(created_at="2025-03-03T07:00:00+02:00", district=None),
        order(created_at="2025-03-03T05:00:00", district="a"),
        order(created_at="2025-03-03T05:00:00", district="Z"),
    ]
    assert [
        row["district"]
        for row in rows(orders.clean_orders(raw(spark, *duplicates[::step])))
    ] == ["Z"]


def test_order_is_loaded_on_first_run_date_with_valid_record(spark):
    duplicates_df = raw(
        spark,
        order(lat=None),
        order(run_date=day(1), delivery_window_end="24:00"),
        order(run_date=day(2)),
    )
    [loaded] = rows(orders.loaded_orders(duplicates_df))
    assert (loaded["run_date"], loaded["window_start"], loaded["window_end"]) == (
        day(1),
        at(33 * 60),
        None,
    )


def test_reconciliation_counts_each_row_in_first_matching_category(spark):
    run_date_orders = [
        order(None, lat=None),
        order(None, lat=NAN),
        order(None),
        order("old"),
        order("old"),
        order("new"),
    ]
    counts = by(
        orders.reconcile(raw(spark, order("old", run_date=day(-1)), *run_date_orders)),
        "run_date",
    )[RUN_DATE]
    assert list(counts.values()) == [RUN_DATE, 6, 1, 1, 1, 1, 1, 1]
