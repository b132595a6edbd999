"""Tests for physical plan properties that determine query performance at scale."""

import re

import pytest
from kerbside.operators.orders import clean_orders
from kerbside.queries.catalog import discover_queries
from tests.support import get_executed_plan


def count_shuffled_rows(df) -> int:
    """Run a query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        name, children = node.nodeName(), node.children()
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@pytest.fixture(scope="module")
def plan_of(spark, data_dir):
    return lambda name: get_executed_plan(discover_queries()[name](spark, data_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("road_extract_validation", 0),
        ("upload_record_counts", 0),
        ("zone_import", 0),
        ("current_road_network", 1),
        ("nearest_depot_assignment", 1),
        ("order_zone_assignment", 1),
        ("routes_near_point", 1),
    ],
)
def test_geometry_and_parsing_stay_in_the_jvm_and_add_no_shuffle(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not re.search("Python|Arrow|Pandas|CartesianProduct|NestedLoopJoin", plan)


def test_cleaning_pushes_down_filters_and_deduplicates_before_shuffle(plan_of):
    plan = plan_of("density_grid")
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(lat,29.5\)", plan)
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize(
    ("name", "unneeded"),
    [
        ("road_extract_validation", "tags|geometry"),
        ("latest_kpi_overview", "stops|created_at"),
    ],
)
def test_unused_columns_are_pruned(plan_of, name, unneeded):
    read_schemas = re.findall("ReadSchema: (.*)", plan_of(name))
    assert read_schemas and not re.search(unneeded, " ".join(read_schemas))


def test_utm_projection_is_evaluated_once_below_join(plan_of):
    assert plan_of("hotspot_coverage").count("ATAN2(SINH(") == 1


def test_radius_search_pushes_down_bounding_box_and_shuffles_few_rows(
    spark, data_dir, sql
):
    result_df = discover_queries()["orders_near_center"](spark, data_dir, radius_m=1000)
    assert count_shuffled_rows(result_df) < len(sql("FROM bronze_orders")) / 4
    formatted_plan = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(lat,30.035", formatted_plan
    )
