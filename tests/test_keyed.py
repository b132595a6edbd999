"""Tests for the skew-safe alternatives to window functions and joins."""

import random
from contextlib import contextmanager

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kerbside.operators import keyed
from kerbside.operators.components import connected_components
from tests import brute_force
from tests.support import assert_same_rows, get_executed_plan, create_df, rows


@contextmanager
def settings(spark, changes: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows where two thirds share one hot key and some have a null key."""
    key = F.when(F.col("id") % 3 > 0, 0).when(F.col("id") % 100 > 0, F.col("id") % 997)
    return spark.range(0, 30_000, numPartitions=16).select(
        "id", key.alias("key"), F.xxhash64("id").alias("value")
    )


def test_add_row_number_matches_window_function(skewed):
    key_window = Window.partitionBy("key")
    expected_columns = {
        "n": F.row_number().over(key_window.orderBy(F.desc("value"))),
        "of": F.count("*").over(key_window),
    }
    numbered_df = keyed.add_row_number(
        skewed, ["key"], [F.desc("value")], "n", total="of"
    )
    assert_same_rows(numbered_df, rows(skewed.withColumns(expected_columns)))


def test_top_n_per_key_deduplicates_before_shuffle(skewed):
    assert "row_number(), 1, Partial" in get_executed_plan(
        keyed.top_n_per_key(skewed, ["key"], ["value"])
    )


def test_skew_safe_join_splits_hot_key_after_aggregation(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_executed_plan(
            keyed.skew_safe_join(skewed, skewed.groupBy("key").count(), ["key"])
        )


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_table_is_broadcast_only_within_limit(skewed, limit, join):
    keys_df = keyed.broadcast_if_small(skewed.select("key").distinct(), limit=limit)
    assert join in get_executed_plan(skewed.join(keys_df, "key"))


def make_graph_edges(shape: str) -> list[tuple[int, int]]:
    rng = random.Random(3)
    return {
        "empty": [],
        "chain": [(node, node + 1) for node in range(3000)],
        "star": [(leaf, -5) for leaf in range(2000)] + [(2**62, 2**62)],
        "sparse": [(rng.randrange(3000), rng.randrange(3000)) for _ in range(1800)],
    }[shape]


@pytest.mark.parametrize("shape", ["empty", "chain", "star", "sparse"])
def test_connected_components_match_brute_force(spark, shape):
    edges = make_graph_edges(shape)
    edges_df = create_df(
        spark, "src bigint, dst bigint", [{"src": a, "dst": b} for a, b in edges]
    )
    components_df = (
        connected_components(edges_df, batch_edges=400)
        .groupBy("component")
        .agg(F.collect_list("node"))
    )
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(sorted(nodes) for _, nodes in components_df.collect()) == sorted(
        map(sorted, expected)
    )


def test_map_groups_passes_each_complete_group_once_across_arrow_batches(spark):
    def count_group_rows(groups):
        return (
            group.slice(0, 1).append_column("count", [[group.num_rows]])
            for group in groups
        )

    df = spark.range(600).selectExpr("nullif(id % 5, 0) AS depot", "id % 7 AS sector")
    expected_df = df.groupBy(*df.columns).count()
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}):
        assert_same_rows(
            keyed.map_groups(
                df, df.columns, count_group_rows, expected_df.schema.toNullable()
            ),
            rows(expected_df),
        )
