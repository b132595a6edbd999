"""SQL over the serving tables, for analysts and dashboards."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.sql import register_spatial_functions
from kerbside.sources.serving_store import TABLE_SCHEMAS, ServingStore


def read_serving_tables(store: ServingStore) -> dict[str, DataFrame]:
    """Read all serving tables from a single release, keyed by table name."""
    release = store.current()
    return {table: release.read(table) for table in TABLE_SCHEMAS}


def register_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Register the spatial SQL functions and a temporary view for each table in this session."""
    register_spatial_functions(spark)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL statement against the tables. ``:name`` parameters are bound as values, never interpolated."""
    register_tables(spark, tables)
    return spark.sql(statement, args=dict(parameters or {}))
