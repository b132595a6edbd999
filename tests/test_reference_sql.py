"""Tests that each query with reference SQL returns the same rows and columns as that SQL on the sample tables."""

import importlib
import importlib.util

import pytest

from kerbside.queries.catalog import discover_queries
from tests.support import assert_same_rows


def get_reference_sql(query_name: str) -> str | None:
    module_name = f"{discover_queries()[query_name].__module__}_sql"
    return (
        getattr(importlib.import_module(module_name), query_name.upper(), None)
        if importlib.util.find_spec(module_name)
        else None
    )


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if get_reference_sql(name)]
)
def test_query_matches_reference_sql(spark, data_dir, sql, name):
    result_df = discover_queries()[name](spark, data_dir)
    expected = sql(get_reference_sql(name))
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)
