"""Check that queries match their reference SQL and avoid Cartesian joins, nested-loop joins and row-wise Python UDFs."""

import re

import pytest

from doorstep.plans.catalog import get_all_queries, has_sql, load_sql_definition
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    query_duckdb_rows,
)

pytestmark = pytest.mark.parametrize(
    "name", [name for name in get_all_queries() if has_sql(name)]
)


def assert_matches_sql(spark, name, data_dir):
    result_df = get_all_queries()[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_same_rows(
        collect_rows(result_df), query_duckdb_rows(load_sql_definition(name), data_dir)
    )


def test_matches_sql_on_sample_data(spark, shop, name):
    assert_matches_sql(spark, name, shop)


def test_matches_sql_on_edge_cases_with_hot_keys_split(
    spark, awkward_shop, tiny_tasks, name
):
    assert_matches_sql(spark, name, awkward_shop)


def test_matches_sql_on_empty_tables(spark, empty_shop, name):
    assert_matches_sql(spark, name, empty_shop)
