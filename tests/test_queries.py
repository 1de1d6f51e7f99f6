"""Compare named queries with their reference SQL on sample, edge-case and empty tables."""

import pytest

from tests.support import assert_matches_sql, get_physical_plan, settings
from tillroll.catalog import get_named_queries
from tillroll.sqlfiles import DEFAULT_SQL_ROOT, load_sql

QUERIES = get_named_queries()


def get_query_package(name):
    return QUERIES[name].__module__.split(".")[1]


QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (DEFAULT_SQL_ROOT / get_query_package(name) / "sql" / f"{name}.sql").exists()
]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    # Disable auto-broadcast for the edge-case tables to exercise the shuffle joins used at scale.
    broadcast_threshold = "-1" if data == "odd_dir" else "10m"
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        result_df = QUERIES[name](spark, data_dir)
        assert_matches_sql(result_df, load_sql(get_query_package(name), name), data_dir)

    plan = get_physical_plan(result_df)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
