"""Tests that each query with a DuckDB SQL equivalent returns the same result as that SQL."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql
from tests.tables import get_physical_plan
from wattwarden.catalog import equivalent_sql, named_queries

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if equivalent_sql(query)
}
METER_TABLE_QUERIES = [
    name
    for name, query in QUERIES_WITH_SQL.items()
    if query.__module__.split(".")[2] not in ("consumption", "models")
]


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for path in Path(small_dir).glob("*.parquet"):
        pq.write_table(pq.read_table(path).slice(0, 0), folder / path.name)
    return str(folder)


def assert_query_matches_sql(spark, name, data_dir):
    result_df = QUERIES_WITH_SQL[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, equivalent_sql(QUERIES_WITH_SQL[name]), data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_edge_case_data_with_shuffle_joins(spark, awkward_dir, no_broadcasts, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", METER_TABLE_QUERIES)
def test_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)
