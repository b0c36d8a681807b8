"""Test every query with an exact expected result against its DuckDB SQL equivalent."""

import pytest

from moodmill.plans.catalog import all_queries
from moodmill.plans.sql import expected_sql
from tests.support import assert_matches_sql, connect_duckdb

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("name", sorted(expected_sql()))
def test_query_matches_reference_sql(spark, data_dir, name, capsys):
    result_df = all_queries()[name](spark, data_dir)
    assert_matches_sql(result_df, connect_duckdb(data_dir), expected_sql()[name])
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
