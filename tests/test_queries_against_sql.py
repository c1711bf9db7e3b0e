"""Compare every query that has a SQL equivalent against DuckDB."""

import pytest

from inktrail.plans import sql
from inktrail.plans.catalog import named_queries
from tests.helpers import query_duckdb, assert_matches_sql, final_plan, collect_tuples

STATEMENTS = sql.load_statements()
UNSCALABLE_STEPS = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
]
SORTED_REPORTS = [
    "daily_active_users",
    "avg_session_duration",
    "top_edited_documents",
    "shared_documents_per_user",
    "dau_spikes",
    "shared_never_edited",
    "sharers_without_edits",
]


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, exports, data_dir, name):
    result_df = named_queries()[name](spark, data_dir)
    n_rows = assert_matches_sql(result_df, data_dir, STATEMENTS[name])
    assert n_rows > 0 or data_dir == exports["empty"]
    plan = final_plan(result_df)
    assert [operator for operator in UNSCALABLE_STEPS if operator in plan] == []


@pytest.mark.parametrize("name", SORTED_REPORTS)
def test_report_sort_order_matches_reference_sql(spark, exports, name):
    report_df = named_queries()[name](spark, exports["sf0.01"])
    expected = query_duckdb(exports["sf0.01"], STATEMENTS[name])[0].to_pylist()
    assert [row[0] for row in collect_tuples(report_df)] == expected
