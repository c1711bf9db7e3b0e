"""Tests for running named analyses against a store."""

from datetime import date
from inspect import Parameter, signature

import pytest

from inktrail.jobs.analyses import ANALYSES, run_analysis
from inktrail.plans import (
    documents,
    engagement,
    models,
    quality,
    sessions,
    sharing,
    sql,
)
from inktrail.plans.catalog import named_queries
from inktrail.schemas import ACCOUNT_REVIEWS, CORE_TABLES
from inktrail.sources.exports import create_scratch_store
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_tuples,
)


@pytest.fixture(scope="module")
def store(spark, exports):
    return create_scratch_store(spark, exports["sf0.01"], *CORE_TABLES, ACCOUNT_REVIEWS)


def test_export_analyses_are_registered_for_stores():
    module_names = {
        m.__name__ for m in (documents, engagement, models, quality, sessions, sharing)
    }
    query_names = {
        name
        for name, query in named_queries().items()
        if query.__module__ in module_names
    }
    assert query_names - set(ANALYSES) == {"restate_daily_active_users"}


def test_analyses_require_only_table_and_date_parameters():
    supported_params = {
        "audit",
        "users",
        "documents",
        "events",
        "reviews",
        "as_of",
        "cutoff",
    }
    for analysis in ANALYSES.values():
        parameters = signature(analysis).parameters.values()
        assert {
            p.name for p in parameters if p.default is Parameter.empty
        } <= supported_params


@pytest.mark.parametrize(
    "name", ["dau_spikes", "document_funnel", "check_foreign_keys", "table_counts"]
)
def test_store_analysis_matches_sql_on_export(store, exports, name):
    actual_df = run_analysis(name, store, date(2024, 4, 30))
    assert_matches_sql(actual_df, exports["sf0.01"], sql.load_statements()[name])


def test_model_cutoff_is_end_of_as_of_date(spark, store, exports):
    expected_df = models.predict_user_churn(
        spark, exports["sf0.01"], cutoff=date(2024, 4, 2)
    )
    assert_same_rows(
        run_analysis("predict_user_churn", store, date(2024, 4, 1)),
        collect_dicts(expected_df),
    )


def test_store_has_no_key_violations(store):
    assert set(collect_tuples(run_analysis("check_keys", store), "n_violations")) == {
        (0,)
    }
