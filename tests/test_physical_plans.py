"""Check physical plans for scan pruning and redundant computation."""

import re
from datetime import date

import pytest

from inktrail import Store
from inktrail.jobs import reporting
from inktrail.plans import files, reports, tables
from inktrail.schemas import EVENTS
from tests.helpers import utc_ts, make_facts_df, final_plan


def test_recent_reports_prune_old_partitions_and_payload_columns(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.transaction() as transaction:
        days = ["2024-02-01", "2024-04-02"]
        rows = [{"user_id": "u", "event_ts": utc_ts(day)} for day in days]
        transaction.append(EVENTS, make_facts_df(spark, rows))
    plan = final_plan(reporting.build_standard_reports(store, date(2024, 4, 30))["dau"])
    assert re.search(r"PartitionFilters: \[.*event_month#\d+ >= 2024-04-01", plan)
    assert "GreaterThanOrEqual(event_ts" in plan
    assert "ReadSchema: struct<event_ts:timestamp,user_id:string>" in plan


def test_top_edited_documents_pushes_down_filter_and_avoids_global_sort(spark, exports):
    plan = final_plan(reports.top_edited_documents(spark, exports["sf0.001"]))
    assert (
        "EqualTo(event_type,document_edit)" in plan and "TakeOrderedAndProject" in plan
    )


def test_digest_avoids_global_sort_of_reports(spark, exports):
    digest_df = reports.run_report_script(spark, exports["sf0.01"])
    assert "rangepartitioning" not in final_plan(digest_df)


@pytest.mark.parametrize(
    "query", [files.dedup_events, tables.build_events, tables.extract_document_metadata]
)
def test_json_is_parsed_in_single_plan_node(spark, exports, query):
    nodes = final_plan(query(spark, exports["sf0.001"])).split("+- ")
    assert sum("from_json" in node or "MapInArrow" in node for node in nodes) == 1
