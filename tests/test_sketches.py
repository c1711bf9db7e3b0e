"""Check that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from inktrail.event_types import EDIT
from inktrail.operators import sketches
from inktrail.plans import documents, engagement, sessions, sql
from inktrail.schemas import EVENTS
from tests.by_hand import group_by_key
from tests.helpers import (
    query_duckdb,
    utc_ts,
    collect_dicts,
    read_exported_rows,
    collect_tuples,
)


def approx_count(exact):
    return pytest.approx(exact, rel=0.05, abs=2)


def activity_by_day(data_dir):
    rows = [
        row
        for row in read_exported_rows(data_dir, EVENTS)
        if row["user_id"] is not None
    ]
    return group_by_key(rows, lambda row: row["event_ts"] and row["event_ts"].date())


def distinct(rows, column):
    return len(group_by_key(rows, column))


def test_approx_daily_active_users(spark, data_dir):
    expected = [
        (
            day,
            len(rows),
            *[approx_count(distinct(rows, key)) for key in ("user_id", "document_id")],
        )
        for day, rows in sorted(activity_by_day(data_dir).items())
        if day >= date(2024, 4, 1)
    ]
    assert (
        sorted(collect_tuples(engagement.approx_daily_active_users(spark, data_dir)))
        == expected
    )


def test_approx_rolling_active_users(spark, data_dir):
    exact_rows = query_duckdb(
        data_dir, sql.load_statements()["rolling_active_users"]
    ).to_pylist()
    days = [row["event_date"] for row in exact_rows]
    expected = {
        row["event_date"]: (
            sum(0 <= (row["event_date"] - day).days < 30 for day in days),
            approx_count(row["wau"]),
            approx_count(row["mau"]),
        )
        for row in exact_rows
    }
    actual = collect_tuples(engagement.approx_rolling_active_users(spark, data_dir))
    assert {row[0]: row[1:] for row in actual} == expected


def test_approx_session_quantiles(spark, data_dir):
    def get_week_start(session):
        day = session["session_start_ts"].date()
        return day - timedelta(days=day.weekday())

    sessions_by_week = group_by_key(
        query_duckdb(data_dir, sql.load_statements()["user_sessions"]).to_pylist(),
        get_week_start,
    )
    actual = collect_dicts(sessions.approx_session_quantiles(spark, data_dir))
    assert sorted(row["week_start"] for row in actual) == sorted(sessions_by_week)
    for row in actual:
        week_sessions = sessions_by_week[row["week_start"]]
        durations = sorted(
            session["session_duration_seconds"] for session in week_sessions
        )
        n = len(durations)
        assert row["session_count"] == n
        for name, quantile in sketches.QUANTILES.items():
            positions = range(
                bisect_left(durations, row[name]), bisect_right(durations, row[name])
            )
            assert any(
                abs(index + 1 - quantile * n) <= 0.005 * n + 1 for index in positions
            )


def assert_heavy_documents(actual, exact_counts):
    total = exact_counts.total()
    estimates = {document: estimate for document, estimate, _ in actual}
    assert {row[2] for row in actual} <= {total} and len(estimates) == len(actual)
    assert all(
        document in estimates
        for document, n in exact_counts.items()
        if n >= 0.001 * total
    )
    for document, estimate in estimates.items():
        assert exact_counts[document] >= 0.0005 * total
        assert abs(estimate - exact_counts[document]) <= 0.0005 * total


def test_approx_heavy_documents(spark, data_dir):
    edits = [
        row for row in read_exported_rows(data_dir, EVENTS) if row["event_type"] == EDIT
    ]
    exact_counts = Counter(
        row["document_id"] for row in edits if row["document_id"] is not None
    )
    assert_heavy_documents(
        collect_tuples(documents.approx_heavy_documents(spark, data_dir)), exact_counts
    )


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    document_id = F.when(row_id % 2 == 0, row_id).otherwise(
        -F.floor(F.sqrt(row_id) / 2)
    )
    events_df = spark.range(600_000, numPartitions=5).select(
        F.lit(EDIT).alias("event_type"),
        F.lit(utc_ts("2024-04-30")).alias("event_ts"),
        row_id.cast("string").alias("user_id"),
        document_id.cast("string").alias("document_id"),
    )
    exact_counts = Counter(
        dict(collect_tuples(events_df.groupBy("document_id").count()))
    )
    heavy_hitters = collect_tuples(sketches.approx_heavy_documents(events_df))
    assert len(heavy_hitters) > 200
    assert_heavy_documents(heavy_hitters, exact_counts)
    assert collect_tuples(
        sketches.approx_daily_active_users(events_df, date(2024, 4, 30))
    ) == [
        (
            date(2024, 4, 30),
            600_000,
            approx_count(600_000),
            approx_count(len(exact_counts)),
        )
    ]
