"""Tests for driver traffic (broadcasts) and intermediate data size in graph and similarity jobs."""

import re

import pytest
from pyspark.sql import functions as F

from inktrail.event_types import SHARE
from inktrail.models.recommendations import recommend_documents
from inktrail.operators.communities import sharing_communities
from inktrail.operators.graph import sharing_influence
from inktrail.operators.keyed import join_without_broadcast
from inktrail.operators.similarity import similar_audience_documents
from inktrail.session import temporary_settings
from inktrail.sources import scratch
from tests.helpers import utc_ts, make_facts_df, final_plan, collect_tuples
from tests.test_hot_keys import LARGE_TABLE_SETTINGS


@pytest.fixture
def steps(monkeypatch):
    """Capture every intermediate DataFrame that a job writes to scratch space."""
    written_dfs = []
    original_write = scratch._write_and_read

    def spy_write(df, *args):
        written_dfs.append(df)
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "_write_and_read", spy_write)
    return written_dfs


@pytest.fixture
def two_pairs(spark):
    share = {"event_type": SHARE, "event_ts": utc_ts("2024-01-01")}
    rows = [
        {"user_id": a, "shared_with_user_id": b, "document_id": a + b}
        for a, b in ("ab", "xy")
    ]
    return make_facts_df(spark, [share | row for row in rows])


def get_broadcast_join_keys(*dfs):
    """Return the first join key of each broadcast hash join in the DataFrames' final plans."""
    plans = "".join(map(final_plan, dfs))
    return set(re.findall(r"BroadcastHashJoin \[(\w+)", plans))


def test_shuffle_join_splits_skewed_partition_between_aggregations(spark):
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id") % 301)
    df = spark.range(30_000, numPartitions=8).withColumn("key", key)
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        joined_df = join_without_broadcast(
            df, df.groupBy("key").agg(F.min("id").alias("lowest")), ["key"]
        )
        counts_df = joined_df.groupBy("key").agg(
            F.count_if(F.col("id") > F.col("lowest"))
        )
        assert "skew=true" in final_plan(counts_df)
        assert dict(collect_tuples(counts_df))[-1] == 14_999


def test_community_detection_uses_no_broadcast_joins(two_pairs, steps):
    result_df = sharing_communities(two_pairs)
    assert dict(collect_tuples(result_df, "user_id", "community_id")) == dict(
        zip("abxy", "aaxx")
    )
    assert get_broadcast_join_keys(*steps, result_df) == set()


def test_recommendations_broadcast_only_ranking_slice_boundaries(two_pairs, steps):
    result_df = recommend_documents(two_pairs, utc_ts("2024-02-01").date())
    assert sorted(collect_tuples(result_df)) == [("a", 1, "xy"), ("x", 1, "ab")]
    assert get_broadcast_join_keys(*steps, result_df) <= {"team"}


@pytest.mark.parametrize("threshold, overlap", [(0.8, 4000), (0.5, 3000)])
def test_large_audiences_produce_bounded_intermediate_rows_per_user(
    spark, steps, threshold, overlap
):
    """Audiences a and b exactly meet the similarity threshold; a and c are one shared user short."""
    size = 4500
    starts = {"a": 0, "b": size - overlap, "c": overlap - size - 1}
    rows = [
        {"document_id": document, "user_id": str(user)}
        for document, start in starts.items()
        for user in range(start, start + size)
    ]
    result_df = similar_audience_documents(make_facts_df(spark, rows), threshold)
    assert collect_tuples(result_df) == [("a", "b", overlap, threshold)]
    assert max(step.count() for step in steps) < 10 * len(rows)


def test_influence_uses_no_broadcast_joins(two_pairs, steps):
    result_df = sharing_influence(two_pairs, iterations=2)
    assert sum(
        score for (score,) in collect_tuples(result_df, "score")
    ) == pytest.approx(1)
    assert get_broadcast_join_keys(*steps, result_df) == set()
