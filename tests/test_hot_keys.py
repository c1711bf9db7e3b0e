"""Tests that core operators return exact results and distribute work under data skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from inktrail.operators import ordered
from inktrail.operators.keyed import join_lookup, top_k_per_key
from inktrail.plans import sharing
from inktrail.session import temporary_settings
from tests.helpers import final_plan, collect_tuples

N_ROWS = 30_000

# Make Spark plan a few kilobytes of data as if it were a large table.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def skewed(spark):
    """Half the rows share one key and time; `mark` is sparse enough to be null in entire slices."""
    row_id = F.col("id")
    return spark.range(N_ROWS, numPartitions=8).select(
        "id",
        F.lit(0).alias("everything"),
        F.when(row_id % 2 == 0, "hot")
        .otherwise((row_id % 301).cast("string"))
        .alias("key"),
        F.when(row_id % 2 == 0, 0).otherwise(F.hash(row_id) % 50).alias("time"),
        (row_id % 13 - 6).alias("amount"),
        F.when(row_id % 1999 < 2, row_id).alias("mark"),
    )


@pytest.mark.parametrize("keys", [["key"], ["everything"], ["key", "amount"]])
def test_sliced_running_values_match_standard_window(skewed, keys):
    window = Window.partitionBy(*keys).orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "id", F.sum("amount").over(window), F.last("mark", True).over(preceding_window)
    )
    sliced_df = ordered.with_running_values(
        skewed,
        keys,
        ["time", "id"],
        {"total": F.col("amount")},
        {"last_mark": F.col("mark")},
    )
    assert sorted(collect_tuples(sliced_df, "id", "total", "last_mark")) == sorted(
        collect_tuples(expected_df)
    )


def test_hot_key_is_split_across_slices_despite_identical_timestamps(skewed):
    slice_sizes_df = (
        ordered.with_slices(skewed, ["key"], ["time", "id"])
        .groupBy("key", "_slice")
        .count()
    )
    assert max(size for _, _, size in collect_tuples(slice_sizes_df)) < N_ROWS / 6


def test_slice_search_uses_whole_stage_codegen_with_many_partitions(spark, exports):
    """Without whole-stage codegen, every row would carry its own copy of the slice boundaries."""
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "30000"}):
        plan = final_plan(sharing.share_response_time(spark, exports["sf0.001"]))
    search_projections = [
        line for line in plan.splitlines() if "Project" in line and "_cuts" in line
    ]
    assert search_projections and all("*(" in line for line in search_projections)


def test_lookup_join_splits_skewed_partition_between_aggregations(spark, skewed):
    with temporary_settings(spark, LARGE_TABLE_SETTINGS):
        min_ids_df = skewed.groupBy("key").agg(F.min("id").alias("lowest"))
        joined_df = join_lookup(skewed, min_ids_df, ["key"])
        counts_df = joined_df.groupBy("key").agg(
            F.count_if(F.col("id") > F.col("lowest"))
        )
        assert "skew=true" in final_plan(counts_df)
        assert dict(collect_tuples(counts_df))["hot"] == N_ROWS / 2 - 1


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    top_k_df = top_k_per_key(skewed, ["key"], [F.desc("id")], 2, "position")
    assert "row_number(), 2, Partial" in final_plan(top_k_df)
    hot_key_rows = collect_tuples(
        top_k_df.filter(F.col("key") == "hot"), "position", "id"
    )
    assert sorted(hot_key_rows) == [(1, N_ROWS - 2), (2, N_ROWS - 4)]
