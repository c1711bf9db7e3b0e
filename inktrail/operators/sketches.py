"""Approximate metrics from fixed-size mergeable sketches, for dashboards over very large logs."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.event_types import EDIT
from inktrail.functions.times import week_start
from inktrail.operators.engagement import (
    MONTH_DAYS,
    WEEK_DAYS,
    explode_trailing_windows,
)
from inktrail.operators.filters import filter_events, filter_recent_days, user_activity
from inktrail.operators.sessions import logged_sessions

# 2**14 registers take at most 16 kB and have a standard error of 0.8%.
LOG2_REGISTERS = 14
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch. Values are hashed first, as the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), LOG2_REGISTERS
    )


def approx_daily_active_users(
    events: DataFrame, as_of: date | None = None, days: int = 30
) -> DataFrame:
    """Count events and estimate distinct users and documents for each recent day."""
    return (
        user_activity(filter_recent_days(events, as_of, days))
        .groupBy("event_date")
        .agg(
            F.count("*").alias("n_events"),
            F.hll_sketch_estimate(_distinct_sketch("user_id")).alias("dau_estimate"),
            F.hll_sketch_estimate(_distinct_sketch("document_id")).alias(
                "documents_estimate"
            ),
        )
    )


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of user IDs for each day with activity."""
    sketch = _distinct_sketch("user_id").alias("user_sketch")
    return user_activity(events).groupBy("event_date").agg(sketch)


def approx_rolling_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate rolling WAU and MAU for each day with activity by merging daily sketches."""

    def estimate_active_users(days: int) -> Column:
        sketch_in_window = F.when(F.col("age") < days, F.col("user_sketch"))
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_in_window))

    return (
        explode_trailing_windows(sketches, MONTH_DAYS)
        .join(sketches.select("event_date"), "event_date", "left_semi")
        .groupBy("event_date")
        .agg(
            F.count("*").alias("days_merged"),
            estimate_active_users(WEEK_DAYS).alias("wau_estimate"),
            estimate_active_users(MONTH_DAYS).alias("mau_estimate"),
        )
    )


def approx_session_quantiles(events: DataFrame) -> DataFrame:
    """Estimate session duration percentiles by start week, with a rank error of at most 0.01%."""
    quantiles = F.percentile_approx(
        "session_duration_seconds", list(QUANTILES.values()), 10_000
    )
    return (
        logged_sessions(events)
        .groupBy(week_start("session_start_ts").alias("week_start"))
        .agg(
            F.count("*").alias("session_count"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def approx_heavy_documents(events: DataFrame, share: float = 0.001) -> DataFrame:
    """Find documents with at least `share` of all edits, in one pass without a shuffle by key.

    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total. It is
    sized to keep the error below `share` / 4, so no document below `share` / 2 is reported.
    """
    num_counters = math.ceil(16 / share)
    frequent_items = F.call_function(
        "approx_top_k",
        F.col("document_id"),
        F.lit(math.ceil(2 / share)),
        F.lit(num_counters),
    )
    return (
        filter_events(events, EDIT, ["document_id"])
        .agg(frequent_items.alias("frequent"), F.count("*").alias("total_edits"))
        .select(
            F.inline("frequent").alias("document_id", "edit_estimate"), "total_edits"
        )
        .filter(F.col("edit_estimate") >= 0.75 * share * F.col("total_edits"))
    )
