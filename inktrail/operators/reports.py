"""Standard reports and anomaly checks over the fact table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.event_types import EDIT, SHARE
from inktrail.functions import baselines
from inktrail.functions.counts import count_event_type, when_event_type
from inktrail.operators.filters import filter_events, filter_recent_days, user_activity
from inktrail.operators.sessions import logged_sessions


def count_daily_active_users(events: DataFrame) -> DataFrame:
    """Return the exact distinct user count, `dau`, for each day with activity."""
    return (
        user_activity(events)
        .groupBy("event_date")
        .agg(F.countDistinct("user_id").alias("dau"))
    )


def with_baseline(daily_counts: DataFrame) -> DataFrame:
    """Add the `baseline` of `dau` over all input days, including the current row.

    There is only one small row per calendar day, so the rows are collected in the same aggregation
    to avoid scanning the underlying events twice.
    """
    daily_rows = F.collect_list(F.struct("*")).alias("days")
    summary = daily_counts.agg(
        daily_rows, baselines.compute_baseline("dau").alias("baseline")
    )
    return summary.select(F.inline("days"), "baseline")


def with_spike_flag(daily_counts: DataFrame, sigmas: float = 2) -> DataFrame:
    """Add `is_spike`: whether `dau` is over `sigmas` standard deviations above the mean of all days."""
    is_spike = baselines.is_spike("dau", F.col("baseline"), sigmas)
    return with_baseline(daily_counts).withColumn("is_spike", is_spike).drop("baseline")


def daily_active_users(
    events: DataFrame, as_of: date | None = None, days: int = 30
) -> DataFrame:
    """Count distinct users per day over the last `days` days, ordered by date."""
    return count_daily_active_users(filter_recent_days(events, as_of, days)).orderBy(
        "event_date"
    )


def dau_stats(
    events: DataFrame, as_of: date | None = None, days: int = 30
) -> DataFrame:
    """Return one row with the recent active day count and the mean and standard deviation of DAU."""
    daily_counts = count_daily_active_users(filter_recent_days(events, as_of, days))
    baseline = F.col("baseline")
    return daily_counts.agg(baselines.compute_baseline("dau").alias("baseline")).select(
        baseline["size"].alias("active_days"),
        baselines.mean(baseline).alias("mean_dau"),
        baselines.baseline_stddev(baseline).alias("stddev_dau"),
    )


def dau_spikes(
    events: DataFrame, as_of: date | None = None, days: int = 30, sigmas: float = 2
) -> DataFrame:
    """Return recent days with DAU over `sigmas` standard deviations above the mean, in date order."""
    baseline = F.col("baseline")
    return (
        with_baseline(count_daily_active_users(filter_recent_days(events, as_of, days)))
        .filter(baselines.is_spike("dau", baseline, sigmas))
        .select(
            "event_date",
            "dau",
            baselines.mean(baseline).alias("mean_dau"),
            baselines.baseline_stddev(baseline).alias("stddev_dau"),
            baselines.spike_threshold(baseline, sigmas).alias("spike_threshold"),
        )
        .orderBy("event_date")
    )


def daily_overview(
    events: DataFrame, as_of: date | None = None, days: int = 30
) -> DataFrame:
    """Return user, edit and share counts and a spike flag for each recent day, ordered by date."""
    daily_counts = (
        user_activity(filter_recent_days(events, as_of, days))
        .groupBy("event_date")
        .agg(
            F.countDistinct("user_id").alias("dau"),
            count_event_type(EDIT).alias("edit_events"),
            count_event_type(SHARE).alias("share_events"),
        )
    )
    return with_spike_flag(daily_counts).orderBy("event_date")


def avg_session_duration(events: DataFrame) -> DataFrame:
    """Return each user's average session duration and session count, longest average first."""
    return (
        logged_sessions(events)
        .groupBy("user_id")
        .agg(
            F.avg("session_duration_seconds").alias("avg_session_duration_seconds"),
            F.count("*").alias("session_count"),
        )
        .orderBy(F.desc("avg_session_duration_seconds"), "user_id")
    )


def count_edits_per_document(events: DataFrame) -> DataFrame:
    """Count the edit events for each edited document."""
    edits = filter_events(events, EDIT, ["document_id"])
    return edits.groupBy("document_id").agg(F.count("*").alias("edit_events"))


def select_top_edited(edit_counts: DataFrame, k: int) -> DataFrame:
    """Return the top `k` documents by `edit_events`, breaking ties by smallest id."""
    return edit_counts.orderBy(F.desc("edit_events"), "document_id").limit(k)


def top_edited_documents(events: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` documents with the most edit events, most edited first."""
    return select_top_edited(count_edits_per_document(events), k)


def shared_documents_per_user(events: DataFrame) -> DataFrame:
    """Count each sender's distinct shared documents and share events, most documents first."""
    return (
        filter_events(events, SHARE, ["user_id", "document_id"])
        .groupBy("user_id")
        .agg(
            F.countDistinct("document_id").alias("distinct_documents_shared"),
            F.count("*").alias("total_share_events"),
        )
        .orderBy(F.desc("distinct_documents_shared"), "user_id")
    )


def count_shares_and_edits(events: DataFrame, key: str) -> DataFrame:
    """Return share and edit counts and the first share timestamp per user or document."""
    return (
        events.filter(F.col("event_type").isin(SHARE, EDIT) & F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            count_event_type(SHARE).alias("share_events"),
            count_event_type(EDIT).alias("edit_events"),
            F.min(when_event_type(SHARE, "event_ts")).alias("first_shared_ts"),
        )
    )


def shared_never_edited(events: DataFrame) -> DataFrame:
    """Return documents that were shared but never edited: a sign of spam, automation or lost logs."""
    unedited = count_shares_and_edits(events, "document_id").filter(
        F.col("edit_events") == 0
    )
    return unedited.select("document_id").orderBy("document_id")


def sharers_without_edits(events: DataFrame, min_shares: int = 5) -> DataFrame:
    """Return users with at least `min_shares` shares and no edits, most shares first."""
    return (
        count_shares_and_edits(events, "user_id")
        .filter((F.col("share_events") >= min_shares) & (F.col("edit_events") == 0))
        .select("user_id", "share_events", "edit_events")
        .orderBy(F.desc("share_events"), "user_id")
    )
