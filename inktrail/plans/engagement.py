"""Exact and approximate engagement metrics over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.jobs import changes, refresh, summaries
from inktrail.operators import engagement, sketches
from inktrail.plans import AS_OF
from inktrail.schemas import (
    ACTIVITY_ROLLUP,
    DAILY_USER_SKETCHES,
    DAILY_USERS,
    EVENTS,
    RAW_EVENTS,
)
from inktrail.sources.exports import read_export, create_scratch_store


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, weekly and monthly active users, along with stickiness."""
    return engagement.rolling_active_users(read_export(spark, data_dir, EVENTS))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in each weekly cohort who are active in later weeks."""
    return engagement.weekly_retention_cohorts(read_export(spark, data_dir, EVENTS))


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and churned users per week."""
    return engagement.weekly_growth_accounting(read_export(spark, data_dir, EVENTS))


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by weekday, hour and event type."""
    return engagement.weekday_hour_activity(read_export(spark, data_dir, EVENTS))


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of engagement metrics per user."""
    return engagement.user_activity_profile(read_export(spark, data_dir, EVENTS))


def dau_spike_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the DAU spike rule over the full history."""
    return engagement.dau_spike_backtest(read_export(spark, data_dir, EVENTS))


def explain_dau_spikes(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Find event types with above-baseline users on each spike day, and the document involved."""
    return engagement.explain_dau_spikes(read_export(spark, data_dir, EVENTS), as_of)


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard rollup of event, user and document counts by day, week and month."""
    store = create_scratch_store(spark, data_dir, EVENTS)
    summaries.publish_activity_rollup(store)
    return store.read(ACTIVITY_ROLLUP)


def restate_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the audit rows into the fact table and return the days whose stored DAU changes."""
    store = create_scratch_store(spark, data_dir, EVENTS)
    summaries.restate_daily_users(store)
    with store.transaction() as transaction:
        refresh.append_facts(transaction, read_export(spark, data_dir, RAW_EVENTS))
    summaries.restate_daily_users(store)
    return (
        changes.with_previous_version(transaction.before, store.snapshot(), DAILY_USERS)
        .select(
            "event_date",
            F.coalesce("previous.dau", F.lit(0)).alias("dau_before"),
            F.col("dau").alias("dau_after"),
        )
        .filter(F.col("dau_before") != F.col("dau_after"))
    )


def approx_daily_active_users(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate daily active users and documents for the last 30 days using sketches."""
    return sketches.approx_daily_active_users(
        read_export(spark, data_dir, EVENTS), as_of
    )


def approx_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one user sketch per day and estimate WAU and MAU from the stored sketches."""
    store = create_scratch_store(spark, data_dir, EVENTS)
    summaries.update_user_sketches(store)
    return sketches.approx_rolling_active_users(store.read(DAILY_USER_SKETCHES))
