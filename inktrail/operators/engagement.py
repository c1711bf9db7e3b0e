"""Engagement metrics: rolling active users, retention, growth, usage patterns and spike analysis.

Events are first reduced to one row per user and day or week. Per-user partitions are then bounded
by the number of days or weeks, even for an account that produces a third of all events.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inktrail.functions import baselines
from inktrail.functions.counts import ACTIONS, action_counts
from inktrail.functions.times import date_sequence, week_start
from inktrail.operators.filters import filter_events, filter_recent_days, user_activity
from inktrail.operators.reports import count_daily_active_users, with_spike_flag

WEEK_DAYS = 7
MONTH_DAYS = 30


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU and stickiness for each day with activity.

    A user is counted once per window, by their latest visit in it. Each visit therefore covers the
    days until the next one. Visits with the same date and coverage are aggregated before exploding.
    """
    next_visit = F.lead("visit_date").over(
        Window.partitionBy("user_id").orderBy("visit_date")
    )
    days_covered = F.least(F.datediff(next_visit, "visit_date"), F.lit(MONTH_DAYS))
    visits = (
        user_activity(events)
        .select("user_id", F.col("event_date").alias("visit_date"))
        .distinct()
        .withColumn("reach", days_covered)
        .groupBy("visit_date", "reach")
        .agg(F.count("*").alias("n_users"))
    )
    age_days = F.datediff("event_date", "visit_date")
    windows = {"dau": 1, "wau": WEEK_DAYS, "mau": MONTH_DAYS}
    return (
        visits.withColumn(
            "event_date", F.explode(date_sequence("visit_date", F.col("reach")))
        )
        .groupBy("event_date")
        .agg(
            *[
                F.sum(F.when(age_days < n, F.col("n_users"))).alias(name)
                for name, n in windows.items()
            ]
        )
        .filter(F.col("dau").isNotNull())
        .withColumn("stickiness", F.col("dau") / F.col("mau"))
    )


def _active_weeks(events: DataFrame) -> DataFrame:
    week = week_start("event_date").alias("week_start")
    return user_activity(events).select("user_id", week).distinct()


def weekly_retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first active week."""
    offset = (F.datediff("week_start", "cohort_week") / WEEK_DAYS).cast("int")
    # The whole cohort is active in its first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        _active_weeks(events)
        .withColumn(
            "cohort_week", F.min("week_start").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", offset.alias("week_offset"))
        .agg(F.count("*").alias("active_users"))
        .select(
            "cohort_week",
            "week_offset",
            cohort_size.alias("cohort_size"),
            "active_users",
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def weekly_growth_accounting(events: DataFrame) -> DataFrame:
    """Count each week's new, retained and returned users, and churn since the previous week."""
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    gap_days = F.datediff("week_start", F.lag("week_start").over(user_window))
    active_state = (
        F.when(gap_days.isNull(), "new")
        .when(gap_days == WEEK_DAYS, "retained")
        .otherwise("returned")
    )
    next_week = F.date_add("week_start", WEEK_DAYS)
    is_active_next_week = F.lead("week_start").over(user_window).eqNullSafe(next_week)
    transitions = (
        _active_weeks(events)
        .withColumns({"state": active_state, "stays": is_active_next_week})
        .select(
            F.inline(
                F.array(
                    F.struct("week_start", "state"),
                    F.struct(
                        next_week.alias("week_start"),
                        F.when(~F.col("stays"), "lost").alias("state"),
                    ),
                )
            )
        )
    )
    state = F.col("state")
    return (
        transitions.groupBy("week_start")
        .agg(
            F.count_if(state != "lost").alias("active_users"),
            *[
                F.count_if(state == name).alias(f"{name}_users")
                for name in ("new", "retained", "returned", "lost")
            ],
        )
        .filter(F.col("active_users") > 0)
    )


def weekday_hour_activity(events: DataFrame) -> DataFrame:
    """Count events and users by weekday, UTC hour and type, with each group's share of its type."""
    type_total = F.sum("n_events").over(Window.partitionBy("event_type"))
    return (
        filter_events(events, not_null=["day_of_week", "event_ts"])
        .groupBy("day_of_week", F.hour("event_ts").alias("hour_of_day"), "event_type")
        .agg(
            F.count("*").alias("n_events"), F.countDistinct("user_id").alias("n_users")
        )
        .withColumn("type_share", F.col("n_events") / type_total)
    )


def user_activity_profile(events: DataFrame) -> DataFrame:
    """Summarize each user's active days, sessions, documents, actions and most used document."""
    dimensions = ["event_date", "session_id", "document_id"]
    count_cols = ["n_events", *ACTIONS]
    per_dimension = (
        filter_events(events, not_null=["user_id"])
        .withColumn("event_date", F.to_date("event_ts"))
        .groupingSets(
            [["user_id", dimension] for dimension in dimensions], "user_id", *dimensions
        )
        .agg(F.count("*").alias("n_events"), *action_counts())
    )
    # Each grouping set covers all of a user's events, so every event was counted once per set.
    totals = {
        name: F.call_function("div", F.sum(name), F.lit(len(dimensions)))
        for name in count_cols
    }
    document_order = F.when(
        F.col("document_id").isNotNull(), F.struct(-F.col("n_events"), "document_id")
    )
    return per_dimension.groupBy("user_id").agg(
        totals["n_events"].alias("n_events"),
        F.count("event_date").alias("active_days"),
        F.count("session_id").alias("n_sessions"),
        F.count("document_id").alias("n_documents"),
        *[totals[name].alias(name) for name in ACTIONS],
        F.min(document_order)["document_id"].alias("top_document_id"),
    )


def activity_rollup(events: DataFrame) -> DataFrame:
    """Count events and exact distinct users and documents by day, week and month.

    Counts are given per event type and overall. User and document ids are unpivoted into
    `member_id`. After repartitioning by entity, each one is deduplicated within its six rollup
    groups without another shuffle.
    """
    entity_keys = ["role", "member_id"]
    daily_counts = (
        filter_events(events, not_null=["event_ts"])
        .select(
            F.to_date("event_ts").alias("day"),
            "event_type",
            F.posexplode(F.array("user_id", "document_id")).alias(*entity_keys),
        )
        .groupBy(*entity_keys, "day", "event_type")
        .agg(F.count("*").alias("n_events"))
        .repartition(*entity_keys)
    )
    periods = {
        "day": F.col("day"),
        "week": week_start("day"),
        "month": F.trunc("day", "month"),
    }
    grains = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in periods.items()
    ]
    group_keys = ["grain", "period_start", "event_type"]
    is_user = F.col("role") == 0
    has_id = F.col("member_id").isNotNull()
    return (
        daily_counts.select("*", F.inline(F.array(*grains)))
        .withColumn("event_type", F.explode(F.array("event_type", F.lit(None))))
        .groupBy(*entity_keys, *group_keys)
        .agg(F.sum("n_events").alias("n_events"))
        .groupBy(group_keys)
        .agg(
            F.sum(F.when(is_user, F.col("n_events"))).alias("n_events"),
            F.count_if(is_user & has_id).alias("n_users"),
            F.count_if(~is_user & has_id).alias("n_documents"),
        )
    )


def explode_trailing_windows(daily: DataFrame, days: int) -> DataFrame:
    """Repeat each daily row, with its `age`, for every `event_date` whose window includes it."""
    return (
        daily.withColumnRenamed("event_date", "day")
        .select(
            "*", F.posexplode(date_sequence("day", days)).alias("age", "event_date")
        )
        .drop("day")
    )


def dau_spike_backtest(
    events: DataFrame, days: int = 30, sigmas: float = 2
) -> DataFrame:
    """Apply the spike rule to every historical day, using its trailing window as the baseline."""
    baseline = F.col("baseline")
    return (
        explode_trailing_windows(count_daily_active_users(events), days)
        .groupBy("event_date")
        .agg(
            F.max(F.when(F.col("age") == 0, F.col("dau"))).alias("dau"),
            baselines.compute_baseline("dau").alias("baseline"),
        )
        .filter(F.col("dau").isNotNull())
        .select(
            "event_date",
            "dau",
            baseline["size"].alias("baseline_days"),
            baselines.spike_threshold(baseline, sigmas).alias("spike_threshold"),
            baselines.is_spike("dau", baseline, sigmas).alias("is_spike"),
        )
    )


def explain_dau_spikes(
    events: DataFrame, as_of: date | None = None, days: int = 30, sigmas: float = 2
) -> DataFrame:
    """Return the user count, its non-spike average and the top document per spike day and type."""
    recent = user_activity(filter_recent_days(events, as_of, days))
    spike_flags = with_spike_flag(count_daily_active_users(recent), sigmas).select(
        "event_date", "is_spike"
    )
    # Safe to broadcast: one row per calendar day, regardless of event volume.
    broadcast_flags = F.broadcast(spike_flags)
    n_non_spike_days = spike_flags.agg(F.count_if(~F.col("is_spike"))).scalar()

    group_keys = ["event_date", "event_type"]
    non_spike_users = F.when(F.col("is_spike"), 0).otherwise(F.col("n_users"))
    by_type = (
        recent.groupBy(group_keys)
        .agg(F.countDistinct("user_id").alias("n_users"))
        .join(broadcast_flags, "event_date")
        .withColumn(
            "ordinary", F.sum(non_spike_users).over(Window.partitionBy("event_type"))
        )
        .filter("is_spike")
        .select(
            *group_keys,
            "n_users",
            (F.col("ordinary") / n_non_spike_days).alias("usual_users"),
        )
    )
    top_documents = (
        filter_events(recent, not_null=["document_id"])
        .join(broadcast_flags.filter("is_spike"), "event_date", "left_semi")
        .groupBy(*group_keys, "document_id")
        .agg(F.countDistinct("user_id").alias("audience"))
        .groupBy(group_keys)
        .agg(
            F.min_by("document_id", F.struct(-F.col("audience"), "document_id")).alias(
                "top_document_id"
            )
        )
    )
    return by_type.join(top_documents, group_keys, "left")
