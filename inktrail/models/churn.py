"""Churn prediction for recently active users."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.models.classifier import fit_probability_expr
from inktrail.operators.filters import before, user_activity
from inktrail.sources.scratch import materialize


def _features() -> list[Column]:
    count_cols = [
        "active_days",
        "recent_days",
        "all_days",
        "recent_events",
        "days_away",
        "days_known",
    ]
    return [*map(F.log1p, count_cols), F.col("all_days") / F.col("days_known")]


def predict_user_churn(
    events: DataFrame,
    cutoff: date,
    lookback_days: int = 30,
    horizon_days: int = 14,
    training_periods: int = 2,
) -> DataFrame:
    """Predict each recently active user's probability of no events in `horizon_days` from `cutoff`.

    Only events before the cutoff are read. The model is trained on `training_periods` earlier
    cutoffs, one horizon apart, whose outcomes are already known, giving at most that many labelled
    rows per user. A single aggregation computes every user's features as of each cutoff.
    """
    daily_activity = (
        user_activity(before(events, cutoff))
        .groupBy("user_id", "event_date")
        .agg(F.count("*").alias("n_events"))
        .withColumn("period", F.explode(F.lit(list(range(training_periods + 1)))))
    )
    age_days = F.datediff(F.lit(cutoff), "event_date") - F.col("period") * horizon_days
    in_lookback = age_days.between(1, lookback_days)
    churned = F.count_if(age_days.between(1 - horizon_days, 0)) == 0
    user_periods = materialize(
        daily_activity.groupBy("user_id", "period")
        .agg(
            F.count_if(in_lookback).alias("active_days"),
            F.count_if(age_days.between(1, horizon_days)).alias("recent_days"),
            F.count_if(age_days >= 1).alias("all_days"),
            F.sum(F.when(in_lookback, F.col("n_events"))).alias("recent_events"),
            F.min(F.when(age_days >= 1, age_days)).alias("days_away"),
            F.max(age_days).alias("days_known"),
            churned.cast("int").alias("churned"),
        )
        .filter(F.col("active_days") > 0)
    )
    probability = fit_probability_expr(
        user_periods.filter(F.col("period") > 0), _features(), "churned"
    )
    return user_periods.filter(F.col("period") == 0).select(
        "user_id", "active_days", probability.alias("churn_probability")
    )
