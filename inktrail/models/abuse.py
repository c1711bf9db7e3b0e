"""Spam and automation scoring, trained on manually reviewed accounts."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.counts import ACTIONS, action_counts, share_recipient
from inktrail.functions.times import seconds_between
from inktrail.models.classifier import fit_probability_expr
from inktrail.operators.filters import filter_events, user_activity
from inktrail.operators.ordered import with_running_values
from inktrail.sources.scratch import materialize

CLEAN_VERDICT = "ok"
ABUSE_VERDICTS = ("spam", "automation")

SHORT_GAP_SECONDS = 10
SESSION_GAP_SECONDS = 1800


def account_labels(reviews: DataFrame) -> DataFrame:
    """Return `training_label` per account: 1 if any dated, completed review found abuse, else 0."""
    verdict = F.col("verdict")
    return (
        reviews.filter(F.col("reviewed_at").isNotNull())
        .filter(verdict.isin(CLEAN_VERDICT, *ABUSE_VERDICTS))
        .groupBy("user_id")
        .agg(F.max((verdict != CLEAN_VERDICT).cast("int")).alias("training_label"))
    )


def _event_gap_stats(events: DataFrame) -> DataFrame:
    """Aggregate within-session event gaps per user. Short or regular gaps suggest automation."""
    order_cols = ["event_ts", "event_pk"]
    user_events = user_activity(events).select("user_id", *order_cols)
    gap, gap_count = F.col("pause"), F.col("count")
    return (
        with_running_values(
            user_events,
            ["user_id"],
            order_cols,
            previous={"previous_ts": F.col("event_ts")},
        )
        .withColumn("pause", seconds_between("previous_ts", "event_ts"))
        .filter(gap <= SESSION_GAP_SECONDS)
        .groupBy("user_id", "pause")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum(gap_count).alias("pauses"),
            F.sum(F.when(gap < SHORT_GAP_SECONDS, gap_count)).alias("quick_pauses"),
            (F.max(gap_count) - 1).alias("repeats_of_usual_pause"),
            (F.sum(gap_count * F.log1p(gap)) / F.sum(gap_count)).alias(
                "mean_log_pause"
            ),
        )
    )


def _activity_stats(events: DataFrame) -> DataFrame:
    return (
        filter_events(events, not_null=["user_id"])
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_events"),
            *action_counts(),
            F.countDistinct(share_recipient()).alias("recipients"),
        )
        .join(_event_gap_stats(events), "user_id", "left")
        .fillna(0)
    )


def _features() -> list[Column]:
    """Return features for activity volume, action mix, sharing fan-out and event timing."""

    def smoothed_ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / (F.col(denominator) + 1)

    return [
        F.log1p("n_events"),
        1 / F.col("n_events"),
        *[smoothed_ratio(action, "n_events") for action in ACTIONS],
        F.log1p(smoothed_ratio("recipients", "edits")),
        smoothed_ratio("quick_pauses", "pauses"),
        smoothed_ratio("repeats_of_usual_pause", "pauses"),
        F.col("mean_log_pause"),
        (F.col("pauses") == 0).cast("int"),
    ]


def classify_abusive_accounts(
    events: DataFrame, reviews: DataFrame, cutoff: date
) -> DataFrame:
    """Compute an `abuse_score` for every user with events, training on reviews before `cutoff`."""
    labels = account_labels(
        reviews.filter(F.col("reviewed_at") < F.lit(cutoff).cast("timestamp"))
    )
    accounts = materialize(_activity_stats(events).join(labels, "user_id", "left"))
    examples = accounts.filter(F.col("training_label").isNotNull())
    score = fit_probability_expr(examples, _features(), "training_label")
    return accounts.select("user_id", "training_label", score.alias("abuse_score"))
