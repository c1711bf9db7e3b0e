"""Unsupervised anomaly detection on daily user activity."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.counts import ACTIONS, action_counts
from inktrail.operators.filters import user_activity
from inktrail.sources.scratch import materialize

SIGNALS = (
    "n_events",
    *ACTIONS,
    "n_documents",
    "active_hours",
    "night_events",
    "repeated_times",
)
NIGHT_ENDS_AT_HOUR = 6

# Added to every variance so that a near-constant signal cannot dominate the score.
_VARIANCE_FLOOR = 0.05


def _aggregate_user_days(events: DataFrame) -> DataFrame:
    hour = F.hour("event_ts")
    hour_bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1), hour))
    return (
        user_activity(events)
        .groupBy("user_id", "event_date")
        .agg(
            F.count("*").alias("n_events"),
            *action_counts(),
            F.countDistinct("document_id").alias("n_documents"),
            F.bit_count(hour_bitmask).cast("bigint").alias("active_hours"),
            F.count_if(hour < NIGHT_ENDS_AT_HOUR).alias("night_events"),
            (F.count("*") - F.countDistinct("event_ts")).alias("repeated_times"),
        )
    )


def _fit_gaussian(user_days: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Compute the means and covariance matrix of the log-transformed signals in a single pass."""
    log_signals = user_days.select([F.log1p(name).alias(name) for name in SIGNALS])
    products = [f"{a} * {b}" for a, b in combinations_with_replacement(SIGNALS, 2)]
    moments = log_signals.selectExpr(
        [f"nvl(avg({term}), 0)" for term in (*SIGNALS, *products)]
    ).first()
    means = np.array(moments[: len(SIGNALS)])
    upper = np.zeros((len(SIGNALS), len(SIGNALS)))
    upper[np.triu_indices_from(upper)] = moments[len(SIGNALS) :]
    return means, upper + np.triu(upper, 1).T - np.outer(means, means)


def _signal_anomaly_scores(means: np.ndarray, covariance: np.ndarray) -> Column:
    """Return each signal's squared deviation from the mean after ZCA whitening."""
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    whitening = (
        eigenvectors @ np.diag((eigenvalues + _VARIANCE_FLOOR) ** -0.5) @ eigenvectors.T
    )
    whitened_exprs = [
        " + ".join(f"{weight}D * log1p({name})" for weight, name in zip(row, SIGNALS))
        for row in whitening
    ]
    return F.array(
        *[
            (F.expr(expr) - mean) ** 2
            for expr, mean in zip(whitened_exprs, whitening @ means)
        ]
    )


def score_unusual_user_days(
    events: DataFrame, unusual_share: float = 0.01
) -> DataFrame:
    """Score each user's active days to detect automation and logging faults.

    `anomaly_score` is the Mahalanobis distance of the day's log counts from the overall mean, so it
    detects anomalies in both activity mix and volume. `main_signal` names the largest contributor,
    and `is_unusual` flags approximately the top `unusual_share` fraction of scores.
    """
    user_days = materialize(_aggregate_user_days(events))
    signal_scores = F.col("surprises")
    top_signal_index = F.array_position(signal_scores, F.array_max(signal_scores)).cast(
        "int"
    )
    scored = user_days.withColumn(
        "surprises", _signal_anomaly_scores(*_fit_gaussian(user_days))
    ).select(
        *user_days.columns,
        F.sqrt(F.aggregate(signal_scores, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "anomaly_score"
        ),
        F.element_at(F.lit(list(SIGNALS)), top_signal_index).alias("main_signal"),
    )
    threshold = scored.agg(
        F.percentile_approx("anomaly_score", 1 - unusual_share)
    ).scalar()
    return scored.withColumn("is_unusual", F.col("anomaly_score") > threshold)
