"""Scores, segments, forecasts and recommendations from models trained on the fact table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from inktrail.models import abuse, anomalies, churn, forecast, recommendations, segments
from inktrail.plans import AS_OF
from inktrail.schemas import ACCOUNT_REVIEWS, EVENTS
from inktrail.sources.exports import read_export

# By default, an export's last two weeks of events and last ten days of verdicts are held out.
EVENT_CUTOFF = date(2024, 4, 17)
VERDICT_CUTOFF = date(2024, 5, 22)


def predict_user_churn(
    spark: SparkSession, data_dir: str, cutoff: date = EVENT_CUTOFF
) -> DataFrame:
    """Predict each recently active user's probability of being inactive for the next two weeks."""
    return churn.predict_user_churn(read_export(spark, data_dir, EVENTS), cutoff)


def classify_abusive_accounts(
    spark: SparkSession, data_dir: str, cutoff: date = VERDICT_CUTOFF
) -> DataFrame:
    """Score each account for spam or automation, using manual review verdicts as labels."""
    return abuse.classify_abusive_accounts(
        read_export(spark, data_dir, EVENTS),
        read_export(spark, data_dir, ACCOUNT_REVIEWS),
        cutoff,
    )


def segment_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by usage pattern."""
    return segments.segment_users(read_export(spark, data_dir, EVENTS))


def forecast_daily_active_users(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Forecast DAU for the next two weeks from trend and day-of-week seasonality."""
    return forecast.forecast_daily_active_users(
        read_export(spark, data_dir, EVENTS), as_of
    )


def recommend_documents(
    spark: SparkSession, data_dir: str, cutoff: date = EVENT_CUTOFF
) -> DataFrame:
    """Recommend ten documents per user, excluding those they have already interacted with."""
    return recommendations.recommend_documents(
        read_export(spark, data_dir, EVENTS), cutoff
    )


def score_unusual_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per user and day, to detect automation and logging errors."""
    return anomalies.score_unusual_user_days(read_export(spark, data_dir, EVENTS))
