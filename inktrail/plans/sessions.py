"""Session and login queries."""

from pyspark.sql import DataFrame, SparkSession

from inktrail.operators import sessions, sketches
from inktrail.schemas import EVENTS
from inktrail.sources.exports import read_export


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged session with its start time, end time and duration."""
    return sessions.logged_sessions(read_export(spark, data_dir, EVENTS)).drop(
        "n_events"
    )


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events, starting a new session after more than 30 minutes of inactivity."""
    return sessions.gap_sessions(read_export(spark, data_dir, EVENTS))


def session_event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between consecutive event types within a session."""
    return sessions.session_event_transitions(read_export(spark, data_dir, EVENTS))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent sessions per day, for capacity planning."""
    return sessions.peak_concurrent_sessions(read_export(spark, data_dir, EVENTS))


def session_duration_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session durations across devices."""
    return sessions.session_duration_by_device(read_export(spark, data_dir, EVENTS))


def failed_login_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts of five or more failed logins on one account, a sign of automation."""
    return sessions.failed_login_bursts(read_export(spark, data_dir, EVENTS))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly session duration percentiles, which clock skew affects less than the mean."""
    return sketches.approx_session_quantiles(read_export(spark, data_dir, EVENTS))
