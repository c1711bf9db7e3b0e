"""Session analytics for client-logged sessions and sessions inferred from inactivity gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inktrail.event_types import LOGIN
from inktrail.functions import payloads
from inktrail.functions.times import (
    MICROS_PER_SECOND,
    seconds_between,
    time_bucket_start,
)
from inktrail.operators.facts import with_payload
from inktrail.operators.filters import filter_events
from inktrail.operators.keyed import join_lookup
from inktrail.operators.ordered import with_running_values
from inktrail.sources.scratch import materialize

SESSION_KEY = ["user_id", "session_id"]
UNKNOWN_DEVICE = "unknown"


def _session_events(events: DataFrame) -> DataFrame:
    return filter_events(events, not_null=[*SESSION_KEY, "event_ts"])


def _login_events(events: DataFrame) -> DataFrame:
    return filter_events(events, LOGIN, ["user_id", "event_ts"])


def logged_sessions(events: DataFrame) -> DataFrame:
    """Return the start, end, duration and event count of each (user, session id).

    Durations are in whole seconds. Logged sessions are never split.
    """
    start, end = F.min("event_ts"), F.max("event_ts")
    return (
        _session_events(events)
        .groupBy(SESSION_KEY)
        .agg(
            start.alias("session_start_ts"),
            end.alias("session_end_ts"),
            seconds_between(start, end).alias("session_duration_seconds"),
            F.count("*").alias("n_events"),
        )
    )


def _sessionize_by_gap(
    df: DataFrame, pause_seconds: int, distinct_col: str
) -> DataFrame:
    """Split each user's events into sessions at inactivity gaps longer than `pause_seconds`.

    Each session has `first_ts`, `last_ts`, `n_events`, and `n_distinct` values of `distinct_col`.
    Such a gap cannot fit inside a time bucket of `pause_seconds`, so the window needs only one row
    per user and bucket. The time range then bounds partition size, even for the busiest account.
    """
    bounds = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    bucket = time_bucket_start("event_ts", pause_seconds).alias("cell")
    partial_aggregates = df.groupBy("user_id", bucket, distinct_col).agg(
        F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"),
        F.count("*").alias("n_events"),
    )
    user_window = Window.partitionBy("user_id").orderBy("cell")
    gap_micros = F.unix_micros("first_ts") - F.unix_micros(
        F.lag("last_ts").over(user_window)
    )
    bucket_sessions = (
        partial_aggregates.groupBy("user_id", "cell")
        .agg(*bounds)
        .withColumn("after_pause", gap_micros > pause_seconds * MICROS_PER_SECOND)
        .select(
            "user_id", "cell", F.count_if("after_pause").over(user_window).alias("run")
        )
    )
    return (
        join_lookup(partial_aggregates, bucket_sessions, ["user_id", "cell"])
        .groupBy("user_id", "run")
        .agg(
            *bounds,
            F.sum("n_events").alias("n_events"),
            F.countDistinct(distinct_col).alias("n_distinct"),
        )
    )


def gap_sessions(events: DataFrame, pause_seconds: int = 1800) -> DataFrame:
    """Infer sessions from inactivity gaps, which also handles missing and reused session ids."""
    valid_events = filter_events(events, not_null=["user_id", "event_ts"])
    return _sessionize_by_gap(valid_events, pause_seconds, "session_id").select(
        "user_id",
        F.col("first_ts").alias("session_start_ts"),
        F.col("last_ts").alias("session_end_ts"),
        "n_events",
        F.col("n_distinct").alias("logged_sessions"),
    )


def failed_login_bursts(
    events: DataFrame, pause_seconds: int = 300, min_failures: int = 5
) -> DataFrame:
    """Find bursts of failed logins per account, with the number of distinct source IP addresses."""
    payload = F.col("payload")
    candidates = _login_events(events).filter(F.col("raw_json").contains("false"))
    failures = materialize(
        with_payload(candidates, ["success", "ip"])
        .filter(payloads.is_false_at(payload, "success"))
        .select(
            "user_id", "event_ts", payloads.extract_string(payload, "ip").alias("ip")
        )
    )
    return (
        _sessionize_by_gap(failures, pause_seconds, "ip")
        .filter(F.col("n_events") >= min_failures)
        .select(
            "user_id",
            "first_ts",
            "last_ts",
            F.col("n_events").alias("failures"),
            F.col("n_distinct").alias("n_addresses"),
        )
    )


def session_event_transitions(events: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities between consecutive event types in a session."""
    order_by = ["event_ts", "event_pk"]
    transitions = with_running_values(
        _session_events(events).select(
            *SESSION_KEY, *order_by, F.col("event_type").alias("to_type")
        ),
        SESSION_KEY,
        order_by,
        previous={"from_type": F.col("to_type")},
    )
    total_outgoing = F.sum("n_transitions").over(Window.partitionBy("from_type"))
    return (
        transitions.filter(F.col("from_type").isNotNull())
        .groupBy("from_type", "to_type")
        .agg(F.count("*").alias("n_transitions"))
        .withColumn("probability", F.col("n_transitions") / total_outgoing)
    )


def peak_concurrent_sessions(events: DataFrame) -> DataFrame:
    """Return each day's peak concurrency, measured at session starts, and when it first occurred.

    Session bounds are inclusive, so a session closes one microsecond after its last event.
    """
    start_delta = F.struct(
        F.unix_micros("session_start_ts").alias("micros"), F.lit(1).alias("change")
    )
    end_delta = F.struct(
        (F.unix_micros("session_end_ts") + 1).alias("micros"), F.lit(-1).alias("change")
    )
    deltas = (
        logged_sessions(events)
        .select(F.inline(F.array(start_delta, end_delta)))
        .groupBy("micros")
        .agg(
            F.count_if(F.col("change") > 0).alias("starts"),
            F.sum("change").alias("net_change"),
        )
        .withColumn("timeline", F.lit(0))
    )
    concurrency = with_running_values(
        deltas, ["timeline"], ["micros"], {"n_open": F.col("net_change")}
    )
    timestamp = F.timestamp_micros("micros")
    return (
        concurrency.filter(F.col("starts") > 0)
        .groupBy(F.to_date(timestamp).alias("event_date"))
        .agg(
            F.sum("starts").alias("sessions_started"),
            F.max("n_open").alias("peak_open"),
            F.max_by(timestamp, F.struct("n_open", -F.col("micros"))).alias("peak_ts"),
        )
    )


def session_duration_by_device(events: DataFrame) -> DataFrame:
    """Return session counts and average duration per device.

    The device comes from the user's latest login as of the session start.
    """
    device = F.lower(payloads.extract_string(F.col("payload"), "device"))
    logins = with_payload(_login_events(events), ["device"]).select(
        "user_id",
        "event_ts",
        F.lit(False).alias("is_session"),
        F.col("event_pk").alias("tie_break"),
        device.alias("login_device"),
    )
    sessions = logged_sessions(events).select(
        "user_id",
        F.col("session_start_ts").alias("event_ts"),
        F.lit(True).alias("is_session"),
        F.xxhash64("session_id").alias("tie_break"),
        "session_duration_seconds",
    )
    timeline = with_running_values(
        logins.unionByName(sessions, allowMissingColumns=True),
        ["user_id"],
        ["event_ts", "is_session", "tie_break"],
        previous={"last_device": F.col("login_device")},
    )
    return (
        timeline.filter("is_session")
        .groupBy(F.coalesce("last_device", F.lit(UNKNOWN_DEVICE)).alias("device"))
        .agg(
            F.count("*").alias("session_count"),
            F.countDistinct("user_id").alias("n_users"),
            F.avg("session_duration_seconds").alias("avg_session_duration_seconds"),
        )
    )
