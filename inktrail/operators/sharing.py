"""Analytics for document shares and subsequent recipient activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.event_types import EDIT, SHARE
from inktrail.functions.counts import when_event_type, share_recipient
from inktrail.functions.times import (
    MICROS_PER_SECOND,
    seconds_between,
    time_bucket_start,
)
from inktrail.operators.filters import filter_events
from inktrail.operators.keyed import join_lookup
from inktrail.operators.ordered import with_running_values
from inktrail.sources.scratch import materialize


def filter_shares_with_recipient(events: DataFrame) -> DataFrame:
    """Keep the share events that have a non-empty recipient."""
    return filter_events(events, SHARE).filter(F.col("shared_with_user_id") != "")


def share_response_time(events: DataFrame) -> DataFrame:
    """For each share, return the type and delay of the recipient's next action on the document.

    Shares and actions are merged into one timeline per document and user, sorted in reverse
    chronological order. The last action preceding a share in that order is its response. Timelines
    without a share are filtered out before sorting.
    """
    is_action = F.col("role") == 1
    entries = materialize(
        filter_events(events, not_null=["document_id", "event_ts"])
        .select(
            "*",
            F.posexplode(F.array(share_recipient(), "user_id")).alias("role", "person"),
        )
        .filter(F.col("person").isNotNull())
        .select(
            "document_id",
            "person",
            "role",
            (-F.unix_micros("event_ts")).alias("time_left"),
            F.bitwise_not("event_pk").alias("keys_left"),
            F.when(~is_action, F.struct("event_id", "event_ts")).alias("share"),
            F.when(is_action, F.struct("event_type", "event_ts")).alias("action"),
        )
    )
    keys = ["document_id", "person"]
    timeline = with_running_values(
        join_lookup(
            entries,
            entries.filter(~is_action).select(keys).distinct(),
            keys,
            "left_semi",
        ),
        keys,
        ["time_left", "role", "keys_left"],
        previous={"response": F.col("action")},
    )
    return timeline.filter(~is_action).select(
        "share.event_id",
        "document_id",
        F.col("person").alias("shared_with_user_id"),
        F.col("response.event_type").alias("response_type"),
        seconds_between("share.event_ts", "response.event_ts").alias("wait_seconds"),
    )


def inactive_share_recipients(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return share recipients who have no activity and are therefore missing from the user table."""
    known_users = users.select("user_id").union(events.select("user_id")).distinct()
    return (
        filter_shares_with_recipient(events)
        .groupBy("shared_with_user_id")
        .agg(
            F.count("*").alias("share_events"),
            F.countDistinct("user_id").alias("n_senders"),
            F.countDistinct("document_id").alias("n_documents"),
            F.min("event_ts").alias("first_shared_ts"),
        )
        .join(
            known_users.toDF("shared_with_user_id"), "shared_with_user_id", "left_anti"
        )
    )


def share_bursts(
    events: DataFrame,
    length: str = "10 minutes",
    slide: str = "5 minutes",
    min_shares: int = 5,
) -> DataFrame:
    """Find sliding windows in which a user shared at least `min_shares` times. Supports streaming."""
    return (
        filter_events(events, SHARE, ["user_id", "event_ts"])
        .groupBy("user_id", F.window("event_ts", length, slide))
        .agg(F.count("*").alias("share_events"))
        .filter(F.col("share_events") >= min_shares)
        .select("user_id", F.col("window.start").alias("window_start"), "share_events")
    )


def get_document_contacts(events: DataFrame) -> DataFrame:
    """Return timestamped shares and edits, with `person` set to the share recipient or the editor."""
    person = F.coalesce(
        when_event_type(SHARE, "shared_with_user_id"), when_event_type(EDIT, "user_id")
    )
    return (
        filter_events(events, not_null=["document_id", "event_ts"])
        .select(
            "event_id", "event_type", "event_ts", "document_id", person.alias("person")
        )
        .filter(F.col("person").isNotNull())
        .withColumn("event_date", F.to_date("event_ts"))
    )


def match_shares_to_edits(
    share_contacts: DataFrame, edit_contacts: DataFrame, within_seconds: int
) -> DataFrame:
    """Join each share to the recipient's edits of that document in the next `within_seconds`.

    The join key includes a time bucket, so a share is compared with only two buckets of edits
    instead of the whole history of a busy account and document.
    """
    bucket_micros = within_seconds * MICROS_PER_SECOND
    bucket = time_bucket_start("event_ts", within_seconds)
    shares = filter_events(share_contacts, SHARE).withColumn(
        "cell", F.explode(F.array(bucket, bucket + bucket_micros))
    )
    edits = filter_events(edit_contacts, EDIT).withColumn("cell", bucket)
    return (
        shares.alias("share")
        .join(edits.alias("edit"), ["document_id", "person", "cell"])
        .filter(
            (F.unix_micros("edit.event_ts") - F.unix_micros("share.event_ts")).between(
                0, bucket_micros
            )
        )
        .select(
            F.col("share.event_id").alias("share_event_id"),
            F.col("edit.event_id").alias("edit_event_id"),
            "document_id",
            seconds_between("share.event_ts", "edit.event_ts").alias("wait_seconds"),
        )
    )
