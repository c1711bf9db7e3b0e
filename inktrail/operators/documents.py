"""Document usage metrics: activity, rankings, funnel, growth and concurrent editing."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.event_types import COMMENT, CREATE, EDIT, SHARE
from inktrail.functions.counts import count_event_type, when_event_type, share_recipient
from inktrail.functions.times import MICROS_PER_SECOND, time_bucket_start, week_start
from inktrail.operators.filters import filter_events
from inktrail.operators.keyed import join_lookup, top_k_per_key
from inktrail.operators.ordered import with_running_values

FUNNEL_STAGES = {
    "n_created": CREATE,
    "n_edited": EDIT,
    "n_shared": SHARE,
    "n_commented": COMMENT,
}


def with_event_counts(documents: DataFrame, events: DataFrame) -> DataFrame:
    """Add `n_events`, the number of fact rows for each document."""
    counts = events.groupBy("document_id").agg(F.count("*").alias("n_events"))
    return documents.join(counts, "document_id", "left").fillna(0, "n_events")


def document_activity_profile(documents: DataFrame, events: DataFrame) -> DataFrame:
    """Return one activity row per stored document, including those with no events."""
    counts = {
        "edits": count_event_type(EDIT),
        "comments": count_event_type(COMMENT),
        "shares": count_event_type(SHARE),
        "n_editors": F.countDistinct(when_event_type(EDIT, "user_id")),
        "n_recipients": F.countDistinct(share_recipient()),
    }
    activity = (
        filter_events(events, not_null=["document_id"])
        .filter(F.col("event_type").isin(EDIT, COMMENT, SHARE))
        .groupBy("document_id")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.sum(when_event_type(EDIT, "edit_chars_delta")).alias("net_chars"),
            F.max(when_event_type(EDIT, "event_ts")).alias("last_edit_ts"),
        )
    )
    metadata = documents.select("document_id", "title", "owner_user_id")
    return metadata.join(activity, "document_id", "left").fillna(0, list(counts))


def weekly_top_edited_documents(
    events: DataFrame, documents: DataFrame, k: int = 10
) -> DataFrame:
    """Return each week's `k` most edited documents, with titles and previous-week edit counts."""
    week = week_start("event_ts")
    weekly_edits = (
        filter_events(events, EDIT, ["document_id", "event_ts"])
        .select(
            "document_id",
            F.posexplode(F.array(week, F.date_add(week, 7))).alias(
                "weeks_ago", "week_start"
            ),
        )
        .groupBy("week_start", "document_id")
        .agg(
            F.count_if(F.col("weeks_ago") == 0).alias("edit_events"),
            F.count_if(F.col("weeks_ago") == 1).alias("previous_edit_events"),
        )
        .filter(F.col("edit_events") > 0)
    )
    order_by = [F.desc("edit_events"), "document_id"]
    top_documents = top_k_per_key(
        weekly_edits, ["week_start"], order_by, k, "edit_rank"
    )
    return top_documents.join(documents, "document_id", "left").select(
        "week_start",
        "edit_rank",
        "document_id",
        "title",
        "edit_events",
        "previous_edit_events",
    )


def document_funnel(events: DataFrame) -> DataFrame:
    """Count the documents created each week, then edited, then shared, then commented on."""
    valid_events = filter_events(events, not_null=["document_id", "event_ts"])
    reached_ts = F.min("event_ts").alias("reached_ts")
    entry_type, *later_types = FUNNEL_STAGES.values()

    first_stage = (
        filter_events(valid_events, entry_type).groupBy("document_id").agg(reached_ts)
    )
    stages = [first_stage.withColumn("week_start", week_start("reached_ts"))]
    for event_type in later_types:
        stage_events = filter_events(valid_events, event_type).select(
            "document_id", "event_ts"
        )
        stages.append(
            join_lookup(stage_events, stages[-1], ["document_id"])
            .filter(F.col("event_ts") >= F.col("reached_ts"))
            .groupBy("document_id", "week_start")
            .agg(reached_ts)
        )

    labelled = [
        stage.withColumn("stage", F.lit(name))
        for name, stage in zip(FUNNEL_STAGES, stages)
    ]
    return (
        reduce(DataFrame.unionByName, labelled)
        .groupBy("week_start")
        .agg(
            *[
                F.count(F.when(F.col("stage") == name, F.col("reached_ts"))).alias(name)
                for name in FUNNEL_STAGES
            ]
        )
    )


def document_size_history(events: DataFrame) -> DataFrame:
    """Number each document's edits in time order, with a running total of net characters."""
    required_cols = ["document_id", "event_ts", "edit_chars_delta"]
    history = with_running_values(
        filter_events(events, EDIT, required_cols).select(
            "event_id", "event_pk", *required_cols
        ),
        ["document_id"],
        ["event_ts", "event_pk"],
        totals={"edit_no": F.lit(1), "net_chars": F.col("edit_chars_delta")},
    )
    return history.select(
        "event_id",
        "document_id",
        "event_ts",
        "edit_no",
        "edit_chars_delta",
        "net_chars",
    )


def edit_collisions(events: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Find documents with edits made at most `within_seconds` after another user's edit.

    To avoid a pairwise self-join, edits are grouped into time buckets of that width. Per bucket, a
    user has two intervals: from their first edit to the bucket's end, and from the next bucket's
    start until `within_seconds` after their last edit. Intervals of the same kind are nested, so
    the two longest always include the longest from a different user, if there is one.
    """
    bucket_micros = within_seconds * MICROS_PER_SECOND
    bucket_keys = ["document_id", "cell"]
    bucket_start = F.col("cell")
    edits = filter_events(events, EDIT, ["document_id", "user_id", "event_ts"]).select(
        "document_id",
        "user_id",
        F.unix_micros("event_ts").alias("micros"),
        time_bucket_start("event_ts", within_seconds).alias("cell"),
    )
    intervals = (
        edits.groupBy(*bucket_keys, "user_id")
        .agg(
            F.min("micros").alias("since"),
            (F.max("micros") + bucket_micros).alias("until"),
        )
        .withColumn("cells_later", F.explode(F.lit([0, 1])))
        .withColumn(
            "cell",
            bucket_start + F.col("cells_later") * F.lit(bucket_micros).cast("bigint"),
        )
    )
    duration = F.least("until", bucket_start + bucket_micros) - F.greatest(
        "since", bucket_start
    )
    longest = top_k_per_key(
        intervals, [*bucket_keys, "cells_later"], [duration.desc()], 2, "position"
    )
    join_conditions = [
        *[F.col(f"edit.{name}") == F.col(f"shadow.{name}") for name in bucket_keys],
        F.col("edit.user_id") != F.col("shadow.user_id"),
        F.col("micros").between(F.col("since"), F.col("until")),
    ]
    collisions = (
        edits.alias("edit")
        .join(longest.alias("shadow"), join_conditions, "left_semi")
        .groupBy("document_id")
        .agg(
            F.count("*").alias("colliding_edits"),
            F.countDistinct("user_id").alias("colliding_users"),
        )
    )
    totals = edits.groupBy("document_id").agg(F.count("*").alias("edit_events"))
    return totals.join(collisions, "document_id")
