"""Build the user and document dimension tables from audit rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions import payloads
from inktrail.operators.facts import with_parsed_timestamp, with_payload
from inktrail.operators.keyed import join_lookup
from inktrail.schemas import USERS

_METADATA = ("title", "owner_user_id")


def _event_time_order() -> Column:
    """Return a sort key that orders events by timestamp, nulls last, and then by id."""
    return F.struct(F.col("event_ts").isNull(), "event_ts", "event_id")


def with_metadata(df: DataFrame) -> DataFrame:
    """Replace `raw_json` with the title and owner extracted from it."""
    parsed = with_payload(df, payloads.METADATA_PATHS)
    return parsed.withColumns(payloads.extract_metadata(F.col("payload"))).drop(
        "payload", "raw_json"
    )


def filter_events_with_metadata(df: DataFrame) -> DataFrame:
    """Return the events whose payload contains a title or an owner for their document."""
    # Prefilter before parsing: unescaped metadata keys contain one of these words; few payloads do.
    raw_json = F.col("raw_json")
    may_have_metadata = (
        raw_json.contains("title")
        | raw_json.contains("owner")
        | raw_json.contains(r"\u00")
    )
    candidates = df.filter(F.col("document_id").isNotNull() & may_have_metadata)
    return with_metadata(candidates).dropna("all", subset=list(_METADATA))


def summarize_users(audit: DataFrame) -> DataFrame:
    """Compute the first and last event timestamps and `n_events` for each `user_id`."""
    return (
        with_parsed_timestamp(audit.filter(F.col("user_id").isNotNull()))
        .groupBy("user_id")
        .agg(
            F.min("event_ts").alias("first_seen_ts"),
            F.max("event_ts").alias("last_seen_ts"),
            F.count("*").alias("n_events"),
        )
    )


def merge_users(stored: DataFrame, summary: DataFrame) -> DataFrame:
    """Upsert users, extending both time bounds so that late events can backdate `first_seen_ts`."""
    return (
        stored.unionByName(summary.select(USERS.columns))
        .groupBy("user_id")
        .agg(
            F.min("first_seen_ts").alias("first_seen_ts"),
            F.max("last_seen_ts").alias("last_seen_ts"),
        )
    )


def summarize_documents(audit: DataFrame) -> DataFrame:
    """Compute each document's time bounds, `n_events`, and earliest event's id and metadata.

    Only the earliest event's payload is parsed.
    """
    summary = (
        with_parsed_timestamp(audit.filter(F.col("document_id").isNotNull()))
        .groupBy("document_id")
        .agg(
            F.min_by(F.struct("event_id", "raw_json"), _event_time_order()).alias(
                "earliest"
            ),
            F.min("event_ts").alias("created_ts"),
            F.max("event_ts").alias("last_seen_ts"),
            F.count("*").alias("n_events"),
        )
    )
    return with_metadata(summary.select("*", "earliest.*").drop("earliest"))


def merge_documents(stored: DataFrame, summary: DataFrame) -> DataFrame:
    """Upsert documents. Existing rows only advance `last_seen_ts`; other nulls are not filled."""
    joined = stored.withColumn("is_stored", F.lit(True)).alias("old")
    joined = joined.join(summary.alias("new"), "document_id", "full")
    insert_only_cols = [
        F.when(F.col("is_stored"), F.col(f"old.{name}"))
        .otherwise(F.col(f"new.{name}"))
        .alias(name)
        for name in (*_METADATA, "created_ts")
    ]
    last_seen = F.greatest("old.last_seen_ts", "new.last_seen_ts").alias("last_seen_ts")
    return joined.select("document_id", *insert_only_cols, last_seen)


def find_unknown_owners(
    summary: DataFrame, stored: DataFrame, users: DataFrame
) -> DataFrame:
    """Return new documents in `summary` whose owner is not in `users`, with the source event id."""
    with_owner = summary.filter(F.col("owner_user_id").isNotNull())
    new_documents = with_owner.join(stored, "document_id", "left_anti")
    known_users = users.select(F.col("user_id").alias("owner_user_id"))
    unmatched = join_lookup(new_documents, known_users, ["owner_user_id"], "left_anti")
    return unmatched.select("document_id", "owner_user_id", "event_id")


def repair_metadata(
    documents: DataFrame, events: DataFrame, audit: DataFrame
) -> DataFrame:
    """Backfill each null document title and owner from the earliest event that provides one.

    If an event is in both the fact table and the audit table, only the fact row is used.
    """
    columns = ["event_id", "document_id", "event_ts", "raw_json"]
    audit_metadata = filter_events_with_metadata(
        with_parsed_timestamp(audit.select(columns))
    )
    candidates = filter_events_with_metadata(events.select(columns)).unionByName(
        audit_metadata.join(events, "event_id", "left_anti")
    )
    first_non_null = [
        F.min_by(name, F.when(F.col(name).isNotNull(), _event_time_order())).alias(
            f"found_{name}"
        )
        for name in _METADATA
    ]
    return (
        documents.join(
            candidates.groupBy("document_id").agg(*first_non_null),
            "document_id",
            "left",
        )
        .withColumns({name: F.coalesce(name, f"found_{name}") for name in _METADATA})
        .select(documents.columns)
    )
