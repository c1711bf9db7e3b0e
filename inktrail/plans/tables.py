"""Queries that build and update the user, document and fact tables from the audit table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.jobs import changes, fields, refresh
from inktrail.operators import dimensions, facts
from inktrail.schemas import (
    CORE_TABLES,
    DOCUMENTS,
    EVENTS,
    RAW_EVENTS,
    UNKNOWN_OWNERS,
    USERS,
)
from inktrail.sources.exports import (
    read_export,
    read_export_for_parsing,
    create_scratch_store,
)

logger = logging.getLogger(__name__)

# Top-level payload keys that are not in the standard fact schema, mapped to their data types.
BACKFILL_FIELDS = {
    "device": "string",
    "ip": "string",
    "permission": "string",
    "success": "boolean",
    "edit_length": "bigint",
    "comment_length": "bigint",
}


def build_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten audit rows into fact rows with a parsed timestamp, weekday and payload fields."""
    raw_events = read_export_for_parsing(spark, data_dir, RAW_EVENTS)
    return facts.flatten_events(raw_events).drop("raw_json")


def build_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last activity timestamps of each acting user in the audit table."""
    summary = dimensions.summarize_users(read_export(spark, data_dir, RAW_EVENTS))
    return summary.select(USERS.columns)


def build_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each document's title, owner, creation time and last activity from the audit table."""
    summary = dimensions.summarize_documents(read_export(spark, data_dir, RAW_EVENTS))
    return summary.select(DOCUMENTS.columns)


def extract_document_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract document titles and owners from the audit rows that contain them."""
    metadata_events = dimensions.filter_events_with_metadata(
        read_export(spark, data_dir, RAW_EVENTS)
    )
    return metadata_events.select("event_id", "document_id", "title", "owner_user_id")


def append_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new audit rows with stable surrogate keys and return the updated fact table."""
    store = create_scratch_store(spark, data_dir, EVENTS)
    with store.transaction() as transaction:
        refresh.append_facts(transaction, read_export(spark, data_dir, RAW_EVENTS))
    events = changes.with_appended_flag(transaction.before, store.snapshot(), EVENTS)
    return events.select(
        "event_pk", "event_id", "event_type", "event_ts", "user_id", "is_new"
    )


def backfill_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill six payload fields, then load the audit rows and return the updated fact table."""
    store = create_scratch_store(spark, data_dir, EVENTS)
    new_fields = [
        facts.PayloadField(key, key, dtype) for key, dtype in BACKFILL_FIELDS.items()
    ]
    fields.add_event_fields(store, new_fields)
    with store.transaction() as transaction:
        refresh.append_facts(transaction, read_export(spark, data_dir, RAW_EVENTS))
    events = changes.with_appended_flag(transaction.before, store.snapshot(), EVENTS)
    return events.select(
        "event_pk", "event_id", "event_type", *BACKFILL_FIELDS, "is_new"
    )


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user table after upserting new users and first/last seen times from audit rows."""
    store = create_scratch_store(spark, data_dir, USERS)
    with store.transaction() as transaction:
        refresh.upsert_users(transaction, read_export(spark, data_dir, RAW_EVENTS))
    return changes.with_previous_version(
        transaction.before, store.snapshot(), USERS
    ).drop("previous")


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document table after upserting new documents and last activity from audit rows."""
    store = create_scratch_store(spark, data_dir, DOCUMENTS)
    summary = dimensions.summarize_documents(read_export(spark, data_dir, RAW_EVENTS))
    with store.transaction() as transaction:
        refresh.upsert_documents(transaction, summary)
    return changes.with_previous_version(
        transaction.before, store.snapshot(), DOCUMENTS
    ).drop("previous")


def refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the user, document and fact tables in one commit, and summarize the changes."""
    store = create_scratch_store(spark, data_dir, *CORE_TABLES)
    before = store.snapshot()
    refresh.refresh_tables(store)
    return changes.refresh_summary(before, store.snapshot())


def strict_refresh_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict refresh. Return the documents that caused a rollback, or no rows on commit."""
    store = create_scratch_store(spark, data_dir, *CORE_TABLES)
    try:
        refresh.refresh_tables(store, strict=True)
    except refresh.UnknownOwnersError as error:
        logger.warning("%s", error)
        return error.offenders
    return store.read(UNKNOWN_OWNERS)


def rebuild_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the user, document and fact tables from the audit table, and count rows per day."""
    store = create_scratch_store(spark, data_dir, RAW_EVENTS)
    refresh.rebuild_tables(store)
    return changes.rows_per_day(store.snapshot())


def repair_document_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null titles and owners from all retained payloads; return the updated documents."""
    store = create_scratch_store(spark, data_dir, DOCUMENTS, EVENTS, RAW_EVENTS)
    before = store.snapshot()
    refresh.repair_document_metadata(store)
    filled_flags = [
        (~F.col(column).eqNullSafe(F.col("previous")[column])).alias(flag)
        for column, flag in (
            ("title", "title_filled"),
            ("owner_user_id", "owner_filled"),
        )
    ]
    return (
        changes.with_previous_version(before, store.snapshot(), DOCUMENTS)
        .select("document_id", "title", "owner_user_id", *filled_flags)
        .filter(F.col("title_filled") | F.col("owner_filled"))
    )
