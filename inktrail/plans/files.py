"""Queries that run each ingestion stage on an exported table of event files."""

from pyspark.sql import DataFrame, SparkSession

from inktrail.jobs.ingest import quarantine_rejects
from inktrail.operators import quality, records
from inktrail.schemas import EVENT_FILES, INGESTED_FILES, QUARANTINE
from inktrail.sources.exports import (
    read_export,
    read_export_for_parsing,
    create_scratch_store,
)

_SOURCE_COLUMNS = ("source_file", "source_pos")


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.parse_file_entries(
        read_export_for_parsing(spark, data_dir, EVENT_FILES)
    )


def file_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all event files and those still pending ingestion."""
    return quality.file_backlog(
        read_export(spark, data_dir, EVENT_FILES),
        read_export(spark, data_dir, INGESTED_FILES),
    )


def classify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event file's status: loadable, or the reason it cannot be loaded."""
    return records.get_file_statuses(_entries(spark, data_dir))


def parse_event_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw JSON record with its source file, position and key count."""
    return records.all_records(_entries(spark, data_dir)).select(
        *_SOURCE_COLUMNS, "n_keys", "raw_json"
    )


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each record's IDs and event type, resolving client-specific key aliases."""
    return records.all_records(_entries(spark, data_dir)).select(
        *_SOURCE_COLUMNS,
        "event_id",
        "event_type",
        "user_id",
        "document_id",
        "session_id"
    )


def resolve_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's raw timestamp into a UTC timestamp, date and weekday."""
    parsed_df = records.with_event_time(records.all_records(_entries(spark, data_dir)))
    return parsed_df.select(
        *_SOURCE_COLUMNS, "event_ts_raw", "event_ts", "event_date", "day_of_week"
    )


def require_event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid records, including duplicates, with their source location and raw payload."""
    valid_df = records.accepted_records(_entries(spark, data_dir))
    return valid_df.select(*_SOURCE_COLUMNS, "event_id", "event_type", "raw_json")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records missing an event ID or type, and return them with the rejection reason."""
    store = create_scratch_store(spark, data_dir)
    with store.transaction() as transaction:
        quarantine_rejects(transaction, _entries(spark, data_dir))
    return store.read(QUARANTINE).drop("raw_json")


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by event ID, keeping the first delivery and its source location."""
    columns = ["event_id", *_SOURCE_COLUMNS, "event_type", "event_ts_raw", "user_id"]
    return records.deduplicate_events(
        _entries(spark, data_dir).select(columns), records.path_order()
    )


def ingest_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records read, accepted and skipped in each event file."""
    return records.compute_file_stats(_entries(spark, data_dir)).drop(
        "n_bytes", "landed_at", "status"
    )


def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events delivered more than once and report whether the duplicates differ."""
    return quality.duplicate_delivery_audit(_entries(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event arrival lag by landing date, to show when a day's reports are complete."""
    return quality.late_arrival_profile(_entries(spark, data_dir))
