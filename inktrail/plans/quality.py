"""Data-quality checks over the stored tables."""

from pyspark.sql import DataFrame, SparkSession

from inktrail.operators import quality, records
from inktrail.schemas import (
    CORE_TABLES,
    DOCUMENTS,
    EVENT_FILES,
    EVENTS,
    RAW_EVENTS,
    USERS,
)
from inktrail.sources.exports import read_export, read_export_for_parsing


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the audit, user, document and fact tables."""
    tables = {table.name: read_export(spark, data_dir, table) for table in CORE_TABLES}
    return quality.table_counts(tables)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced users and documents that are missing from the dimension tables."""
    tables = [
        read_export(spark, data_dir, table) for table in (EVENTS, USERS, DOCUMENTS)
    ]
    return quality.check_foreign_keys(*tables)


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unique-key and not-null violations that would exist after appending pending data."""
    entries = records.parse_file_entries(
        read_export_for_parsing(spark, data_dir, EVENT_FILES)
    )
    raw_events, users, documents, events = (
        read_export(spark, data_dir, t) for t in CORE_TABLES
    )
    return quality.check_keys(entries, raw_events, events, users, documents)


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and value types per event type, to detect schema drift."""
    return quality.payload_key_census(
        read_export_for_parsing(spark, data_dir, RAW_EVENTS)
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count audit rows with missing or unparseable fields, per event type."""
    return quality.field_completeness(read_export(spark, data_dir, RAW_EVENTS))


def reconcile_raw_and_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find audit rows that are missing from the fact table or have mismatched values."""
    return quality.reconcile_raw_and_facts(
        read_export(spark, data_dir, RAW_EVENTS), read_export(spark, data_dir, EVENTS)
    )


def double_fired_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actions logged multiple times under different event IDs."""
    return quality.double_fired_events(read_export(spark, data_dir, EVENTS))
