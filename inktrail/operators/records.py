"""Transform event files into audit rows: decode, split, normalize, validate and deduplicate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.splitting import TOO_DEEP, split_files
from inktrail.functions.text import decoded, path_sort_key, trim_whitespace
from inktrail.functions.times import instant, weekday_name
from inktrail.operators.envelope import ENVELOPE_KEYS, with_envelope
from inktrail.operators.keyed import first_per_key
from inktrail.schemas import RAW_EVENTS

EVENT_FILE_SUFFIX = ".json"
MISSING_ID = "missing_event_id"
MISSING_TYPE = "missing_event_type"

_FILE_COLUMNS = ("source_file", "n_bytes", "landed_at")


def filter_event_files(files: DataFrame) -> DataFrame:
    """Keep the files whose name ends with the event file suffix."""
    return files.filter(F.col("source_file").endswith(EVENT_FILE_SUFFIX))


def decode_files(files: DataFrame) -> DataFrame:
    """Return each event file's size and decoded text. Invalid bytes are replaced with U+FFFD."""
    return filter_event_files(files).select(
        "source_file",
        F.octet_length("file_bytes").cast("bigint").alias("n_bytes"),
        "landed_at",
        decoded(F.col("file_bytes")).alias("file_text"),
    )


def extract_file_texts(files: DataFrame) -> DataFrame:
    """Return the path, size and trimmed text of each non-blank event file."""
    texts = decode_files(files).withColumn(
        "file_text", trim_whitespace(F.col("file_text"))
    )
    return texts.filter(F.col("file_text") != "").drop("landed_at")


def parse_file_entries(files: DataFrame) -> DataFrame:
    """Parse each event file into one row per record, or one row with `is_record` false if it has none.

    `status` indicates whether the file can be loaded: it must be exactly one JSON object or array.
    Records include their envelope, their source text as `raw_json`, and a rejection `reason` if
    they are invalid. A file nested beyond the decoder's depth limit (thousands of levels) also gets
    a rejection reason, with its full text as `raw_json`.
    """
    entries = with_envelope(split_files(decode_files(files), ENVELOPE_KEYS))
    is_record = F.col("source_pos").isNotNull()
    reason = (
        F.when(F.col("status") == TOO_DEEP, TOO_DEEP)
        .when(is_record & F.col("event_id").isNull(), MISSING_ID)
        .when(is_record & F.col("event_type").isNull(), MISSING_TYPE)
    )
    return entries.withColumns({"is_record": is_record, "reason": reason})


def get_file_statuses(entries: DataFrame) -> DataFrame:
    """Return each event file's path and status."""
    return entries.filter("opens_file").select("source_file", "status")


def all_records(entries: DataFrame) -> DataFrame:
    """Return the entries that are records, whether accepted or rejected."""
    return entries.filter("is_record")


def accepted_records(entries: DataFrame) -> DataFrame:
    """Return the records that have both an event id and a type."""
    return entries.filter(
        F.col("event_id").isNotNull() & F.col("event_type").isNotNull()
    )


def rejected_records(entries: DataFrame) -> DataFrame:
    """Return records missing an event id or type, and files nested too deeply to parse."""
    return entries.filter(F.col("reason").isNotNull())


def with_event_time(records: DataFrame) -> DataFrame:
    """Add the timestamp, UTC date and weekday from `event_ts_raw`; null if missing or unparseable."""
    return records.withColumn("event_ts", instant(F.col("event_ts_raw"))).withColumns(
        {"event_date": F.to_date("event_ts"), "day_of_week": weekday_name("event_ts")}
    )


def path_order() -> list[Column]:
    """Return the sort keys for a batch load: file path, then position in the file."""
    return [path_sort_key("source_file"), F.col("source_pos")]


def landing_order() -> list[Column]:
    """Return the sort keys for a streaming load: landing time, then path order."""
    return [F.col("landed_at"), *path_order()]


def deduplicate_events(entries: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Keep the first accepted record per event id. Rejected records are excluded beforehand."""
    return first_per_key(accepted_records(entries), ["event_id"], order_by)


def build_audit_rows(entries: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Return the first delivery of each event in the audit table's schema."""
    renamed = entries.withColumnRenamed("event_ts_raw", "event_ts")
    deduplicated = deduplicate_events(
        renamed.select(*RAW_EVENTS.columns, "landed_at"), order_by
    )
    return deduplicated.drop("landed_at")


def compute_file_stats(entries: DataFrame) -> DataFrame:
    """Count the records read, accepted and skipped per file. Duplicate ids count as accepted."""
    return entries.groupBy(*_FILE_COLUMNS, "status").agg(
        F.count_if("is_record").alias("n_records"),
        F.count_if(F.col("is_record") & F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason") == MISSING_ID).alias("skipped_missing_event_id"),
        F.count_if(F.col("reason") == MISSING_TYPE).alias("skipped_missing_event_type"),
    )
