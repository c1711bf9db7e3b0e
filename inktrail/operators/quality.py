"""Data-quality checks and load metrics. Parquet enforces no constraints, so these report violations."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions import payloads
from inktrail.functions.times import MICROS_PER_SECOND, instant
from inktrail.operators.facts import with_parsed_timestamp
from inktrail.operators.filters import filter_events
from inktrail.operators.keyed import join_lookup
from inktrail.operators.records import accepted_records, all_records, filter_event_files

_HOUR_MICROS = 3600 * MICROS_PER_SECOND


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _conditional_counts(conditions: Mapping[str, Column]) -> list[Column]:
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, `n_rows`, of each named table."""
    return _union_all(
        df.select(F.lit(table_name).alias("table_name"), F.count("*").alias("n_rows"))
        for table_name, df in tables.items()
    )


def file_backlog(files: DataFrame, ingested: DataFrame) -> DataFrame:
    """Return one row with the total number of event files and the number not yet loaded."""
    loaded_files = (
        ingested.select("source_file").distinct().withColumn("is_loaded", F.lit(True))
    )
    return (
        filter_event_files(files)
        .join(loaded_files, "source_file", "left")
        .agg(
            F.count("*").alias("total_files"),
            F.count_if(F.col("is_loaded").isNull()).alias("new_files"),
        )
    )


def find_orphan_keys(
    constraint_name: str, df: DataFrame, column: str, parent_keys: DataFrame
) -> DataFrame:
    """Return the foreign key values missing from `parent_keys`, with a row count for each."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("missing_key"))
        .agg(F.count("*").alias("n_rows"))
        .join(parent_keys.toDF("missing_key"), "missing_key", "left_anti")
        .select(
            F.lit(constraint_name).alias("constraint_name"), "missing_key", "n_rows"
        )
    )


def check_foreign_keys(
    events: DataFrame, users: DataFrame, documents: DataFrame
) -> DataFrame:
    """Find orphaned references to document owners, event users and event documents."""
    user_ids = users.select("user_id")
    document_ids = documents.select("document_id")
    return _union_all(
        [
            find_orphan_keys("document_owner", documents, "owner_user_id", user_ids),
            find_orphan_keys("event_user", events, "user_id", user_ids),
            find_orphan_keys("event_document", events, "document_id", document_ids),
        ]
    )


def count_key_violations(
    table_name: str, df: DataFrame, unique_col: str, not_null_cols: Iterable[str] = ()
) -> DataFrame:
    """Return one row per unique or not-null constraint on a table, with its violation count."""
    rules = [(unique_col, "unique", F.count(unique_col) - F.countDistinct(unique_col))]
    rules += [
        (column, "not_null", F.count_if(F.col(column).isNull()))
        for column in not_null_cols
    ]
    findings = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule_name"),
            count.alias("n_violations"),
        )
        for column, rule, count in rules
    ]
    return df.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))


def check_stored_keys(
    audit: DataFrame, users: DataFrame, documents: DataFrame, events: DataFrame
) -> DataFrame:
    """Count the unique-key and not-null violations in the four stored tables."""
    return _union_all(
        [
            count_key_violations(
                "raw_events", audit, "event_id", ["event_id", "raw_json"]
            ),
            count_key_violations("users", users, "user_id", ["user_id"]),
            count_key_violations(
                "documents", documents, "document_id", ["document_id"]
            ),
            count_key_violations(
                "events", events, "event_id", ["event_id", "event_type", "raw_json"]
            ),
            count_key_violations("events", events, "event_pk", ["event_pk"]),
        ]
    )


def check_keys(
    entries: DataFrame,
    audit: DataFrame,
    events: DataFrame,
    users: DataFrame,
    documents: DataFrame,
) -> DataFrame:
    """Count the key violations each table would have if its pending input were appended as is."""

    def union_pending_ids(existing: DataFrame, key: str) -> DataFrame:
        return existing.select(key).union(audit.select(key).distinct())

    required_cols = ["event_id", "event_type"]
    all_audit = audit.select("event_id").union(all_records(entries).select("event_id"))
    all_events = events.select(required_cols).union(audit.select(required_cols))
    return _union_all(
        [
            count_key_violations("raw_events", all_audit, "event_id", ["event_id"]),
            count_key_violations("events", all_events, "event_id", required_cols),
            count_key_violations(
                "users", union_pending_ids(users, "user_id"), "user_id"
            ),
            count_key_violations(
                "documents", union_pending_ids(documents, "document_id"), "document_id"
            ),
        ]
    )


def duplicate_delivery_audit(entries: DataFrame) -> DataFrame:
    """Return events delivered more than once, with counts of distinct files and envelope versions."""
    version = F.struct(
        "event_type", "event_ts_raw", "user_id", "document_id", "session_id"
    )
    return (
        accepted_records(entries)
        .groupBy("event_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.countDistinct("source_file").alias("n_files"),
            F.countDistinct(version).alias("n_versions"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter(F.col("deliveries") > 1)
    )


def late_arrival_profile(entries: DataFrame) -> DataFrame:
    """Count accepted records per landing date, bucketed by the lag from event time to arrival."""
    lag = F.col("lag")
    lag_buckets = {
        "no_time": lag.isNull(),
        "ahead": lag < 0,
        "within_hour": (lag >= 0) & (lag < _HOUR_MICROS),
        "within_day": (lag >= _HOUR_MICROS) & (lag < 24 * _HOUR_MICROS),
        "over_day": lag >= 24 * _HOUR_MICROS,
    }
    event_ts = instant(F.col("event_ts_raw"))
    return (
        accepted_records(entries)
        .withColumn("lag", F.unix_micros("landed_at") - F.unix_micros(event_ts))
        .groupBy(F.to_date("landed_at").alias("landed_date"))
        .agg(F.count("*").alias("n_records"), *_conditional_counts(lag_buckets))
    )


def payload_key_census(audit: DataFrame) -> DataFrame:
    """Return the row count and first-seen time per event type, top-level key and value type."""
    fields = F.inline(payloads.get_key_types(F.col("raw_json"))).alias(
        "key_name", "value_kind"
    )
    return (
        with_parsed_timestamp(filter_events(audit, not_null=["event_type"]))
        .select("event_type", "event_ts", fields)
        .groupBy("event_type", "key_name", "value_kind")
        .agg(F.count("*").alias("n_rows"), F.min("event_ts").alias("first_event_ts"))
    )


def field_completeness(audit: DataFrame) -> DataFrame:
    """Count audit rows per event type that reports would drop for a missing or unparseable field."""
    raw_ts = F.col("event_ts")
    checks = {
        "missing_time": raw_ts.isNull(),
        "unreadable_time": raw_ts.isNotNull() & instant(raw_ts).isNull(),
        "missing_user": F.col("user_id").isNull(),
        "missing_document": F.col("document_id").isNull(),
        "missing_session": F.col("session_id").isNull(),
    }
    return audit.groupBy("event_type").agg(
        F.count("*").alias("n_rows"), *_conditional_counts(checks)
    )


def reconcile_raw_and_facts(audit: DataFrame, events: DataFrame) -> DataFrame:
    """Return audit rows whose fact row is missing (`pending`, `untyped`) or mismatched (`differs`)."""
    compared_cols = ["event_type", "event_ts", "user_id", "document_id", "session_id"]
    differing_cols = F.concat_ws(
        ",",
        *[
            F.when(~F.col(f"audit.{name}").eqNullSafe(F.col(f"fact.{name}")), name)
            for name in compared_cols
        ],
    )
    is_stored = F.col("fact.event_id").isNotNull()
    status = (
        F.when(is_stored, "differs")
        .when(F.col("audit.event_type").isNull(), "untyped")
        .otherwise("pending")
    )
    return (
        with_parsed_timestamp(audit)
        .alias("audit")
        .join(
            events.alias("fact"),
            F.col("audit.event_id") == F.col("fact.event_id"),
            "left",
        )
        .filter(~is_stored | (differing_cols != ""))
        .select(
            "audit.event_id",
            status.alias("status"),
            F.when(is_stored, differing_cols).alias("differing_columns"),
        )
    )


def double_fired_events(events: DataFrame) -> DataFrame:
    """Return events that duplicate an earlier one under a different id, with the original's id."""
    # Comments can be very long, so shuffle their hash instead of the full text.
    dedup_key = F.struct(
        "event_type",
        "event_ts",
        "user_id",
        "document_id",
        "session_id",
        F.sha2("comment_text", 256).alias("comment_digest"),
        "shared_with_user_id",
        "edit_chars_delta",
    )
    keyed_events = filter_events(events, not_null=["user_id", "event_ts"]).select(
        dedup_key.alias("action"), "event_pk", "event_id"
    )
    duplicate_groups = (
        keyed_events.groupBy("action")
        .agg(
            F.min_by("event_id", "event_pk").alias("original_event_id"),
            F.count("*").alias("n_copies"),
        )
        .filter(F.col("n_copies") > 1)
    )
    return (
        join_lookup(keyed_events, duplicate_groups, ["action"])
        .filter(F.col("event_id") != F.col("original_event_id"))
        .select("event_id", "original_event_id", "n_copies")
    )
