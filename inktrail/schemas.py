"""Schema, key and file layout definitions for every table."""

from dataclasses import dataclass

MONTH = "event_month"


@dataclass(frozen=True)
class Table:
    """A table definition.

    A table with `month_of` is partitioned by the month of that column, and is read back with the
    extra partition column `event_month`. `sort_by` sorts the rows within each file, which enables
    page skipping with Parquet statistics. An upserted row with a null in the `withdrawn_if_null`
    column acts as a tombstone and deletes its key from the table.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    month_of: str | None = None
    sort_by: tuple[str, ...] = ()
    withdrawn_if_null: str | None = None

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


# Inputs

EVENT_FILES = Table(
    "event_files",
    "source_file string, landed_at timestamp, file_bytes binary",
    key=("source_file",),
)
ACCOUNT_REVIEWS = Table(
    "account_reviews", "user_id string, reviewed_at timestamp, verdict string"
)

# The audit table and the three tables derived from it

RAW_EVENTS = Table(
    "raw_events",
    "event_id string, event_type string, event_ts string, user_id string, document_id string, "
    "session_id string, source_file string, source_pos int, raw_json string",
    key=("event_id",),
)
USERS = Table(
    "users",
    "user_id string, first_seen_ts timestamp, last_seen_ts timestamp",
    key=("user_id",),
)
DOCUMENTS = Table(
    "documents",
    "document_id string, title string, owner_user_id string, created_ts timestamp, "
    "last_seen_ts timestamp",
    key=("document_id",),
)
EVENTS = Table(
    "events",
    "event_pk bigint, event_id string, event_type string, event_ts timestamp, user_id string, "
    "document_id string, session_id string, day_of_week string, comment_text string, "
    "shared_with_user_id string, edit_chars_delta bigint, raw_json string",
    key=("event_id",),
    month_of="event_ts",
    sort_by=("event_type", "event_ts"),
)
DERIVED_TABLES = (USERS, DOCUMENTS, EVENTS)
CORE_TABLES = (RAW_EVENTS, *DERIVED_TABLES)

# ID indexes for the two append-only tables, sorted by hash so a load can look up its incoming IDs

AUDIT_IDS = Table("audit_ids", "id_hash int, event_id string", sort_by=("id_hash",))
FACT_IDS = Table("fact_ids", AUDIT_IDS.ddl, sort_by=AUDIT_IDS.sort_by)

# Load metadata and data-quality records

INGESTED_FILES = Table("ingested_files", "source_file string")
FILE_STATS = Table(
    "file_stats",
    "source_file string, n_bytes bigint, landed_at timestamp, status string, n_records bigint, "
    "accepted bigint, skipped_missing_event_id bigint, skipped_missing_event_type bigint",
    key=("source_file", "n_bytes", "landed_at"),
)
QUARANTINE = Table(
    "quarantine",
    "source_file string, source_pos int, reason string, event_id string, raw_json string",
)
UNKNOWN_OWNERS = Table(
    "unknown_owners",
    "document_id string, owner_user_id string, event_id string",
    key=("document_id",),
)

# Summary tables

USER_DAYS = Table(
    "user_days",
    "event_date date, user_id string",
    key=("event_date", "user_id"),
    sort_by=("event_date",),
)
DAILY_USERS = Table(
    "daily_users",
    "event_date date, dau bigint, n_events bigint",
    key=("event_date",),
)
DAILY_USER_SKETCHES = Table(
    "daily_user_sketches",
    "event_date date, user_sketch binary",
    key=("event_date",),
)
ACTIVITY_ROLLUP = Table(
    "activity_rollup",
    "grain string, period_start date, event_type string, n_events bigint, n_users bigint, "
    "n_documents bigint",
    key=("grain", "period_start", "event_type"),
)

# Tables maintained by streaming queries

STREAMED_USERS = Table(
    "streamed_users",
    "user_id string, streamed_events bigint",
    key=("user_id",),
)
STREAMED_DOCUMENTS = Table(
    "streamed_documents",
    "document_id string, streamed_events bigint",
    key=("document_id",),
)
SESSIONS = Table(
    "sessions",
    "user_id string, session_id string, session_start_ts timestamp, session_end_ts timestamp, "
    "session_duration_seconds bigint, n_events bigint",
    key=("user_id", "session_id"),
)
EDIT_BOARD = Table(
    "edit_board",
    "edit_rank int, document_id string, title string, edit_events bigint",
    key=("edit_rank",),
)
NEVER_EDITED = Table(
    "never_edited",
    "document_id string, share_events bigint, first_shared_ts timestamp",
    key=("document_id",),
    withdrawn_if_null="share_events",
)
SHARE_BURSTS = Table(
    "share_bursts",
    "user_id string, window_start timestamp, share_events bigint",
    key=("user_id", "window_start"),
)
DOCUMENT_CONTACTS = Table(
    "document_contacts",
    "event_id string, event_type string, event_ts timestamp, event_date date, document_id string, "
    "person string",
    key=("event_id",),
    sort_by=("event_type", "event_date"),
)
SHARE_EDIT_MATCHES = Table(
    "share_edit_matches",
    "share_event_id string, edit_event_id string, document_id string, wait_seconds bigint",
    key=("share_event_id", "edit_event_id"),
)

STORED_TABLES = (
    *CORE_TABLES,
    AUDIT_IDS,
    FACT_IDS,
    ACCOUNT_REVIEWS,
    FILE_STATS,
    QUARANTINE,
    UNKNOWN_OWNERS,
    USER_DAYS,
    DAILY_USERS,
    DAILY_USER_SKETCHES,
    ACTIVITY_ROLLUP,
    STREAMED_USERS,
    STREAMED_DOCUMENTS,
    SESSIONS,
    EDIT_BOARD,
    NEVER_EDITED,
    SHARE_BURSTS,
    DOCUMENT_CONTACTS,
    SHARE_EDIT_MATCHES,
)
