"""Standard reports, anomaly checks and ad hoc SQL."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from inktrail.event_types import SHARE
from inktrail.jobs import reporting
from inktrail.operators import filters, reports
from inktrail.plans import AS_OF
from inktrail.schemas import DERIVED_TABLES, EVENTS
from inktrail.sources.exports import read_export, create_scratch_store

# Pre-aggregate events to one row per document and user before joining to documents.
COLLABORATION_BY_OWNER = """
    WITH visits AS (
        SELECT document_id, user_id, count(*) AS n_events
        FROM events
        WHERE event_ts >= :since
        GROUP BY document_id, user_id
    ),
    owners AS (
        SELECT
            owner_user_id,
            sum(n_events) AS n_events,
            count(DISTINCT document_id) AS n_documents,
            count(DISTINCT user_id) AS n_collaborators
        FROM visits JOIN documents USING (document_id)
        WHERE user_id <> owner_user_id
        GROUP BY owner_user_id
    )
    SELECT
        owner_user_id, first_seen_ts AS owner_first_seen_ts, n_events, n_documents, n_collaborators
    FROM owners LEFT JOIN users ON user_id = owner_user_id
"""


def run_report_script(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Combine all seven standard reports into one table of report name, key and value."""
    return reporting.build_report_digest(
        create_scratch_store(spark, data_dir, EVENTS), as_of
    )


def daily_active_users(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count distinct users for each of the last 30 days."""
    return reports.daily_active_users(read_export(spark, data_dir, EVENTS), as_of)


def dau_stats(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the mean and standard deviation of DAU over the last 30 days."""
    return reports.dau_stats(read_export(spark, data_dir, EVENTS), as_of)


def dau_spikes(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Find dates in the last 30 days with DAU more than two standard deviations above the mean."""
    return reports.dau_spikes(read_export(spark, data_dir, EVENTS), as_of)


def avg_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average session duration and session count per user."""
    return reports.avg_session_duration(read_export(spark, data_dir, EVENTS))


def top_edited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten documents with the most edit events."""
    return reports.top_edited_documents(read_export(spark, data_dir, EVENTS))


def shared_documents_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct shared documents and share events per sender."""
    return reports.shared_documents_per_user(read_export(spark, data_dir, EVENTS))


def shared_never_edited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that were shared but never edited."""
    return reports.shared_never_edited(read_export(spark, data_dir, EVENTS))


def sharers_without_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with five or more shares and no edits."""
    return reports.sharers_without_edits(read_export(spark, data_dir, EVENTS))


def filter_recent_events(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the last 30 days of share events with a user and a document, for ad hoc analysis."""
    recent_events = filters.filter_recent_days(
        read_export(spark, data_dir, EVENTS), as_of
    )
    return filters.filter_events(
        recent_events, SHARE, ["user_id", "document_id"]
    ).select("event_id", "event_ts", "user_id", "document_id", "shared_with_user_id")


def query_tables(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Summarize recent collaborator activity per document owner using parameterized SQL."""
    store = create_scratch_store(spark, data_dir, *DERIVED_TABLES)
    return reporting.run_sql(store, COLLABORATION_BY_OWNER, {"since": since})
