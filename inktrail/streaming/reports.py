"""Streaming reports over fact rows.

None of them sets a watermark. Client clocks can be years ahead, and one future-dated event would
make every valid event look late. Results are thus independent of order, batch sizes and restarts.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inktrail.jobs.summaries import count_into_daily_users
from inktrail.operators import reports, sessions, sharing
from inktrail.operators.filters import prune_to_batch_dates
from inktrail.schemas import (
    DAILY_USERS,
    DOCUMENT_CONTACTS,
    DOCUMENTS,
    EDIT_BOARD,
    NEVER_EDITED,
    SESSIONS,
    SHARE_BURSTS,
    SHARE_EDIT_MATCHES,
    Table,
)
from inktrail.session import cached
from inktrail.sources.store import Transaction
from inktrail.streaming.sink import StoreSink


def _upsert_changes(agg_df: DataFrame, sink: StoreSink, table: Table) -> StreamingQuery:
    """Upsert a streaming aggregate into a table, writing only the groups a micro-batch updated."""
    return sink.start(
        table.name,
        agg_df,
        lambda transaction, df: transaction.upsert(table, df),
        "update",
    )


def daily_active_users(events: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Maintain exact daily user and event counts in `daily_users`. Late data updates past days."""
    return sink.start(DAILY_USERS.name, events, count_into_daily_users)


def session_durations(events: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Maintain each logged session's bounds, duration and size in `sessions`, with no timeout."""
    return _upsert_changes(sessions.logged_sessions(events), sink, SESSIONS)


def share_bursts(events: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Upsert an alert into `share_bursts` for each user and window with a high share count."""
    return _upsert_changes(sharing.share_bursts(events), sink, SHARE_BURSTS)


def top_edited_documents(
    events: DataFrame, sink: StoreSink, k: int = 10
) -> StreamingQuery:
    """Maintain the `k` most edited documents, with their stored titles, in `edit_board`.

    Counts never decrease, so only the current top `k` and the updated documents need ranking.
    """

    def process_batch(transaction: Transaction, updates_df: DataFrame) -> None:
        candidates_df = (
            updates_df.unionByName(
                transaction.read(EDIT_BOARD).select(updates_df.columns)
            )
            .groupBy("document_id")
            .agg(F.max("edit_events").alias("edit_events"))
        )
        sort_struct = F.struct(-F.col("edit_events"), "document_id", "edit_events")
        top_df = (
            reports.select_top_edited(candidates_df, k)
            .select(
                F.posexplode(F.sort_array(F.collect_list(sort_struct))).alias(
                    "index", "entry"
                )
            )
            .select((F.col("index") + 1).alias("edit_rank"), "entry.*")
        )
        with cached(top_df):
            titles_df = transaction.read(DOCUMENTS).join(
                F.broadcast(top_df), "document_id", "semi"
            )
            leaderboard_df = top_df.join(F.broadcast(titles_df), "document_id", "left")
            transaction.replace(EDIT_BOARD, leaderboard_df)

    return sink.start(
        EDIT_BOARD.name,
        reports.count_edits_per_document(events),
        process_batch,
        "update",
    )


def shared_never_edited(events: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Maintain shared but unedited documents in `never_edited`. An edit removes one permanently."""

    def process_batch(transaction: Transaction, updates_df: DataFrame) -> None:
        shares_if_unedited = F.when(F.col("edit_events") == 0, F.col("share_events"))
        shared_df = updates_df.filter(F.col("share_events") > 0)
        transaction.upsert(
            NEVER_EDITED, shared_df.withColumn("share_events", shares_if_unedited)
        )

    counts_df = reports.count_shares_and_edits(events, "document_id")
    return sink.start(NEVER_EDITED.name, counts_df, process_batch, "update")


def share_edit_matches(
    events: DataFrame, sink: StoreSink, within_seconds: int = 3600
) -> StreamingQuery:
    """Append pairs of a share and its recipient's edit within the time limit, in any arrival order.

    A stream-stream join would keep every edit in its state store indefinitely. Past shares and edits
    are stored in a narrow table instead, and a pair is emitted by the micro-batch that completes it.
    """

    def process_batch(transaction: Transaction, contacts_df: DataFrame) -> None:
        transaction.append(DOCUMENT_CONTACTS, contacts_df)
        new_df = transaction.staged(DOCUMENT_CONTACTS)
        margin_days = timedelta(seconds=within_seconds).days + 1
        history_df = prune_to_batch_dates(
            transaction.before.read(DOCUMENT_CONTACTS), new_df, margin_days
        )
        new_share_matches_df = sharing.match_shares_to_edits(
            new_df, history_df.union(new_df), within_seconds
        )
        old_share_matches_df = sharing.match_shares_to_edits(
            history_df, new_df, within_seconds
        )
        transaction.append(
            SHARE_EDIT_MATCHES, new_share_matches_df.union(old_share_matches_df)
        )

    return sink.start(
        SHARE_EDIT_MATCHES.name, sharing.get_document_contacts(events), process_batch
    )
