"""Streaming loads: event files to audit rows, and audit rows to user and document dimensions."""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from inktrail.jobs import ingest
from inktrail.jobs.ids import index_new_ids
from inktrail.jobs.refresh import apply_new_audit_rows
from inktrail.operators import dimensions
from inktrail.operators.records import landing_order
from inktrail.schemas import DOCUMENTS, STREAMED_DOCUMENTS, STREAMED_USERS, USERS, Table
from inktrail.session import cached, run_concurrently
from inktrail.sources.store import Store, Transaction
from inktrail.streaming.sink import StoreSink
from inktrail.streaming.sources import announce_new_files, stream_manifest_files

_DIMENSIONS = {
    USERS: (dimensions.summarize_users, dimensions.merge_users, STREAMED_USERS),
    DOCUMENTS: (
        dimensions.summarize_documents,
        dimensions.merge_documents,
        STREAMED_DOCUMENTS,
    ),
}


def ingest_files(
    files_df: DataFrame, sink: StoreSink, transform: bool = False
) -> StreamingQuery:
    """Ingest the first occurrence of each event. With `transform`, also update downstream tables.

    Events are deduplicated against all stored ids, so even very late duplicates are detected.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        ingest.ingest_files(transaction, batch_df, landing_order())
        if transform:
            apply_new_audit_rows(transaction)
        index_new_ids(transaction)

    return sink.start("ingest_files", files_df, process_batch)


def watch_folder(
    store: Store, folder: str, checkpoint: str, poll_interval: float | None = None
) -> None:
    """Publish a manifest of the folder's new files and stream them into all tables.

    With a `poll_interval` in seconds, repeat until the process is stopped.
    """
    manifest_dir = f"{checkpoint}/announcements"
    sink = StoreSink(store, f"{checkpoint}/stream")
    while True:
        announce_new_files(store.spark, folder, manifest_dir)
        files_df = stream_manifest_files(store.spark, folder, manifest_dir)
        ingest_files(files_df, sink, transform=True).awaitTermination()
        if poll_interval is None:
            return
        time.sleep(poll_interval)


def _upsert_dimension(
    audit: DataFrame, sink: StoreSink, table: Table
) -> StreamingQuery:
    """Upsert only the keys present in each micro-batch, and update their streamed event counts."""
    summarize, merge, counts_table = _DIMENSIONS[table]
    key_cols = list(table.key)

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        with cached(summarize(batch_df)) as summary_df:
            # count() populates the cache, whose size lets Spark decide whether to broadcast the keys.
            if not summary_df.count():
                return
            merged_df = merge(transaction.read(table, matching=summary_df), summary_df)
            counts_df = (
                transaction.read(counts_table, matching=summary_df)
                .union(summary_df.select(*key_cols, "n_events"))
                .groupBy(key_cols)
                .agg(F.sum("streamed_events").alias("streamed_events"))
            )
            run_concurrently(
                transaction.spark,
                lambda: transaction.upsert(table, merged_df),
                lambda: transaction.upsert(counts_table, counts_df),
            )

    return sink.start(f"upsert_{table.name}", audit, process_batch)


def upsert_users(audit: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Upsert `users` from audit rows, and track the row count per user in `streamed_users`."""
    return _upsert_dimension(audit, sink, USERS)


def upsert_documents(audit: DataFrame, sink: StoreSink) -> StreamingQuery:
    """Upsert `documents` and `streamed_documents`. Metadata keeps its first-seen values."""
    return _upsert_dimension(audit, sink, DOCUMENTS)


def with_streamed_events(df: DataFrame, store: Store, table: Table) -> DataFrame:
    """Add the count of streamed audit rows to each row of `users` or `documents`."""
    *_, counts_table = _DIMENSIONS[table]
    return df.join(store.read(counts_table), list(table.key), "left").fillna(
        0, "streamed_events"
    )
