"""Ingest event files into the append-only audit table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from inktrail.jobs.ids import find_candidate_duplicates
from inktrail.operators import records
from inktrail.operators.keyed import filter_new_rows
from inktrail.schemas import FILE_STATS, QUARANTINE, RAW_EVENTS
from inktrail.session import cached, run_concurrently, temporary_settings
from inktrail.sources.landing import read_listed_files
from inktrail.sources.store import Transaction

# Records are mostly unique, so cache compression would build a dictionary only to discard it.
_UNCOMPRESSED_CACHE_CONF = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def quarantine_rejects(transaction: Transaction, entries: DataFrame) -> None:
    """Write rejected records to the quarantine table in full, so they can be fixed and resent."""
    transaction.append(QUARANTINE, records.rejected_records(entries).hint("rebalance"))


def ingest_files(
    transaction: Transaction, files: DataFrame, order_by: Sequence[Column]
) -> None:
    """Append new events to the audit table, keeping the first occurrence by `order_by`.

    The files are parsed once. Rejected records go to the quarantine table and per-file counts to
    `file_stats`. Malformed content never fails the load.
    """
    entries = records.parse_file_entries(files)
    with temporary_settings(files.sparkSession, _UNCOMPRESSED_CACHE_CONF), cached(
        entries
    ):
        transaction.append(FILE_STATS, records.compute_file_stats(entries))
        existing_ids = find_candidate_duplicates(transaction, RAW_EVENTS, entries)
        new_rows = filter_new_rows(
            records.build_audit_rows(entries, order_by), existing_ids, RAW_EVENTS.key
        )
        run_concurrently(
            transaction.spark,
            lambda: transaction.append(RAW_EVENTS, new_rows),
            lambda: quarantine_rejects(transaction, entries),
        )


def ingest_listed_files(
    transaction: Transaction, listing: DataFrame, folder: str
) -> None:
    """Ingest the listed files from a landing folder, in path order.

    Unchanged files that were already ingested by a run that stopped before checkpointing are
    not read again.
    """
    new_files = filter_new_rows(listing, transaction.read(FILE_STATS), FILE_STATS.key)
    if not new_files.isEmpty():
        ingest_files(
            transaction, read_listed_files(new_files, folder), records.path_order()
        )
