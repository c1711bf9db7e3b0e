"""Incremental load, run as a single job or as four scheduler tasks."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from inktrail.jobs.ids import index_new_ids
from inktrail.jobs.ingest import ingest_listed_files
from inktrail.jobs.load_report import LOADED, MISSING_FOLDER, NO_NEW_FILES, LoadReport
from inktrail.jobs.refresh import REFRESH, apply_new_audit_rows, refresh_tables
from inktrail.schemas import RAW_EVENTS
from inktrail.session import run_concurrently
from inktrail.sources.filesystem import Location
from inktrail.sources.landing import list_event_files
from inktrail.sources.progress import FileCheckpoint, read_file_list
from inktrail.sources.scratch import scratch_scope
from inktrail.sources.store import Store

logger = logging.getLogger(__name__)

_LAST_FILE_LIST_KEY = "last ingested file list"


class TaskOrderError(RuntimeError):
    """Raised when the checkpoint task runs before its upstream tasks have succeeded."""


class Load:
    """Loads new event files from `input_folder` into the store at `store_root`.

    The checkpoint is written under `checkpoint_root` only after the data is committed, so a run
    that fails at any point can be retried without data loss or duplicates. If `strict`, a new
    document whose owner has no activity fails the run instead of being reported.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_folder: str,
        store_root: str,
        checkpoint_root: str,
        strict: bool = False,
    ):
        self.spark = spark
        self.input_folder = input_folder
        self.store = Store(spark, store_root)
        self.progress = FileCheckpoint(spark, checkpoint_root)
        self.strict = strict

    def run(self, transform: bool = True) -> LoadReport:
        """Ingest and optionally transform in one commit. A no-op if there are no new files."""

        def load(file_list: str, status: str) -> None:
            if status != LOADED:
                return
            with self.store.transaction() as transaction:
                listing = read_file_list(self.spark, file_list)
                ingest_listed_files(transaction, listing, self.input_folder)
                if transform:
                    apply_new_audit_rows(transaction, self.strict)
                index_new_ids(transaction)
            self.progress.mark_done(file_list)

        return self._reported(load)

    @scratch_scope()
    def discover(self) -> str:
        """Task 1: write the list of event files not yet checkpointed, and return its path."""
        return self.progress.write_list(self.progress.unseen(self._listing()))

    def ingest(self, file_list: str) -> str:
        """Task 2: commit the audit rows from the listed files, and return the file list's path."""
        with self.store.transaction() as transaction:
            ingest_listed_files(
                transaction, read_file_list(self.spark, file_list), self.input_folder
            )
            index_new_ids(transaction)
            transaction.marks[_LAST_FILE_LIST_KEY] = file_list
        return file_list

    def transform(self) -> None:
        """Task 3: commit users, documents and facts, even if this run found no new files."""
        refresh_tables(self.store, self.strict)

    def checkpoint(self, file_list: str) -> None:
        """Task 4: mark the listed files as processed, including malformed ones."""
        if self.progress.is_done(file_list):
            return
        snapshot = self.store.snapshot()
        if snapshot.marks.get(_LAST_FILE_LIST_KEY) != file_list or snapshot.unconsumed(
            RAW_EVENTS, REFRESH
        ):
            raise TaskOrderError(f"{file_list} has not been ingested and transformed")
        self.progress.mark_done(file_list)

    def run_tasks(self) -> LoadReport:
        """Run the four tasks in order, each with its own commit."""

        def load(file_list: str, _: str) -> None:
            self.ingest(file_list)
            self.transform()
            self.checkpoint(file_list)

        return self._reported(load)

    def _has_input(self) -> bool:
        return Location(self.spark, self.input_folder).exists()

    def _listing(self) -> DataFrame:
        if not self._has_input():
            logger.warning("The input folder %s does not exist", self.input_folder)
        return list_event_files(self.spark, self.input_folder)

    @scratch_scope()
    def _reported(self, load_fn: Callable[[str, str], None]) -> LoadReport:
        """Discover new files, call `load_fn` with the file list and status, and return a report."""
        before = self.store.snapshot()
        listing = self._listing()
        new_files = self.progress.unseen(listing)
        file_list, total_files = run_concurrently(
            self.spark, lambda: self.progress.write_list(new_files), listing.count
        )
        status = NO_NEW_FILES if self._has_input() else MISSING_FOLDER
        if not read_file_list(self.spark, file_list).isEmpty():
            status = LOADED
        load_fn(file_list, status)
        return LoadReport(status, total_files, file_list, before, self.store.snapshot())
