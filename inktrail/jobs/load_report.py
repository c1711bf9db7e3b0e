"""Metrics on the files and records that a load discovered, skipped and stored."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.functions.splitting import INVALID, OK, SCALAR, TOO_DEEP
from inktrail.schemas import DOCUMENTS, EVENTS, FILE_STATS, RAW_EVENTS, USERS
from inktrail.sources.progress import read_file_list
from inktrail.sources.store import Snapshot

MISSING_FOLDER = "missing_folder"
NO_NEW_FILES = "no_new_files"
LOADED = "loaded"

_FILE_COUNTS = {
    "invalid_files": INVALID,
    "scalar_files": SCALAR,
    "too_deep_files": TOO_DEEP,
}
_RECORD_COUNTS = ("skipped_missing_event_id", "skipped_missing_event_type", "accepted")
_ROW_COUNT_TABLES = {
    "raw_rows": RAW_EVENTS,
    "user_rows": USERS,
    "document_rows": DOCUMENTS,
    "event_rows": EVENTS,
}


@dataclass(frozen=True)
class LoadReport:
    """A load's status, total file count, list of new files, and before and after snapshots.

    Tables are read lazily, and later loads do not affect the results.
    """

    status: str
    total_files: int
    file_list: str
    before: Snapshot
    after: Snapshot

    def files(self) -> DataFrame:
        """Return each new file's status and its counts of records read, accepted and skipped."""
        return self.after.read(
            FILE_STATS, matching=read_file_list(self.after.spark, self.file_list)
        )

    def skipped_files(self) -> DataFrame:
        """Return the new files that could not be loaded, each with a `reason`."""
        skipped = self.files().filter(F.col("status") != OK)
        return skipped.select("source_file", F.col("status").alias("reason"))

    def summary(self) -> DataFrame:
        """Return one row counting files found, files and records skipped, and events stored."""
        rows_added = (
            self.after.read(RAW_EVENTS, after=self.before.version)
            .agg(F.count("*"))
            .scalar()
        )
        return self.files().select(
            F.lit(self.status).alias("status"),
            F.lit(self.total_files).cast("bigint").alias("total_files"),
            F.count("*").alias("new_files"),
            *[
                F.count_if(F.col("status") == status).alias(name)
                for name, status in _FILE_COUNTS.items()
            ],
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _RECORD_COUNTS],
            rows_added.alias("audit_rows_added"),
        )

    def totals(self) -> DataFrame:
        """Return one row counting new files (including malformed ones) and post-load table rows."""
        row_counts = [
            self.after.read(table).agg(F.count("*")).scalar().alias(name)
            for name, table in _ROW_COUNT_TABLES.items()
        ]
        listing = read_file_list(self.after.spark, self.file_list)
        return listing.select(F.count("*").alias("new_files"), *row_counts)
