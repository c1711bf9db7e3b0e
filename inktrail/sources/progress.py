"""File checkpoint that tracks which landing files have been ingested."""

from pyspark.sql import DataFrame, SparkSession

from inktrail.schemas import INGESTED_FILES
from inktrail.sources.filesystem import ManagedFolder
from inktrail.sources.landing import LISTING_SCHEMA
from inktrail.sources.store import Store

MAX_LISTS = 16


class FileCheckpoint(Store):
    """Tracks the paths ingested by batch loads in a table that listings can be joined against.

    The tasks of a run exchange a *file list*: the location of a Parquet listing. Only that short
    string passes through the scheduler, regardless of the number of files.
    """

    def unseen(self, listing_df: DataFrame) -> DataFrame:
        """Return the files not yet ingested, matching on exact path and ignoring content changes."""
        return listing_df.join(self.read(INGESTED_FILES), "source_file", "left_anti")

    def write_list(self, listing_df: DataFrame) -> str:
        """Write a file list that pins the input of one run, and return its location."""
        location = str(ManagedFolder(self.spark, f"{self.root}/lists", "files-"))
        listing_df.hint("rebalance").write.parquet(location)
        return location

    def is_done(self, file_list_path: str) -> bool:
        """Return whether every path in the file list is already checkpointed."""
        return self.unseen(read_file_list(self.spark, file_list_path)).isEmpty()

    def mark_done(self, file_list_path: str) -> None:
        """Checkpoint every path in the file list, periodically compacting the earlier lists."""
        with self.transaction() as transaction:
            if transaction.version % MAX_LISTS == 0:
                transaction.compact(INGESTED_FILES)
            transaction.adopt(INGESTED_FILES, file_list_path)


def read_file_list(spark: SparkSession, file_list_path: str) -> DataFrame:
    """Read a file list written by `FileCheckpoint.write_list`."""
    return spark.read.schema(LISTING_SCHEMA).parquet(file_list_path)
