"""List and read the JSON event files in the landing folder.

Batch loads list and read the directory tree on the executors. Spark's built-in file source would
hold the whole listing in one process, cannot restrict a scan to the paths in another table, and
skips empty files and names that start with `_` or `.`.
"""

import os
import re
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.operators.records import EVENT_FILE_SUFFIX
from inktrail.schemas import EVENT_FILES
from inktrail.session import shuffle_partitions
from inktrail.sources.filesystem import Location
from inktrail.sources.scratch import materialize

LISTING_SCHEMA = "source_file string, n_bytes bigint, landed_at timestamp"

# Per-task listing limits. Once either is reached, remaining subfolders are deferred to the next pass.
FOLDERS_PER_TASK = 500
FILES_PER_TASK = 100_000

# Keep Arrow batches small: file contents are copied several times during transfer to the JVM.
_BYTES_PER_BATCH = 2**20
_NAMES_PER_BATCH = 10_000

Batches = Iterator[pa.RecordBatch]


def resolve_filesystem(
    spark: SparkSession, folder: str
) -> tuple[arrow_fs.FileSystem, str]:
    """Return a PyArrow file system usable on executors, and the path prefix of `folder` on it."""
    uri = re.sub(r"^s3[an]:", "s3:", Location(spark, folder).uri)
    filesystem, path = arrow_fs.FileSystem.from_uri(uri)
    return filesystem, path.rstrip("/") + "/"


def list_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative path, size and modification time of every event file under `folder`.

    A small tree is listed by a single task. A large one is listed in parallel: each pass
    repartitions the folders that the previous pass deferred. A missing folder yields no rows.
    """
    filesystem, prefix = resolve_filesystem(spark, folder)
    pending_df = spark.range(1, numPartitions=1).select(F.lit("").alias("source_file"))
    files_df = None
    while True:
        entries_df = materialize(_walk(pending_df, filesystem, prefix))
        new_files_df = entries_df.filter(~F.col("is_folder")).drop("is_folder")
        files_df = (
            new_files_df if files_df is None else files_df.unionByName(new_files_df)
        )
        pending_df = entries_df.filter("is_folder").select("source_file")
        if pending_df.isEmpty():
            return files_df
        pending_df = pending_df.repartition(shuffle_partitions(spark), "source_file")


def _walk(
    folders_df: DataFrame, filesystem: arrow_fs.FileSystem, prefix: str
) -> DataFrame:
    """List the event files under `folders_df`, plus any subfolders deferred to the next pass."""
    entry_schema = pa.schema(
        {
            "source_file": pa.string(),
            "n_bytes": pa.int64(),
            "landed_at": pa.timestamp("us", "UTC"),
            "is_folder": pa.bool_(),
        }
    )

    def iter_entries(folder: str) -> Iterator[arrow_fs.FileInfo]:
        """Yield a folder's entries. PyArrow lists eagerly, so local folders are read in chunks."""
        if not isinstance(filesystem, arrow_fs.LocalFileSystem):
            yield from filesystem.get_file_info(
                arrow_fs.FileSelector(folder, allow_not_found=True)
            )
            return
        with suppress(FileNotFoundError), os.scandir(folder) as dir_entries:
            while paths := [
                entry.path for entry in islice(dir_entries, _NAMES_PER_BATCH)
            ]:
                yield from filesystem.get_file_info(paths)

    def walk_partition(batches: Batches) -> Batches:
        folder_budget = FOLDERS_PER_TASK
        file_budget = FILES_PER_TASK
        pending = [
            (path, True)
            for batch in batches
            for path in batch["source_file"].to_pylist()
        ]
        while pending:
            path, is_assigned = pending.pop()
            if not is_assigned and min(folder_budget, file_budget) <= 0:
                deferred = [{"source_file": path, "is_folder": True}]
                yield pa.RecordBatch.from_pylist(deferred, entry_schema)
                continue
            files = []
            for entry in iter_entries(prefix + path):
                if entry.type == arrow_fs.FileType.Directory:
                    pending.append((f"{path}{entry.base_name}/", False))
                elif entry.is_file and entry.base_name.endswith(EVENT_FILE_SUFFIX):
                    values = (
                        path + entry.base_name,
                        entry.size,
                        entry.mtime_ns // 1000,
                        False,
                    )
                    files.append(dict(zip(entry_schema.names, values)))
                    file_budget -= 1
                if len(files) == _NAMES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(files, entry_schema)
                    files = []
            folder_budget -= 1
            yield pa.RecordBatch.from_pylist(files, entry_schema)

    return folders_df.mapInArrow(walk_partition, f"{LISTING_SCHEMA}, is_folder boolean")


def read_listed_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the bytes of exactly the files in `listing_df`. An unreadable file fails the job."""
    spark = listing_df.sparkSession
    filesystem, prefix = resolve_filesystem(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, path in enumerate(
                batch["source_file"].to_pylist(), start=1
            ):
                with filesystem.open_input_file(prefix + path) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or files_read == batch.num_rows:
                    chunk = batch.slice(files_read - len(contents), len(contents))
                    yield chunk.append_column(
                        "file_bytes", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    paths_df = listing_df.select("source_file", "landed_at")
    repartitioned_df = paths_df.repartition(shuffle_partitions(spark), "source_file")
    return repartitioned_df.mapInArrow(read_partition, EVENT_FILES.ddl)


def read_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full contents of every event file under `folder`."""
    return read_listed_files(list_event_files(spark, folder), folder)
