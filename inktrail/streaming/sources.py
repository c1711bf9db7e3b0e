"""File-based streaming sources.

Event files are streamed through *manifests*: Parquet listings of landed files, stored in the
`announcements` folder. Spark then tracks one entry per manifest instead of every path, and does not
skip files that its built-in file source treats as hidden. A manifest also records each file's
arrival time, so ordering does not depend on how a file system handles modification times.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from inktrail.operators.records import filter_event_files
from inktrail.schemas import Table
from inktrail.session import configure
from inktrail.sources.filesystem import Location, ManagedFolder
from inktrail.sources.landing import LISTING_SCHEMA, list_event_files, read_listed_files
from inktrail.sources.scratch import scratch_scope

# By default, Spark ignores a new file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def _create_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    reader = configure(spark).readStream.schema(schema)
    return reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive under `folder`, using the table's fixed schema."""
    reader = _create_stream_reader(spark, table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def publish_manifest(listing_df: DataFrame, announcements: str) -> None:
    """Publish a manifest of the listed event files that are not in an earlier manifest.

    The listing, e.g. from an uploader, needs `source_file` (relative), `n_bytes` and `landed_at`.
    """
    spark = listing_df.sparkSession
    reader = spark.read.schema(LISTING_SCHEMA)
    new_files_df = filter_event_files(listing_df).to(StructType.fromDDL(LISTING_SCHEMA))
    if Location(spark, announcements).exists():
        published_df = reader.parquet(announcements, recursiveFileLookup=True)
        new_files_df = new_files_df.join(published_df, "source_file", "left_anti")
    # Streams ignore the `_`-prefixed folder until it is renamed, so they never read a partial manifest.
    staging_dir = ManagedFolder(spark, announcements, "_")
    new_files_df.write.parquet(f"{staging_dir}/files")
    if reader.parquet(f"{staging_dir}/files").isEmpty():
        staging_dir.remove()
    else:
        staging_dir.rename(staging_dir.name.removeprefix("_"))


@scratch_scope()
def announce_new_files(spark: SparkSession, folder: str, announcements: str) -> None:
    """List `folder` on the executors and publish a manifest of new files, with mtime as `landed_at`."""
    publish_manifest(list_event_files(spark, folder), announcements)


def stream_manifest_files(
    spark: SparkSession, folder: str, announcements: str
) -> DataFrame:
    """Stream the full contents of event files as manifests list them, regardless of file age."""
    return read_listed_files(
        _create_stream_reader(spark, LISTING_SCHEMA).parquet(announcements), folder
    )
