"""Scratch space for intermediate data in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from inktrail.sources.filesystem import ManagedFolder

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="inktrail-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder, deleted when its `scratch_scope` ends or else on application exit."""
    folder = ManagedFolder(spark, _shared_root(spark), "inktrail-")
    folder.create()
    if (scoped_folders := _scope.get()) is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)
    return str(folder)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that they do not accumulate in loops."""
    scoped_folders: list[ManagedFolder] = []
    token = _scope.set(scoped_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def _write_and_read(rows: DataFrame, folder: str, compression: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write `rows` to scratch space and read them back.

    This truncates lineage in a way that survives executor loss, pins non-deterministic results,
    and gives the optimizer accurate size statistics.
    """
    return _write_and_read(rows, scratch_folder(rows.sparkSession), compression)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch data when the block exits."""
    folder = ManagedFolder(
        rows.sparkSession, _shared_root(rows.sparkSession), "inktrail-"
    )
    try:
        yield _write_and_read(rows, str(folder), "snappy")
    finally:
        folder.remove()


def make_materializer(source: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a `materialize` function for DataFrames no larger than the stored table `source`.

    The output file count is capped at the partition count of `source` or the cluster's core count,
    whichever is larger, regardless of the session's shuffle partitions.
    """
    parallelism = source.sparkSession.sparkContext.defaultParallelism
    max_files = max(source.rdd.getNumPartitions(), parallelism)
    return lambda rows: materialize(rows.coalesce(max_files))
