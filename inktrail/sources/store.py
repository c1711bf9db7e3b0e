"""Parquet tables with atomic multi-table transactions.

Spark writes every change to a new folder, called a segment. A change becomes visible when a small
JSON commit file references that folder, so readers never see the output of a failed run::

    <root>/commits/0000000002.json
    <root>/events/segment=0000000002-<id>/event_month=2024-06-01/part-*.parquet
"""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from itertools import groupby
from posixpath import basename
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.operators.keyed import last_per_key
from inktrail.schemas import MONTH, Table
from inktrail.session import configure
from inktrail.sources.filesystem import Location, ManagedFolder

MAX_UPSERT_SEGMENTS = 16
SMALL_SEGMENT_BYTES = 2**30

# Version hint that avoids listing the commit log to find the latest. It may be stale or missing.
_LATEST_COMMIT_FILE = "commits/latest"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. Nothing was changed, and the run can be retried."""


class NoStoreError(RuntimeError):
    """No commit exists at a location that should contain a store."""


class Segment(NamedTuple):
    """A data folder of a table. `kind` is "rows", "upsert", or "adopted" for an external folder."""

    folder: str
    version: int
    kind: str


def _segment_prefix(version: int) -> str:
    return f"segment={version:010d}-"


def _commit_file(version: int) -> str:
    return f"commits/{version:010d}.json"


class Snapshot:
    """All tables of a store as of one commit, with that commit's metadata in `marks`."""

    def __init__(self, spark: SparkSession, root: str, commit: dict[str, Any]):
        self.spark = spark
        self.root = root
        self.version: int = commit["version"]
        self.marks: dict[str, Any] = dict(commit["marks"])
        self._segments = {
            name: [Segment(**segment) for segment in segments]
            for name, segments in commit["tables"].items()
        }

    def segments(self, table: Table, after: int = 0) -> list[Segment]:
        """Return the table's segments that were committed after version `after`."""
        return [s for s in self._segments.get(table.name, []) if s.version > after]

    def read(
        self, table: Table, after: int = 0, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally only rows written `after` a version or `matching` some keys."""
        df = self._merge(table, self.segments(table, after), matching)
        return (
            df.dropna(subset=table.withdrawn_if_null) if table.withdrawn_if_null else df
        )

    def types(self, table: Table) -> dict[str, str]:
        """Return the table's column types by name, including columns added in this store."""
        return table.types | self.marks.get(f"columns added to {table.name}", {})

    def consumers(self, table: Table) -> dict[str, int]:
        """Return each incremental consumer's offset: the last version of the table it consumed."""
        return self.marks.get(f"consumers of {table.name}", {})

    def unconsumed(self, table: Table, consumer: str) -> list[Segment]:
        """Return the table's segments written after the offset of `consumer`."""
        return self.segments(table, after=self.consumers(table).get(consumer, 0))

    def unused_folders(self) -> list[str]:
        """List folders of replaced segments and killed runs. Only older snapshots may need them."""
        used = {
            segment.folder
            for segments in self._segments.values()
            for segment in segments
        }
        next_prefix = _segment_prefix(self.version + 1)
        names = {
            path: basename(path) for path in self._location("*/segment=*").matches()
        }
        return [
            path
            for path, name in names.items()
            if name not in used and name < next_prefix
        ]

    def _location(self, relative_path: str) -> Location:
        return Location(self.spark, f"{self.root}/{relative_path}")

    def _merge(
        self, table: Table, segments: list[Segment], matching: DataFrame | None = None
    ) -> DataFrame:
        """Merge segments on read. The base is anti-joined with the upserts, not re-aggregated."""

        def scan(subset: list[Segment]) -> DataFrame:
            df = self._scan(table, subset)
            return (
                df
                if matching is None
                else df.join(matching, list(table.key), "left_semi")
            )

        upsert_indices = [i for i, s in enumerate(segments) if i and s.kind == "upsert"]
        if not upsert_indices:
            merged_df = scan(segments)
        else:
            base_df = scan(segments[: upsert_indices[0]])
            delta_df = scan(segments[upsert_indices[0] :])
            unchanged_df = base_df.join(delta_df, list(table.key), "left_anti")
            merged_df = unchanged_df.unionByName(
                last_per_key(delta_df, table.key, ["segment"])
            )
        return merged_df.drop("segment")

    def _scan(self, table: Table, segments: list[Segment]) -> DataFrame:
        base_path = f"{self.root}/{table.name}"
        managed = [f"{base_path}/{s.folder}" for s in segments if s.kind != "adopted"]
        external = [s.folder for s in segments if s.kind == "adopted"]
        ddl = ", ".join(
            f"`{name}` {dtype}" for name, dtype in self.types(table).items()
        )
        schema = f"{ddl}, segment string" + (
            f", {MONTH} date" if table.month_of else ""
        )
        dfs = []
        if managed:
            dfs.append(
                self.spark.read.schema(schema)
                .option("basePath", base_path)
                .parquet(*managed)
            )
        if external:
            derived_cols = {"segment": F.lit("")}
            if table.month_of:
                derived_cols[MONTH] = F.trunc(table.month_of, "month")
            dfs.append(
                self.spark.read.schema(ddl).parquet(*external).withColumns(derived_cols)
            )
        if not dfs:
            return self.spark.createDataFrame([], schema).limit(0)
        return reduce(DataFrame.unionByName, dfs)


class Transaction(Snapshot):
    """Changes staged on top of a snapshot, visible only to this transaction until it commits.

    Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: str, commit: dict[str, Any]):
        super().__init__(spark, root, commit)
        self.before = Snapshot(spark, root, commit)
        self.version += 1
        self._written: list[ManagedFolder] = []

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._segments[table.name] = [
            *self.segments(table),
            self._write(table, df, "rows"),
        ]

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        self._segments[table.name] = [self._write(table, df, "rows")]

    def truncate(self, table: Table) -> None:
        """Empty the table. Its files are retained for readers of earlier snapshots."""
        self._segments.pop(table.name, None)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert or overwrite rows by key. Only `df` is written; reads keep the latest per key."""
        self._segments[table.name] = [
            *self.segments(table),
            self._write(table, df, "upsert"),
        ]
        if len(self.segments(table)) > MAX_UPSERT_SEGMENTS:
            self.compact(table)

    def adopt(self, table: Table, path: str) -> None:
        """Add existing Parquet data to the table without copying it. It must not change later."""
        folder = str(Location(self.spark, path))
        if all(segment.folder != folder for segment in self.segments(table)):
            external_segment = Segment(folder, self.version, "adopted")
            self._segments[table.name] = [*self.segments(table), external_segment]

    def add_columns(
        self,
        table: Table,
        types: Mapping[str, str],
        backfill: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite an insert-only table with added columns. Consumed rows are not redelivered."""
        metadata_key = f"columns added to {table.name}"
        self.marks[metadata_key] = self.marks.get(metadata_key, {}) | dict(types)
        offsets = self.consumers(table).values()
        groups = groupby(
            self.segments(table),
            lambda s: sum(s.version > offset for offset in offsets),
        )
        self._segments[table.name] = [
            self._write(table, backfill(self._scan(table, group)), "rows")._replace(
                version=max(segment.version for segment in group)
            )
            for group in [list(group) for _, group in groups]
        ]

    def staged(self, table: Table) -> DataFrame:
        """Return the rows that this transaction has written to the table so far."""
        return self.read(table, after=self.before.version)

    def take_new(self, table: Table, consumer: str) -> DataFrame | None:
        """Consume the rows added since `consumer` last committed, or return None if nothing was.

        Rows staged by this transaction are included, so write to the table first.
        """
        segments = self.unconsumed(table, consumer)
        if not segments:
            return None
        self.mark_taken(table, consumer)
        return self._scan(table, segments).drop("segment")

    def mark_taken(self, table: Table, consumer: str) -> None:
        """Advance the offset of `consumer` on the table to this transaction's version."""
        self.marks[f"consumers of {table.name}"] = self.consumers(table) | {
            consumer: self.version
        }

    def compact(self, table: Table) -> None:
        """Merge the table's small segments, except those that a consumer has not yet processed."""
        segments = self.segments(table)
        if any(segment.kind == "upsert" for segment in segments):
            self._fold_upserts(table)
            return
        min_offset = min(self.consumers(table).values(), default=self.version)
        small_segments = [
            segment
            for segment in segments
            if segment.version <= min_offset
            and self._size(table, segment) < SMALL_SEGMENT_BYTES
        ]
        if len(small_segments) > 1:
            merged = self._write(table, self._scan(table, small_segments), "rows")
            retained = [
                segment for segment in segments if segment not in small_segments
            ]
            version = max(segment.version for segment in small_segments)
            self._segments[table.name] = [merged._replace(version=version), *retained]

    def _fold_upserts(self, table: Table) -> None:
        """Compact the newest segments, stopping at one that is over twice their combined size.

        A large base is thus rewritten only once its deltas reach half its size.
        """
        retained = self.segments(table)
        to_merge = []
        total_bytes = 0
        while retained:
            segment_bytes = self._size(table, retained[-1])
            if len(to_merge) > 1 and segment_bytes > 2 * total_bytes:
                break
            to_merge.insert(0, retained.pop())
            total_bytes += segment_bytes
        if len(to_merge) > 1:
            merged_df = self._merge(table, to_merge) if retained else self.read(table)
            self._segments[table.name] = [
                *retained,
                self._write(table, merged_df, "upsert"),
            ]

    def _size(self, table: Table, segment: Segment) -> int:
        if segment.kind == "adopted":
            return Location(self.spark, segment.folder).size()
        return self._location(f"{table.name}/{segment.folder}").size()

    def _write(self, table: Table, df: DataFrame, kind: str) -> Segment:
        prefix = f"{_segment_prefix(self.version)}{len(self._written):04d}-"
        folder = ManagedFolder(self.spark, f"{self.root}/{table.name}", prefix)
        self._written.append(folder)
        types = self.types(table)
        df = df.selectExpr(
            [f"CAST(`{name}` AS {dtype})" for name, dtype in types.items()]
        )
        partition_cols = [MONTH] if table.month_of else []
        if partition_cols:
            df = df.withColumn(MONTH, F.trunc(table.month_of, "month"))
        if table.sort_by:
            df = df.sortWithinPartitions(*partition_cols, *table.sort_by)
        df.write.partitionBy(*partition_cols).parquet(str(folder))
        return Segment(folder.name, self.version, kind)

    def commit(self) -> None:
        """Publish all staged changes. No commit is written if nothing changed."""
        if self._segments == self.before._segments and self.marks == self.before.marks:
            self.version = self.before.version
            return
        tables = {
            name: [s._asdict() for s in segments]
            for name, segments in self._segments.items()
        }
        commit_json = json.dumps(
            {"version": self.version, "tables": tables, "marks": self.marks}
        )
        try:
            self._location(_commit_file(self.version)).publish_text(commit_json)
        except FileExistsError as exc:
            self.roll_back()
            raise ConcurrentWriteError(
                f"{exc} was committed by another writer"
            ) from exc
        self._location(_LATEST_COMMIT_FILE).write_text(str(self.version))

    def roll_back(self) -> None:
        """Remove the folders that this transaction wrote."""
        for folder in self._written:
            folder.remove()


class Store:
    """The tables under one root folder. Supports one writer at a time and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = str(Location(spark, root))

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Store":
        """Open the store at `root`. Raise if missing, so a mistyped path is not read as empty."""
        store = cls(spark, root)
        if not store.snapshot().version:
            raise NoStoreError(f"There is no store at {store.root}")
        return store

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. It stays readable while later runs commit."""
        return Snapshot(self.spark, self.root, self._last_commit())

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed rows of a table. The result is empty if it was never written."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically, or roll them back if it raises."""
        transaction = Transaction(self.spark, self.root, self._last_commit())
        try:
            yield transaction
        except BaseException:
            transaction.roll_back()
            raise
        transaction.commit()

    def _last_commit(self) -> dict[str, Any]:
        def resolve(relative_path: str) -> Location:
            return Location(self.spark, f"{self.root}/{relative_path}")

        try:
            version = int(
                resolve(_LATEST_COMMIT_FILE).read_text()
                if resolve(_LATEST_COMMIT_FILE).exists()
                else ""
            )
        except (Py4JJavaError, ValueError):
            latest_file = resolve("commits/*.json").last_match()
            version = (
                json.loads(latest_file.read_text())["version"] if latest_file else 0
            )
        while resolve(_commit_file(version + 1)).exists():
            version += 1
        if not version:
            return {"version": 0, "tables": {}, "marks": {}}
        return json.loads(resolve(_commit_file(version)).read_text())
