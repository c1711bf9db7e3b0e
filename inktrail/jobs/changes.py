"""Compute row counts and per-run changes from store snapshots."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.schemas import CORE_TABLES, DOCUMENTS, EVENTS, USERS, Table
from inktrail.sources.store import Snapshot

_TIMESTAMP_COLUMNS = {
    EVENTS: "event_ts",
    USERS: "first_seen_ts",
    DOCUMENTS: "created_ts",
}


def row_totals(before: Snapshot, after: Snapshot) -> DataFrame:
    """Count the rows in each of the four core tables before and after a run."""
    totals = [
        after.read(table).select(
            F.lit(table.name).alias("table_name"),
            before.read(table).agg(F.count("*")).scalar().alias("rows_before"),
            F.count("*").alias("rows_after"),
        )
        for table in CORE_TABLES
    ]
    return reduce(DataFrame.unionByName, totals)


def with_previous_version(before: Snapshot, after: Snapshot, table: Table) -> DataFrame:
    """Return a table's rows after a run, with their `previous` version and an `is_new` flag."""
    previous_df = before.read(table).select(
        *table.key, F.struct(*table.columns).alias("previous")
    )
    return (
        after.read(table)
        .join(previous_df, list(table.key), "left")
        .withColumn("is_new", F.col("previous")[table.key[0]].isNull())
    )


def with_appended_flag(before: Snapshot, after: Snapshot, table: Table) -> DataFrame:
    """Return an append-only table's rows after a run, with an `is_new` flag."""
    appended_df = after.read(table, after=before.version).withColumn(
        "is_new", F.lit(True)
    )
    return (
        before.read(table).withColumn("is_new", F.lit(False)).unionByName(appended_df)
    )


def refresh_summary(before: Snapshot, after: Snapshot) -> DataFrame:
    """Count the rows a refresh inserted and updated in the user, document and fact tables."""
    summaries = [
        with_previous_version(before, after, table).select(
            F.lit(table.name).alias("table_name"),
            F.count_if("is_new").alias("rows_inserted"),
            F.count_if(F.struct(*table.columns) != F.col("previous")).alias(
                "rows_updated"
            ),
            F.count("*").alias("rows_after"),
        )
        for table in (USERS, DOCUMENTS)
    ]
    # The fact table is append-only, so count the rows in new segments to avoid a join.
    appended_count = after.read(EVENTS, after=before.version).agg(F.count("*")).scalar()
    summaries.append(
        after.read(EVENTS).select(
            F.lit(EVENTS.name).alias("table_name"),
            appended_count.alias("rows_inserted"),
            F.lit(0).cast("bigint").alias("rows_updated"),
            F.count("*").alias("rows_after"),
        )
    )
    return reduce(DataFrame.unionByName, summaries)


def rows_per_day(snapshot: Snapshot) -> DataFrame:
    """Count facts by event date, users by first-seen date and documents by creation date.

    Rows without a timestamp are grouped under a null date.
    """
    date_dfs = [
        snapshot.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.to_date(column).alias("stored_date"),
        )
        for table, column in _TIMESTAMP_COLUMNS.items()
    ]
    combined_df = reduce(DataFrame.unionByName, date_dfs)
    return combined_df.groupBy("table_name", "stored_date").agg(
        F.count("*").alias("n_rows")
    )
