"""Reporting job and ad hoc SQL queries over a store."""

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.operators import reports
from inktrail.schemas import CORE_TABLES, EVENTS, STORED_TABLES
from inktrail.session import run_concurrently
from inktrail.sources.store import Store


def build_standard_reports(
    store: Store, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Return the seven standard reports by name, each sorted, from one fact table snapshot."""
    events = store.read(EVENTS)
    return {
        "dau": reports.daily_active_users(events, as_of),
        "session_duration": reports.avg_session_duration(events),
        "top_edited": reports.top_edited_documents(events),
        "shared_documents": reports.shared_documents_per_user(events),
        "dau_spikes": reports.dau_spikes(events, as_of),
        "shared_never_edited": reports.shared_never_edited(events),
        "sharers_without_edits": reports.sharers_without_edits(events),
    }


def build_report_digest(store: Store, as_of: date | None = None) -> DataFrame:
    """Union all standard reports, using the first column as the key and the second as the value."""
    # The hint tells the optimizer that no order is needed, so it drops each report's sort.
    report_dfs = [
        report.hint("rebalance").select(
            F.lit(name).alias("report_name"),
            report[0].cast("string").alias("item_key"),
            (report[1] if report.columns[1:] else F.lit(None))
            .cast("double")
            .alias("item_value"),
        )
        for name, report in build_standard_reports(store, as_of).items()
    ]
    return reduce(DataFrame.unionByName, report_dfs)


def write_reports(store: Store, output_folder: str, as_of: date | None = None) -> None:
    """Write each standard report, in its sort order, to a new Parquet folder named after it."""
    writes = [
        partial(report.write.parquet, f"{output_folder}/{name}")
        for name, report in build_standard_reports(store, as_of).items()
    ]
    run_concurrently(store.spark, *writes)


def run_sql(
    store: Store, statement: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run Spark SQL with `:name` parameters against the latest snapshot of the store.

    The four core tables, and any other table that has been written, are registered as temporary
    views under their table names.
    """
    snapshot = store.snapshot()
    for table in STORED_TABLES:
        if table in CORE_TABLES or snapshot.segments(table):
            snapshot.read(table).createOrReplaceTempView(table.name)
    return store.spark.sql(statement, args=dict(parameters or {}))
