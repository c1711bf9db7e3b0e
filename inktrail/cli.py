"""Command-line interface: `python -m inktrail <command>`."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from inktrail.jobs import refresh, reporting, summaries
from inktrail.jobs.analyses import ANALYSES, run_analysis
from inktrail.jobs.fields import FieldError, add_event_fields
from inktrail.jobs.ids import index_new_ids
from inktrail.jobs.load import Load, TaskOrderError
from inktrail.operators.facts import PayloadField
from inktrail.plans.catalog import named_queries
from inktrail.schemas import ACCOUNT_REVIEWS, CORE_TABLES, INGESTED_FILES, STORED_TABLES
from inktrail.session import build_session
from inktrail.sources.exports import register_export
from inktrail.sources.progress import FileCheckpoint
from inktrail.sources.store import ConcurrentWriteError, NoStoreError, Store
from inktrail.streaming.loads import watch_folder

Command = Callable[[SparkSession, Namespace], None]


def payload_field(text: str) -> PayloadField:
    """Parse NAME:TYPE[:PATH]. PATH defaults to the top-level key NAME."""
    name, field_type, *path = text.split(":", 2)
    return PayloadField(name, path[0] if path else name, field_type)


ARGUMENTS = {
    "--input": {"required": True, "help": "landing folder of JSON event files"},
    "--store": {"required": True, "help": "root folder of the stored tables"},
    "--checkpoint": {
        "required": True,
        "help": "folder that records which files are done",
    },
    "--export": {"required": True, "help": "folder with one Parquet dataset per table"},
    "--file-list": {"required": True, "help": "the location that `discover` printed"},
    "--strict": {
        "action": "store_true",
        "help": "refuse the run if a new owner never acted",
    },
    "--as-of": {"type": date.fromisoformat, "help": "the last day to look back from"},
    "--pause": {
        "type": float,
        "help": "seconds between batches (default: catch up and end)",
    },
    "--output": {
        "help": "write Parquet to this new folder instead of printing a preview"
    },
    "--param": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "binds :NAME",
    },
    "statement": {"help": "a Spark SQL statement"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "analysis": {
        "choices": sorted(ANALYSES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "fields": {"type": payload_field, "nargs": "+", "metavar": "NAME:TYPE[:PATH]"},
    "reviews": {"help": "Parquet data with user_id, reviewed_at and verdict"},
}
LOCATIONS = ("--input", "--store", "--checkpoint")
USER_ERRORS = (
    refresh.UnknownOwnersError,
    TaskOrderError,
    ConcurrentWriteError,
    NoStoreError,
    FieldError,
)


def _create_loader(spark: SparkSession, args: Namespace) -> Load:
    return Load(
        spark, args.input, args.store, args.checkpoint, getattr(args, "strict", False)
    )


def _open_store(spark: SparkSession, args: Namespace) -> Store:
    return Store.existing(spark, args.store)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(50, truncate=False)


def run(spark: SparkSession, args: Namespace) -> None:
    """Load new event files, update all tables in one commit, and print a summary."""
    result = _create_loader(spark, args).run()
    for skipped in result.skipped_files().toLocalIterator():
        print(f"Skipped {skipped.source_file}: {skipped.reason}")
    _write_or_show(result.files().drop("n_bytes", "landed_at"), args.output)
    result.summary().show(vertical=True)
    result.totals().show()


def discover(spark: SparkSession, args: Namespace) -> None:
    """Task 1 of 4: list the new files, and print the list's location."""
    print(_create_loader(spark, args).discover())


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Task 2 of 4: append the listed files' events to the audit table."""
    print(_create_loader(spark, args).ingest(args.file_list))


def transform(spark: SparkSession, args: Namespace) -> None:
    """Task 3 of 4: refresh the user, document and fact tables."""
    refresh.refresh_tables(Store(spark, args.store), args.strict)


def checkpoint(spark: SparkSession, args: Namespace) -> None:
    """Task 4 of 4: mark the listed files as processed."""
    _create_loader(spark, args).checkpoint(args.file_list)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Load event files continuously as they land."""
    watch_folder(Store(spark, args.store), args.input, args.checkpoint, args.pause)


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a store and a checkpoint from exported tables, without copying them."""
    store = Store(spark, args.store)
    register_export(store, args.export, *CORE_TABLES)
    with store.transaction() as transaction:
        index_new_ids(transaction)
    register_export(FileCheckpoint(spark, args.checkpoint), args.export, INGESTED_FILES)


def extend(spark: SparkSession, args: Namespace) -> None:
    """Add payload fields to the fact table, backfill them, and populate them in future loads."""
    add_event_fields(_open_store(spark, args), args.fields)


def label(spark: SparkSession, args: Namespace) -> None:
    """Store manual account reviews as training labels for the abuse model."""
    with _open_store(spark, args).transaction() as transaction:
        transaction.append(ACCOUNT_REVIEWS, spark.read.parquet(args.reviews))


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild users, documents and facts from the audit table alone."""
    refresh.rebuild_tables(_open_store(spark, args), args.strict)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Backfill null document titles and owners."""
    refresh.repair_document_metadata(_open_store(spark, args))


def summarize(spark: SparkSession, args: Namespace) -> None:
    """Update the daily users, the daily sketches and the activity roll-up."""
    store = _open_store(spark, args)
    summaries.restate_daily_users(store)
    summaries.update_user_sketches(store)
    summaries.publish_activity_rollup(store)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge small segments, and print the folders that the current tables no longer use."""
    store = _open_store(spark, args)
    with store.transaction() as transaction:
        for table in STORED_TABLES:
            transaction.compact(table)
    for folder in store.snapshot().unused_folders():
        print(folder)


def report(spark: SparkSession, args: Namespace) -> None:
    """Generate the seven standard reports, as of today by default."""
    store = _open_store(spark, args)
    if args.output:
        reporting.write_reports(store, args.output, args.as_of)
        return
    for name, report_df in reporting.build_standard_reports(store, args.as_of).items():
        print(name)
        _write_or_show(report_df, None)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement over the stored tables."""
    parameters = dict(binding.split("=", 1) for binding in args.param)
    _write_or_show(
        reporting.run_sql(_open_store(spark, args), args.statement, parameters),
        args.output,
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named analysis over the stored tables, as of today by default."""
    _write_or_show(
        run_analysis(args.analysis, _open_store(spark, args), args.as_of), args.output
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Run a named query or load step over an export without modifying it."""
    _write_or_show(named_queries()[args.name](spark, args.export), args.output)


COMMANDS: dict[Command, Sequence[str]] = {
    run: [*LOCATIONS, "--strict", "--output"],
    discover: LOCATIONS,
    ingest: [*LOCATIONS, "--file-list"],
    transform: ["--store", "--strict"],
    checkpoint: [*LOCATIONS, "--file-list"],
    stream: [*LOCATIONS, "--pause"],
    adopt: ["--export", "--store", "--checkpoint"],
    extend: ["fields", "--store"],
    label: ["reviews", "--store"],
    rebuild: ["--store", "--strict"],
    repair: ["--store"],
    summarize: ["--store"],
    compact: ["--store"],
    report: ["--store", "--as-of", "--output"],
    sql: ["statement", "--store", "--param", "--output"],
    query: ["analysis", "--store", "--as-of", "--output"],
    replay: ["name", "--export", "--output"],
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="inktrail")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arg_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. A rejected run makes no changes and returns 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.command(build_session(), args)
    except USER_ERRORS as error:
        print(error, file=sys.stderr)
        if isinstance(error, refresh.UnknownOwnersError):
            _write_or_show(error.offenders, None)
        return 1
    return 0
