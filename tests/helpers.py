"""Helpers for building test tables and comparing results."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from inktrail import schemas
from inktrail.schemas import Table
from inktrail.sources.exports import export_path

EXPORTED_TABLES = (
    *schemas.CORE_TABLES,
    schemas.EVENT_FILES,
    schemas.INGESTED_FILES,
    schemas.ACCOUNT_REVIEWS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def utc_ts(iso_string: str, offset_seconds: float = 0) -> datetime:
    """Parse an ISO date or datetime as UTC and add `offset_seconds`."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC) + timedelta(
        seconds=offset_seconds
    )


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def fill_required_columns(rows: Iterable[Mapping]) -> list[dict]:
    """Add defaults for any required columns missing from fact or audit rows."""
    return [
        {
            "event_pk": n,
            "event_id": f"e{n}",
            "event_type": "other",
            "raw_json": "{}",
            **row,
        }
        for n, row in enumerate(rows, start=1)
    ]


def make_facts_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return make_df(spark, schemas.EVENTS, fill_required_columns(rows))


def as_bytes(content) -> bytes:
    """Return bytes unchanged, encode strings as UTF-8, and serialize anything else as JSON."""
    if isinstance(content, bytes):
        return content
    return (content if isinstance(content, str) else json.dumps(content)).encode()


def write_files(base_dir: Path, files: Mapping[str, object]) -> None:
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(as_bytes(content))


def read_exported_rows(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(export_path(data_dir, table)).to_pylist()


def collect_dicts(rows: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts with UTC timestamps, preserving row order."""
    return rows.toArrow().to_pylist()


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row[name] for name in columns or row) for row in collect_dicts(rows)]


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in EXPORTED_TABLES:
            path = export_path(data_dir, table)
            connection.read_parquet(path).create_view(Path(path).stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: Iterable[Mapping]) -> None:
    """Assert rows match on the columns of `actual_df`, ignoring order. Compare JSON by value."""

    def non_float_sort_key(row: Mapping) -> list[str]:
        return [repr(value) for value in row.values() if type(value) is not float]

    def normalize_rows(rows: Iterable[Mapping]) -> list[dict]:
        projected_rows = [
            {name: row[name] for name in actual_df.columns} for row in rows
        ]
        for row in projected_rows:
            if "raw_json" in row:
                row["raw_json"] = json.dumps(
                    json.loads(row["raw_json"]), sort_keys=True
                )
        return sorted(projected_rows, key=non_float_sort_key)

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-9) if type(value) is float else value
        )

    expected_rows = [
        {name: approx_if_float(v) for name, v in row.items()}
        for row in normalize_rows(expected)
    ]
    assert normalize_rows(collect_dicts(actual_df)) == expected_rows


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert column names and rows match the DuckDB query result, and return the row count."""
    expected = query_duckdb(data_dir, sql)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected.to_pylist())
    return expected.num_rows


def final_plan(rows: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
