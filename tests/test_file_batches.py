"""Test that Python memory stays bounded regardless of files per task, using synthetic events."""

import json

import pyarrow as pa
import pytest

from inktrail.functions.splitting import split_files
from inktrail.jobs.load import Load
from inktrail.operators import quality, records
from inktrail.session import temporary_settings
from inktrail.sources import landing
from tests import helpers, python_steps
from tests.python_steps import MB


def test_record_decoding_uses_bounded_memory(spark, monkeypatch):
    text = json.dumps(
        [{"event_id": f"e{n}", "client": {"build": n}} for n in range(100)]
    )
    udfs = python_steps.capture_arrow_udfs(spark, monkeypatch)
    records_df = split_files(
        spark.createDataFrame([(text,)], "file_text string"), ["event_id"]
    )
    assert len(helpers.collect_tuples(records_df)) == 100
    n_rows, peak_bytes = python_steps.measure_peak_memory(
        udfs[0], pa.record_batch({"file_text": [text] * 1000})
    )
    assert n_rows == 100_000
    assert peak_bytes < 20 * MB


def test_reading_landed_files_uses_bounded_memory(spark, tmp_path, monkeypatch):
    helpers.write_files(tmp_path, {f"{n}.json": b" " * 100_000 for n in range(120)})
    listing_df = landing.list_event_files(spark, str(tmp_path))
    udfs = python_steps.capture_arrow_udfs(spark, monkeypatch)
    landing.read_listed_files(listing_df, str(tmp_path))
    (paths_batch,) = listing_df.drop("n_bytes").toArrow().combine_chunks().to_batches()
    n_rows, peak_bytes = python_steps.measure_peak_memory(udfs[0], paths_batch)
    assert n_rows == 120
    assert peak_bytes < 3 * MB


def test_listing_large_directory_uses_bounded_memory(spark, tmp_path, monkeypatch):
    for n in range(10_000):
        (tmp_path / f"{n}.json").touch()
    monkeypatch.setattr(landing, "_NAMES_PER_BATCH", 100)
    udfs = python_steps.capture_arrow_udfs(spark, monkeypatch)
    assert landing.list_event_files(spark, str(tmp_path)).distinct().count() == 10_000
    n_rows, peak_bytes = python_steps.measure_peak_memory(
        udfs[0], pa.record_batch({"source_file": [""]})
    )
    assert n_rows == 10_000
    assert peak_bytes < MB / 4


@pytest.fixture
def one_task(spark):
    """Process all files in a single task, with Spark's default Arrow batch byte limit."""
    settings = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.execution.arrow.maxBytesPerBatch": "64m",
    }
    with temporary_settings(spark, settings):
        yield


def test_ingest_task_uses_bounded_memory_and_does_not_reread_on_restart(
    spark, tmp_path, monkeypatch, one_task
):
    event = {"event_type": "other", "note": "x" * 100_000}
    files = {f"{n}.json": event | {"event_id": f"e{n}"} for n in range(120)}
    helpers.write_files(tmp_path / "in", files)
    dirs = [str(tmp_path / name) for name in ("in", "store", "checkpoint")]
    initial_loader = Load(spark, *dirs)
    restarted_loader = Load(spark, *dirs)
    file_list = initial_loader.discover()
    udfs = python_steps.capture_arrow_udfs(spark, monkeypatch)
    initial_loader.ingest(file_list)
    restarted_loader.ingest(file_list)

    inputs = [
        {"source_file": list(files)},
        {"file_text": list(map(json.dumps, files.values()))},
    ]
    for udf, columns in zip(udfs, inputs, strict=True):
        n_rows, peak_bytes = python_steps.measure_peak_memory(
            udf, pa.record_batch(columns)
        )
        assert n_rows == 120
        assert peak_bytes < 4 * MB


def test_parsing_file_table_limits_arrow_batch_size(spark, monkeypatch, one_task):
    content = helpers.as_bytes(
        {"event_id": "e", "event_type": "other", "note": "x" * 100_000}
    )
    rows = [(f"{n}.json", helpers.utc_ts("2024-01-01"), content) for n in range(120)]
    files_df = spark.createDataFrame(
        rows, ["source_file", "landed_at", "file_bytes"]
    ).repartition(1)
    python_steps.enforce_max_batch_bytes(spark, monkeypatch, 3 * MB)
    audit_df = quality.duplicate_delivery_audit(records.parse_file_entries(files_df))
    assert helpers.collect_tuples(audit_df, "event_id", "deliveries", "n_versions") == [
        ("e", 120, 1)
    ]
