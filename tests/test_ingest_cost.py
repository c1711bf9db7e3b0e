"""Tests that ingestion avoids redundant passes over file contents. All events are synthetic."""

import pytest

from inktrail import Store
from inktrail.functions.text import WHITE_SPACE
from inktrail.jobs import ingest
from inktrail.operators import records
from inktrail.schemas import EVENT_FILES, RAW_EVENTS
from tests.helpers import final_plan, make_df, collect_tuples

RECORD = '{"event_id": "e", "event_type": "other"}'


@pytest.fixture
def files(spark):
    texts = {
        "padded.json": WHITE_SPACE + RECORD + WHITE_SPACE,
        "blank.json": WHITE_SPACE,
    }
    rows = [
        {"source_file": name, "file_bytes": text.encode()}
        for name, text in texts.items()
    ]
    return make_df(spark, EVENT_FILES, rows).repartition(1)


def test_files_are_trimmed_and_split_in_one_pass(files):
    entries_df = records.parse_file_entries(files)
    assert sorted(collect_tuples(entries_df, "status", "raw_json")) == [
        ("empty", None),
        ("ok", RECORD),
    ]
    assert collect_tuples(records.extract_file_texts(files), "file_text") == [(RECORD,)]
    _, upstream_plan = final_plan(entries_df).split("MapInArrow")
    assert "trim" not in upstream_plan


def test_parsed_records_are_cached_without_compression(
    spark, files, tmp_path, monkeypatch
):
    conf_key = "spark.sql.inMemoryColumnarStorage.compressed"
    observed_values = []
    original_cached = ingest.cached

    def spy_cached(df):
        observed_values.append(spark.conf.get(conf_key))
        return original_cached(df)

    monkeypatch.setattr(ingest, "cached", spy_cached)
    store = Store(spark, str(tmp_path))
    with store.transaction() as transaction:
        ingest.ingest_files(transaction, files, records.path_order())
    assert collect_tuples(store.read(RAW_EVENTS), "raw_json") == [(RECORD,)]
    assert (observed_values, spark.conf.get(conf_key)) == (["false"], "true")
