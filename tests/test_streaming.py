"""Check that streaming results match batch results across micro-batches, restarts and replays."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from inktrail import Store, schemas
from inktrail.event_types import EDIT, SHARE
from inktrail.schemas import DOCUMENTS, EVENTS, RAW_EVENTS, USERS
from inktrail.sources.store import Transaction
from inktrail.streaming import loads, reports
from inktrail.streaming.sink import StoreSink
from inktrail.streaming.sources import (
    publish_manifest,
    stream_manifest_files,
    stream_table,
)
from tests.helpers import (
    make_arrow_table,
    utc_ts,
    make_facts_df,
    make_df,
    fill_required_columns,
    collect_tuples,
    write_files,
)

NOON = "2024-04-01T12:00"


class StreamHarness:
    """Feed micro-batches to a streaming job, restarting it from its checkpoint on each delivery."""

    def __init__(self, spark, base_dir, job, table=EVENTS):
        self.spark = spark
        self.job = job
        self.table = table
        self.inbox = base_dir / "inbox"
        self.inbox.mkdir()
        self.sink = StoreSink(
            Store(spark, str(base_dir / "store")), str(base_dir / "checkpoint")
        )

    def deliver(self, *batches):
        for rows in batches:
            name = f"{len(os.listdir(self.inbox))}.parquet"
            pq.write_table(
                make_arrow_table(self.table, fill_required_columns(rows)),
                self.inbox / name,
            )
        stream_df = stream_table(
            self.spark, str(self.inbox), self.table, files_per_batch=1
        )
        self.job(stream_df, self.sink).awaitTermination()

    def stored(self, table):
        return sorted(collect_tuples(self.sink.store.read(table)))


def make_event(event_type, offset_seconds, user="ada", document="d", **extra_fields):
    ts = None if offset_seconds is None else utc_ts(NOON, offset_seconds)
    return dict(
        event_type=event_type,
        event_ts=ts,
        user_id=user,
        document_id=document,
        **extra_fields,
    )


def test_late_event_updates_daily_counts_after_future_dated_event(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, reports.daily_active_users)
    harness.deliver(
        [make_event(EDIT, 0), make_event(EDIT, 86400 * 365), make_event(EDIT, None)]
    )
    harness.deliver(
        [make_event(EDIT, 5), make_event(EDIT, 5, user=None)],
        [make_event(EDIT, -5, user="Ada")],
    )
    assert harness.stored(schemas.DAILY_USERS) == [
        (date(2024, 4, 1), 2, 3),
        (date(2025, 4, 1), 1, 1),
    ]


@pytest.mark.parametrize("stop_after_commit", [False, True])
def test_batch_replay_after_failure_is_idempotent(
    spark, tmp_path, monkeypatch, stop_after_commit
):
    harness = StreamHarness(spark, tmp_path, reports.session_durations)
    harness.deliver([make_event(EDIT, 2.1, session_id="s")])
    original_commit = Transaction.commit

    def failing_commit(transaction):
        if stop_after_commit:
            original_commit(transaction)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Transaction, "commit", failing_commit)
        harness.deliver([make_event(EDIT, 0.9, session_id="s")])
    harness.deliver([make_event(SHARE, 1, session_id="s")])
    harness.deliver()
    assert harness.stored(schemas.SESSIONS) == [
        ("ada", "s", utc_ts(NOON, 0.9), utc_ts(NOON, 2.1), 1, 3)
    ]


def test_mismatched_checkpoint_and_store_are_rejected(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, reports.daily_active_users)
    harness.deliver([make_event(EDIT, 0)])
    store = harness.sink.store
    checkpoint = harness.sink.checkpoint
    for harness.sink in (
        StoreSink(store, str(tmp_path / "new checkpoint")),
        StoreSink(Store(spark, str(tmp_path / "new store")), checkpoint),
    ):
        with pytest.raises(StreamingQueryException, match="is not the checkpoint"):
            harness.deliver([make_event(EDIT, 1)])
    assert collect_tuples(store.read(schemas.DAILY_USERS)) == [(date(2024, 4, 1), 1, 1)]


def test_earlier_edits_are_counted_when_document_enters_top_k(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, lambda df, sink: reports.top_edited_documents(df, sink, k=2)
    )
    with harness.sink.store.transaction() as transaction:
        transaction.append(
            DOCUMENTS, make_df(spark, DOCUMENTS, [{"document_id": "c", "title": "C"}])
        )
    harness.deliver([make_event(EDIT, None, document=doc_id) for doc_id in "aaabbcc"])
    assert harness.stored(schemas.EDIT_BOARD) == [(1, "a", None, 3), (2, "b", None, 2)]
    harness.deliver([make_event(EDIT, None, document=doc_id) for doc_id in "cc"])
    assert harness.stored(schemas.EDIT_BOARD) == [(1, "c", "C", 4), (2, "a", None, 3)]


def test_shared_never_edited_excludes_edited_documents_in_any_arrival_order(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, reports.shared_never_edited)
    harness.deliver(
        [
            make_event(SHARE, 5, document="a"),
            make_event(SHARE, 5, document="b"),
            make_event(EDIT, 0),
        ]
    )
    assert harness.stored(schemas.NEVER_EDITED) == [
        ("a", 1, utc_ts(NOON, 5)),
        ("b", 1, utc_ts(NOON, 5)),
    ]
    harness.deliver(
        [
            make_event(EDIT, None, document="a"),
            make_event(SHARE, 1, document="b"),
            make_event(SHARE, 9),
        ]
    )
    assert harness.stored(schemas.NEVER_EDITED) == [("b", 2, utc_ts(NOON, 1))]


def test_late_share_counts_toward_burst_threshold(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, reports.share_bursts)
    harness.deliver(
        [make_event(SHARE, seconds) for seconds in (300, 301, 302, 599.9, 10**9)]
    )
    assert harness.stored(schemas.SHARE_BURSTS) == []
    harness.deliver(
        [make_event(SHARE, 0)], [make_event(SHARE, 600), make_event(SHARE, 600)]
    )
    assert harness.stored(schemas.SHARE_BURSTS) == [
        ("ada", utc_ts(NOON), 5),
        ("ada", utc_ts(NOON, 300), 6),
    ]


def test_shares_join_edits_in_any_arrival_order(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, reports.share_edit_matches)
    harness.deliver(
        [
            make_event(EDIT, 10, event_id="at once"),
            make_event(EDIT, 9, event_id="too early"),
        ]
    )
    harness.deliver(
        [make_event(SHARE, 10, user="bo", shared_with_user_id="ada", event_id="s")],
        [
            make_event(EDIT, 3610, event_id="just in time"),
            make_event(EDIT, 3610.000001, event_id="too late"),
        ],
    )
    expected = [("s", "at once", "d", 0), ("s", "just in time", "d", 3600)]
    assert harness.stored(schemas.SHARE_EDIT_MATCHES) == expected


def test_running_stream_compacts_small_segments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("inktrail.streaming.sink.BATCHES_PER_COMPACTION", 3)
    harness = StreamHarness(spark, tmp_path, reports.daily_active_users)
    harness.deliver(*[[make_event(EDIT, 0, user=user)] for user in "abca"])
    assert harness.stored(schemas.DAILY_USERS) == [(date(2024, 4, 1), 3, 4)]
    assert len(harness.sink.store.snapshot().segments(schemas.USER_DAYS)) == 2


def test_stream_with_trigger_interval_keeps_running_with_rocksdb_state(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    store = Store(spark, str(tmp_path / "store"))
    sink = StoreSink(
        store, str(tmp_path / "checkpoint"), "100 milliseconds", partitions=2
    )
    query = reports.session_durations(stream_table(spark, str(input_dir), EVENTS), sink)
    try:
        for seconds in (0, 7):
            make_facts_df(
                spark, [make_event(EDIT, seconds, session_id="s")]
            ).write.parquet(f"{input_dir}/{seconds}")
            query.processAllAvailable()
        (state_operator,) = next(
            p.stateOperators for p in query.recentProgress if p.numInputRows
        )
    finally:
        query.stop()
    assert collect_tuples(store.read(schemas.SESSIONS), "session_duration_seconds") == [
        (7,)
    ]
    assert (
        state_operator.numShufflePartitions == 2
        and "rocksdbPutCount" in state_operator.customMetrics
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_user_first_and_last_seen_update_across_batches(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, loads.upsert_users, RAW_EVENTS)
    harness.deliver(
        [{"user_id": "ada", "event_ts": "2024-05-02"}, {"user_id": "bo"}, {}]
    )
    harness.deliver(
        [{"user_id": "ada", "event_ts": raw_ts} for raw_ts in ("2024-05-01", "junk")]
    )
    assert harness.stored(USERS) == [
        ("ada", utc_ts("2024-05-01"), utc_ts("2024-05-02")),
        ("bo", None, None),
    ]
    assert harness.stored(schemas.STREAMED_USERS) == [("ada", 3), ("bo", 1)]


def test_later_batches_do_not_overwrite_document_metadata(spark, tmp_path):
    def make_document_event(day, title):
        return {
            "document_id": "d",
            "event_ts": day,
            "raw_json": f'{{"title": "{title}"}}',
        }

    harness = StreamHarness(spark, tmp_path, loads.upsert_documents, RAW_EVENTS)
    harness.deliver(
        [
            make_document_event("2024-05-03", "third"),
            make_document_event("2024-05-02", "second"),
        ]
    )
    harness.deliver(
        [
            make_document_event("2024-05-01", "first"),
            make_document_event("2024-05-04", "fourth"),
        ]
    )
    assert harness.stored(DOCUMENTS) == [
        ("d", "second", None, utc_ts("2024-05-02"), utc_ts("2024-05-04"))
    ]
    assert harness.stored(schemas.STREAMED_DOCUMENTS) == [("d", 4)]


def test_files_are_ingested_in_arrival_order_including_old_and_hidden(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    store = Store(spark, str(tmp_path / "store"))

    def write_and_ingest(files):
        for name, (day, ids) in files.items():
            write_files(
                landing_dir,
                {name: [{"event_id": id_, "event_type": EDIT} for id_ in ids]},
            )
            os.utime(landing_dir / name, (utc_ts(day).timestamp(),) * 2)
        loads.watch_folder(store, str(landing_dir), str(tmp_path / "checkpoint"))

    write_and_ingest({})
    write_and_ingest(
        {"_a.json": ("2024-06-02", "12"), "_b/c d.json": ("2024-06-01", "1")}
    )
    write_and_ingest(
        {".old.json": ("2001-01-01", "23"), "skipped.txt": ("2024-06-03", "4")}
    )
    write_and_ingest({})
    actual = collect_tuples(store.read(RAW_EVENTS), "event_id", "source_file")
    assert sorted(actual) == [
        ("1", "_b/c d.json"),
        ("2", "_a.json"),
        ("3", ".old.json"),
    ]
    assert store.read(EVENTS).count() == 3
    assert store.read(schemas.FILE_STATS).count() == 3
    assert store.snapshot().version == 2


def test_deduplication_uses_manifest_arrival_time_not_mtime(spark, tmp_path):
    landing_dir = str(tmp_path / "landing")
    manifest_dir = str(tmp_path / "announcements")
    arrival_times = {"a.json": utc_ts("2024-06-02"), "b.json": utc_ts("2024-06-01")}
    write_files(
        tmp_path / "landing",
        dict.fromkeys(arrival_times, {"event_id": 1, "event_type": EDIT}),
    )
    listing_df = spark.createDataFrame(
        arrival_times.items(), ["source_file", "landed_at"]
    )
    publish_manifest(listing_df.selectExpr("*", "46 AS n_bytes"), manifest_dir)
    sink = StoreSink(
        Store(spark, str(tmp_path / "store")), str(tmp_path / "checkpoint")
    )
    files_df = stream_manifest_files(spark, landing_dir, manifest_dir)
    loads.ingest_files(files_df, sink).awaitTermination()
    assert collect_tuples(sink.store.read(RAW_EVENTS), "source_file") == [("b.json",)]
