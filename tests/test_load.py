"""End-to-end tests for the incremental load. All events and malformed files are synthetic."""

import json
from datetime import date

import pytest

from inktrail.jobs import refresh, reporting, summaries
from inktrail.jobs.fields import add_event_fields
from inktrail.jobs.load import Load, TaskOrderError
from inktrail.operators.facts import PayloadField
from inktrail.schemas import (
    CORE_TABLES,
    DAILY_USERS,
    DOCUMENTS,
    EVENTS,
    FILE_STATS,
    INGESTED_FILES,
    QUARANTINE,
    RAW_EVENTS,
    UNKNOWN_OWNERS,
)
from inktrail.sources.progress import FileCheckpoint
from inktrail.sources.store import Transaction
from tests.helpers import utc_ts, collect_tuples, write_files


def make_event(event_id, event_type, timestamp, user, **fields):
    return {
        "event_id": event_id,
        "event_type": event_type,
        "ts": timestamp,
        "uid": user,
        **fields,
    }


FIRST_BATCH = {
    "a/z.json": [
        make_event(
            "login", "User_Login", "2024-06-03T09:00:00Z", "ada", sessionId="s1"
        ),
        make_event(
            "edit", "document_edit", "2024-06-03T11:05:30+02:00", "ada", sessionId="s1"
        )
        | {"doc_id": "plan", "edit": {"chars_delta": 12}},
        {"event_id": "untyped", "note": "kept for resending"},
    ],
    "a-b/c.json": make_event(
        "edit", "comment_added", "2024-06-01T00:00:00Z", "impostor"
    ),
    "share.json": make_event("share", "document_shared", "2024-06-04", "bo")
    | {"doc_id": "memo", "title": "Memo"},
    "cut-off.json": '{"event_id": "lost", "event_type": "user_login"',
    "empty.json": "",
}
SECOND_BATCH = {
    "0-late.json": [
        make_event(
            "create", "document_created", "2024-06-02T08:00:00Z", "ada", doc_id="plan"
        )
        | {"document": {"title": "Plan", "owner_user_id": "ada"}},
        make_event(
            "comment", "comment_added", "2024-06-05T08:00:00Z", "cy", doc_id="plan"
        ),
        make_event("login", "user_login", "2030-01-01T00:00:00Z", "impostor"),
    ]
}
UNKNOWN_OWNER_BATCH = {
    "orphan.json": make_event(
        "o", "document_created", None, "ada", doc_id="x", ownerUserId="zed"
    )
}


@pytest.fixture
def landing(tmp_path):
    write_files(tmp_path / "landing", FIRST_BATCH)
    return tmp_path / "landing"


@pytest.fixture
def load(spark, tmp_path, landing):
    return Load(
        spark, str(landing), str(tmp_path / "store"), str(tmp_path / "checkpoint")
    )


def collect_core_tables(loader):
    return {
        table.name: sorted(collect_tuples(loader.store.read(table)), key=repr)
        for table in CORE_TABLES
    }


def totals(report):
    """Return a run's new file count and the resulting audit, user, document and fact row counts."""
    return tuple(report.totals().first())


def stop(*_):
    raise InterruptedError


def test_initial_load_populates_all_tables_and_reports(load):
    report = load.run()
    assert totals(report) == (5, 3, 2, 2, 3)
    assert collect_tuples(report.summary()) == [("loaded", 5, 5, 1, 0, 0, 0, 1, 4, 3)]
    assert dict(collect_tuples(report.skipped_files())) == {
        "cut-off.json": "invalid_json",
        "empty.json": "empty",
    }

    snapshot = load.store.snapshot()
    edited_at = utc_ts("2024-06-03T09:05:30")
    shared_at = utc_ts("2024-06-04")
    events_df = snapshot.read(EVENTS).orderBy("event_pk")
    assert collect_tuples(
        events_df, "event_id", "event_type", "day_of_week", "edit_chars_delta"
    ) == [
        ("login", "user_login", "Monday", None),
        ("edit", "document_edit", "Monday", 12),
        ("share", "document_shared", "Tuesday", None),
    ]
    assert collect_core_tables(load)["users"] == [
        ("ada", utc_ts("2024-06-03T09:00"), edited_at),
        ("bo", shared_at, shared_at),
    ]
    assert collect_core_tables(load)["documents"] == [
        ("memo", "Memo", None, shared_at, shared_at),
        ("plan", None, None, edited_at, edited_at),
    ]
    assert collect_tuples(
        snapshot.read(QUARANTINE), "source_pos", "reason", "raw_json"
    ) == [
        (
            2,
            "missing_event_type",
            '{"event_id": "untyped", "note": "kept for resending"}',
        )
    ]
    assert sorted(
        collect_tuples(snapshot.read(FILE_STATS), "source_file", "status", "accepted")
    ) == [
        ("a-b/c.json", "ok", 1),
        ("a/z.json", "ok", 2),
        ("cut-off.json", "invalid_json", 0),
        ("empty.json", "empty", 0),
        ("share.json", "ok", 1),
    ]

    reports = reporting.build_standard_reports(load.store, date(2024, 7, 3))
    assert {name: collect_tuples(report) for name, report in reports.items()} == {
        "dau": [(date(2024, 6, 4), 1)],
        "session_duration": [("ada", 330.0, 1)],
        "top_edited": [("plan", 1)],
        "shared_documents": [("bo", 1, 1)],
        "dau_spikes": [],
        "shared_never_edited": [("memo",)],
        "sharers_without_edits": [],
    }


def test_store_remains_readable_with_extreme_timestamps(load, landing):
    timestamps = ["0001-01-01T00:00+23:59", "9999-12-31T23:59-23:59", "1582-10-10"]
    write_files(
        landing,
        {"clocks.json": [make_event(t, "user_login", t, "cy") for t in timestamps]},
    )
    assert totals(load.run()) == (6, 6, 3, 2, 6)
    summaries.restate_daily_users(load.store)
    years_df = reporting.run_sql(
        load.store, "SELECT year(event_date) FROM daily_users ORDER BY 1"
    )
    assert collect_tuples(years_df) == [(0,), (1582,), (2024,), (2024,), (10000,)]
    assert (
        reporting.build_standard_reports(load.store, date(2030, 1, 1))["dau"].count()
        == 1
    )


def test_missing_folder_is_logged_and_treated_as_empty_input(spark, tmp_path, caplog):
    loader = Load(
        spark, *(str(tmp_path / name) for name in ("missing", "store", "checkpoint"))
    )
    report = loader.run()
    assert (report.status, loader.store.snapshot().version) == ("missing_folder", 0)
    assert str(tmp_path / "missing") in caplog.text
    assert totals(report) == totals(loader.run_tasks()) == (0, 0, 0, 0, 0)


def test_extreme_records_are_stored_verbatim_without_blocking_others(load, landing):
    values = [
        "[" * 310 + "]" * 310,
        '{"a":' * 990 + "1" + "}" * 990,
        "7" * 10_010,
        "1e400",
    ]
    values += [r'"cut \ud83d"', f'{{"{"k" * 50_001}": 1}}']
    extreme_records = {
        f"{'1' * 39}{n}": f'{{"x": {value}, "event_id": {"1" * 39}{n}, "event_type": "t", '
        f'"doc_id": "odd{n}", "title": "Odd", "comment": {{"text": "hello"}}}}'
        for n, value in enumerate(values)
    }
    normal_records = [
        json.dumps(make_event(n, "user_login", None, "ada")) for n in range(100)
    ]
    too_deep_record = '{"event_id": "b", "event_type": "t", "x": %s}' % (
        "[" * 100_000 + "]" * 100_000
    )
    files = {
        "odd.json": f"[{', '.join([*normal_records, *extreme_records.values()])}]",
        "deep.json": too_deep_record,
    }
    write_files(landing, files)

    report = load.run()
    assert totals(report) == (7, 109, 2, 8, 109)
    extreme_df = report.after.read(EVENTS).filter("comment_text = 'hello'")
    assert dict(collect_tuples(extreme_df, "event_id", "raw_json")) == extreme_records
    assert report.after.read(DOCUMENTS).filter("title = 'Odd'").count() == len(
        extreme_records
    )
    assert ("deep.json", "too_deep") in collect_tuples(report.skipped_files())
    assert ("too_deep", too_deep_record) in collect_tuples(
        report.after.read(QUARANTINE), "reason", "raw_json"
    )


def test_small_load_does_not_read_existing_events_or_rewrite_tables(
    load, landing, tmp_path, monkeypatch
):
    load.run()
    # Corrupt the existing segments so that the load fails if it opens any of them.
    for table in (RAW_EVENTS, EVENTS):
        for file in (tmp_path / "store" / table.name).rglob("*.parquet"):
            file.write_bytes(b"not Parquet")
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        "inktrail.sources.scratch._shared_root", lambda _: str(scratch_dir)
    )

    new_event = make_event("new", "document_edit", "2024-06-09", "bo", doc_id="plan")
    write_files(landing, {"one.json": [new_event, new_event | {"event_id": "edit"}]})
    report = load.run()
    written_dfs = {
        t: report.after.read(t, after=report.before.version) for t in CORE_TABLES
    }
    assert [df.count() for df in written_dfs.values()] == [1, 1, 1, 1]
    assert collect_tuples(written_dfs[EVENTS], "event_pk", "event_id") == [(4, "new")]
    assert list(scratch_dir.iterdir()) == []


def test_added_fields_are_backfilled_and_populated_by_later_loads(load, landing):
    load.run()
    summaries.restate_daily_users(load.store)
    before = collect_core_tables(load)["events"]
    new_fields = [
        PayloadField("heading", "document.title", "string"),
        PayloadField("n", "title", "string"),
    ]
    add_event_fields(load.store, new_fields)
    version = load.store.snapshot().version
    add_event_fields(load.store, new_fields)
    for invalid_field in [
        ("n", "other", "string"),
        ("user_id", "uid", "string"),
        ("m", "m", "date"),
    ]:
        with pytest.raises(ValueError):
            add_event_fields(load.store, [PayloadField(*invalid_field)])
    assert load.store.snapshot().version == version
    assert (
        sorted(collect_tuples(load.store.read(EVENTS).drop("heading", "n")), key=repr)
        == before
    )

    write_files(landing, SECOND_BATCH)
    populated_df = load.run().after.read(EVENTS).dropna("all", subset=["heading", "n"])
    assert sorted(collect_tuples(populated_df, "event_id", "heading", "n")) == [
        ("create", "Plan", None),
        ("share", None, "Memo"),
    ]
    summaries.restate_daily_users(load.store)
    assert (
        sum(n for (n,) in collect_tuples(load.store.read(DAILY_USERS), "n_events")) == 5
    )


def test_ingested_file_is_not_reprocessed_when_modified(load, landing):
    load.run()
    version = load.store.snapshot().version
    write_files(
        landing, {"cut-off.json": make_event("mended", "user_login", None, "ada")}
    )
    assert totals(load.run()) == (0, 3, 2, 2, 3)
    assert load.store.snapshot().version == version


def test_late_events_extend_user_activity_range_but_preserve_facts_and_metadata(
    load, landing
):
    load.run()
    stored_facts = set(collect_core_tables(load)["events"])
    write_files(landing, SECOND_BATCH)
    assert totals(load.run()) == (1, 5, 3, 2, 5)

    created_at = utc_ts("2024-06-02T08")
    edited_at = utc_ts("2024-06-03T09:05:30")
    commented_at = utc_ts("2024-06-05T08")
    after = collect_core_tables(load)
    assert ("ada", created_at, edited_at) in after["users"]
    assert ("plan", None, None, edited_at, commented_at) in after["documents"]
    assert set(sorted(after["events"])[:3]) == stored_facts

    refresh.repair_document_metadata(load.store)
    assert ("plan", "Plan", "ada", edited_at, commented_at) in collect_core_tables(
        load
    )["documents"]
    refresh.rebuild_tables(load.store)
    rebuilt = collect_core_tables(load)
    assert ("plan", "Plan", "ada", created_at, commented_at) in rebuilt["documents"]
    refresh.rebuild_tables(load.store)
    assert collect_core_tables(load) == rebuilt


def test_load_is_atomic_and_retryable_when_any_write_fails(load, landing, monkeypatch):
    load.run()
    write_files(landing, SECOND_BATCH)
    before = collect_core_tables(load)
    original_write = Transaction._write
    for failing_table in CORE_TABLES:

        def write_then_fail(transaction, table, *args, failing_table=failing_table):
            segment = original_write(transaction, table, *args)
            return stop() if table == failing_table else segment

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Transaction, "_write", write_then_fail)
            load.run()
        assert collect_core_tables(load) == before
    assert totals(load.run()) == (1, 5, 3, 2, 5)


def test_failure_between_commit_and_checkpoint_creates_no_duplicates(load, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileCheckpoint, "mark_done", stop)
        load.run()
    committed = collect_core_tables(load)
    assert load.progress.read(INGESTED_FILES).isEmpty()

    assert totals(load.run()) == (5, 3, 2, 2, 3)
    assert collect_core_tables(load) == committed
    assert [load.store.read(table).count() for table in (FILE_STATS, QUARANTINE)] == [
        5,
        1,
    ]
    assert load.progress.read(INGESTED_FILES).count() == 5


def test_tasks_are_idempotent_and_checkpoint_requires_upstream_tasks(load):
    load.discover()
    file_list = load.discover()
    for task in (lambda: load.ingest(file_list), load.transform):
        with pytest.raises(TaskOrderError):
            load.checkpoint(file_list)
        task()
        version = load.store.snapshot().version
        task()
        assert load.store.snapshot().version == version
    load.checkpoint(file_list)
    load.checkpoint(file_list)
    assert load.progress.read(INGESTED_FILES).count() == 5
    assert totals(load.run_tasks()) == (0, 3, 2, 2, 3)
    load.checkpoint(file_list)


def test_ingest_only_run_defers_transform(load):
    assert totals(load.run(transform=False)) == (5, 3, 0, 0, 0)
    assert totals(load.run_tasks()) == (0, 3, 2, 2, 3)


def test_unknown_owner_is_reported_without_failing_load(load, landing):
    write_files(landing, UNKNOWN_OWNER_BATCH)
    assert totals(load.run()) == (6, 4, 2, 3, 4)
    assert collect_tuples(load.store.read(UNKNOWN_OWNERS)) == [("x", "zed", "o")]


def test_strict_mode_fails_until_unknown_owner_has_an_event(load, landing):
    load.strict = True
    write_files(landing, UNKNOWN_OWNER_BATCH)
    with pytest.raises(refresh.UnknownOwnersError) as exc_info:
        load.run()
    assert collect_tuples(exc_info.value.offenders) == [("x", "zed", "o")]
    assert (
        load.store.read(RAW_EVENTS).isEmpty()
        and load.progress.read(INGESTED_FILES).isEmpty()
    )

    write_files(landing, {"zed.json": make_event("z", "user_login", None, "zed")})
    assert totals(load.run()) == (7, 5, 3, 3, 5)
