import pytest

from inktrail import Store
from inktrail.schemas import CORE_TABLES, EVENTS, INGESTED_FILES, MONTH, USERS
from inktrail.sources.exports import register_export, create_scratch_store
from inktrail.sources.filesystem import Location
from inktrail.sources.progress import FileCheckpoint
from inktrail.sources.store import MAX_UPSERT_SEGMENTS, ConcurrentWriteError
from tests.helpers import (
    utc_ts,
    read_exported_rows,
    make_facts_df,
    make_df,
    collect_tuples,
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def make_users_df(spark, *user_ids, seen=None):
    return make_df(
        spark,
        USERS,
        [{"user_id": user_id, "last_seen_ts": seen} for user_id in user_ids],
    )


def read_user_ids(source):
    return sorted(
        user_id for (user_id,) in collect_tuples(source.read(USERS), "user_id")
    )


def test_schema_is_preserved_before_first_write_and_after_empty_write(spark, store):
    initial_snapshot = store.snapshot()
    with store.transaction() as transaction:
        for table in CORE_TABLES:
            transaction.append(table, make_df(spark, table, []))
    for table in CORE_TABLES:
        for df in (initial_snapshot.read(table), store.read(table)):
            assert df.drop(MONTH).dtypes == make_df(spark, table, []).dtypes
            assert df.isEmpty()


def test_uncommitted_writes_are_isolated_and_old_snapshots_stay_readable(spark, store):
    with store.transaction() as transaction:
        transaction.append(USERS, make_users_df(spark, "a"))
        assert (read_user_ids(transaction), read_user_ids(store)) == (["a"], [])
    old_snapshot = store.snapshot()
    with store.transaction() as transaction:
        transaction.replace(USERS, make_users_df(spark, "b"))
    assert (read_user_ids(old_snapshot), read_user_ids(store)) == (["a"], ["b"])


def test_failed_transaction_rolls_back_rows_and_files(spark, store, tmp_path):
    with pytest.raises(KeyboardInterrupt), store.transaction() as transaction:
        transaction.append(USERS, make_users_df(spark, "a"))
        transaction.marks["progress"] = 1
        raise KeyboardInterrupt
    assert (read_user_ids(store), store.snapshot().marks) == ([], {})
    assert not list(tmp_path.rglob("*.parquet"))


def test_second_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as slow_writer:
        slow_writer.append(USERS, make_users_df(spark, "slow"))
        with store.transaction() as fast_writer:
            fast_writer.append(USERS, make_users_df(spark, "fast"))
    assert read_user_ids(store) == ["fast"]


def test_upsert_is_last_write_wins_after_compaction(spark, store):
    timestamps = [utc_ts("2024-01-01", -n) for n in range(MAX_UPSERT_SEGMENTS + 2)]
    for n, ts in enumerate(timestamps):
        with store.transaction() as transaction:
            transaction.upsert(USERS, make_users_df(spark, "busy", f"u{n}", seen=ts))
    expected = {"busy": timestamps[-1]} | {
        f"u{n}": ts for n, ts in enumerate(timestamps)
    }
    assert sorted(
        collect_tuples(store.read(USERS), "user_id", "last_seen_ts")
    ) == sorted(expected.items())
    assert len(store.snapshot().segments(USERS)) == 2


def test_small_upserts_are_compacted_without_rewriting_large_base_segment(spark, store):
    with store.transaction() as transaction:
        transaction.append(USERS, make_users_df(spark, *map(str, range(50_000))))
        for day in ("2024-01-02", "2024-01-01"):
            transaction.upsert(USERS, make_users_df(spark, "7", day, seen=utc_ts(day)))
        base_segment = transaction.segments(USERS)[0]
        transaction.compact(USERS)
    assert store.snapshot().segments(USERS)[:-1] == [base_segment]
    assert store.read(USERS).count() == 50_002
    assert collect_tuples(store.read(USERS).filter("user_id = '7'")) == [
        ("7", None, utc_ts("2024-01-01"))
    ]


def test_latest_commit_is_found_with_stale_or_corrupt_pointer(
    store, tmp_path, monkeypatch
):
    for number in range(5):
        with store.transaction() as transaction:
            transaction.marks["number"] = number
    pointer = tmp_path / "a store" / "commits" / "latest"
    with monkeypatch.context() as patch:
        patch.delattr(Location, "last_match")
        Location(store.spark, str(pointer)).write_text("2")
        assert store.snapshot().version == 5
    pointer.write_text("half written")
    assert store.snapshot().version == 5


def test_file_checkpoint_compacts_file_lists(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("inktrail.sources.progress.MAX_LISTS", 4)
    checkpoint = FileCheckpoint(spark, str(tmp_path))
    listing_dfs = [
        make_df(spark, INGESTED_FILES, [{"source_file": name}]) for name in "abcd"
    ]
    file_lists = [checkpoint.write_list(listing_df) for listing_df in listing_dfs]
    for file_list in file_lists:
        checkpoint.mark_done(file_list)
    assert len(checkpoint.snapshot().segments(INGESTED_FILES)) == 2
    assert (
        checkpoint.is_done(file_lists[0])
        and checkpoint.read(INGESTED_FILES).count() == 4
    )


def test_each_consumer_reads_new_rows_exactly_once(spark, store):
    def consume_and_count(consumer):
        with store.transaction() as transaction:
            new_df = transaction.take_new(USERS, consumer)
            return None if new_df is None else new_df.count()

    with store.transaction() as transaction:
        transaction.append(USERS, make_users_df(spark, "a", "b"))
    assert [consume_and_count("first"), consume_and_count("first")] == [2, None]
    with store.transaction() as transaction:
        transaction.append(USERS, make_users_df(spark, "c"))
    assert [consume_and_count("first"), consume_and_count("second")] == [1, 3]


def test_compaction_preserves_rows_and_consumer_offsets(spark, store):
    for user in "abcd":
        with store.transaction() as transaction:
            transaction.append(USERS, make_users_df(spark, user))
            if user == "c":
                transaction.take_new(USERS, "job")
    with store.transaction() as transaction:
        transaction.compact(USERS)
        assert store.snapshot().unused_folders() == []

    assert read_user_ids(store) == list("abcd")
    assert len(store.snapshot().segments(USERS)) == 2
    assert len(store.snapshot().unused_folders()) == 3
    with store.transaction() as transaction:
        assert collect_tuples(transaction.take_new(USERS, "job"), "user_id") == [("d",)]


def test_register_export_rejects_non_empty_tables(spark, exports):
    with pytest.raises(ValueError, match="already has the table users"):
        register_export(
            create_scratch_store(spark, exports["awkward"], USERS),
            exports["empty"],
            USERS,
        )


def test_facts_with_null_or_extreme_timestamps_round_trip(spark, store):
    timestamps = [
        None,
        utc_ts("0001-01-01"),
        utc_ts("1969-12-31", 0.000001),
        utc_ts("9999-12-31"),
    ]
    facts_df = make_facts_df(spark, [{"event_ts": ts} for ts in timestamps])
    with store.transaction() as transaction:
        transaction.append(EVENTS, facts_df)
    assert sorted(
        collect_tuples(store.read(EVENTS), *EVENTS.columns)
    ) == collect_tuples(facts_df)


def test_scratch_store_does_not_modify_source_export(spark, exports):
    original = read_exported_rows(exports["awkward"], USERS)
    store = create_scratch_store(spark, exports["awkward"], USERS)
    with store.transaction() as transaction:
        transaction.upsert(
            USERS, make_users_df(spark, original[0]["user_id"], "newcomer")
        )
    assert store.read(USERS).count() == len(original) + 1
    assert read_exported_rows(exports["awkward"], USERS) == original
