"""Test the event file queries against a plain Python reference implementation."""

from bisect import bisect_right
from collections import Counter
from datetime import timedelta

from inktrail.operators import records
from inktrail.plans import files, quality
from inktrail.schemas import DOCUMENTS, EVENT_FILES, EVENTS, RAW_EVENTS, USERS
from tests import by_hand
from tests.helpers import assert_same_rows, read_exported_rows, make_df, collect_tuples


def test_classify_payloads(spark, data_dir):
    assert_same_rows(files.classify_payloads(spark, data_dir), by_hand.files(data_dir))


def test_pathological_payloads_do_not_fail_the_job(spark):
    # Synthetic adversarial files.
    template = '{"event_id": "e", "event_type": "t", "x": %s}'
    expected_statuses = {
        template % ('{"a":' * 250 + "1" + "}" * 250): "ok",
        template % ('{"a":' * 990 + "1" + "}" * 990): "ok",
        template % ("1" * 2000): "ok",
        template % f'"{"long " * 4_100_000}"': "ok",
        template % ("[" * 100_000 + "]" * 100_000): "too_deep",
        "[" * 200_000: "invalid_json",
        "\0" * 10: "invalid_json",
    }
    landed_files = [
        {"source_file": f"{n}.json", "file_bytes": text.encode()}
        for n, text in enumerate(expected_statuses)
    ]
    entries_df = records.parse_file_entries(make_df(spark, EVENT_FILES, landed_files))
    actual = sorted(collect_tuples(entries_df, "source_file", "status"))
    assert [status for _, status in actual] == list(expected_statuses.values())


def test_record_level_queries_match_reference(spark, data_dir):
    for query in (
        files.parse_event_payloads,
        files.normalize_records,
        files.resolve_event_time,
    ):
        assert_same_rows(
            query(spark, data_dir), by_hand.collect_records(by_hand.files(data_dir))
        )


def test_validation_splits_accepted_and_rejected_records(spark, data_dir):
    landed_files = by_hand.files(data_dir)
    rejected = [
        record for record in by_hand.collect_records(landed_files) if record["reason"]
    ]
    assert_same_rows(files.rejected_records(spark, data_dir), rejected)
    assert_same_rows(
        files.require_event_keys(spark, data_dir),
        by_hand.collect_accepted_records(landed_files),
    )


def test_dedup_events(spark, data_dir):
    assert_same_rows(
        files.dedup_events(spark, data_dir),
        by_hand.deduplicate_records(by_hand.files(data_dir)),
    )


def test_ingest_file_stats(spark, data_dir):
    expected = []
    for file in by_hand.files(data_dir):
        reason_counts = Counter(record["reason"] for record in file["records"])
        skipped_counts = (
            reason_counts["missing_event_id"],
            reason_counts["missing_event_type"],
        )
        expected.append(
            (
                file["source_file"],
                reason_counts.total(),
                reason_counts[None],
                *skipped_counts,
            )
        )
    assert sorted(collect_tuples(files.ingest_file_stats(spark, data_dir))) == sorted(
        expected
    )


def test_duplicate_delivery_audit(spark, data_dir):
    envelope_fields = [
        "event_type",
        "event_ts_raw",
        "user_id",
        "document_id",
        "session_id",
    ]
    deliveries_by_id = by_hand.group_by_key(
        by_hand.collect_accepted_records(by_hand.files(data_dir)), "event_id"
    )
    expected = [
        (
            event_id,
            len(deliveries),
            len({delivery["source_file"] for delivery in deliveries}),
            len(
                {
                    tuple(delivery[name] for name in envelope_fields)
                    for delivery in deliveries
                }
            ),
            min(delivery["landed_at"] for delivery in deliveries),
            max(delivery["landed_at"] for delivery in deliveries),
        )
        for event_id, deliveries in deliveries_by_id.items()
        if len(deliveries) > 1
    ]
    assert sorted(
        collect_tuples(files.duplicate_delivery_audit(spark, data_dir))
    ) == sorted(expected)


def test_late_arrival_profile(spark, data_dir):
    bucket_bounds = [timedelta(0), timedelta(hours=1), timedelta(days=1)]

    def get_delay_bucket(record):
        event_ts = record["event_ts"]
        return (
            1 + bisect_right(bucket_bounds, record["landed_at"] - event_ts)
            if event_ts
            else 0
        )

    accepted = by_hand.collect_accepted_records(by_hand.files(data_dir))
    expected = [
        (
            day,
            len(day_records),
            *[list(map(get_delay_bucket, day_records)).count(n) for n in range(5)],
        )
        for day, day_records in by_hand.group_by_key(
            accepted, lambda r: r["landed_at"].date()
        ).items()
    ]
    assert sorted(
        collect_tuples(files.late_arrival_profile(spark, data_dir))
    ) == sorted(expected)


def test_check_keys(spark, data_dir):
    def get_values(rows, column):
        return [row[column] for row in rows]

    def count_duplicates(keys):
        return sum(count - 1 for key, count in Counter(keys).items() if key is not None)

    audit_rows = read_exported_rows(data_dir, RAW_EVENTS)
    all_facts = read_exported_rows(data_dir, EVENTS) + audit_rows
    audit_ids = get_values(
        audit_rows + by_hand.collect_records(by_hand.files(data_dir)), "event_id"
    )
    expected = [
        ("raw_events", "event_id", "unique", count_duplicates(audit_ids)),
        ("raw_events", "event_id", "not_null", audit_ids.count(None)),
        (
            "events",
            "event_id",
            "unique",
            count_duplicates(get_values(all_facts, "event_id")),
        ),
        ("events", "event_id", "not_null", 0),
        (
            "events",
            "event_type",
            "not_null",
            get_values(all_facts, "event_type").count(None),
        ),
    ]
    for table in (USERS, DOCUMENTS):
        (key,) = table.key
        ids = get_values(read_exported_rows(data_dir, table), key) + list(
            set(get_values(audit_rows, key))
        )
        expected.append((table.name, key, "unique", count_duplicates(ids)))
    assert sorted(collect_tuples(quality.check_keys(spark, data_dir))) == sorted(
        expected
    )
