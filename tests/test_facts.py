from pyspark.sql import functions as F

from inktrail.jobs import refresh
from inktrail.operators import facts
from inktrail.plans import tables
from inktrail.schemas import EVENTS, RAW_EVENTS
from inktrail.session import temporary_settings
from inktrail.sources.exports import read_export, create_scratch_store
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    read_exported_rows,
    final_plan,
    collect_tuples,
)


def test_new_events_are_appended_with_keys_above_existing_max(spark, data_dir):
    existing = {
        row["event_id"]: row | {"is_new": False}
        for row in read_exported_rows(data_dir, EVENTS)
    }
    appended = {
        row["event_id"]: row
        | {"is_new": True, "event_ts": by_hand.instant(row["event_ts"])}
        for row in read_exported_rows(data_dir, RAW_EVENTS)
        if row["event_type"] is not None and row["event_id"] not in existing
    }
    result_df = tables.append_new_events(spark, data_dir)
    assert_same_rows(result_df.drop("event_pk"), (existing | appended).values())

    keys = dict(collect_tuples(result_df, "event_id", "event_pk"))
    max_existing_key = max([0, *(row["event_pk"] for row in existing.values())])
    assert len(set(keys.values())) == len(keys)
    assert all(keys[event_id] == row["event_pk"] for event_id, row in existing.items())
    assert all(keys[event_id] > max_existing_key for event_id in appended)


def test_backfill_accepts_only_values_of_matching_type(spark, data_dir):
    python_types = {"string": str, "boolean": bool, "bigint": int}

    def backfill_row(row, is_new):
        payload = (
            value if type(value := by_hand.json_value(row["raw_json"])) is dict else {}
        )
        return {**row, "is_new": is_new} | {
            key: (
                payload[key]
                if type(payload.get(key)) is python_types[data_type]
                else None
            )
            for key, data_type in tables.BACKFILL_FIELDS.items()
        }

    valid_rows = [
        row
        for row in read_exported_rows(data_dir, RAW_EVENTS)
        if row["event_type"] is not None
    ]
    existing = {
        row["event_id"]: backfill_row(row, False)
        for row in read_exported_rows(data_dir, EVENTS)
    }
    appended = {row["event_id"]: backfill_row(row, True) for row in valid_rows}
    result_df = tables.backfill_event_fields(spark, data_dir)
    assert_same_rows(result_df.drop("event_pk"), (appended | existing).values())
    assert_same_rows(result_df.filter("NOT is_new"), existing.values())


def test_integer_field_rejects_fractions_exponents_strings_and_overflow(spark):
    json_values = ["5", str(-(2**63)), str(2**63), "5.0", "5e0", '"5"', "true", "[5]"]
    raw_df = spark.createDataFrame(
        [(f'{{"n": {text}}}',) for text in json_values], "raw_json string"
    )
    result_df = facts.with_fields(raw_df, [facts.PayloadField("n", "n", "bigint")])
    assert [n for (n,) in collect_tuples(result_df, "n")] == [5, -(2**63), *[None] * 6]


def test_append_facts_is_idempotent(spark, exports):
    store = create_scratch_store(spark, exports["awkward"], EVENTS)
    snapshots = []
    for _ in range(2):
        with store.transaction() as transaction:
            refresh.append_facts(
                transaction, read_export(spark, exports["awkward"], RAW_EVENTS)
            )
        snapshots.append(
            sorted(collect_tuples(store.read(EVENTS), "event_pk", "event_id"))
        )
    assert snapshots[0] == snapshots[1]


def test_keys_increase_in_path_order_across_partitions(spark):
    row_id = F.col("id")
    audit_df = spark.range(5000, numPartitions=7).select(
        F.md5(row_id.cast("string")).alias("event_id"),
        F.when(row_id % 3 == 0, "a/z.json")
        .otherwise("a-b/c.json")
        .alias("source_file"),
        (5000 - row_id).cast("int").alias("source_pos"),
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        keyed_rows = sorted(
            collect_tuples(
                facts.assign_event_keys(audit_df, 41), "event_pk", *audit_df.columns[1:]
            )
        )
    assert keyed_rows[0][0] == 42 and len({key for key, _, _ in keyed_rows}) == 5000
    assert keyed_rows == sorted(keyed_rows, key=lambda row: (row[1].split("/"), row[2]))


def test_path_sort_key_is_precomputed(spark):
    rows = [
        ("late", "a-b/c.json", 0),
        ("early", "a/z.json", 1),
        ("unfiled", None, None),
    ]
    audit_df = spark.createDataFrame(
        rows, "event_id string, source_file string, source_pos int"
    )
    keyed_df = facts.assign_event_keys(audit_df, 0)
    assert keyed_df.columns == [*audit_df.columns, "event_pk"]
    assert [
        row[:3] for row in sorted(collect_tuples(keyed_df), key=lambda row: row[3])
    ] == rows[::-1]
    (sort_node,) = [
        line for line in final_plan(keyed_df).splitlines() if "Sort [" in line
    ]
    assert "replace(" not in sort_node
