"""Edge-case tests for column expressions. All malformed text is synthetic."""

import json
import random
import sys

import pytest
from pyspark.sql import functions as F

from inktrail.functions import baselines, payloads, text, times
from inktrail.operators.records import parse_file_entries
from inktrail.schemas import EVENT_FILES
from tests import by_hand
from tests.helpers import utc_ts, collect_dicts, make_df, collect_tuples


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [
            row["out"]
            for row in collect_dicts(df.select(expression(F.col("value")).alias("out")))
        ]

    return evaluate_expression


def parse_first_entries(spark, texts):
    """Parse each string as a separate file and return the first entry of each."""
    files = [
        {"source_file": f"{n:06}.json", "file_bytes": t.encode()}
        for n, t in enumerate(texts)
    ]
    return (
        parse_file_entries(make_df(spark, EVENT_FILES, files))
        .filter("opens_file")
        .orderBy("source_file")
    )


def test_whitespace_constant_matches_python_isspace():
    assert set(text.WHITE_SPACE) == set(
        filter(str.isspace, map(chr, range(sys.maxunicode)))
    )


def test_cleaning_preserves_inner_whitespace_and_byte_order_mark(evaluate):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    values = [
        f"{text.WHITE_SPACE}a\n b{text.WHITE_SPACE}",
        text.WHITE_SPACE,
        f"{bom}a",
        None,
    ]
    assert evaluate(text.cleaned, values) == ["a\n b", None, f"{bom}a", None]


def test_each_invalid_utf8_sequence_decodes_to_one_replacement_character(evaluate):
    rng = random.Random(1)
    alphabet = b"A\x80\xbf\xc0\xc2\xe0\xa0\xed\x9f\xf0\x90\xf4\x8f\xff\xe2\x82"
    contents = [bytes(rng.choices(alphabet, k=6)) for _ in range(2000)]
    expected = [content.decode(errors="replace") for content in contents]
    assert evaluate(text.decoded, contents, "binary") == expected


def test_paths_sort_by_component(evaluate):
    paths = ["a/b/c.json", "a/b c.json", "a/b.json", "a/z.json", "a-b/c.json", "a.json"]
    keys = evaluate(text.path_sort_key, paths)
    assert keys == sorted(keys)


def test_parsing_requires_exactly_one_json_value(spark):
    rng = random.Random(2)
    tokens = [
        *"[]{},:\"' \n1-.e\\",
        '"a"',
        '{"a":1}',
        "[2]",
        "null",
        "NaN",
        "tru",
        "/**/",
        "01",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 5))) for _ in range(30_000)]
    for inputs in (texts, [f"[{text}]" for text in texts]):
        expected = [by_hand.json_value(text) is not by_hand.UNPARSED for text in inputs]
        assert 500 < sum(expected)
        statuses = collect_tuples(parse_first_entries(spark, inputs), "status")
        assert [
            status in ("ok", "not_object_or_array") for (status,) in statuses
        ] == expected


def test_field_extraction_requires_exactly_one_json_object(evaluate):
    rng = random.Random(4)
    tokens = [*"[]{},:\"' \t1\\", '"a"', "{}", "01", "NaN"]
    tokens += [',"a":2', ',"a":null', ',"b":', ',"b":"']

    def make_noise():
        return "".join(rng.choices(tokens, k=rng.choice([0, 0, 0, 1, 2, 3])))

    texts = [
        make_noise() + '{"a":1' + make_noise() + "}" + make_noise()
        for _ in range(40_000)
    ]
    values = [
        v.get("a") if type(v) is dict else None for v in map(by_hand.json_value, texts)
    ]
    actual = evaluate(
        lambda c: payloads.extract_as_text(payloads.parse_fields(c, ["a"]), "a"), texts
    )
    assert list(zip(texts, actual)) == [
        (text, v and str(v)) for text, v in zip(texts, values)
    ]


def test_alias_fallback_skips_falsy_values_but_not_their_string_forms(spark):
    cases = {
        '{"user_id": "", "userId": "a"}': "a",
        '{"user_id": " ", "userId": "a"}': None,
        '{"user_id": 0}': None,
        '{"uid": 0}': "0",
        '{"user_id": "0", "uid": "a"}': "0",
        '{"user_id": "[]"}': "[]",
        '{"user_id": -0.00, "userId": 0e0, "uid": 17}': "17",
        '{"user_id": [ ], "userId": { }, "uid": "a"}': "a",
        '{"User_ID": "a", "context": {"user_id": "b"}}': None,
        '{"user_id": "first", "user_id": "last"}': "last",
    }
    assert (
        dict(collect_tuples(parse_first_entries(spark, cases), "raw_json", "user_id"))
        == cases
    )


EXTREME_JSON_FIELDS = [
    '"x": ' + "[" * 310 + "]" * 310,
    '"x": ' + '{"a":' * 990 + "1" + "}" * 990,
    '"x": ' + "7" * 10_010,
    f'"x": {{"{"k" * 50_001}": 1}}',
]


def test_extracts_fields_alongside_oversized_or_deeply_nested_values(evaluate):
    members = [*EXTREME_JSON_FIELDS, '"x": ' + "[" * 100_000 + "]" * 100_000]
    members += [f'"document": {{{member}}}' for member in members] + [
        '"document": "flat"'
    ]
    title = '": ' + "1" * 40 + ', \\"' + "long " * 20_000
    records = [
        f'{{{m}, "title": {json.dumps(title)}, "ownerUserId": {"9" * 40}}}'
        for m in members
    ]
    records += [
        f'{{"document": {{"title": "", {m}, "owner_user_id": 7}}}}' for m in members[:5]
    ]

    def extract_metadata_values(record):
        payload = payloads.parse_fields(record, payloads.METADATA_PATHS)
        return F.array(*payloads.extract_metadata(payload).values())

    assert (
        evaluate(extract_metadata_values, records)
        == [[title, "9" * 40]] * len(members) + [["", "7"]] * 5
    )


def test_detects_json_types_alongside_oversized_or_deeply_nested_values(evaluate):
    scalar_fields = '"s": 1, "s": "a", "n": 1.5, "b": false, "z": null'
    records = [f"{{{m}, {scalar_fields}}}" for m in EXTREME_JSON_FIELDS]
    scalar_types = {"s": "string", "n": "number", "b": "boolean", "z": "null"}
    expected = [
        scalar_types | {"x": json_type}
        for json_type in ("array", "object", "number", "object")
    ]
    key_types = evaluate(
        lambda record: F.map_from_entries(payloads.get_key_types(record)), records
    )
    assert list(map(dict, key_types)) == expected
    is_false = evaluate(
        lambda c: payloads.is_false_at(payloads.parse_fields(c, ["b"]), "b"), records
    )
    assert is_false == [True] * 4


def test_edit_chars_delta_is_int64_or_null(evaluate):
    inputs = [0, -3, "54", 2**63 - 1, 2**63, 1.5, 5.0, "many", " 5", "", True]

    def extract_chars_delta(text):
        payload = payloads.parse_fields(text, payloads.DETAIL_PATHS)
        return payloads.extract_details(payload)["edit_chars_delta"]

    actual = evaluate(
        extract_chars_delta,
        [
            json.dumps({"edit": {"chars_delta": value}, "edit_chars_delta": 9})
            for value in inputs
        ],
    )
    assert actual == [0, -3, 54, 2**63 - 1, *[None] * 7]


def test_timestamp_parsing_matches_python_reference_across_formats(evaluate):
    date_parts = ["2024-02-29", "1969-12-31", "1582-10-10"]
    date_parts += ["2023-02-29", "0000-01-01", "2024-3-3", "2024"]
    time_parts = [
        "",
        "T23:30",
        " 00:00:59",
        "T23:59:59.99999999",
        "T24:00",
        "T10:00:60",
        "T10",
        "T",
    ]
    zones = ["", "Z", "z", "+05:30", "-23:59", "+24:00", "+0530", " UTC", "\n"]
    texts = [
        date + time + zone
        for date in date_parts
        for time in time_parts
        for zone in zones
    ]
    texts += [None, "", "now", "10:00:00", "1709460000", " 2024-01-01"]
    assert evaluate(times.instant, texts) == list(map(by_hand.instant, texts))


def test_weekday_is_computed_in_utc(evaluate):
    texts = ["2024-05-05T23:30:00-02:00", "2024-05-05T23:30:00Z", "junk"]
    actual = evaluate(lambda c: times.weekday_name(times.instant(c)), texts)
    assert actual == ["Monday", "Sunday", None]


def test_seconds_between_truncates_exact_difference(evaluate):
    start = F.lit(utc_ts("2024-01-01", 0.9))
    ends = [utc_ts("2024-01-01", seconds) for seconds in (0.9, 1.899999, 1.9, 2.1)]
    actual = evaluate(lambda end: times.seconds_between(start, end), ends, "timestamp")
    assert actual == [0, 0, 1, 1]


def test_count_exactly_at_threshold_is_not_a_spike(spark):
    """A peak over four equal days always has a z-score of exactly 2; over five, it exceeds 2."""
    rng = random.Random(3)
    series = [
        (rng.randrange(10**9), rng.randrange(1, 10**9), 4 + n % 2) for n in range(200)
    ]
    daily_counts = [
        (n, base_count + increase * (day == 0))
        for n, (base_count, increase, n_equal_days) in enumerate(series)
        for day in range(n_equal_days + 1)
    ]
    spikes_df = (
        spark.createDataFrame(daily_counts, "series int, dau bigint")
        .groupBy("series")
        .agg(
            F.max("dau").alias("peak"),
            baselines.compute_baseline("dau").alias("baseline"),
        )
        .filter(baselines.is_spike("peak", F.col("baseline"), 2))
    )
    assert sorted(row["series"] for row in spikes_df.collect()) == list(
        range(1, 200, 2)
    )
