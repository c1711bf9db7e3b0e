"""Small synthetic export covering edge cases. All data is generated for the tests,
including the deliberately corrupted files and the documentation-range IP addresses.
"""

import json
import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow.parquet as pq

from inktrail import schemas
from inktrail.event_types import COMMENT, CREATE, EDIT, LOGIN, SHARE
from inktrail.sources.exports import export_path
from tests.helpers import EXPORTED_TABLES, make_arrow_table, as_bytes, utc_ts

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = [
    "",
    " ",
    "ann",
    "Ann",
    "ann ",
    "0",
    "\N{FULLWIDTH TILDE}",
    "\N{GRINNING FACE}",
]
USERS = EDGE_CASE_IDS + [f"u{n}" for n in range(25)]
DOCUMENTS = EDGE_CASE_IDS + [f"d{n}" for n in range(40)]
DAYS = [
    *[
        "1969-12-31",
        "1970-01-01",
        "2024-02-29",
        "2024-03-02",
        "2024-03-31",
        "2031-02-01",
    ],
    *[f"2024-04-{day:02}" for day in (1, 2, 3, 7, 8, 9, 14, 16, 17, 22, 29, 30)],
]
# Offsets at and around each time threshold used by the queries: 1, 5, 30 and 60 minutes.
BOUNDARY_OFFSETS_SECONDS = [
    base + delta
    for base in (0, 60, 300, 1800, 3600, 5400)
    for delta in (-1e-6, 0, 0, 0.9)
]
TIMESTAMP_STRINGS = [
    *[
        "2024-06-20T23:30:00-02:00",
        "2024-06-21 01:30",
        "2024-06-21T01:30Z",
        "2024-06-21",
    ],
    *[
        "2024-06-11T05:29:59.9999999+05:30",
        "2024-04-02T10:00:00Z",
        "1969-12-31T23:59:59.5Z",
    ],
    *[
        "2024-02-30",
        "2024-06-21T24:00:00Z",
        "2024-06-21Z",
        " 2024-06-21",
        "2024-06-21\n",
        "2024",
    ],
    *["1718000000", "soon", "", None],
]
PAYLOADS = [
    '{"title": "Plan", "ownerUserId": "u1", "comment_text": "", "edit_chars_delta": "-7"}',
    '{"document": {"title": "", "owner_user_id": 42}, "title": "x", "sharedWithUserId": 7}',
    '{"document": {"title": null}, "title": " Notes ", "owner_user_id": "", "comment": "flat"}',
    '{"title": "old", "title": "new", "edit": {"chars_delta": 1.5}, "edit_chars_delta": 2}',
    '{"t\\u0069tle": "escaped", "edit.chars_delta": 3, "Title": [1], "": false}',
    '{"owner_user_id": "stranger", "edit": {"chars_delta": 9223372036854775808}}',
    '{"edit_chars_delta": 9223372036854775807, "comment": {"text": "a\\nb"}, "title": null}',
    '{"title": "cut off',
    '{"title": "trailing"} x',
    '[{"title": "in an array"}]',
    "{}",
    "",
]
LOGIN_PAYLOADS = [
    *['{"success": false, "ip": "192.0.2.1", "device": "Phone"}'] * 4,
    '{"success": false, "ip": "192.0.2.2", "device": 7}',
    '{"success": true, "success": false, "ip": 5, "device": "phone"}',
    '{"success": "false", "device": " tablet"}',
    '{"success": false, "device": "UNKNOWN"}',
    '{"success": false, "device": "cut off"',
]


def write_export(
    export_dir: Path, rows_by_table: Mapping[schemas.Table, list[dict]]
) -> str:
    """Write an export as Parquet files. Tables missing from `rows_by_table` are written empty."""
    for table in EXPORTED_TABLES:
        pq.write_table(
            make_arrow_table(table, rows_by_table.get(table, [])),
            export_path(str(export_dir), table),
        )
    return str(export_dir)


def _skewed_choice(rng: random.Random, values: list[str], hot_key: str) -> str | None:
    return rng.choices([hot_key, None, rng.choice(values)], weights=[4, 1, 7])[0]


def _generate_facts(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(2500):
        day = rng.choice(DAYS)
        event_type = rng.choice(
            [LOGIN, EDIT, EDIT, SHARE, COMMENT, CREATE, EDIT.upper(), ""]
        )
        event_ts = rng.choices(
            [utc_ts(day, rng.choice(BOUNDARY_OFFSETS_SECONDS)), None], weights=[20, 1]
        )[0]
        rows.append(
            {
                "event_type": event_type,
                "event_ts": event_ts,
                "user_id": _skewed_choice(
                    rng, USERS if day == "2024-04-09" else USERS[:11], "bot"
                ),
                "document_id": _skewed_choice(rng, DOCUMENTS, "handbook"),
                "session_id": _skewed_choice(rng, ["", "s1", day], "tab"),
                "day_of_week": rng.choice(
                    [None, "Monday", event_ts and event_ts.strftime("%A")]
                ),
                "comment_text": rng.choice([None, None, ""]),
                "shared_with_user_id": _skewed_choice(
                    rng, [*USERS[:14], "guest", "Guest"], "bot"
                ),
                "edit_chars_delta": rng.choice([None, 0, -3, 2**40]),
                "raw_json": rng.choice(
                    LOGIN_PAYLOADS if event_type == LOGIN else PAYLOADS
                ),
            }
        )
    rows += rng.choices(rows[:40], k=60)
    rows += [
        {
            "event_type": LOGIN,
            "user_id": user_id,
            "event_ts": utc_ts("1970-01-01", n * gap_seconds),
        }
        | {"raw_json": LOGIN_PAYLOADS[n + 3]}
        for user_id, gap_seconds in (("steady", 300), ("slow", 300.000001))
        for n in range(-3, 3)
    ]
    rows += [
        {
            "event_type": SHARE,
            "user_id": f"sender{count}",
            "document_id": rng.choice([None, "ad"]),
        }
        for count in (4, 5, 6)
        for _ in range(count)
    ]
    event_pks = rng.sample(range(-50, 10_000), len(rows))
    return [
        {"raw_json": "{}", **row, "event_pk": event_pk, "event_id": f"e{n}"}
        for n, (row, event_pk) in enumerate(zip(rows, event_pks))
    ]


def _generate_audit_rows(rng: random.Random, fact_rows: list[dict]) -> list[dict]:
    matching_rows = [
        {**row, "event_ts": row["event_ts"] and row["event_ts"].isoformat()}
        for row in fact_rows[:30]
    ]
    return matching_rows + [
        {
            "event_id": f"e{n}" if n < 60 else f"r{n}",
            "event_type": rng.choice([EDIT, SHARE, CREATE, "", None]),
            "event_ts": rng.choice(TIMESTAMP_STRINGS),
            "user_id": _skewed_choice(rng, [*USERS, f"newcomer{n}"], "bot"),
            "document_id": _skewed_choice(
                rng, [*DOCUMENTS, *[f"new{n % 30}"] * 20], "handbook"
            ),
            "session_id": rng.choice([None, "", "tab"]),
            "source_file": rng.choice([None, "archived.json"]),
            "raw_json": rng.choice(PAYLOADS),
        }
        for n in range(30, 500)
    ]


def _generate_record(rng: random.Random) -> dict:
    id_values = [
        None,
        "",
        0,
        False,
        [],
        {},
        " ",
        "0",
        "false",
        "\N{NO-BREAK SPACE}u1\x1c",
        12,
        "Ann",
    ]
    last_alias_values = [
        value for value in id_values if type(value) in (str, int, type(None))
    ]
    options_by_field = {
        "event_id": [
            None,
            " ",
            0,
            *[f"r{rng.randrange(450, 650)}"] * 6,
            "\tr600 ",
            "R600",
        ],
        "event_type": [None, "\x1f", " Document_EDIT\n", *[EDIT, SHARE, CREATE] * 2],
        **dict.fromkeys(
            ["timestamp", "ts", "time"], [*TIMESTAMP_STRINGS, 0, False, 1718000000]
        ),
        **dict.fromkeys(
            ["user_id", "userId", "document_id", "documentId", "session_id"], id_values
        ),
        **dict.fromkeys(["uid", "doc_id", "sessionId"], last_alias_values + DOCUMENTS),
    }
    record = {
        key: rng.choice(options)
        for key, options in options_by_field.items()
        if rng.random() < 0.8
    }
    return record | json.loads(rng.choice(PAYLOADS[:7]))


def _generate_files(rng: random.Random) -> list[dict]:
    skipped_json = json.dumps({"event_id": "lost", "event_type": EDIT})
    contents = [
        *[
            "",
            " \n",
            "null",
            "7",
            json.dumps(skipped_json),
            "[]",
            "{}",
            skipped_json[:-1],
            f"{skipped_json}\n{skipped_json}",
        ],
        *[
            f"{skipped_json},{skipped_json}",
            f"[{skipped_json}]]",
            f"[{skipped_json},]",
            "\N{ZERO WIDTH NO-BREAK SPACE}" + skipped_json,
        ],
        b'{"event_id": "bad \xff\xe2\x82 bytes", "event_type": "x", "event_type": "Y"}',
        *[_generate_record(rng) for _ in range(40)],
        *[
            [
                None,
                _generate_record(rng),
                3,
                [_generate_record(rng)],
                skipped_json,
                _generate_record(rng),
            ]
            for _ in range(10)
        ],
        *[[_generate_record(rng) for _ in range(25)] for _ in range(20)],
    ]
    directories = ["", "a/", "a-b/", "a/b c/", "a/%20+/", "year=2024/", "dir.json/"]
    landing_times = [
        "2024-06-01",
        "2024-06-15T06:00",
        "2024-06-21",
        "2024-06-29T05:59:59",
        "2024-07-09",
    ]
    paths = [f"{rng.choice(directories)}{n}.json" for n in range(len(contents))]
    return [
        {
            "source_file": path,
            "landed_at": utc_ts(rng.choice(landing_times)),
            "file_bytes": as_bytes(content),
        }
        for path, content in [
            *zip(paths, contents),
            ("x.JSON", skipped_json),
            ("a/x.json.tmp", skipped_json),
        ]
    ]


def write_edge_case_export(export_dir: Path, seed: int = 7) -> str:
    """Write an export with hot keys, ties, nulls, edge-case IDs and boundary timestamps."""
    rng = random.Random(seed)
    fact_rows = _generate_facts(rng)
    event_files = _generate_files(rng)

    def random_timestamp():
        return rng.choice(
            [None, utc_ts("2024-06-21"), utc_ts("2020-01-01"), utc_ts("2040-01-01")]
        )

    users = [
        {
            "user_id": user_id,
            "first_seen_ts": random_timestamp(),
            "last_seen_ts": random_timestamp(),
        }
        for user_id in USERS[1::2]
    ]
    documents = [
        {
            "document_id": document_id,
            "title": rng.choice([None, "", "Kept"]),
            "owner_user_id": _skewed_choice(rng, USERS[:11], "bot"),
            "created_ts": random_timestamp(),
            "last_seen_ts": random_timestamp(),
        }
        for document_id in ["handbook", "untouched", *DOCUMENTS[::2]]
    ]
    reviews = [
        {
            "user_id": rng.choice([*USERS, "nobody"]),
            "reviewed_at": rng.choice(
                [None, utc_ts("2024-05-22"), utc_ts("2024-05-22", -1e-6)]
            ),
            "verdict": rng.choice([None, "ok", "ok", "OK", "spam", "automation"]),
        }
        for _ in range(150)
    ]
    return write_export(
        export_dir,
        {
            schemas.EVENTS: fact_rows,
            schemas.RAW_EVENTS: _generate_audit_rows(rng, fact_rows),
            schemas.USERS: users,
            schemas.DOCUMENTS: documents,
            schemas.EVENT_FILES: event_files,
            schemas.INGESTED_FILES: [
                *rng.choices(event_files, k=20),
                {"source_file": "gone.json"},
            ],
            schemas.ACCOUNT_REVIEWS: reviews,
        },
    )
