"""Pure-Python reference implementation of event parsing, used to verify the Spark jobs."""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from contextlib import suppress
from datetime import UTC, datetime
from functools import cache, reduce

from inktrail.schemas import EVENT_FILES
from tests.helpers import read_exported_rows

ISO_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?)?"
)
UNPARSED = object()


def instant(text: str | None) -> datetime | None:
    if text and re.fullmatch(ISO_TIMESTAMP_PATTERN, text, re.ASCII):
        with suppress(ValueError):
            parsed = datetime.fromisoformat(text)
            return parsed.replace(tzinfo=parsed.tzinfo or UTC).astimezone(UTC)
    return None


def json_value(text: str):
    """Parse `text` as a single JSON value, or return UNPARSED. `int` rejects NaN and Infinity."""
    with suppress(ValueError):
        return json.loads(text, parse_constant=int)
    return UNPARSED


def _text(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def _extract_identifier(payload: dict, keys: str) -> str | None:
    values = [payload.get(key) for key in keys.split()]
    return (_text(next(filter(None, values), values[-1])) or "").strip() or None


def _extract_nested_field(payload: dict, paths: str) -> str | None:
    def get_field(value, key):
        return value.get(key) if isinstance(value, dict) else None

    candidates = [reduce(get_field, path.split("."), payload) for path in paths.split()]
    return next((_text(value) for value in candidates if value is not None), None)


def extract_fields(payload: dict) -> dict:
    """Extract every field that the tables derive from a single record."""
    ts_candidates = map(payload.get, "timestamp event_timestamp ts time".split())
    event_ts_raw = _text(next(filter(None, ts_candidates), None))
    event_ts = instant(event_ts_raw)
    delta = _extract_nested_field(payload, "edit.chars_delta edit_chars_delta") or ""
    is_long = re.fullmatch(r"[+-]?[0-9]+", delta) and -(2**63) <= int(delta) < 2**63
    required = {
        key: _extract_identifier(payload, key) for key in ("event_id", "event_type")
    }
    return {
        "event_id": required["event_id"],
        "event_type": required["event_type"] and required["event_type"].lower(),
        "reason": next(
            (f"missing_{key}" for key, value in required.items() if not value), None
        ),
        "user_id": _extract_identifier(payload, "user_id userId uid"),
        "document_id": _extract_identifier(payload, "document_id documentId doc_id"),
        "session_id": _extract_identifier(payload, "session_id sessionId"),
        "event_ts_raw": event_ts_raw,
        "event_ts": event_ts,
        "event_date": event_ts and event_ts.date(),
        "day_of_week": event_ts and event_ts.strftime("%A"),
        "comment_text": _extract_nested_field(payload, "comment.text comment_text"),
        "shared_with_user_id": _extract_nested_field(
            payload, "shared_with_user_id sharedWithUserId"
        ),
        "edit_chars_delta": int(delta) if is_long else None,
        "title": _extract_nested_field(payload, "document.title title"),
        "owner_user_id": _extract_nested_field(
            payload, "document.owner_user_id owner_user_id ownerUserId"
        ),
        "n_keys": len(payload),
        "raw_json": json.dumps(payload),
    }


@cache
def files(data_dir: str) -> list[dict]:
    """Return an export's event files sorted by path, each with its text, status and records."""
    event_files = [
        f
        for f in read_exported_rows(data_dir, EVENT_FILES)
        if f["source_file"].endswith(".json")
    ]
    for file in event_files:
        text = str(file["file_bytes"], "utf-8", "replace").strip()
        value = json_value(text)
        status_by_type = {
            dict: "ok",
            list: "ok",
            object: "invalid_json" if text else "empty",
        }
        file_metadata = {
            "source_file": file["source_file"],
            "landed_at": file["landed_at"],
        }
        file.update(
            n_bytes=len(file["file_bytes"]),
            file_text=text,
            status=status_by_type.get(type(value), "not_object_or_array"),
            records=[
                {**file_metadata, "source_pos": position, **extract_fields(element)}
                for position, element in enumerate(
                    value if type(value) is list else [value]
                )
                if type(element) is dict
            ],
        )
    return sorted(event_files, key=lambda file: file["source_file"].split("/"))


def collect_records(event_files: Iterable[dict]) -> list[dict]:
    return [record for file in event_files for record in file["records"]]


def collect_accepted_records(event_files: Iterable[dict]) -> list[dict]:
    return [record for record in collect_records(event_files) if not record["reason"]]


def group_by_key(rows: Iterable[dict], key: str | Callable) -> dict[object, list[dict]]:
    """Group rows by key, preserving input order and dropping null keys."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return {value: members for value, members in groups.items() if value is not None}


def deduplicate_records(event_files: Iterable[dict]) -> list[dict]:
    """Return the first accepted record per event ID, processing files in the given order."""
    return [
        records[0]
        for records in group_by_key(
            collect_accepted_records(event_files), "event_id"
        ).values()
    ]


def get_earliest_event(events: Iterable[dict]) -> dict:
    max_ts = datetime.max.replace(tzinfo=UTC)
    return min(
        events, key=lambda event: (event["event_ts"] or max_ts, event["event_id"])
    )
