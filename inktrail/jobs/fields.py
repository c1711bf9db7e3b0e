"""Schema evolution for the fact table: add columns extracted from its stored payloads."""

import re
from collections.abc import Sequence

from inktrail.functions.payloads import FIELD_TYPES
from inktrail.operators.facts import PayloadField, with_fields
from inktrail.schemas import EVENTS, MONTH, RAW_EVENTS
from inktrail.sources.store import Snapshot, Store

_PAYLOAD_FIELDS_KEY = "payload fields of events"
_RESERVED_COLUMNS = {
    *EVENTS.columns,
    *RAW_EVENTS.columns,
    MONTH,
    "event_date",
    "payload",
    "segment",
}


class FieldError(ValueError):
    """Raised when a field definition is invalid. The store is left unchanged."""


def get_added_fields(snapshot: Snapshot) -> list[PayloadField]:
    """Return the custom payload fields added to the fact table. Every load populates them."""
    return [
        PayloadField(*field) for field in snapshot.marks.get(_PAYLOAD_FIELDS_KEY, [])
    ]


def _validate_fields(fields: Sequence[PayloadField]) -> None:
    names = [field.name.lower() for field in fields]
    for name, path, field_type in fields:
        if not re.fullmatch(r"[A-Za-z]\w*", name) or not re.fullmatch(
            r"[\w-]+(\.[\w-]+)*", path
        ):
            raise FieldError(f"{name}={path} is not a column name with a dotted path")
        if field_type not in FIELD_TYPES:
            raise FieldError(
                f"The type of {name} must be one of {', '.join(FIELD_TYPES)}"
            )
        if name.lower() in _RESERVED_COLUMNS or names.count(name.lower()) > 1:
            raise FieldError(f"The name {name} is taken")


def add_event_fields(store: Store, fields: Sequence[PayloadField]) -> None:
    """Add columns to the fact table and backfill all existing rows in a single commit.

    Keys and other columns are unchanged. Adding the same field again is a no-op. Redefining an
    existing field with a different path or type raises `FieldError`.
    """
    with store.transaction() as transaction:
        existing = get_added_fields(transaction)
        if new_fields := [field for field in fields if field not in existing]:
            _validate_fields([*existing, *new_fields])
            column_types = {field.name: field.type for field in new_fields}
            transaction.add_columns(
                EVENTS, column_types, lambda df: with_fields(df, new_fields)
            )
            transaction.marks[_PAYLOAD_FIELDS_KEY] = [
                list(field) for field in (*existing, *new_fields)
            ]
