"""Extract the event envelope: the six fields common to all events, regardless of client."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.text import cleaned

# The top-level keys under which clients send each field, in priority order.
ID_KEYS = {
    "event_id": ("event_id",),
    "event_type": ("event_type",),
    "user_id": ("user_id", "userId", "uid"),
    "document_id": ("document_id", "documentId", "doc_id"),
    "session_id": ("session_id", "sessionId"),
}
TIME_KEYS = ("timestamp", "event_timestamp", "ts", "time")
ENVELOPE_KEYS = [key for keys in (*ID_KEYS.values(), TIME_KEYS) for key in keys]

# What clients send for "no value", other than null and the empty string: zero, false, [] and {}.
_PLACEHOLDER_PATTERN = r"^(-?0(\.0+)?([eE].*)?|false|\[\]|\{\})$"


def _null_if_placeholder(key: str) -> Column:
    """Return the text at `key`, or null for a placeholder. Quoted "0" and "false" are kept."""
    text = F.col("texts")[key]
    return F.when(
        (text != "") & (F.col("quoted")[key] | ~text.rlike(_PLACEHOLDER_PATTERN)), text
    )


def _coalesce_id_aliases(keys: Sequence[str]) -> Column:
    """Return the first non-placeholder alias value, falling back to the last alias's raw value."""
    return F.coalesce(*map(_null_if_placeholder, keys[:-1]), F.col("texts")[keys[-1]])


@cache
def _envelope_projections() -> tuple[dict[str, Column], ...]:
    """Build separate coalescing and cleaning projections, so each coalesce is evaluated once."""
    coalesced_cols = {
        field: _coalesce_id_aliases(keys) for field, keys in ID_KEYS.items()
    }
    coalesced_cols["event_ts_raw"] = F.coalesce(*map(_null_if_placeholder, TIME_KEYS))
    cleaned_cols = {field: cleaned(F.col(field)) for field in ID_KEYS}
    cleaned_cols["event_type"] = F.lower(cleaned_cols["event_type"])
    return coalesced_cols, cleaned_cols


def with_envelope(df: DataFrame) -> DataFrame:
    """Replace the `texts` and `quoted` columns with the normalized envelope fields.

    Ids and the event type are trimmed, or set to null if blank, and only the type is lower-cased.
    The timestamp is kept unparsed in `event_ts_raw`.
    """
    coalesced_cols, cleaned_cols = _envelope_projections()
    return (
        df.withColumns(coalesced_cols).withColumns(cleaned_cols).drop("texts", "quoted")
    )
