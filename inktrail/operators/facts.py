"""From audit rows to the fact table."""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions import payloads
from inktrail.functions.times import instant, weekday_name
from inktrail.operators.records import path_order


class PayloadField(NamedTuple):
    """A fact column `name` that takes the value at a dotted `path`, if it is of that `type`."""

    name: str
    path: str
    type: str


def with_parsed_timestamp(audit: DataFrame) -> DataFrame:
    """Audit rows with the time text in `event_ts` replaced by its instant."""
    return audit.withColumn("event_ts", instant(F.col("event_ts")))


@cache
def _parse_payload(paths: tuple[str, ...]) -> Column:
    return F.explode_outer(F.array(payloads.parse_fields(F.col("raw_json"), paths)))


@cache
def _detail_columns() -> dict[str, Column]:
    return payloads.extract_details(F.col("payload"))


def with_payload(rows: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Add `payload`: the given paths of `raw_json`, or null if that is no JSON object.

    Coming out of a generator, the payload is parsed once. As a plain column, the parsing would be
    copied into every later filter that mentions it.
    """
    return rows.withColumn("payload", _parse_payload(tuple(paths)))


def _field_columns(fields: Sequence[PayloadField]) -> dict[str, Column]:
    return {
        name: payloads.extract_typed_value(F.col("payload"), path, kind)
        for name, path, kind in fields
    }


def with_fields(rows: DataFrame, fields: Sequence[PayloadField]) -> DataFrame:
    """Add these fields of `raw_json`. A missing value, or one of another type, gives null."""
    parsed = with_payload(rows, [field.path for field in fields])
    return parsed.withColumns(_field_columns(fields)).drop("payload")


def with_details(rows: DataFrame, fields: Sequence[PayloadField] = ()) -> DataFrame:
    """Add the comment, share recipient and edit size found in `raw_json`, and further `fields`."""
    parsed = with_payload(
        rows, [*payloads.DETAIL_PATHS, *(field.path for field in fields)]
    )
    return parsed.withColumns(_detail_columns() | _field_columns(fields)).drop(
        "payload"
    )


def with_weekday(audit: DataFrame) -> DataFrame:
    """Audit rows with their instant and its weekday name."""
    return with_parsed_timestamp(audit).withColumn(
        "day_of_week", weekday_name("event_ts")
    )


def flatten_events(audit: DataFrame, fields: Sequence[PayloadField] = ()) -> DataFrame:
    """A fact row for each audit row that has a type: parsed time, weekday, details and payload."""
    typed = audit.filter(F.col("event_type").isNotNull()).drop(
        "source_file", "source_pos"
    )
    return with_details(with_weekday(typed), fields)


def assign_event_keys(audit: DataFrame, last_key: int) -> DataFrame:
    """Add a unique `event_pk` above `last_key` that rises in path order.

    Each task numbers its own range of the sorted rows. That leaves gaps between tasks, and needs
    neither a global window nor a counting pass. The order is total, so a repeated task hands out
    the same keys again.
    """
    # A sort evaluates its expressions anew in every comparison, so they become columns first.
    order = {f"_order_{place}": key for place, key in enumerate(path_order())}
    in_order = audit.withColumns(order).orderBy(*order, "event_id").drop(*order)
    return in_order.withColumn(
        "event_pk", F.monotonically_increasing_id() + (last_key + 1)
    )
