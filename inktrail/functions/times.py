"""Event timestamp parsing and UTC date helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?:[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d+)?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"


def instant(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime into a timestamp. Return null for any other input.

    A plain cast would also accept padded, year-only and time-only strings, and would reject a
    time zone directly after the minutes. The format is therefore validated first, and the UTC
    offset is subtracted manually.
    """
    sign = F.substring(text, -6, 1)
    has_offset = (F.length(text) > len("YYYY-MM-DD")) & sign.isin("+", "-")
    hours, minutes = (F.substring(text, start, 2).try_cast("int") for start in (-5, -2))
    offset = hours * 60 + minutes
    local_ts = F.left(text, F.length(text) - len("+HH:MM")).try_cast("timestamp")
    adjusted_ts = F.timestamp_add(
        "MINUTE", F.when(sign == "-", offset).otherwise(-offset), local_ts
    )
    utc_ts = F.rtrim(text, F.lit("Z")).try_cast("timestamp")
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.when(has_offset, adjusted_ts).otherwise(utc_ts),
    )


def weekday_name(ts: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(WEEKDAYS), F.weekday(ts))


def week_start(ts: Column | str) -> Column:
    """Return the Monday of the week containing `ts`."""
    return F.trunc(ts, "week")


def date_sequence(start_date: Column | str, num_days: Column | int) -> Column:
    """Return an array of `num_days` consecutive dates starting at `start_date`."""
    return F.sequence(start_date, F.date_add(start_date, num_days - 1))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact duration from `start` to a later `end`, truncated to whole seconds."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function("div", micros, F.lit(MICROS_PER_SECOND))


def time_bucket_start(ts: Column | str, bucket_seconds: int) -> Column:
    """Return the start of the fixed-width time bucket containing `ts`, in epoch microseconds."""
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(bucket_seconds * MICROS_PER_SECOND))
