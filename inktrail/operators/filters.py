"""Row filters shared by the reports. All of them are pushed down to the Parquet scan."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.functions.times import date_sequence
from inktrail.schemas import MONTH

_MAX_LISTED_DAYS = 1000


def filter_events(
    events: DataFrame, event_type: str | None = None, not_null: Sequence[str] = ()
) -> DataFrame:
    """Return events that match `event_type`, if given, and have no null `not_null` column."""
    predicate = F.lit(True) if event_type is None else F.col("event_type") == event_type
    for name in not_null:
        predicate &= F.col(name).isNotNull()
    return events.filter(predicate)


def filter_recent_days(
    events: DataFrame, as_of: date | None = None, days: int = 30
) -> DataFrame:
    """Return events in the `days` days ending on `as_of` (default: today), and any later ones."""
    first_day = F.date_sub(F.lit(as_of) if as_of else F.current_date(), days - 1)
    predicate = F.col("event_ts") >= first_day.cast("timestamp")
    if MONTH in events.columns:
        predicate &= F.col(MONTH) >= F.trunc(first_day, "month")
    return events.filter(predicate)


def before(events: DataFrame, cutoff: date) -> DataFrame:
    """Return events before the start of the `cutoff` date."""
    predicate = F.col("event_ts") < F.lit(cutoff).cast("timestamp")
    if MONTH in events.columns:
        predicate &= F.col(MONTH) < F.lit(cutoff)
    return events.filter(predicate)


def prune_to_batch_dates(
    history: DataFrame, batch: DataFrame, margin_days: int = 0
) -> DataFrame:
    """Filter `history` to rows whose `event_date` is within `margin_days` of a date in `batch`.

    A literal IN list lets the Parquet scan skip all other dates. This is only an optimization: if
    there are too many dates to list, `history` is returned unfiltered.
    """
    nearby_dates = date_sequence(
        F.date_sub("event_date", margin_days), 2 * margin_days + 1
    )
    distinct_dates = batch.select(F.explode(nearby_dates).alias("day")).distinct()
    days = distinct_dates.select(F.unix_date("day")).take(_MAX_LISTED_DAYS + 1)
    if len(days) > _MAX_LISTED_DAYS:
        return history
    literals = ", ".join(f"date_from_unix_date({day})" for (day,) in days)
    return history.filter(f"event_date IN ({literals})" if days else "false")


def user_activity(events: DataFrame) -> DataFrame:
    """Return events that have a user and a timestamp, adding their UTC date as `event_date`."""
    valid_events = filter_events(events, not_null=["user_id", "event_ts"])
    return valid_events.withColumn("event_date", F.to_date("event_ts"))
