"""Aggregates and column expressions conditioned on event type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from inktrail.event_types import COMMENT, EDIT, LOGIN, SHARE

ACTIONS = {"logins": LOGIN, "edits": EDIT, "comments": COMMENT, "shares": SHARE}


def count_event_type(event_type: str) -> Column:
    """Count the events of the given type in each group."""
    return F.count_if(F.col("event_type") == event_type)


def action_counts() -> list[Column]:
    """Return count aggregates for `logins`, `edits`, `comments` and `shares`."""
    return [
        count_event_type(event_type).alias(name) for name, event_type in ACTIONS.items()
    ]


def when_event_type(event_type: str, column: str) -> Column:
    """Return `column` for events of the given type, otherwise null (which aggregates ignore)."""
    return F.when(F.col("event_type") == event_type, F.col(column))


def share_recipient() -> Column:
    """Return the share recipient, or null if it is empty or the event is not a share."""
    return F.nullif(when_event_type(SHARE, "shared_with_user_id"), F.lit(""))
