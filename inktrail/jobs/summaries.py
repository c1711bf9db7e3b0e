"""Pre-aggregated summary tables that dashboards read instead of the fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.operators import engagement, sketches
from inktrail.operators.filters import prune_to_batch_dates, user_activity
from inktrail.schemas import (
    ACTIVITY_ROLLUP,
    DAILY_USER_SKETCHES,
    DAILY_USERS,
    EVENTS,
    USER_DAYS,
    Table,
)
from inktrail.session import cached
from inktrail.sources.store import Store, Transaction


def count_into_daily_users(transaction: Transaction, events: DataFrame) -> None:
    """Add previously uncounted events, including late arrivals, to the exact daily counts.

    `user_days` tracks which users were active on each day, so no day is recomputed from the facts.
    """
    user_days = (
        user_activity(events)
        .groupBy(*USER_DAYS.key)
        .agg(F.count("*").alias("n_events"))
    )
    with cached(user_days):
        existing = prune_to_batch_dates(transaction.read(USER_DAYS), user_days)
        transaction.append(
            USER_DAYS, user_days.join(existing, list(USER_DAYS.key), "left_anti")
        )
        new_user_days = transaction.staged(USER_DAYS)
        daily_counts = (
            transaction.read(DAILY_USERS)
            .unionByName(
                new_user_days.withColumn("dau", F.lit(1)), allowMissingColumns=True
            )
            .unionByName(user_days, allowMissingColumns=True)
            .groupBy("event_date")
            .agg(F.sum("dau").alias("dau"), F.sum("n_events").alias("n_events"))
        )
        transaction.replace(DAILY_USERS, daily_counts)


def _read_unprocessed_facts(
    transaction: Transaction, summary: Table, *state_tables: Table
) -> DataFrame | None:
    """Return the facts not yet applied to `summary`, resetting it if the facts were rebuilt."""
    if transaction.unconsumed(EVENTS, summary.name) == transaction.segments(EVENTS):
        for table in (summary, *state_tables):
            transaction.truncate(table)
    return transaction.take_new(EVENTS, summary.name)


def restate_daily_users(store: Store) -> None:
    """Update `daily_users` with the facts added since it was last restated."""
    with store.transaction() as transaction:
        events = _read_unprocessed_facts(transaction, DAILY_USERS, USER_DAYS)
        if events is not None:
            count_into_daily_users(transaction, events)


def update_user_sketches(store: Store) -> None:
    """Merge users from new facts into one bounded-size HyperLogLog sketch per day."""
    with store.transaction() as transaction:
        events = _read_unprocessed_facts(transaction, DAILY_USER_SKETCHES)
        if events is not None:
            merged = (
                transaction.read(DAILY_USER_SKETCHES)
                .unionByName(sketches.daily_user_sketches(events))
                .groupBy("event_date")
                .agg(F.hll_union_agg("user_sketch").alias("user_sketch"))
            )
            transaction.replace(DAILY_USER_SKETCHES, merged)


def publish_activity_rollup(store: Store) -> None:
    """Overwrite the dashboard rollup of events, users and documents by day, week and month."""
    with store.transaction() as transaction:
        transaction.replace(
            ACTIVITY_ROLLUP, engagement.activity_rollup(transaction.read(EVENTS))
        )
