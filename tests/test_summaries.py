from datetime import date

from inktrail import Store
from inktrail.jobs import summaries
from inktrail.operators import sketches
from inktrail.schemas import ACTIVITY_ROLLUP, DAILY_USER_SKETCHES, DAILY_USERS, EVENTS
from tests.helpers import utc_ts, make_facts_df, collect_tuples

MONDAY = date(2024, 4, 1)
TUESDAY = date(2024, 4, 2)


def make_visits_df(spark, *user_days):
    return make_facts_df(
        spark,
        [{"user_id": user, "event_ts": utc_ts(str(day))} for user, day in user_days],
    )


def compute_summaries(store):
    summaries.restate_daily_users(store)
    summaries.update_user_sketches(store)
    rolling_df = sketches.approx_rolling_active_users(store.read(DAILY_USER_SKETCHES))
    wau_estimates = collect_tuples(rolling_df, "event_date", "wau_estimate")
    return sorted(collect_tuples(store.read(DAILY_USERS))), sorted(wau_estimates)


def test_summaries_handle_late_facts_replays_and_rebuilds(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.transaction() as transaction:
        transaction.append(
            EVENTS, make_visits_df(spark, ("ada", MONDAY), ("", TUESDAY))
        )
    assert compute_summaries(store) == (
        [(MONDAY, 1, 1), (TUESDAY, 1, 1)],
        [(MONDAY, 1), (TUESDAY, 2)],
    )

    with store.transaction() as transaction:
        transaction.append(
            EVENTS, make_visits_df(spark, ("ada", MONDAY), ("bo", MONDAY))
        )
    for _ in range(2):
        assert compute_summaries(store) == (
            [(MONDAY, 2, 3), (TUESDAY, 1, 1)],
            [(MONDAY, 2), (TUESDAY, 3)],
        )

    with store.transaction() as transaction:
        transaction.replace(EVENTS, make_visits_df(spark, ("cy", TUESDAY)))
    assert compute_summaries(store) == ([(TUESDAY, 1, 1)], [(TUESDAY, 1)])


def test_publish_activity_rollup_overwrites_previous_rollup(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    for user in ("ada", "bo"):
        with store.transaction() as transaction:
            transaction.append(EVENTS, make_visits_df(spark, (user, MONDAY)))
        summaries.publish_activity_rollup(store)
    assert (
        collect_tuples(store.read(ACTIVITY_ROLLUP), "period_start", "n_users")
        == [(MONDAY, 2)] * 6
    )
