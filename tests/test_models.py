"""Model tests: output shape on every export and holdout accuracy on the largest one."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from inktrail.event_types import EDIT, LOGIN, SHARE
from inktrail.functions.counts import ACTIONS
from inktrail.models import abuse, anomalies, churn, recommendations, segments
from inktrail.plans import models, sql
from inktrail.schemas import ACCOUNT_REVIEWS, EVENTS
from inktrail.sources.exports import read_export
from tests.by_hand import group_by_key
from tests.helpers import (
    query_duckdb,
    assert_same_rows,
    utc_ts,
    collect_dicts,
    read_exported_rows,
    make_facts_df,
    collect_tuples,
)

CUTOFF = utc_ts("2024-04-17")
VERDICT_CUTOFF = utc_ts("2024-05-22")


def roc_auc(scores, labels):
    positive, negative = (
        [scores[u] for u in labels if labels[u] == label] for label in (1, 0)
    )
    return (np.sign(np.subtract.outer(positive, negative)).mean() + 1) / 2


def read_user_activity(data_dir):
    rows = read_exported_rows(data_dir, EVENTS)
    return [row for row in rows if row["user_id"] is not None and row["event_ts"]]


def between(rows, start_offset, end_offset):
    """Return rows whose day offset from CUTOFF is in [`start_offset`, `end_offset`]."""
    return [
        row
        for row in rows
        if start_offset <= (row["event_ts"] - CUTOFF).days <= end_offset
    ]


def verdict_labels(data_dir, later):
    valid_reviews = [
        row
        for row in read_exported_rows(data_dir, ACCOUNT_REVIEWS)
        if row["verdict"] in ("ok", "spam", "automation")
        and row["reviewed_at"]
        and (row["reviewed_at"] >= VERDICT_CUTOFF) == later
    ]
    return {
        user: int(any(row["verdict"] != "ok" for row in rows))
        for user, rows in group_by_key(valid_reviews, "user_id").items()
    }


def documents_by_user(data_dir, later):
    rows = [
        row
        for row in read_user_activity(data_dir)
        if (row["event_ts"] >= CUTOFF) == later
    ]
    by_user = group_by_key(rows, "user_id")
    user_docs = {
        user: set(group_by_key(events, "document_id"))
        for user, events in by_user.items()
    }
    return {user: documents for user, documents in user_docs.items() if documents}


def test_churn_scores_every_recently_active_user(spark, data_dir):
    scored_df = models.predict_user_churn(spark, data_dir)
    expected = [
        {"user_id": user, "active_days": len({row["event_ts"].date() for row in rows})}
        for user, rows in group_by_key(
            between(read_user_activity(data_dir), -30, -1), "user_id"
        ).items()
    ]
    assert_same_rows(scored_df.drop("churn_probability"), expected)
    assert all(0 <= row["churn_probability"] <= 1 for row in collect_dicts(scored_df))


def test_churn_meets_holdout_auc_without_data_leakage(spark, exports):
    data_dir = exports["sf0.1"]
    predictions = collect_dicts(models.predict_user_churn(spark, data_dir))
    scores = {row["user_id"]: row["churn_probability"] for row in predictions}
    retained_users = group_by_key(
        between(read_user_activity(data_dir), 0, 13), "user_id"
    )
    assert (
        roc_auc(scores, {user: user not in retained_users for user in scores}) >= 0.65
    )

    history_df = (
        read_export(spark, data_dir, EVENTS)
        .filter(F.col("event_ts") < CUTOFF)
        .repartition(3)
    )
    assert_same_rows(churn.predict_user_churn(history_df, CUTOFF.date()), predictions)


def test_abuse_scores_every_user_with_events(spark, data_dir):
    scored_df = models.classify_abusive_accounts(spark, data_dir)
    labels = verdict_labels(data_dir, later=False)
    expected = [
        {"user_id": user, "training_label": labels.get(user)}
        for user in group_by_key(read_exported_rows(data_dir, EVENTS), "user_id")
    ]
    assert_same_rows(scored_df.drop("abuse_score"), expected)
    assert all(0 <= row["abuse_score"] <= 1 for row in collect_dicts(scored_df))


def test_abuse_meets_holdout_auc_without_label_leakage(spark, exports):
    data_dir = exports["sf0.1"]
    predictions = collect_dicts(models.classify_abusive_accounts(spark, data_dir))
    scores = {
        row["user_id"]: row["abuse_score"]
        for row in predictions
        if row["training_label"] is None
    }
    holdout_labels = {
        u: label
        for u, label in verdict_labels(data_dir, later=True).items()
        if u in scores
    }
    assert roc_auc(scores, holdout_labels) >= 0.75

    events_df, verdicts_df = (
        read_export(spark, data_dir, table) for table in (EVENTS, ACCOUNT_REVIEWS)
    )
    train_verdicts_df = verdicts_df.filter(F.col("reviewed_at") < VERDICT_CUTOFF)
    assert_same_rows(
        abuse.classify_abusive_accounts(events_df, train_verdicts_df, date(2030, 1, 1)),
        predictions,
    )


def test_abuse_score_is_constant_with_single_class_labels(spark, exports):
    events_df = read_export(spark, exports["awkward"], EVENTS)
    verdicts_df = read_export(spark, exports["awkward"], ACCOUNT_REVIEWS)
    spam_df = verdicts_df.filter(F.col("verdict") == "spam")
    scored_df = abuse.classify_abusive_accounts(
        events_df, spam_df, VERDICT_CUTOFF.date()
    )
    assert len(set(collect_tuples(scored_df, "abuse_score"))) == 1


def test_segments_include_exact_activity_counts(spark, data_dir):
    segments_df = models.segment_users(spark, data_dir)
    profiles = query_duckdb(
        data_dir, sql.load_statements()["user_activity_profile"]
    ).to_pylist()
    assert_same_rows(segments_df.drop("segment"), profiles)
    assert {segment for (segment,) in collect_tuples(segments_df, "segment")} <= set(
        range(5)
    )


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, exports, sample):
    actual = np.array(
        collect_tuples(
            models.segment_users(spark, exports[sample]), "segment", *ACTIONS
        )
    )
    labels = actual[:, 0]
    points = np.log1p(actual[:, 1:])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (
        (points - points.mean(0)) ** 2
    ).sum()


def test_identical_users_share_one_segment(spark):
    events_df = make_facts_df(
        spark, [{"user_id": user, "event_type": LOGIN} for user in "abc"]
    )
    assert collect_tuples(segments.segment_users(events_df), "segment") == [(0,)] * 3


def test_forecast_matches_least_squares_fit(spark, data_dir):
    by_day = group_by_key(
        read_user_activity(data_dir), lambda row: row["event_ts"].date()
    )
    days = [date(2024, 2, 1) + timedelta(days=n) for n in range(104)]
    design_matrix = np.array(
        [[n, *np.eye(7)[day.weekday()]] for n, day in enumerate(days)]
    )
    counts = [len(group_by_key(by_day.get(day, []), "user_id")) for day in days[:90]]
    forecast = design_matrix[90:] @ np.linalg.lstsq(design_matrix[:90], counts)[0]
    expected = [
        (day, pytest.approx(max(value, 0), abs=1e-8))
        for day, value in zip(days[90:], forecast)
    ]
    assert (
        collect_tuples(models.forecast_daily_active_users(spark, data_dir)) == expected
    )


def test_recommends_up_to_ten_unseen_documents_per_user(spark, data_dir):
    history = documents_by_user(data_dir, later=False)
    all_docs = set().union(*history.values())
    recs_by_user = group_by_key(
        collect_dicts(models.recommend_documents(spark, data_dir)), "user_id"
    )
    assert set(recs_by_user) <= set(history)
    for user, seen_docs in history.items():
        rows, expected_count = recs_by_user.get(user, []), min(
            10, len(all_docs - seen_docs)
        )
        assert sorted(row["suggestion_rank"] for row in rows) == list(
            range(1, expected_count + 1)
        )
        assert (
            len({row["document_id"] for row in rows} & (all_docs - seen_docs))
            == expected_count
        )


def test_recommendations_beat_popularity_baseline_without_data_leakage(spark, exports):
    data_dir = exports["sf0.1"]
    history, holdout = (documents_by_user(data_dir, later) for later in (False, True))
    user_counts = Counter(
        document for seen_docs in history.values() for document in seen_docs
    )
    popular_docs = sorted(
        user_counts, key=lambda document: (-user_counts[document], document)
    )
    predictions = collect_dicts(models.recommend_documents(spark, data_dir))

    def count_users_with_hits(recs):
        return len(
            {user for user, document in recs if document in holdout.get(user, ())}
        )

    baseline_recs = [
        (user, document)
        for user, seen_docs in history.items()
        for document in [
            candidate for candidate in popular_docs if candidate not in seen_docs
        ][:10]
    ]
    model_recs = [(row["user_id"], row["document_id"]) for row in predictions]
    assert count_users_with_hits(model_recs) > 1.5 * count_users_with_hits(
        baseline_recs
    )

    history_df = (
        read_export(spark, data_dir, EVENTS)
        .filter(F.col("event_ts") < CUTOFF)
        .repartition(3)
    )
    assert_same_rows(
        recommendations.recommend_documents(history_df, CUTOFF.date()), predictions
    )


def test_every_user_day_has_finite_anomaly_score(spark, data_dir):
    scored_df = models.score_unusual_user_days(spark, data_dir)
    event_counts = Counter(
        (row["user_id"], row["event_ts"].date()) for row in read_user_activity(data_dir)
    )
    assert sorted(
        collect_tuples(scored_df, "user_id", "event_date", "n_events")
    ) == sorted((*key, count) for key, count in event_counts.items())
    assert all(
        0 <= row["anomaly_score"] < np.inf and row["main_signal"]
        for row in collect_dicts(scored_df)
    )


def test_injected_anomalies_score_highest(spark):
    def make_user_day(user, event_type, n, interval_seconds):
        timestamps = [
            utc_ts("2024-04-01T10:00", interval_seconds * index) for index in range(n)
        ]
        return [
            {"user_id": user, "event_type": event_type, "event_ts": ts}
            for ts in timestamps
        ]

    rows = make_user_day("spammer", SHARE, 12, interval_seconds=1) + make_user_day(
        "stuck clock", EDIT, 12, interval_seconds=0
    )
    for n in range(400):
        rows += make_user_day(f"u{n}", EDIT, 2 + n % 15, interval_seconds=120)
    scored_df = anomalies.score_unusual_user_days(make_facts_df(spark, rows)).orderBy(
        F.desc("anomaly_score")
    )
    assert sorted(
        collect_tuples(scored_df, "user_id", "main_signal", "is_unusual")[:2]
    ) == [
        ("spammer", "shares", True),
        ("stuck clock", "repeated_times", True),
    ]
