"""Registry of named analyses that run against a store's tables as of a given date."""

from collections.abc import Callable
from datetime import UTC, date, datetime, timedelta
from inspect import Parameter, signature

from pyspark.sql import DataFrame

from inktrail.jobs.fields import get_added_fields
from inktrail.models import abuse, anomalies, churn, forecast, recommendations, segments
from inktrail.operators import (
    chains,
    communities,
    documents,
    engagement,
    graph,
    quality,
    reports,
    sessions,
    sharing,
    similarity,
    sketches,
)
from inktrail.schemas import (
    ACCOUNT_REVIEWS,
    CORE_TABLES,
    DOCUMENTS,
    EVENTS,
    RAW_EVENTS,
    USERS,
)
from inktrail.sources.store import Store

# Tables are injected into an analysis by parameter name.
_TABLES = {
    "audit": RAW_EVENTS,
    "users": USERS,
    "documents": DOCUMENTS,
    "events": EVENTS,
    "reviews": ACCOUNT_REVIEWS,
}


def _table_counts(
    audit: DataFrame, users: DataFrame, documents: DataFrame, events: DataFrame
) -> DataFrame:
    names = [table.name for table in CORE_TABLES]
    return quality.table_counts(dict(zip(names, (audit, users, documents, events))))


def _approx_rolling_active_users(events: DataFrame) -> DataFrame:
    return sketches.approx_rolling_active_users(sketches.daily_user_sketches(events))


_AUTO_NAMED_ANALYSES = (
    reports.daily_active_users,
    reports.dau_stats,
    reports.dau_spikes,
    reports.daily_overview,
    reports.avg_session_duration,
    reports.top_edited_documents,
    reports.shared_documents_per_user,
    reports.shared_never_edited,
    reports.sharers_without_edits,
    quality.check_foreign_keys,
    quality.payload_key_census,
    quality.field_completeness,
    quality.reconcile_raw_and_facts,
    quality.double_fired_events,
    engagement.rolling_active_users,
    engagement.weekly_retention_cohorts,
    engagement.weekly_growth_accounting,
    engagement.weekday_hour_activity,
    engagement.user_activity_profile,
    engagement.activity_rollup,
    engagement.dau_spike_backtest,
    engagement.explain_dau_spikes,
    sessions.gap_sessions,
    sessions.failed_login_bursts,
    sessions.session_event_transitions,
    sessions.peak_concurrent_sessions,
    sessions.session_duration_by_device,
    documents.document_activity_profile,
    documents.weekly_top_edited_documents,
    documents.document_funnel,
    documents.document_size_history,
    documents.edit_collisions,
    similarity.similar_audience_documents,
    sharing.share_response_time,
    sharing.inactive_share_recipients,
    sharing.share_bursts,
    graph.sharing_components,
    graph.sharing_influence,
    chains.share_chain_depth,
    communities.sharing_communities,
    sketches.approx_daily_active_users,
    sketches.approx_session_quantiles,
    sketches.approx_heavy_documents,
    churn.predict_user_churn,
    abuse.classify_abusive_accounts,
    segments.segment_users,
    forecast.forecast_daily_active_users,
    recommendations.recommend_documents,
    anomalies.score_unusual_user_days,
)
ANALYSES: dict[str, Callable[..., DataFrame]] = {
    **{analysis.__name__: analysis for analysis in _AUTO_NAMED_ANALYSES},
    "user_sessions": sessions.logged_sessions,
    "check_keys": quality.check_stored_keys,
    "table_counts": _table_counts,
    "approx_rolling_active_users": _approx_rolling_active_users,
}


def run_analysis(name: str, store: Store, as_of: date | None = None) -> DataFrame:
    """Run one of `ANALYSES` on an existing store's latest snapshot, keeping its output schema.

    `as_of` defaults to today in UTC. Report windows end on that date, forecasts start after it,
    and models with a cutoff exclude later data from training. Other analyses cover all history.
    """
    analysis = ANALYSES[name]
    snapshot = Store.existing(store.spark, store.root).snapshot()
    as_of = as_of or datetime.now(UTC).date()
    date_args = {"as_of": as_of, "cutoff": as_of + timedelta(days=1)}
    kwargs = {
        arg_name: (
            date_args[arg_name]
            if arg_name in date_args
            else snapshot.read(_TABLES[arg_name])
        )
        for arg_name, parameter in signature(analysis).parameters.items()
        if arg_name in date_args or parameter.default is Parameter.empty
    }
    if "events" in kwargs:
        # Drop custom payload fields, whose names could collide with the analysis's own columns.
        kwargs["events"] = kwargs["events"].drop(
            *[f.name for f in get_added_fields(snapshot)]
        )
    return analysis(**kwargs)
