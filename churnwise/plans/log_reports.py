"""Reports computed straight from the stored activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import activity, charts, cleaning, enrich, profiling, reports, retention
from churnwise.sources.log import read_table_log


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table_log(spark, tables_dir)


def enriched_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed-in events with OS, state, time, calendar parts, churn and chart flags."""
    return enrich.enriched_event_log(_log(spark, tables_dir))


def session_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.session_spans(_log(spark, tables_dir))


def top_artists_alltime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.top_artists(_log(spark, tables_dir), 100)


def weekly_top_songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return charts.weekly_top_songs(_log(spark, tables_dir), 100)


def active_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.active_weeks(_log(spark, tables_dir))


def artist_play_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.artist_play_counts(_log(spark, tables_dir))


def session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.session_counts(_log(spark, tables_dir))


def churn_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.churn_labels(_log(spark, tables_dir))


def users_with_page(spark: SparkSession, tables_dir: str, page: str = "Submit Downgrade") -> DataFrame:
    return activity.users_with_page(_log(spark, tables_dir), page)


def location_suffixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.location_suffixes(_log(spark, tables_dir))


def events_with_user_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.events_with_user_totals(_log(spark, tables_dir))


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.dedupe_events(_log(spark, tables_dir))


def log_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.log_missing_profile(_log(spark, tables_dir))


def churn_by_last_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.churn_by_last_level(_log(spark, tables_dir))


def error_rate_by_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.error_rate_by_os(_log(spark, tables_dir))


def hourly_listening_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.hourly_listening_profile(_log(spark, tables_dir))


def anonymous_traffic_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.anonymous_traffic_daily(_log(spark, tables_dir))


def advert_exposure_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.advert_exposure_by_level(_log(spark, tables_dir))


def session_length_quartiles_by_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.session_length_quartiles_by_level(_log(spark, tables_dir))


def song_title_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.song_title_collisions(_log(spark, tables_dir))


def repeated_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.repeated_event_counts(_log(spark, tables_dir))


def blanks_to_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.blanks_to_null(_log(spark, tables_dir))


def classify_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.classify_events(_log(spark, tables_dir))


def user_timeline(spark: SparkSession, tables_dir: str, user_ids=("777",), page: str | None = None) -> DataFrame:
    return cleaning.user_timeline(_log(spark, tables_dir), list(user_ids), page)


def complete_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.complete_profiles(_log(spark, tables_dir))


def null_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.null_patterns(_log(spark, tables_dir))


def value_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.value_domains(_log(spark, tables_dir))


def value_counts(spark: SparkSession, tables_dir: str, column: str = "auth") -> DataFrame:
    return profiling.value_counts(_log(spark, tables_dir), column)


def column_cardinalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_cardinalities(_log(spark, tables_dir))


def mini_log_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 41) -> DataFrame:
    return cleaning.mini_log_sample(_log(spark, tables_dir), fraction, seed)


def artist_fans(spark: SparkSession, tables_dir: str, artist: str | None = None, min_plays: int = 2) -> DataFrame:
    return activity.artist_fans(_log(spark, tables_dir), artist, min_plays)


def churn_by_event_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.churn_by_event_segment(_log(spark, tables_dir))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_active_users(_log(spark, tables_dir))


def weekly_engagement_by_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.weekly_engagement_by_churn(_log(spark, tables_dir))


def level_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.level_transitions(_log(spark, tables_dir))


def pre_cancel_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.pre_cancel_activity(_log(spark, tables_dir))


def top_artists_by_churn_group(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return activity.top_artists_by_churn_group(_log(spark, tables_dir), k)


def session_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.session_gaps(_log(spark, tables_dir))


def churn_by_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.churn_by_session(_log(spark, tables_dir))


def weekly_churn_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.weekly_churn_cohorts(_log(spark, tables_dir))


def artist_churn_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.artist_churn_lift(_log(spark, tables_dir))


def weekly_user_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.weekly_user_movement(_log(spark, tables_dir))


def retention_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.retention_curve(_log(spark, tables_dir))


def shared_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.shared_accounts(_log(spark, tables_dir))
