"""Report jobs over a data folder.

Each function takes a Spark session and a folder holding the ``activity_log``,
``export_files`` and ``subjects`` Parquet tables, builds the parsed log P and
the enriched log E from them, and returns one report as a lazy DataFrame with
a fixed column order. Nothing is collected; the caller decides where the
result goes. ``since_date`` limits a report over E to start dates from then on.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from nestlog.operators import (
    daily,
    enrich,
    feeds,
    forecast,
    growth,
    intervals,
    nights,
    population,
    quality,
    timeline,
)
from nestlog.sources.exports import (
    load_parsed_log,
    read_activity_log,
    read_export_files,
    read_subjects,
    validate_exports as validate,
)


class StoredLog(NamedTuple):
    """A data folder whose enriched log is already stored. Every report takes it
    in place of the folder, and then parses no lines."""

    enriched: DataFrame
    folder: str


def _folder(source: str | StoredLog) -> str:
    return source.folder if isinstance(source, StoredLog) else source


def parsed(spark: SparkSession, folder: str | StoredLog, keep_notes: bool = True) -> DataFrame:
    """The parsed log P of a data folder."""
    return load_parsed_log(spark, _folder(folder), keep_notes)


def enriched(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    """The enriched log E of a data folder, from storage if it is there; E
    carries no notes, so they are never read."""
    if isinstance(folder, StoredLog):
        return enrich.since(folder.enriched, since_date)
    return enrich.enrich(parsed(spark, folder, keep_notes=False), since_date)


def enrich_activity_log(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return enriched(spark, folder, since_date)


def first_logged_date(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return enrich.first_logged_date(enriched(spark, folder, since_date))


def daily_sleep_hours(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return daily.daily_sleep_hours(enriched(spark, folder, since_date))


def daily_sleep_count(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return daily.daily_sleep_count(enriched(spark, folder, since_date))


def daily_feed_count(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return daily.daily_feed_count(enriched(spark, folder, since_date))


def mean_sleep_by_period(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return daily.mean_sleep_by_period(enriched(spark, folder, since_date))


def daily_night_share(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return daily.daily_night_share(enriched(spark, folder, since_date))


def headline_metrics(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return daily.headline_metrics(enriched(spark, folder, since_date))


def headline_metrics_by_since_date(spark: SparkSession, folder: str | StoredLog) -> DataFrame:
    return daily.headline_metrics_by_since_date(enriched(spark, folder))


def whole_log_headline_metrics(spark: SparkSession, folder: str | StoredLog) -> DataFrame:
    """Headline metrics with all accepted lines treated as one single log."""
    e = enrich.enrich(parsed(spark, folder, keep_notes=False), keys=())
    return daily.headline_metrics(e, keys=())


def daily_activity_pivot(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return daily.daily_activity_pivot(enriched(spark, folder, since_date))


def weekly_sleep_rollup(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return daily.weekly_sleep_rollup(enriched(spark, folder, since_date))


def rolling_7day_sleep_hours(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return daily.rolling_7day_sleep_hours(daily.daily_sleep_hours(enriched(spark, folder, since_date)))


def subject_sleep_summary(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return daily.subject_sleep_summary(enriched(spark, folder, since_date))


def longest_sleep_stretch(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return daily.longest_sleep_stretch(enriched(spark, folder, since_date))


def daily_bottle_volume(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return daily.daily_bottle_volume(enriched(spark, folder, since_date))


def feed_kind_daily(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return daily.feed_kind_daily(enriched(spark, folder, since_date))


def nightly_mean_sleep(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return nights.nightly_mean_sleep(enriched(spark, folder, since_date))


def nightly_mean_sleep_evening(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return nights.nightly_mean_sleep_evening(enriched(spark, folder, since_date))


def nightly_total_sleep(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return nights.nightly_total_sleep(enriched(spark, folder, since_date))


def daytime_nap_stats(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return nights.daytime_nap_stats(enriched(spark, folder, since_date))


def best_nights(spark: SparkSession, folder: str | StoredLog, k: int = 10, since_date=None) -> DataFrame:
    return nights.best_nights(enriched(spark, folder, since_date), k)


def worst_nights(spark: SparkSession, folder: str | StoredLog, k: int = 10, since_date=None) -> DataFrame:
    return nights.worst_nights(enriched(spark, folder, since_date), k)


def best_days_stats(spark: SparkSession, folder: str | StoredLog, k: int = 10, since_date=None) -> DataFrame:
    return nights.best_days_stats(enriched(spark, folder, since_date), k)


def worst_days_stats(spark: SparkSession, folder: str | StoredLog, k: int = 10, since_date=None) -> DataFrame:
    return nights.worst_days_stats(enriched(spark, folder, since_date), k)


def last_feed_before_sleep(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return feeds.last_feed_before_sleep(enriched(spark, folder, since_date))


def days_before_best_and_worst_nights(
    spark: SparkSession, folder: str | StoredLog, k: int = 10, since_date=None
) -> DataFrame:
    return nights.days_before_best_and_worst_nights(enriched(spark, folder, since_date), k)


def nap_night_correlation(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return nights.nap_night_correlation(enriched(spark, folder, since_date))


def nap_night_regression(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return nights.nap_night_regression(enriched(spark, folder, since_date))


def split_at_midnight(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return timeline.split_at_midnight(enriched(spark, folder, since_date))


def best_days_timeline(spark: SparkSession, folder: str | StoredLog, k: int = 10, since_date=None) -> DataFrame:
    return timeline.best_days_timeline(enriched(spark, folder, since_date), k)


def worst_days_timeline(spark: SparkSession, folder: str | StoredLog, k: int = 10, since_date=None) -> DataFrame:
    return timeline.worst_days_timeline(enriched(spark, folder, since_date), k)


def sleep_minutes_by_hour(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return timeline.sleep_minutes_by_hour(enriched(spark, folder, since_date))


def _measurements(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return growth.growth_measurements(enriched(spark, folder, since_date))


def growth_measurements(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return _measurements(spark, folder, since_date).select(*growth.GROWTH_COLUMNS)


def growth_parse_errors(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return growth.growth_parse_errors(enriched(spark, folder, since_date))


def growth_step_series(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return growth.growth_step_series(_measurements(spark, folder, since_date))


def growth_latest_per_subject(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return growth.growth_latest_per_subject(_measurements(spark, folder, since_date))


def weight_gain_velocity(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return growth.weight_gain_velocity(_measurements(spark, folder, since_date))


def feed_volume_vs_growth(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    e = enriched(spark, folder, since_date)
    return growth.feed_volume_vs_growth(growth.growth_measurements(e), daily.daily_bottle_volume(e))


def growth_percentiles(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return growth.growth_percentiles(_measurements(spark, folder, since_date), read_subjects(spark, _folder(folder)))


def nap_effect_by_age(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return population.nap_effect_by_age(enriched(spark, folder, since_date), read_subjects(spark, _folder(folder)))


def daily_sleep_with_weight(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    e = enriched(spark, folder, since_date)
    return growth.daily_sleep_with_weight(daily.daily_sleep_hours(e), growth.growth_measurements(e))


def growth_by_age(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return growth.growth_by_age(_measurements(spark, folder, since_date), read_subjects(spark, _folder(folder)))


def merged_sleep_episodes(spark: SparkSession, folder: str | StoredLog, gap_minutes: int = 0, since_date=None) -> DataFrame:
    return intervals.merged_sleep_episodes(enriched(spark, folder, since_date), gap_minutes)


def wake_windows(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return intervals.wake_windows(enriched(spark, folder, since_date))


def daily_wake_window_stats(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return intervals.daily_wake_window_stats(intervals.wake_windows(enriched(spark, folder, since_date)))


def feed_intervals(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return intervals.feed_intervals(enriched(spark, folder, since_date))


def overlapping_sleeps(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return intervals.overlapping_sleeps(enriched(spark, folder, since_date))


def open_sleeps(spark: SparkSession, folder: str | StoredLog) -> DataFrame:
    return quality.open_sleeps(parsed(spark, folder, keep_notes=False))


def negative_durations(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return quality.negative_durations(enriched(spark, folder, since_date))


def duplicate_entries(spark: SparkSession, folder: str | StoredLog) -> DataFrame:
    return quality.duplicate_entries(parsed(spark, folder))


def missing_log_days(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return quality.missing_log_days(enriched(spark, folder, since_date))


def type_label_variants(spark: SparkSession, folder: str | StoredLog) -> DataFrame:
    return quality.type_label_variants(parsed(spark, folder))


def late_arrivals(spark: SparkSession, folder: str | StoredLog) -> DataFrame:
    return quality.late_arrivals(parsed(spark, folder, keep_notes=False))


def top_logging_subjects(spark: SparkSession, folder: str | StoredLog, k: int = 20) -> DataFrame:
    return quality.top_logging_subjects(parsed(spark, folder, keep_notes=False), k)


def trim_audit(spark: SparkSession, folder: str | StoredLog) -> DataFrame:
    return quality.trim_audit(parsed(spark, folder, keep_notes=False))


def validate_exports(spark: SparkSession, folder: str | StoredLog) -> DataFrame:
    return validate(read_activity_log(spark, _folder(folder)), read_export_files(spark, _folder(folder)))


def subject_export_coverage(spark: SparkSession, folder: str | StoredLog) -> DataFrame:
    return quality.subject_export_coverage(validate_exports(spark, folder), parsed(spark, folder))


def active_subjects_daily(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return population.active_subjects_daily(enriched(spark, folder, since_date))


def approx_active_subjects_daily(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return population.approx_active_subjects_daily(enriched(spark, folder, since_date))


def account_daily_sleep(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    daily_hours = daily.daily_sleep_hours(enriched(spark, folder, since_date))
    return population.account_daily_sleep(daily_hours, read_subjects(spark, _folder(folder)))


def sleep_by_age_week(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    daily_hours = daily.daily_sleep_hours(enriched(spark, folder, since_date))
    return population.sleep_by_age_week(daily_hours, read_subjects(spark, _folder(folder)))


def daily_sleep_quantiles_by_age_month(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    daily_hours = daily.daily_sleep_hours(enriched(spark, folder, since_date))
    return population.daily_sleep_quantiles_by_age_month(daily_hours, read_subjects(spark, _folder(folder)))


def sleep_duration_quantiles(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return population.sleep_duration_quantiles(enriched(spark, folder, since_date))


def next_night_forecast(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return forecast.next_night_forecast(enriched(spark, folder, since_date))


def sleep_schedule_clusters(spark: SparkSession, folder: str | StoredLog, since_date=None) -> DataFrame:
    return forecast.sleep_schedule_clusters(enriched(spark, folder, since_date))
