"""Daily series and per-subject summaries over the enriched log E.

Every interval counts wholly towards its start date. All groupings are hash
aggregations with map-side partial aggregation, so a subject that logged a
large share of all lines still spreads over many tasks until the (small)
per-day partial results meet. Two-level summaries first reduce to one row
per subject and date, which is bounded by the calendar.

Durations are summed as exact integer microseconds and divided last, so the
partitioning of the input cannot change a result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestlog.functions.measures import ACTIVITY_TYPES
from nestlog.functions.time import HOUR_US, MINUTE_US, to_hours, week_start

SLEEP = "Sleep"
FEED = "Feed"


def is_type(name: str) -> Column:
    """Exact, case-sensitive match on the activity type."""
    return F.col("type") == F.lit(name)


def _sleeps(e: DataFrame) -> DataFrame:
    return e.filter(is_type(SLEEP))


def daily_sleep_hours(e: DataFrame) -> DataFrame:
    """Total sleep hours per subject and start date (0 when no duration)."""
    return _sleeps(e).groupBy("subject_id", "start_date").agg(
        to_hours(F.coalesce(F.sum("duration_us"), F.lit(0))).alias("sleep_hours")
    )


def daily_sleep_count(e: DataFrame) -> DataFrame:
    """Sleep rows per subject and start date, open and repeated ones included."""
    return _sleeps(e).groupBy("subject_id", "start_date").agg(
        F.count(F.lit(1)).alias("sleeps")
    )


def daily_feed_count(e: DataFrame) -> DataFrame:
    """Feed rows per subject and start date, with or without an end."""
    return e.filter(is_type(FEED)).groupBy("subject_id", "start_date").agg(
        F.count(F.lit(1)).alias("feeds")
    )


def _mean_us(c: str = "duration_us") -> Column:
    """Mean of the non-null values as exact sum over count; null when none."""
    return (F.sum(c) / F.count(c)).cast("double")


def mean_sleep_by_period(e: DataFrame) -> DataFrame:
    """Mean sleep length in hours per subject, start date and period."""
    return _sleeps(e).groupBy("subject_id", "start_date", "period").agg(
        to_hours(_mean_us()).alias("mean_hours")
    )


def _night_share(night_us: Column, total_us: Column) -> Column:
    return F.try_divide(F.coalesce(night_us, F.lit(0)).cast("double"), total_us.cast("double"))


def daily_night_share(e: DataFrame) -> DataFrame:
    """Night-period sleep time over all sleep time per subject and date.

    Weighted by duration; null when the day's total is 0 or unknown.
    """
    night = F.col("period") == "Night"
    return _sleeps(e).groupBy("subject_id", "start_date").agg(
        _night_share(F.sum(F.when(night, F.col("duration_us"))), F.sum("duration_us")).alias(
            "night_share"
        )
    )


def day_measures() -> list[Column]:
    """Everything the headline figures need of a day: sleep rows, sleep time,
    night sleep time and feed rows. All can be added up."""
    sleep = is_type(SLEEP)
    night = sleep & (F.col("period") == "Night")
    d = F.col("duration_us")
    return [
        F.count(F.when(sleep, 1)).alias("sleeps"),
        F.sum(F.when(sleep, d)).alias("sleep_us"),
        F.sum(F.when(night, d)).alias("night_us"),
        F.count(F.when(is_type(FEED), 1)).alias("feeds"),
    ]


def _daily_rollup(e: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The measures of each group and start date."""
    return e.groupBy(*keys, "start_date").agg(*day_measures())


def _headline(over=lambda total: total) -> list[Column]:
    """The four headline figures from the per-day rollup.

    Each is a mean over the dates that have a row of that activity, rounded
    half to even to a whole number, and null when no date qualifies. ``over``
    can turn the aggregates into running ones.
    """
    has_sleep = F.col("sleeps") > 0
    has_feed = F.col("feeds") > 0
    share = _night_share(F.col("night_us"), F.col("sleep_us"))
    sleep_us = over(F.sum(F.when(has_sleep, F.coalesce(F.col("sleep_us"), F.lit(0)))))
    sleep_days = over(F.count(F.when(has_sleep, 1)))
    figures = {
        "sleep_hours_per_day": sleep_us / sleep_days / F.lit(float(HOUR_US)),
        "sleeps_per_day": over(F.avg(F.when(has_sleep, F.col("sleeps")))),
        "night_sleep_pct": over(F.avg(F.when(has_sleep, share))) * 100,
        "feeds_per_day": over(F.avg(F.when(has_feed, F.col("feeds")))),
    }
    return [F.bround(figure, 0).cast("long").alias(name) for name, figure in figures.items()]


def headline_from_daily(days: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The headline figures of each group of the per-day rollup."""
    return days.groupBy(*keys).agg(*_headline())


def headline_metrics_by_since_date(e: DataFrame) -> DataFrame:
    """The headline figures for every start date a reader can choose: those of
    a subject's rows from that date on, for each date with any row."""
    onwards = (
        Window.partitionBy("subject_id")
        .orderBy(F.desc("start_date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return _daily_rollup(e, ["subject_id"]).select(
        "subject_id",
        F.col("start_date").alias("since_date"),
        *_headline(lambda total: total.over(onwards)),
    )


def headline_metrics(e: DataFrame, keys: Sequence[str] = ("subject_id",)) -> DataFrame:
    """Sleep hours per day, sleeps per day, percent of sleep at night and
    feeds per day, per subject (or over the whole log with ``keys=()``)."""
    keys = list(keys)
    return headline_from_daily(_daily_rollup(e, keys), keys)


def daily_activity_pivot(e: DataFrame) -> DataFrame:
    """Entry counts per subject and start date, one column per known type.

    Labels are matched exactly; variants such as 'sleep' and null types go to
    ``other``. A fixed column list keeps this a single aggregation, with no
    extra job to discover the pivot values.
    """
    known = F.col("type").isin(*ACTIVITY_TYPES)
    aggs = [F.count(F.when(is_type(t), 1)).alias(t.lower()) for t in ACTIVITY_TYPES]
    aggs.append(F.count(F.when(~known | F.col("type").isNull(), 1)).alias("other"))
    return e.groupBy("subject_id", "start_date").agg(*aggs)


def weekly_sleep_rollup(e: DataFrame) -> DataFrame:
    """Sleep hours and counts per subject at day, week and whole-history level.

    One rollup aggregation (an Expand feeding one shuffle) gives all three
    levels; the grand total across subjects is dropped.
    """
    s = _sleeps(e).withColumn("week_start", week_start(F.col("start_date")))
    out = s.rollup("subject_id", "week_start", "start_date").agg(
        F.grouping_id().alias("gid"),
        to_hours(F.coalesce(F.sum("duration_us"), F.lit(0))).alias("sleep_hours"),
        F.count(F.lit(1)).alias("sleeps"),
    )
    level = (
        F.when(F.col("gid") == 0, "day").when(F.col("gid") == 1, "week").otherwise("all")
    )
    return out.filter(F.col("gid") < 7).select(
        "subject_id",
        level.alias("level"),
        "week_start",
        "start_date",
        "sleep_hours",
        "sleeps",
    )


def rolling_7day_sleep_hours(daily: DataFrame) -> DataFrame:
    """Seven-day moving mean of daily sleep hours per subject.

    Days without a row are skipped, not counted as 0. The window runs over a
    subject's daily rows, which the calendar bounds.
    """
    w = (
        Window.partitionBy("subject_id")
        .orderBy(F.unix_date("start_date"))
        .rangeBetween(-6, 0)
    )
    return daily.select(
        "subject_id",
        "start_date",
        F.count(F.lit(1)).over(w).alias("days"),
        F.avg("sleep_hours").over(w).alias("mean_sleep_hours"),
    )


def subject_sleep_summary(e: DataFrame) -> DataFrame:
    """One row per subject over its whole trimmed history."""
    sleep = is_type(SLEEP)
    days = e.groupBy("subject_id", "start_date").agg(
        F.count(F.when(sleep, 1)).alias("sleeps"),
        F.sum(F.when(sleep, F.col("duration_us"))).alias("sleep_us"),
        F.count(F.when(sleep & F.col("end_ts").isNull(), 1)).alias("open_sleeps"),
        F.count(F.when(is_type(FEED), 1)).alias("feeds"),
        F.count(F.when(is_type("Growth"), 1)).alias("growth_entries"),
    )
    return days.groupBy("subject_id").agg(
        F.min("start_date").alias("first_date"),
        F.max("start_date").alias("last_date"),
        F.count(F.when(F.col("sleeps") > 0, 1)).alias("sleep_days"),
        to_hours(F.coalesce(F.sum("sleep_us"), F.lit(0))).alias("total_sleep_hours"),
        F.sum("sleeps").cast("long").alias("sleeps"),
        F.sum("open_sleeps").cast("long").alias("open_sleeps"),
        F.sum("feeds").cast("long").alias("feeds"),
        F.sum("growth_entries").cast("long").alias("growth_entries"),
    )


def longest_sleep_stretch(e: DataFrame) -> DataFrame:
    """Longest single sleep per subject and start date, with its period.

    On a tie between a Day and a Night sleep of the same length, 'Night'.
    """
    s = _sleeps(e).filter(F.col("duration_us").isNotNull())
    best = F.max(F.struct(F.col("duration_us"), (F.col("period") == "Night").alias("night")))
    return s.groupBy("subject_id", "start_date").agg(best.alias("b")).select(
        "subject_id",
        "start_date",
        to_hours(F.col("b.duration_us")).alias("longest_hours"),
        F.when(F.col("b.night"), "Night").otherwise("Day").alias("period"),
    )


# Bottle volume: digits directly followed by 'ml', nothing else.
VOLUME_ML = r"^([0-9]+)ml\z"


def daily_bottle_volume(e: DataFrame) -> DataFrame:
    """Bottle feeds, their summed volume in ml and the ones without a readable
    volume, per subject and start date."""
    b = e.filter(is_type(FEED) & (F.col("start_location") == "Bottle"))
    readable = F.col("end_condition").rlike(VOLUME_ML)
    ml = F.when(readable, F.regexp_extract("end_condition", VOLUME_ML, 1).cast("long"))
    return b.groupBy("subject_id", "start_date").agg(
        F.count(F.lit(1)).alias("bottles"),
        F.coalesce(F.sum(ml), F.lit(0)).cast("long").alias("volume_ml"),
        F.count(F.when(~readable | F.col("end_condition").isNull(), 1)).alias("unreadable"),
    )


def feed_kind_daily(e: DataFrame) -> DataFrame:
    """Feeds per subject and start date split into bottle, breast and other,
    with the minutes of the feeds that have an end."""
    loc = F.col("start_location")
    f = e.filter(is_type(FEED))
    return f.groupBy("subject_id", "start_date").agg(
        F.count(F.when(loc == "Bottle", 1)).alias("bottle"),
        F.count(F.when(loc == "Breast", 1)).alias("breast"),
        F.count(F.when(loc.isNull() | ~loc.isin("Bottle", "Breast"), 1)).alias("other"),
        (F.coalesce(F.sum("duration_us"), F.lit(0)) / F.lit(float(MINUTE_US))).alias("feed_minutes"),
    )


# DuckDB SQL stating what the daily reports return, over the tables as views.
def _sql(select: str) -> str:
    from nestlog.operators.enrich import enriched_sql

    return enriched_sql(select)


DAILY_SLEEP_HOURS_SQL = _sql("""
SELECT subject_id, start_date, coalesce(sum(duration_us), 0) / 3600000000.0 AS sleep_hours
FROM e WHERE type = 'Sleep' GROUP BY 1, 2
""")

DAILY_SLEEP_COUNT_SQL = _sql("""
SELECT subject_id, start_date, count(*) AS sleeps FROM e WHERE type = 'Sleep' GROUP BY 1, 2
""")

DAILY_FEED_COUNT_SQL = _sql("""
SELECT subject_id, start_date, count(*) AS feeds FROM e WHERE type = 'Feed' GROUP BY 1, 2
""")

MEAN_SLEEP_BY_PERIOD_SQL = _sql("""
SELECT subject_id, start_date, period,
       CAST(sum(duration_us) / count(duration_us) AS DOUBLE) / 3600000000.0 AS mean_hours
FROM e WHERE type = 'Sleep' GROUP BY 1, 2, 3
""")

DAILY_NIGHT_SHARE_SQL = _sql("""
SELECT subject_id, start_date,
       CASE WHEN sum(duration_us) <> 0
            THEN CAST(coalesce(sum(duration_us) FILTER (WHERE period = 'Night'), 0) AS DOUBLE)
                 / CAST(sum(duration_us) AS DOUBLE) END AS night_share
FROM e WHERE type = 'Sleep' GROUP BY 1, 2
""")

_DAYS = """
, days AS (
  SELECT subject_id, start_date,
         count(*) FILTER (WHERE type = 'Sleep') AS sleeps,
         sum(duration_us) FILTER (WHERE type = 'Sleep') AS sleep_us,
         sum(duration_us) FILTER (WHERE type = 'Sleep' AND period = 'Night') AS night_us,
         count(*) FILTER (WHERE type = 'Feed') AS feeds
  FROM e GROUP BY 1, 2
)
"""

_HEADLINE = """
  CAST(round_even(sum(coalesce(sleep_us, 0)) FILTER (WHERE sleeps > 0)
       / count(*) FILTER (WHERE sleeps > 0) / 3600000000.0, 0) AS BIGINT) AS sleep_hours_per_day,
  CAST(round_even(avg(sleeps) FILTER (WHERE sleeps > 0), 0) AS BIGINT) AS sleeps_per_day,
  CAST(round_even(avg(CASE WHEN sleep_us <> 0 THEN CAST(coalesce(night_us, 0) AS DOUBLE) / sleep_us END)
       FILTER (WHERE sleeps > 0) * 100, 0) AS BIGINT) AS night_sleep_pct,
  CAST(round_even(avg(feeds) FILTER (WHERE feeds > 0), 0) AS BIGINT) AS feeds_per_day
"""

HEADLINE_METRICS_SQL = _sql(_DAYS + "SELECT subject_id," + _HEADLINE + "FROM days GROUP BY 1")

HEADLINE_METRICS_BY_SINCE_DATE_SQL = _sql(_DAYS + """
, later AS (
  SELECT a.subject_id, a.start_date AS since_date, b.sleeps, b.sleep_us, b.night_us, b.feeds
  FROM days a JOIN days b ON a.subject_id = b.subject_id AND b.start_date >= a.start_date
)
SELECT subject_id, since_date,""" + _HEADLINE + "FROM later GROUP BY 1, 2")

SUBJECT_SLEEP_SUMMARY_SQL = _sql("""
SELECT subject_id, min(start_date) AS first_date, max(start_date) AS last_date,
       count(DISTINCT start_date) FILTER (WHERE type = 'Sleep') AS sleep_days,
       coalesce(sum(duration_us) FILTER (WHERE type = 'Sleep'), 0) / 3600000000.0 AS total_sleep_hours,
       count(*) FILTER (WHERE type = 'Sleep') AS sleeps,
       count(*) FILTER (WHERE type = 'Sleep' AND end_ts IS NULL) AS open_sleeps,
       count(*) FILTER (WHERE type = 'Feed') AS feeds,
       count(*) FILTER (WHERE type = 'Growth') AS growth_entries
FROM e GROUP BY 1
""")

DAILY_ACTIVITY_PIVOT_SQL = _sql("""
SELECT subject_id, start_date,
  count(*) FILTER (WHERE type = 'Sleep') AS sleep, count(*) FILTER (WHERE type = 'Feed') AS feed,
  count(*) FILTER (WHERE type = 'Diaper') AS diaper, count(*) FILTER (WHERE type = 'Growth') AS growth,
  count(*) FILTER (WHERE type = 'Pump') AS pump, count(*) FILTER (WHERE type = 'Medicine') AS medicine,
  count(*) FILTER (WHERE type = 'Temperature') AS temperature,
  count(*) FILTER (WHERE type = 'Activity') AS activity,
  count(*) FILTER (WHERE type IS NULL OR type NOT IN
    ('Sleep', 'Feed', 'Diaper', 'Growth', 'Pump', 'Medicine', 'Temperature', 'Activity')) AS other
FROM e GROUP BY 1, 2
""")

LONGEST_SLEEP_STRETCH_SQL = _sql("""
SELECT subject_id, start_date, max(duration_us) / 3600000000.0 AS longest_hours,
       CASE WHEN bool_or(period = 'Night' AND duration_us = mx) THEN 'Night' ELSE 'Day' END AS period
FROM (SELECT *, max(duration_us) OVER (PARTITION BY subject_id, start_date) AS mx
      FROM e WHERE type = 'Sleep' AND duration_us IS NOT NULL) GROUP BY 1, 2
""")

DAILY_BOTTLE_VOLUME_SQL = _sql("""
SELECT subject_id, start_date, count(*) AS bottles,
  CAST(coalesce(sum(CAST(regexp_extract(end_condition, '^([0-9]+)ml$', 1) AS BIGINT))
       FILTER (WHERE regexp_full_match(end_condition, '[0-9]+ml')), 0) AS BIGINT) AS volume_ml,
  count(*) FILTER (WHERE end_condition IS NULL OR NOT regexp_full_match(end_condition, '[0-9]+ml'))
    AS unreadable
FROM e WHERE type = 'Feed' AND start_location = 'Bottle' GROUP BY 1, 2
""")

FEED_KIND_DAILY_SQL = _sql("""
SELECT subject_id, start_date,
  count(*) FILTER (WHERE start_location = 'Bottle') AS bottle,
  count(*) FILTER (WHERE start_location = 'Breast') AS breast,
  count(*) FILTER (WHERE start_location IS NULL OR start_location NOT IN ('Bottle', 'Breast')) AS other,
  coalesce(sum(duration_us), 0) / 60000000.0 AS feed_minutes
FROM e WHERE type = 'Feed' GROUP BY 1, 2
""")

WEEKLY_SLEEP_ROLLUP_SQL = _sql("""
, s AS (SELECT *, CAST(start_date - CAST((dayofweek(start_date) + 6) % 7 AS INTEGER) AS DATE) AS week_start
        FROM e WHERE type = 'Sleep')
SELECT subject_id, 'day' AS level, week_start, start_date,
       coalesce(sum(duration_us), 0) / 3600000000.0 AS sleep_hours, count(*) AS sleeps
FROM s GROUP BY 1, 3, 4
UNION ALL
SELECT subject_id, 'week', week_start, NULL, coalesce(sum(duration_us), 0) / 3600000000.0, count(*)
FROM s GROUP BY 1, 3
UNION ALL
SELECT subject_id, 'all', NULL, NULL, coalesce(sum(duration_us), 0) / 3600000000.0, count(*)
FROM s GROUP BY 1
""")
