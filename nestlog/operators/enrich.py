"""From the parsed log P to the enriched log E.

Each subject's first logged day and last logged day are cut off, because an
export starts and ends mid-day and those days are incomplete. Then every line
gets its dates, duration, midpoint, times of day, day/night period and night
label.

Trimming needs two per-subject bounds: the earliest start date, and the latest
end date among the rows that survive the first cut. Both come from a
subject-day rollup (one row per subject and start date), so the work that
touches every line is a partial aggregation and one join; nothing gathers a
subject's lines into one task, which matters for shared demo profiles that
hold a large share of all lines. The rollup itself is bounded by calendar
days per subject.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nestlog.functions.time import (
    NIGHT_END_HOUR,
    NIGHT_START_HOUR,
    seconds_of_day,
    us_between,
)

ENRICHED_COLUMNS = [
    "file_id",
    "line_no",
    "subject_id",
    "type",
    "start_ts",
    "end_ts",
    "start_date",
    "end_date",
    "duration_us",
    "mid_ts",
    "start_sec",
    "end_sec",
    "period",
    "night_day",
    "night_start_ts",
    "start_condition",
    "start_location",
    "end_condition",
]


def _keys(keys: Sequence[str]) -> list[str]:
    return list(keys)


def trim_bounds(log: DataFrame, keys: Sequence[str] = ("subject_id",)) -> DataFrame:
    """Per group: ``first_date`` (earliest start date) and ``last_end_date``
    (latest end date among rows starting after ``first_date``; null when none
    of them has an end).

    With ``keys=()`` the whole log is one group and the result is one row.
    """
    keys = _keys(keys)
    days = (
        log.filter(F.col("start_ts").isNotNull())
        .groupBy(*keys, F.col("start_ts").cast("date").alias("start_date"))
        .agg(F.max(F.col("end_ts").cast("date")).alias("day_max_end"))
    )
    # One row per group and start date: a window over a group's days is
    # bounded by the calendar, not by how many lines the group logged.
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    days = days.withColumn("first_date", F.min("start_date").over(w))
    return days.groupBy(*keys).agg(
        F.min("first_date").alias("first_date"),
        F.max(F.when(F.col("start_date") > F.col("first_date"), F.col("day_max_end"))).alias(
            "last_end_date"
        ),
    )


def _kept_by_trim(start_date: Column, end_date: Column) -> Column:
    return (start_date > F.col("first_date")) & (
        end_date.isNull() | (end_date < F.col("last_end_date"))
    )


def trim_log(log: DataFrame, keys: Sequence[str] = ("subject_id",)) -> DataFrame:
    """Rows of ``log`` left after cutting each group's first and last day.

    Rows with no start go. A row survives when it starts after the group's
    earliest start date and, of those, has no end or ends before the latest
    end date among them.
    """
    keys = _keys(keys)
    bounds = trim_bounds(log, keys)
    start_date = F.col("start_ts").cast("date")
    end_date = F.col("end_ts").cast("date")
    if keys:
        # Two dates per group: broadcast, so that no group's lines are gathered.
        joined = log.join(F.broadcast(bounds), keys, "inner")
    else:
        # One-row bounds: attach as scalar subqueries rather than a join.
        first = bounds.select("first_date").scalar()
        last = bounds.select("last_end_date").scalar()
        joined = log.withColumns({"first_date": first, "last_end_date": last})
    return joined.filter(_kept_by_trim(start_date, end_date)).drop(
        "first_date", "last_end_date"
    )


def add_enrichment(log: DataFrame, night_rule: str = "forward") -> DataFrame:
    """Add dates, duration, midpoint, times of day, period and night label.

    ``period`` is 'Night' when the midpoint hour is >= 18 or < 6 and 'Day'
    otherwise, including rows with no end. ``night_day`` is the start date for
    rows starting at 18:00 or later and the next date for all others. With the
    ``night_rule`` "evening" it is the evening that the night began: the date six
    hours before the midpoint, or before the start of a row without an end.
    """
    if night_rule not in ("forward", "evening"):
        raise ValueError(f"unknown night rule: {night_rule}")
    start, end = F.col("start_ts"), F.col("end_ts")
    duration = us_between(start, end)
    mid = F.timestamp_add("MICROSECOND", F.floor(duration / 2), start)
    mid_hour = F.hour(mid)
    start_date = start.cast("date")
    night = (mid_hour >= NIGHT_START_HOUR) | (mid_hour < NIGHT_END_HOUR)
    if night_rule == "evening":
        night_day = F.timestamp_add("HOUR", F.lit(-NIGHT_END_HOUR), F.coalesce(mid, start)).cast("date")
    else:
        night_day = F.when(F.hour(start) >= NIGHT_START_HOUR, start_date).otherwise(F.date_add(start_date, 1))
    return log.withColumns(
        {
            "start_date": start_date,
            "end_date": end.cast("date"),
            "duration_us": duration,
            "mid_ts": mid,
            "start_sec": seconds_of_day(start),
            "end_sec": seconds_of_day(end),
            "period": F.when(end.isNotNull() & night, F.lit("Night")).otherwise(F.lit("Day")),
            "night_day": night_day,
            "night_start_ts": F.make_timestamp_ntz(
                F.year(start), F.month(start), F.dayofmonth(start),
                F.lit(NIGHT_START_HOUR), F.lit(0), F.lit(0),
            ),
        }
    )


def since(df: DataFrame, since_date=None) -> DataFrame:
    """Rows whose start date is on or after ``since_date``; all rows for None."""
    if since_date is None:
        return df
    return df.filter(F.col("start_date") >= F.lit(since_date).cast("date"))


def enrich(
    log: DataFrame,
    since_date=None,
    keys: Sequence[str] = ("subject_id",),
    night_rule: str = "forward",
) -> DataFrame:
    """The enriched log E from the parsed log P.

    Trims each subject's first and last day, adds the derived columns and
    keeps start dates on or after ``since_date`` when given. Duplicates,
    overlaps and negative durations stay as they are.
    """
    trimmed = trim_log(log, keys)
    return since(add_enrichment(trimmed, night_rule), since_date).select(*ENRICHED_COLUMNS)


def first_logged_date(enriched: DataFrame) -> DataFrame:
    """Earliest start date per subject left after trimming."""
    return enriched.groupBy("subject_id").agg(F.min("start_date").alias("first_date"))


# DuckDB SQL for the enriched log E: CTEs ending in ``e``, to follow
# ``PARSED_LOG_SQL`` after a comma.
ENRICHED_LOG_SQL = r"""
log_days AS (
  SELECT subject_id, CAST(start_ts AS DATE) AS start_date, max(CAST(end_ts AS DATE)) AS day_max_end
  FROM p WHERE start_ts IS NOT NULL GROUP BY 1, 2
),
first_days AS (SELECT subject_id, min(start_date) AS first_date FROM log_days GROUP BY 1),
bounds AS (
  SELECT d.subject_id, f.first_date,
         max(CASE WHEN d.start_date > f.first_date THEN d.day_max_end END) AS last_end_date
  FROM log_days d JOIN first_days f USING (subject_id) GROUP BY 1, 2
),
trimmed AS (
  SELECT p.*, date_diff('microsecond', p.start_ts, p.end_ts) AS duration_us
  FROM p JOIN bounds b USING (subject_id)
  WHERE CAST(p.start_ts AS DATE) > b.first_date
    AND (p.end_ts IS NULL OR CAST(p.end_ts AS DATE) < b.last_end_date)
),
with_mid AS (
  SELECT *, start_ts + to_microseconds(CAST(floor(duration_us / 2) AS BIGINT)) AS mid_ts FROM trimmed
),
e AS (
  SELECT file_id, line_no, subject_id, type, start_ts, end_ts,
         CAST(start_ts AS DATE) AS start_date, CAST(end_ts AS DATE) AS end_date,
         duration_us, mid_ts,
         CAST(hour(start_ts) * 3600 + minute(start_ts) * 60 + second(start_ts) AS INTEGER) AS start_sec,
         CAST(hour(end_ts) * 3600 + minute(end_ts) * 60 + second(end_ts) AS INTEGER) AS end_sec,
         CASE WHEN end_ts IS NOT NULL AND (hour(mid_ts) >= 18 OR hour(mid_ts) < 6)
              THEN 'Night' ELSE 'Day' END AS period,
         CASE WHEN hour(start_ts) >= 18 THEN CAST(start_ts AS DATE)
              ELSE CAST(CAST(start_ts AS DATE) + 1 AS DATE) END AS night_day,
         CAST(CAST(start_ts AS DATE) AS TIMESTAMP) + INTERVAL 18 HOUR AS night_start_ts,
         start_condition, start_location, end_condition
  FROM with_mid
)
"""


def enriched_sql(select: str) -> str:
    """A full DuckDB query: the P and E CTEs followed by ``select``."""
    from nestlog.sources.exports import PARSED_LOG_SQL

    return "WITH " + PARSED_LOG_SQL + "," + ENRICHED_LOG_SQL + select


ENRICH_ACTIVITY_LOG_SQL = enriched_sql("SELECT * FROM e")

FIRST_LOGGED_DATE_SQL = enriched_sql(
    "SELECT subject_id, min(start_date) AS first_date FROM e GROUP BY 1"
)
