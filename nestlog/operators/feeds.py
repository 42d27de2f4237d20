"""Sleeps beside the feeds that came before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestlog.functions.time import us_between
from nestlog.operators.daily import is_type
from nestlog.operators.enrich import enriched_sql

MINUTE_US = 60_000_000.0


def last_feed_before_sleep(e: DataFrame) -> DataFrame:
    """Each row of type 'Sleep' with the subject's last feed that starts at or
    before it, however long ago; of feeds that start together, the one with the
    smallest file_id and line_no. Without such a feed its columns are null.

    Rows that start at the same minute share their last feed, so the search runs
    over the distinct start times of a subject, which the clock bounds, a date
    at a time. What an earlier date ends with is carried over through one row
    for each date. No task thus holds all lines of a busy subject.
    """
    feed = F.struct("file_id", "line_no", "start_ts", "start_location", "end_condition")
    times = (
        e.where(is_type("Sleep") | is_type("Feed"))
        .groupBy("subject_id", "start_date", "start_ts")
        .agg(F.min(F.when(is_type("Feed"), feed)).alias("feed"))
    )
    so_far = Window.partitionBy("subject_id", "start_date").orderBy("start_ts")
    within = times.withColumn("feed", F.last("feed", ignorenulls=True).over(so_far))
    dates = times.groupBy("subject_id", "start_date").agg(F.max_by("feed", F.when(F.col("feed").isNotNull(), F.col("start_ts"))).alias("feed"))
    earlier = Window.partitionBy("subject_id").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    carried = dates.select("subject_id", "start_date", F.last("feed", ignorenulls=True).over(earlier).alias("carried"))
    found = within.join(carried, ["subject_id", "start_date"]).select(
        "subject_id", "start_ts", F.coalesce("feed", "carried").alias("feed")
    )
    return (
        e.where(is_type("Sleep"))
        .join(found, ["subject_id", "start_ts"])
        .select(
            "file_id",
            "line_no",
            "subject_id",
            "period",
            (F.col("duration_us") / F.lit(3.6e9)).alias("sleep_hours"),
            F.col("feed.start_ts").alias("feed_start"),
            (us_between(F.col("feed.start_ts"), F.col("start_ts")) / F.lit(MINUTE_US)).alias("minutes_since_feed"),
            F.col("feed.start_location").alias("feed_kind"),
            F.col("feed.end_condition").alias("feed_amount"),
        )
    )


LAST_FEED_BEFORE_SLEEP_SQL = enriched_sql("""
, feeds AS (
  SELECT subject_id, start_ts, start_location, end_condition FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, start_ts ORDER BY file_id, line_no) AS k
    FROM e WHERE type = 'Feed') WHERE k = 1
)
SELECT s.file_id, s.line_no, s.subject_id, s.period, s.duration_us / 3600000000.0 AS sleep_hours,
       f.start_ts AS feed_start, date_diff('microsecond', f.start_ts, s.start_ts) / 60000000.0 AS minutes_since_feed,
       f.start_location AS feed_kind, f.end_condition AS feed_amount
FROM (SELECT * FROM e WHERE type = 'Sleep') s
ASOF LEFT JOIN feeds f ON s.subject_id = f.subject_id AND s.start_ts >= f.start_ts
""")
