"""Population reports across subjects: active subjects per date, sleep by
age, per-account totals and sleep-length percentiles.

Distinct counts are computed in two exact steps (distinct subject-days, then
per date) or with HyperLogLog sketches; percentiles use Spark's mergeable
quantile summaries. Every aggregate here combines partial results across
tasks, so no date or age bucket is gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestlog.functions.time import MINUTE_US, to_hours
from nestlog.operators.daily import SLEEP, is_type
from nestlog.operators.nights import daytime_nap_totals, nightly_mean_sleep_evening

# Relative standard deviation of the HyperLogLog sketch behind the
# approximate distinct counts; 1% keeps counts well within 5%.
APPROX_RSD = 0.01

# Accuracy of the quantile summaries: rank error at most 1/accuracy of the
# group size, so 1% or better, and exact for small groups.
QUANTILE_ACCURACY = 10_000


def active_subjects_daily(e: DataFrame) -> DataFrame:
    """Exact distinct subjects with any entry, and with a sleep, per date."""
    per_day = e.groupBy("start_date", "subject_id").agg(
        F.max(is_type(SLEEP)).alias("slept")
    )
    return per_day.groupBy("start_date").agg(
        F.count(F.lit(1)).alias("subjects"),
        F.count(F.when(F.col("slept"), 1)).alias("sleeping_subjects"),
    )


def approx_active_subjects_daily(e: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Approximate distinct subjects per date from HyperLogLog sketches."""
    return e.groupBy("start_date").agg(
        F.approx_count_distinct("subject_id", rsd).cast("double").alias("subjects"),
        F.approx_count_distinct(F.when(is_type(SLEEP), F.col("subject_id")), rsd)
        .cast("double")
        .alias("sleeping_subjects"),
    )


def account_daily_sleep(daily: DataFrame, subjects: DataFrame) -> DataFrame:
    """Total sleep hours per account and date across its children."""
    s = subjects.select("subject_id", "account_id")
    return (
        daily.join(s, "subject_id", "inner")
        .groupBy("account_id", "start_date")
        .agg(F.count(F.lit(1)).alias("children"), F.sum("sleep_hours").alias("sleep_hours"))
    )


def _with_age_days(daily: DataFrame, subjects: DataFrame) -> DataFrame:
    s = subjects.filter(F.col("birth_date").isNotNull()).select("subject_id", "birth_date")
    return (
        daily.join(s, "subject_id", "inner")
        .withColumn("age_days", F.datediff("start_date", "birth_date"))
        .filter(F.col("age_days") >= 0)
    )


def nap_effect_by_age(e: DataFrame, subjects: DataFrame) -> DataFrame:
    """How a day's naps go with the sleep of the night after, by age in months
    (of 30 days).

    Each child is compared with its own means of that month, so that children
    who sleep more at any time don't count as an effect. ``slope`` is hours of
    mean night sleep per nap hour, ``r`` the correlation; null without spread.
    """
    naps = daytime_nap_totals(e).select("subject_id", "start_date", to_hours(F.col("nap_us")).alias("x"))
    nights = nightly_mean_sleep_evening(e).filter(F.col("mean_hours").isNotNull()).select(
        "subject_id", F.col("night_date").alias("start_date"), F.col("mean_hours").alias("y")
    )
    pairs = _with_age_days(naps.join(nights, ["subject_id", "start_date"]), subjects).withColumn(
        "age_month", F.floor(F.col("age_days") / 30).cast("int")
    )
    own = Window.partitionBy("subject_id", "age_month")

    def apart(c: str):
        """Distance from the child's mean, exactly 0 where the value never changes."""
        return F.when(F.min(c).over(own) < F.max(c).over(own), F.col(c) - F.avg(c).over(own)).otherwise(0.0)

    sums = pairs.withColumns({"dx": apart("x"), "dy": apart("y")}).groupBy("age_month").agg(
        F.count_distinct("subject_id").alias("subjects"),
        F.count(F.lit(1)).alias("pairs"),
        F.sum(F.col("dx") * F.col("dy")).alias("xy"),
        F.sum(F.col("dx") * F.col("dx")).alias("xx"),
        F.sum(F.col("dy") * F.col("dy")).alias("yy"),
    )
    return sums.select(
        "age_month",
        "subjects",
        "pairs",
        F.try_divide("xy", "xx").alias("slope"),
        F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy")).alias("r"),
    )


def sleep_by_age_week(daily: DataFrame, subjects: DataFrame) -> DataFrame:
    """Mean daily sleep hours across subjects by age in whole weeks."""
    aged = _with_age_days(daily, subjects).withColumn(
        "age_week", F.floor(F.col("age_days") / 7).cast("int")
    )
    per_subject = aged.groupBy("age_week", "subject_id").agg(
        F.count(F.lit(1)).alias("days"), F.sum("sleep_hours").alias("hours")
    )
    return per_subject.groupBy("age_week").agg(
        F.count(F.lit(1)).alias("subjects"),
        F.sum("days").cast("long").alias("days"),
        (F.sum("hours") / F.sum("days")).alias("mean_sleep_hours"),
    )


def daily_sleep_quantiles_by_age_month(daily: DataFrame, subjects: DataFrame) -> DataFrame:
    """Approximate quartiles of daily sleep hours by age in 30-day months."""
    aged = _with_age_days(daily, subjects).withColumn(
        "age_month", F.floor(F.col("age_days") / 30).cast("int")
    )
    q = F.percentile_approx("sleep_hours", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return aged.groupBy("age_month").agg(
        F.count(F.lit(1)).alias("days"), q.alias("q")
    ).select(
        "age_month",
        "days",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
    )


def sleep_duration_quantiles(e: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile sleep length in minutes per
    subject and period, beside the exact sleep count."""
    s = e.filter(is_type(SLEEP) & F.col("duration_us").isNotNull()).withColumn(
        "minutes", F.col("duration_us") / F.lit(float(MINUTE_US))
    )
    q = F.percentile_approx("minutes", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return s.groupBy("subject_id", "period").agg(
        F.count(F.lit(1)).alias("sleeps"), q.alias("q")
    ).select(
        "subject_id",
        "period",
        "sleeps",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )


# DuckDB SQL stating what the exact population reports return.
def _sql(select: str) -> str:
    from nestlog.operators.enrich import enriched_sql

    return enriched_sql(select)


_DAILY = """
, daily AS (
  SELECT subject_id, start_date, coalesce(sum(duration_us), 0) / 3600000000.0 AS sleep_hours
  FROM e WHERE type = 'Sleep' GROUP BY 1, 2
)
"""

ACTIVE_SUBJECTS_DAILY_SQL = _sql("""
SELECT start_date, count(DISTINCT subject_id) AS subjects,
       count(DISTINCT subject_id) FILTER (WHERE type = 'Sleep') AS sleeping_subjects
FROM e GROUP BY 1
""")

ACCOUNT_DAILY_SLEEP_SQL = _sql(_DAILY + """
SELECT s.account_id, d.start_date, count(*) AS children, sum(d.sleep_hours) AS sleep_hours
FROM daily d JOIN subjects s USING (subject_id) GROUP BY 1, 2
""")

SLEEP_BY_AGE_WEEK_SQL = _sql(_DAILY + """
, aged AS (
  SELECT d.*, CAST(floor(date_diff('day', s.birth_date, d.start_date) / 7) AS INTEGER) AS age_week
  FROM daily d JOIN subjects s USING (subject_id)
  WHERE s.birth_date IS NOT NULL AND date_diff('day', s.birth_date, d.start_date) >= 0
)
SELECT age_week, count(DISTINCT subject_id) AS subjects, count(*) AS days,
       sum(sleep_hours) / count(*) AS mean_sleep_hours
FROM aged GROUP BY 1
""")

NAP_EFFECT_BY_AGE_SQL = _sql("""
, naps AS (
  SELECT subject_id, start_date AS d, coalesce(sum(duration_us), 0) / 3600000000.0 AS x
  FROM e WHERE type = 'Sleep' AND period = 'Day' GROUP BY 1, 2
),
evenings AS (
  SELECT subject_id, CAST(mid_ts - INTERVAL 6 HOUR AS DATE) AS d,
         CAST(sum(duration_us) / count(duration_us) AS DOUBLE) / 3600000000.0 AS y
  FROM e WHERE type = 'Sleep' AND period = 'Night' GROUP BY 1, 2
),
pairs AS (
  SELECT n.subject_id, CAST(date_diff('day', s.birth_date, n.d) // 30 AS INTEGER) AS age_month, n.x, v.y
  FROM naps n JOIN evenings v ON v.subject_id = n.subject_id AND v.d = n.d
  JOIN subjects s ON s.subject_id = n.subject_id
  WHERE v.y IS NOT NULL AND n.d >= s.birth_date
),
apart AS (
  SELECT *, CASE WHEN min(x) OVER w < max(x) OVER w THEN x - avg(x) OVER w ELSE 0 END AS dx,
         CASE WHEN min(y) OVER w < max(y) OVER w THEN y - avg(y) OVER w ELSE 0 END AS dy
  FROM pairs WINDOW w AS (PARTITION BY subject_id, age_month)
)
SELECT age_month, count(DISTINCT subject_id) AS subjects, count(*) AS pairs,
       CASE WHEN sum(dx * dx) > 0 THEN sum(dx * dy) / sum(dx * dx) END AS slope,
       CASE WHEN sum(dx * dx) > 0 AND sum(dy * dy) > 0
            THEN sum(dx * dy) / sqrt(sum(dx * dx) * sum(dy * dy)) END AS r
FROM apart GROUP BY 1
""")
