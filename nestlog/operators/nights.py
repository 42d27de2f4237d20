"""Nights, daytime naps, and the best and worst nights of each subject.

Rankings run as windows over one row per subject and night, which the
calendar bounds, and Spark plans the ``rank <= k`` filter as a per-partition
group limit. The joins with nap figures are equi-joins on (subject, date)
between two tables of that same size, so adaptive execution chooses the
strategy from their measured sizes rather than a fixed broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestlog.functions.time import NIGHT_END_HOUR, round_hours, to_hours
from nestlog.operators.daily import SLEEP, _mean_us, is_type


def _night_sleeps(e: DataFrame) -> DataFrame:
    return e.filter(is_type(SLEEP) & (F.col("period") == "Night"))


def _day_sleeps(e: DataFrame) -> DataFrame:
    return e.filter(is_type(SLEEP) & (F.col("period") == "Day"))


def nightly_mean_sleep(e: DataFrame) -> DataFrame:
    """Mean Night-sleep length per subject and ``night_day`` label.

    A mean per sleep, not a nightly total, in microseconds and in hours.
    """
    return (
        _night_sleeps(e)
        .groupBy("subject_id", "night_day")
        .agg(_mean_us().alias("mean_us"))
        .withColumn("mean_hours", to_hours(F.col("mean_us")))
    )


def evening_date():
    """The evening a night belongs to: the date of the midpoint minus 6 h.

    Unlike ``night_day``, this keeps all sleeps of one night under one date.
    """
    return F.timestamp_add("HOUR", F.lit(-NIGHT_END_HOUR), F.col("mid_ts")).cast("date")


def _evening_means(e: DataFrame) -> DataFrame:
    return (
        _night_sleeps(e)
        .groupBy("subject_id", evening_date().alias("night_date"))
        .agg(_mean_us().alias("mean_us"))
    )


def nightly_mean_sleep_evening(e: DataFrame) -> DataFrame:
    """Mean Night-sleep length in hours per subject and evening date."""
    return _evening_means(e).select("subject_id", "night_date", to_hours(F.col("mean_us")).alias("mean_hours"))


def nightly_total_sleep(e: DataFrame) -> DataFrame:
    """Total Night-sleep per subject and evening date, with piece count and
    the longest piece."""
    return (
        _night_sleeps(e)
        .groupBy("subject_id", evening_date().alias("night_date"))
        .agg(
            to_hours(F.sum("duration_us")).alias("night_hours"),
            F.count(F.lit(1)).alias("pieces"),
            to_hours(F.max("duration_us")).alias("longest_hours"),
        )
    )


def daytime_nap_totals(e: DataFrame) -> DataFrame:
    """Unrounded Day-period sleep per subject and start date: ``nap_us``
    (0 when no row has a duration), ``naps`` (rows, open ones included) and
    ``mean_nap_us`` (null when no row has a duration)."""
    return _day_sleeps(e).groupBy("subject_id", "start_date").agg(
        F.coalesce(F.sum("duration_us"), F.lit(0)).alias("nap_us"),
        F.count(F.lit(1)).alias("naps"),
        _mean_us().alias("mean_nap_us"),
    )


def daytime_nap_stats(e: DataFrame) -> DataFrame:
    """Nap hours, nap count and hours per nap per subject and start date.

    Hours are rounded to one decimal, halves away from zero, from the exact
    microsecond values; hours per nap averages only naps with an end.
    """
    return daytime_nap_totals(e).select(
        "subject_id",
        "start_date",
        round_hours(F.col("nap_us"), 1).alias("nap_hours"),
        "naps",
        round_hours(F.col("mean_nap_us"), 1).alias("hours_per_nap"),
    )


def rank_nights(nightly: DataFrame, k: int = 10, best: bool = True) -> DataFrame:
    """The ``k`` longest (``best``) or shortest nights per subject.

    Order: mean descending for best, ascending for worst, null means last,
    and the earlier night first on equal means. ``rank`` runs 1..k.
    """
    mean = F.col("mean_us")
    order = mean.desc_nulls_last() if best else mean.asc_nulls_last()
    w = Window.partitionBy("subject_id").orderBy(order, F.col("night_day").asc())
    return (
        nightly.select("subject_id", "night_day", "mean_us")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
    )


def best_nights(e: DataFrame, k: int = 10) -> DataFrame:
    return rank_nights(nightly_mean_sleep(e), k, best=True)


def worst_nights(e: DataFrame, k: int = 10) -> DataFrame:
    return rank_nights(nightly_mean_sleep(e), k, best=False)


def days_stats(e: DataFrame, ranked: DataFrame) -> DataFrame:
    """Nap figures on the start dates equal to a ranked night's label.

    Inner join: a ranked night without a nap row is dropped, not replaced.
    """
    naps = daytime_nap_stats(e)
    r = ranked.select("subject_id", F.col("night_day").alias("start_date"), "mean_us")
    return (
        naps.join(r, ["subject_id", "start_date"], "inner")
        .select(
            "subject_id",
            F.col("start_date").cast("string").alias("date"),
            "nap_hours",
            "naps",
            "hours_per_nap",
            round_hours(F.col("mean_us"), 2).alias("night_mean_hours"),
        )
        .orderBy("subject_id", "date")
    )


def best_days_stats(e: DataFrame, k: int = 10) -> DataFrame:
    return days_stats(e, best_nights(e, k))


def worst_days_stats(e: DataFrame, k: int = 10) -> DataFrame:
    return days_stats(e, worst_nights(e, k))


def days_before_best_and_worst_nights(e: DataFrame, k: int = 10) -> DataFrame:
    """Nap figures of the days that led into each subject's ``k`` longest
    (``ranking`` 'best') and ``k`` shortest ('worst') nights.

    A night carries the date of its evening, so the naps are those of the hours
    before it. Unknown means rank last, and of equal nights the earlier one is
    first. ``rank`` is a night's place before nights without a nap row go.
    """
    mean = F.col("mean_us")
    place = lambda order: F.row_number().over(Window.partitionBy("subject_id").orderBy(order, "night_date"))
    ranked = (
        _evening_means(e)
        .withColumns({"best": place(mean.desc_nulls_last()), "worst": place(mean.asc_nulls_last())})
        .unpivot(["subject_id", "night_date", "mean_us"], ["best", "worst"], "ranking", "rank")
        .filter(F.col("rank") <= k)
    )
    naps = daytime_nap_stats(e).withColumnRenamed("start_date", "night_date")
    return ranked.join(naps, ["subject_id", "night_date"]).select(
        "subject_id",
        "ranking",
        "night_date",
        "rank",
        "nap_hours",
        "naps",
        "hours_per_nap",
        round_hours(mean, 2).alias("night_mean_hours"),
    )


def nap_night_pairs(e: DataFrame) -> DataFrame:
    """Per subject and date d: x = unrounded nap hours of d, y = mean
    Night-sleep hours of the night labelled d (non-null)."""
    naps = daytime_nap_totals(e).select(
        "subject_id", "start_date", to_hours(F.col("nap_us")).alias("x")
    )
    nights = (
        nightly_mean_sleep(e)
        .filter(F.col("mean_us").isNotNull())
        .select("subject_id", F.col("night_day").alias("start_date"), F.col("mean_hours").alias("y"))
    )
    return naps.join(nights, ["subject_id", "start_date"], "inner")


def nap_night_correlation(e: DataFrame) -> DataFrame:
    """Pearson correlation per subject between a day's nap hours and the mean
    Night-sleep length labelled with that date; null under 3 pairs or with no
    spread in either variable."""
    p = nap_night_pairs(e)
    agg = p.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("r"),
        (F.min("x") < F.max("x")).alias("x_varies"),
        (F.min("y") < F.max("y")).alias("y_varies"),
    )
    ok = (F.col("pairs") >= 3) & F.col("x_varies") & F.col("y_varies")
    return agg.select("subject_id", "pairs", F.when(ok, F.col("r")).alias("r"))


def nap_night_regression(e: DataFrame) -> DataFrame:
    """Least-squares line y = intercept + slope * x per subject, with r2.

    Subjects need at least 3 pairs and some spread in nap hours; r2 is null
    when the night means do not vary. Built from Spark's regression
    aggregates, which combine partial sums across tasks.
    """
    p = nap_night_pairs(e)
    agg = p.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    return agg.filter((F.col("pairs") >= 3) & (F.col("vx") > 0)).select(
        "subject_id",
        "pairs",
        "slope",
        "intercept",
        F.when(F.col("vy") > 0, F.col("r2")).alias("r2"),
    )


# DuckDB SQL stating what the night reports return, over the tables as views.
def _sql(select: str) -> str:
    from nestlog.operators.enrich import enriched_sql

    return enriched_sql(select)


_NIGHTLY = """
, nightly AS (
  SELECT subject_id, night_day, CAST(sum(duration_us) / count(duration_us) AS DOUBLE) AS mean_us
  FROM e WHERE type = 'Sleep' AND period = 'Night' GROUP BY 1, 2
),
naps AS (
  SELECT subject_id, start_date,
         round(coalesce(sum(duration_us), 0) / 360000000.0, 0) / 10.0 AS nap_hours,
         count(*) AS naps,
         round(CAST(sum(duration_us) / count(duration_us) AS DOUBLE) / 360000000.0, 0) / 10.0
           AS hours_per_nap
  FROM e WHERE type = 'Sleep' AND period = 'Day' GROUP BY 1, 2
),
best AS (
  SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY subject_id
         ORDER BY mean_us DESC NULLS LAST, night_day) AS INTEGER) AS rank FROM nightly) WHERE rank <= 10
),
worst AS (
  SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY subject_id
         ORDER BY mean_us ASC NULLS LAST, night_day) AS INTEGER) AS rank FROM nightly) WHERE rank <= 10
)
"""

NIGHTLY_MEAN_SLEEP_SQL = _sql(_NIGHTLY + """
SELECT subject_id, night_day, mean_us, mean_us / 3600000000.0 AS mean_hours FROM nightly
""")

NIGHTLY_MEAN_SLEEP_EVENING_SQL = _sql("""
SELECT subject_id, CAST(mid_ts - INTERVAL 6 HOUR AS DATE) AS night_date,
       CAST(sum(duration_us) / count(duration_us) AS DOUBLE) / 3600000000.0 AS mean_hours
FROM e WHERE type = 'Sleep' AND period = 'Night' GROUP BY 1, 2
""")

NIGHTLY_TOTAL_SLEEP_SQL = _sql("""
SELECT subject_id, CAST(mid_ts - INTERVAL 6 HOUR AS DATE) AS night_date,
       sum(duration_us) / 3600000000.0 AS night_hours, count(*) AS pieces,
       max(duration_us) / 3600000000.0 AS longest_hours
FROM e WHERE type = 'Sleep' AND period = 'Night' GROUP BY 1, 2
""")

DAYTIME_NAP_STATS_SQL = _sql(_NIGHTLY + "SELECT * FROM naps")

BEST_NIGHTS_SQL = _sql(_NIGHTLY + "SELECT subject_id, night_day, mean_us, rank FROM best")

WORST_NIGHTS_SQL = _sql(_NIGHTLY + "SELECT subject_id, night_day, mean_us, rank FROM worst")

_DAYS_STATS = """
SELECT n.subject_id, CAST(n.start_date AS VARCHAR) AS date, n.nap_hours, n.naps, n.hours_per_nap,
       round(r.mean_us / 36000000.0, 0) / 100.0 AS night_mean_hours
FROM naps n JOIN {ranked} r ON n.subject_id = r.subject_id AND n.start_date = r.night_day
ORDER BY n.subject_id, date
"""

BEST_DAYS_STATS_SQL = _sql(_NIGHTLY + _DAYS_STATS.format(ranked="best"))

WORST_DAYS_STATS_SQL = _sql(_NIGHTLY + _DAYS_STATS.format(ranked="worst"))

_PAIRS = _NIGHTLY + """
, nap_x AS (
  SELECT subject_id, start_date, coalesce(sum(duration_us), 0) / 3600000000.0 AS x
  FROM e WHERE type = 'Sleep' AND period = 'Day' GROUP BY 1, 2
),
xy AS (
  SELECT n.subject_id, n.x, g.mean_us / 3600000000.0 AS y
  FROM nap_x n JOIN nightly g ON n.subject_id = g.subject_id AND n.start_date = g.night_day
  WHERE g.mean_us IS NOT NULL
)
"""

NAP_NIGHT_CORRELATION_SQL = _sql(_PAIRS + """
SELECT subject_id, count(*) AS pairs,
       CASE WHEN count(*) >= 3 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(y, x) END AS r
FROM xy GROUP BY 1
""")

NAP_NIGHT_REGRESSION_SQL = _sql(_PAIRS + """
SELECT subject_id, count(*) AS pairs, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM xy GROUP BY 1 HAVING count(*) >= 3 AND var_pop(x) > 0
""")

DAYS_BEFORE_BEST_AND_WORST_NIGHTS_SQL = _sql(_NIGHTLY + """
, evenings AS (
  SELECT subject_id, CAST(mid_ts - INTERVAL 6 HOUR AS DATE) AS night_date,
         CAST(sum(duration_us) / count(duration_us) AS DOUBLE) AS mean_us
  FROM e WHERE type = 'Sleep' AND period = 'Night' GROUP BY 1, 2
),
ranked AS (
  SELECT *, 'best' AS ranking, CAST(row_number() OVER (PARTITION BY subject_id
         ORDER BY mean_us DESC NULLS LAST, night_date) AS INTEGER) AS rank FROM evenings
  UNION ALL
  SELECT *, 'worst', CAST(row_number() OVER (PARTITION BY subject_id
         ORDER BY mean_us ASC NULLS LAST, night_date) AS INTEGER) FROM evenings
)
SELECT r.subject_id, r.ranking, r.night_date, r.rank, n.nap_hours, n.naps, n.hours_per_nap,
       round(r.mean_us / 36000000.0, 0) / 100.0 AS night_mean_hours
FROM ranked r JOIN naps n ON n.subject_id = r.subject_id AND n.start_date = r.night_date WHERE r.rank <= 10
""")
