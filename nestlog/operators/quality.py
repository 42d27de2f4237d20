"""Data-quality reports: open timers, negative durations, double entries,
gaps in logging, label variants, late arrivals, trimming and skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nestlog.functions.measures import ACTIVITY_TYPES
from nestlog.functions.time import HOUR_US, MINUTE_US, us_between
from nestlog.operators.daily import SLEEP, is_type
from nestlog.operators.enrich import trim_bounds


def open_sleeps(parsed: DataFrame) -> DataFrame:
    """Sleep lines with a start and no end, untrimmed, marking each subject's
    latest sleep start (open or not) with ``is_latest``."""
    sleeps = parsed.filter(is_type(SLEEP) & F.col("start_ts").isNotNull())
    latest = sleeps.groupBy("subject_id").agg(F.max("start_ts").alias("latest_start"))
    opened = sleeps.filter(F.col("end_ts").isNull())
    return opened.join(latest, "subject_id", "inner").select(
        "subject_id",
        "file_id",
        "line_no",
        "start_ts",
        (F.col("start_ts") == F.col("latest_start")).alias("is_latest"),
    )


def negative_durations(e: DataFrame) -> DataFrame:
    """Rows of any type whose end comes before their start."""
    return e.filter(F.col("duration_us") < 0).select(
        "subject_id",
        "file_id",
        "line_no",
        "type",
        "start_ts",
        "end_ts",
        (F.col("duration_us") / F.lit(float(MINUTE_US))).alias("minutes"),
    )


CONTENT_COLUMNS = [
    "type",
    "start_ts",
    "end_ts",
    "start_condition",
    "start_location",
    "end_condition",
    "notes",
]


def duplicate_entries(parsed: DataFrame) -> DataFrame:
    """Groups of two or more lines of one export with identical content.

    Grouping treats nulls as equal and compares text exactly. Redelivered
    copies are already one line in the parsed log.
    """
    g = parsed.groupBy("file_id", *CONTENT_COLUMNS).agg(
        F.min("subject_id").alias("subject_id"),
        F.min("line_no").alias("first_line"),
        F.count(F.lit(1)).alias("copies"),
    )
    return g.filter(F.col("copies") >= 2).select("file_id", "subject_id", "first_line", "copies")


def missing_log_days(e: DataFrame) -> DataFrame:
    """Dates inside each subject's logged range with no entry at all."""
    days = e.select("subject_id", "start_date").distinct()
    span = days.groupBy("subject_id").agg(F.min("start_date").alias("lo"), F.max("start_date").alias("hi"))
    calendar = span.select("subject_id", F.explode(F.sequence("lo", "hi")).alias("start_date"))
    return calendar.join(days, ["subject_id", "start_date"], "left_anti").select(
        "subject_id", F.col("start_date").alias("missing_date")
    )


def type_label_variants(parsed: DataFrame) -> DataFrame:
    """Type values that differ from a known label only by case or surrounding
    white space, with the label they stand for and their line count."""
    known = F.array(*[F.lit(t) for t in ACTIVITY_TYPES])
    folded = F.lower(F.regexp_replace("type", r"^\s+|\s+\z", ""))
    canonical = F.get(F.filter(known, lambda k: F.lower(k) == folded), 0)
    counts = parsed.filter(F.col("type").isNotNull()).groupBy("type").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return (
        counts.filter(~F.col("type").isin(*ACTIVITY_TYPES))
        .withColumn("canonical", canonical)
        .filter(F.col("canonical").isNotNull())
        .select("type", "canonical", "lines")
    )


def late_arrivals(parsed: DataFrame) -> DataFrame:
    """Per subject and arrival date: lines, lines recorded more than 48 hours
    before they arrived, and the largest lag in hours."""
    lag_us = us_between(F.col("start_ts"), F.col("ingested_at"))
    late = lag_us > F.lit(48 * HOUR_US)
    return parsed.groupBy("subject_id", F.col("ingested_at").cast("date").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, 1)).alias("late_lines"),
        (F.max(lag_us) / F.lit(float(HOUR_US))).alias("max_lag_hours"),
    )


def top_logging_subjects(parsed: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` subjects with the most accepted lines and their share of all
    lines; ties go to the smaller subject_id.

    The per-subject counts come from a partial aggregation; the top ``k`` is
    taken without a global sort, and the total is a scalar subquery.
    """
    counts = parsed.groupBy("subject_id").agg(F.count(F.lit(1)).alias("lines"))
    total = parsed.select(F.count(F.lit(1))).scalar()
    w = Window.orderBy(F.col("lines").desc(), F.col("subject_id").asc())
    top = counts.orderBy(F.col("lines").desc(), F.col("subject_id").asc()).limit(k)
    return top.select(
        "subject_id",
        "lines",
        (F.col("lines") / total).alias("share"),
        F.row_number().over(w).alias("rank"),
    )


def trim_audit(parsed: DataFrame) -> DataFrame:
    """Per subject: lines without a start, lines cut as first-day and as
    last-day lines, lines kept, and the two trimming bounds."""
    bounds = trim_bounds(parsed, ["subject_id"])
    start_date = F.col("start_ts").cast("date")
    end_date = F.col("end_ts").cast("date")
    has_start = F.col("start_ts").isNotNull()
    first_day = has_start & (start_date <= F.col("first_date"))
    after_first = has_start & (start_date > F.col("first_date"))
    last_day = after_first & end_date.isNotNull() & ~(end_date < F.col("last_end_date"))
    kept = after_first & (end_date.isNull() | (end_date < F.col("last_end_date")))
    # Left join: a subject whose lines all lack a start has no bounds row.
    return (
        parsed.join(bounds, "subject_id", "left")
        .groupBy("subject_id")
        .agg(
            F.count(F.when(~has_start, 1)).alias("no_start"),
            F.count(F.when(first_day, 1)).alias("first_day_rows"),
            F.count(F.when(last_day, 1)).alias("last_day_rows"),
            F.count(F.when(kept, 1)).alias("kept"),
            F.max("first_date").alias("first_date"),
            F.max("last_end_date").alias("last_end_date"),
        )
    )


def subject_export_coverage(report: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per subject: its exports, rejected exports, accepted lines and the
    first and last accepted start."""
    files = report.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected_files"),
    )
    lines = parsed.groupBy("subject_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("start_ts").alias("first_start"),
        F.max("start_ts").alias("last_start"),
    )
    zero = F.lit(0).cast("long")
    return files.join(lines, "subject_id", "full_outer").select(
        "subject_id",
        F.coalesce("files", zero).alias("files"),
        F.coalesce("rejected_files", zero).alias("rejected_files"),
        F.coalesce("lines", zero).alias("lines"),
        "first_start",
        "last_start",
    )


# DuckDB SQL stating what the quality reports return, over the tables as views.
def _parsed_sql(select: str) -> str:
    from nestlog.sources.exports import PARSED_LOG_SQL

    return "WITH " + PARSED_LOG_SQL + select


def _enriched_sql(select: str) -> str:
    from nestlog.operators.enrich import enriched_sql

    return enriched_sql(select)


OPEN_SLEEPS_SQL = _parsed_sql("""
, s AS (SELECT * FROM p WHERE type = 'Sleep' AND start_ts IS NOT NULL)
SELECT subject_id, file_id, line_no, start_ts,
       start_ts = (SELECT max(start_ts) FROM s t WHERE t.subject_id = s.subject_id) AS is_latest
FROM s WHERE end_ts IS NULL
""")

NEGATIVE_DURATIONS_SQL = _enriched_sql("""
SELECT subject_id, file_id, line_no, type, start_ts, end_ts, duration_us / 60000000.0 AS minutes
FROM e WHERE duration_us < 0
""")

DUPLICATE_ENTRIES_SQL = _parsed_sql("""
SELECT file_id, min(subject_id) AS subject_id, min(line_no) AS first_line, count(*) AS copies
FROM p GROUP BY file_id, type, start_ts, end_ts, start_condition, start_location, end_condition, notes
HAVING count(*) >= 2
""")

MISSING_LOG_DAYS_SQL = _enriched_sql("""
, cal AS (
  SELECT subject_id,
         CAST(unnest(generate_series(min(start_date), max(start_date), INTERVAL 1 DAY)) AS DATE) AS d
  FROM e GROUP BY 1
)
SELECT subject_id, d AS missing_date FROM cal
WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.subject_id = cal.subject_id AND e.start_date = cal.d)
""")

TYPE_LABEL_VARIANTS_SQL = _parsed_sql("""
, known(label) AS (VALUES ('Sleep'), ('Feed'), ('Diaper'), ('Growth'), ('Pump'), ('Medicine'),
                          ('Temperature'), ('Activity'))
SELECT p.type, k.label AS canonical, count(*) AS lines
FROM p JOIN known k ON lower(trim(p.type)) = lower(k.label)
WHERE p.type NOT IN (SELECT label FROM known)
GROUP BY 1, 2
""")

LATE_ARRIVALS_SQL = _parsed_sql("""
SELECT subject_id, CAST(ingested_at AS DATE) AS arrival_date, count(*) AS lines,
       count(*) FILTER (WHERE date_diff('microsecond', start_ts, ingested_at) > 172800000000) AS late_lines,
       max(date_diff('microsecond', start_ts, ingested_at)) / 3600000000.0 AS max_lag_hours
FROM p GROUP BY 1, 2
""")

TOP_LOGGING_SUBJECTS_SQL = _parsed_sql("""
, c AS (SELECT subject_id, count(*) AS lines FROM p GROUP BY 1)
SELECT subject_id, lines, lines / (SELECT count(*) FROM p) AS share,
       CAST(row_number() OVER (ORDER BY lines DESC, subject_id) AS INTEGER) AS rank
FROM c QUALIFY rank <= 20
""")

TRIM_AUDIT_SQL = _enriched_sql("""
SELECT p.subject_id,
  count(*) FILTER (WHERE p.start_ts IS NULL) AS no_start,
  count(*) FILTER (WHERE CAST(p.start_ts AS DATE) <= b.first_date) AS first_day_rows,
  count(*) FILTER (WHERE CAST(p.start_ts AS DATE) > b.first_date AND p.end_ts IS NOT NULL
                   AND NOT coalesce(CAST(p.end_ts AS DATE) < b.last_end_date, FALSE)) AS last_day_rows,
  count(*) FILTER (WHERE CAST(p.start_ts AS DATE) > b.first_date
                   AND (p.end_ts IS NULL OR CAST(p.end_ts AS DATE) < b.last_end_date)) AS kept,
  max(b.first_date) AS first_date, max(b.last_end_date) AS last_end_date
FROM p LEFT JOIN bounds b USING (subject_id) GROUP BY 1
""")
