"""Delivered export lines: reading, validating and parsing.

An export is one CSV upload of one child's log. Its lines arrive as rows of
``activity_log`` (raw text times); ``export_files`` is the upload manifest.
The parsed log ``P`` holds each accepted line once with typed times.

Scale notes: de-duplication groups by ``(file_id, line_no)``, which spreads
even a hot export over many tasks. The parsed log sends only exports with a
redelivered line through it. The lists of those exports and of rejected ones
hold one number per export and are broadcast, so no other line is exchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlog.functions.time import is_bad_wallclock, parse_wallclock

RAW_COLUMNS = [
    "file_id",
    "line_no",
    "subject_id",
    "type",
    "start_raw",
    "end_raw",
    "start_condition",
    "start_location",
    "end_condition",
    "notes",
    "ingested_at",
]

PARSED_COLUMNS = [
    "file_id",
    "line_no",
    "subject_id",
    "type",
    "start_ts",
    "end_ts",
    "start_condition",
    "start_location",
    "end_condition",
    "notes",
    "ingested_at",
]

PARSED_SCHEMA = (
    "file_id bigint, line_no int, subject_id bigint, type string, "
    "start_ts timestamp_ntz, end_ts timestamp_ntz, start_condition string, "
    "start_location string, end_condition string, notes string, "
    "ingested_at timestamp_ntz"
)

BAD_LINES_SCHEMA = (
    "file_id bigint, line_no int, subject_id bigint, start_raw string, end_raw string, ingested_at timestamp_ntz"
)

RAW_SCHEMA = (
    "file_id bigint, line_no int, subject_id bigint, type string, start_raw string, "
    "end_raw string, start_condition string, start_location string, "
    "end_condition string, notes string, ingested_at timestamp_ntz"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_activity_log(spark: SparkSession, folder: str) -> DataFrame:
    """Raw delivered lines, columns bound by name."""
    return read_table(spark, folder, "activity_log").select(*RAW_COLUMNS)


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_files").select(
        "file_id", "subject_id", "file_name", "uploaded_at", "row_count", "app_version"
    )


def read_subjects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "subjects").select(
        "subject_id", "account_id", "display_name", "birth_date", "sex", "created_at"
    )


def spread(raw: DataFrame) -> DataFrame:
    """Hash-partition raw lines by (file_id, line_no) before any per-line work.

    De-duplication groups by that same key, so this exchange takes the place
    of the aggregation's own rather than adding one; it spreads even a single
    hot export over all tasks, and the time parsing that follows runs in
    parallel however the input files happen to be laid out (one large file
    with one row group is read by a single task). Redelivered copies are
    shuffled rather than combined map-side, a small share of all lines.

    ``file_id`` is never null; saying so here keeps the filter Spark infers
    for the bad-export join out of just one branch, so every reader of the
    lines has the same plan below this exchange and the exchange is reused.
    """
    return raw.filter(F.col("file_id").isNotNull()).repartition("file_id", "line_no")


def line_is_bad():
    """Column: the line holds a start or end that is present but unreadable."""
    return is_bad_wallclock(F.col("start_raw")) | is_bad_wallclock(F.col("end_raw"))


def with_times(raw: DataFrame) -> DataFrame:
    """Add ``start_ts`` and ``end_ts``, each parsed once for a line.

    They come from a generator of one row. As a plain projection they would be
    copied into every later filter on a time, which is then moved into the scan
    and parses the text again wherever it uses that time.
    """
    times = F.struct(
        parse_wallclock(F.col("start_raw")).alias("start_ts"), parse_wallclock(F.col("end_raw")).alias("end_ts")
    )
    return raw.select("*", F.inline(F.array(times)))


_CONTENT = [c for c in RAW_COLUMNS if c not in ("file_id", "line_no", "ingested_at")]


def line_table(raw: DataFrame, keep_notes: bool = True) -> DataFrame:
    """One row per (file_id, line_no): ``r``, the earliest delivery's content
    with its times already parsed (``start_ts``, ``end_ts``; ties resolve on
    content, so the result does not depend on partitioning); ``bad``, whether
    any delivery of the line holds an unreadable time; and ``deliveries``,
    how often it arrived.

    ``notes`` is the last field of the tie-break, so leaving it out
    (``keep_notes=False``) changes no other column; it lets the scan skip
    the free-text notes when nothing downstream reads them.

    Each raw time is parsed once, in a projection after the exchange: that
    runs in generated code, and a filter there could not be pushed back into
    the scan.
    """
    start_ts = parse_wallclock(F.col("start_raw"))
    end_ts = parse_wallclock(F.col("end_raw"))
    parsed = spread(raw).select(
        "*",
        start_ts.alias("start_ts"),
        end_ts.alias("end_ts"),
    ).withColumn(
        "_bad",
        (F.col("start_raw").isNotNull() & F.col("start_ts").isNull())
        | (F.col("end_raw").isNotNull() & F.col("end_ts").isNull()),
    )
    content = _CONTENT if keep_notes else [c for c in _CONTENT if c != "notes"]
    return parsed.groupBy("file_id", "line_no").agg(
        F.min(F.struct("ingested_at", *content, "start_ts", "end_ts")).alias("r"),
        F.max("_bad").alias("bad"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def bad_lines(raw: DataFrame) -> DataFrame:
    """Lines with an unreadable time, each once: BAD_LINES_SCHEMA.

    Only exports that hold such a time have their lines exchanged.
    """
    rejected = F.broadcast(raw.filter(line_is_bad()).select("file_id").distinct())
    return line_table(raw.join(rejected, "file_id", "left_semi"), keep_notes=False).filter(F.col("bad")).select(
        "file_id", "line_no", "r.subject_id", "r.start_raw", "r.end_raw", "r.ingested_at"
    )


def rejected_exports(bad: DataFrame) -> DataFrame:
    """One row per export from its unreadable lines, which may repeat.

    Columns: file_id, subject_id, bad_lines (distinct line numbers),
    first_bad_line, bad_start_raw, bad_end_raw (the text of the first bad line).
    """
    once = bad.groupBy("file_id", "line_no").agg(
        F.min(F.struct("ingested_at", "subject_id", "start_raw", "end_raw")).alias("r")
    )
    return once.groupBy("file_id").agg(
        F.min(F.struct("line_no", "r.subject_id", "r.start_raw", "r.end_raw")).alias("first"),
        F.count(F.lit(1)).alias("bad_lines"),
    ).select(
        "file_id",
        F.col("first.subject_id").alias("subject_id"),
        "bad_lines",
        F.col("first.line_no").alias("first_bad_line"),
        F.col("first.start_raw").alias("bad_start_raw"),
        F.col("first.end_raw").alias("bad_end_raw"),
    )


def rejected_files(raw: DataFrame) -> DataFrame:
    """One row per export holding at least one unreadable time; columns as in
    ``rejected_exports``."""
    return rejected_exports(bad_lines(raw))


def distinct_lines(raw: DataFrame) -> DataFrame:
    """Each (file_id, line_no) once, keeping the earliest delivery."""
    return line_table(raw).select(
        "file_id",
        "line_no",
        *[F.col(f"r.{c}").alias(c) for c in _CONTENT],
        F.col("r.ingested_at").alias("ingested_at"),
    )


def export_flags(raw: DataFrame) -> DataFrame:
    """Per export whether any line is unreadable (``bad``) and whether any line
    came more than once (``redelivered``).

    The line numbers are gathered as bits, 64 to a row, so that one row is exchanged
    for many lines: a number that came again adds a line but no bit.
    """
    bit = F.expr("shiftleft(1L, line_no)")  # by the last six bits of the number
    return (
        raw.groupBy("file_id", F.shiftright("line_no", 6).alias("block"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.bit_count(F.bit_or(bit)), F.lit(1)).alias("numbers"),
            F.max(line_is_bad()).alias("bad"),
        )
        .groupBy("file_id")
        .agg(F.max("bad").alias("bad"), F.max(F.col("lines") > F.col("numbers")).alias("redelivered"))
    )


def parse_lines(raw: DataFrame, keep_notes: bool = True) -> DataFrame:
    """The parsed log P: accepted lines, each once, with typed times.

    An export with any unreadable start or end is rejected whole. Lines whose
    export has no manifest row are kept. Everything but the times is copied
    unchanged. With ``keep_notes=False`` the notes column is left out and
    never read.

    Any delivery with an unreadable time rejects its export, so rejected exports
    are found in the scan. Only exports with a line that came more than once need
    their lines exchanged and sorted to find the first copies; the lines of all
    others go straight on from the scan.
    """
    raw = raw.filter(F.col("file_id").isNotNull())
    found = export_flags(raw)
    columns = [c for c in PARSED_COLUMNS if keep_notes or c != "notes"]
    # Both lists hold a number for each export at most; planned by the size of the
    # table they come from, the joins would exchange every line.
    set_apart = F.broadcast(found.filter(F.col("bad") | F.col("redelivered")).select("file_id"))
    redelivered = F.broadcast(found.filter(~F.col("bad") & F.col("redelivered")).select("file_id"))
    once = with_times(raw.join(set_apart, "file_id", "left_anti"))
    first = line_table(raw.join(redelivered, "file_id", "left_semi"), keep_notes).select("file_id", "line_no", "r.*")
    return once.select(*columns).unionByName(first.select(*columns))


def load_parsed_log(spark: SparkSession, folder: str, keep_notes: bool = True) -> DataFrame:
    """P straight from a data folder's ``activity_log`` table."""
    return parse_lines(read_activity_log(spark, folder), keep_notes)


def validate_exports(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per export: accepted or not, and delivered lines against the manifest.

    One row per file_id found in either input. Counting goes per line first
    (``file_id, line_no``) and then per file, so no export is ever gathered
    into one task.
    """
    per_line = line_table(raw).withColumn("subject_id", F.col("r.subject_id"))
    per_file = per_line.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines_received"),
        F.max("deliveries").alias("copies"),
        F.count(F.when(F.col("bad"), 1)).alias("bad_lines"),
        F.min("subject_id").alias("line_subject_id"),
    )
    m = manifest.select(
        "file_id",
        F.col("subject_id").alias("manifest_subject_id"),
        F.col("row_count").alias("claimed_rows"),
        F.lit(True).alias("has_manifest"),
    )
    joined = per_file.join(m, "file_id", "full_outer")
    lines_received = F.coalesce(F.col("lines_received"), F.lit(0)).cast("long")
    bad_lines = F.coalesce(F.col("bad_lines"), F.lit(0)).cast("long")
    has_manifest = F.coalesce(F.col("has_manifest"), F.lit(False))
    return joined.select(
        "file_id",
        F.coalesce("manifest_subject_id", "line_subject_id").alias("subject_id"),
        has_manifest.alias("has_manifest"),
        F.col("claimed_rows").cast("int").alias("claimed_rows"),
        lines_received.alias("lines_received"),
        F.coalesce(F.col("copies"), F.lit(0)).cast("long").alias("copies"),
        bad_lines.alias("bad_lines"),
        (bad_lines == 0).alias("accepted"),
        (has_manifest & (lines_received < F.col("claimed_rows"))).alias("short"),
    )


# DuckDB SQL for the parsed log P over a view ``activity_log``: CTEs ending in
# ``p``. Prefix it to a query with ``WITH``. Duplicate deliveries keep the
# earliest ingested_at, ties resolved on content with nulls first.
PARSED_LOG_SQL = r"""
raw_times AS (
  SELECT *,
    CASE WHEN regexp_full_match(start_raw, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}')
         THEN try_strptime(start_raw, '%Y-%m-%d %H:%M') END AS start_parsed,
    CASE WHEN regexp_full_match(end_raw, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}')
         THEN try_strptime(end_raw, '%Y-%m-%d %H:%M') END AS end_parsed
  FROM activity_log
),
bad_files AS (
  SELECT DISTINCT file_id FROM raw_times
  WHERE (start_raw IS NOT NULL AND start_parsed IS NULL)
     OR (end_raw IS NOT NULL AND end_parsed IS NULL)
),
first_copy AS (
  SELECT *, row_number() OVER (
    PARTITION BY file_id, line_no
    ORDER BY ingested_at, subject_id NULLS FIRST, type NULLS FIRST, start_raw NULLS FIRST,
             end_raw NULLS FIRST, start_condition NULLS FIRST, start_location NULLS FIRST,
             end_condition NULLS FIRST, notes NULLS FIRST) AS copy_rank
  FROM raw_times
),
p AS (
  SELECT file_id, line_no, subject_id, type,
         CAST(start_parsed AS TIMESTAMP) AS start_ts, CAST(end_parsed AS TIMESTAMP) AS end_ts,
         start_condition, start_location, end_condition, notes, ingested_at
  FROM first_copy f
  WHERE copy_rank = 1 AND NOT EXISTS (SELECT 1 FROM bad_files b WHERE b.file_id = f.file_id)
)
"""

LOAD_ACTIVITY_EXPORTS_SQL = "WITH " + PARSED_LOG_SQL + "SELECT * FROM p"

_VALIDATE_CTES = r""",
per_line AS (
  SELECT file_id, line_no, count(*) AS deliveries, min(subject_id) AS subject_id,
         bool_or((start_raw IS NOT NULL AND start_parsed IS NULL)
                 OR (end_raw IS NOT NULL AND end_parsed IS NULL)) AS bad
  FROM raw_times GROUP BY file_id, line_no
),
per_file AS (
  SELECT file_id, count(*) AS lines_received, max(deliveries) AS copies,
         count(*) FILTER (WHERE bad) AS bad_lines, min(subject_id) AS line_subject_id
  FROM per_line GROUP BY file_id
)
"""

_VALIDATE_SELECT = r"""
SELECT coalesce(f.file_id, m.file_id) AS file_id,
       coalesce(m.subject_id, f.line_subject_id) AS subject_id,
       m.file_id IS NOT NULL AS has_manifest,
       CAST(m.row_count AS INTEGER) AS claimed_rows,
       CAST(coalesce(f.lines_received, 0) AS BIGINT) AS lines_received,
       CAST(coalesce(f.copies, 0) AS BIGINT) AS copies,
       CAST(coalesce(f.bad_lines, 0) AS BIGINT) AS bad_lines,
       coalesce(f.bad_lines, 0) = 0 AS accepted,
       m.file_id IS NOT NULL AND coalesce(f.lines_received, 0) < m.row_count AS short
FROM per_file f FULL OUTER JOIN export_files m ON f.file_id = m.file_id
"""

VALIDATE_EXPORTS_SQL = "WITH " + PARSED_LOG_SQL + _VALIDATE_CTES + _VALIDATE_SELECT

# DuckDB SQL for per-subject export coverage: the validation report and the
# parsed log, joined per subject.
SUBJECT_EXPORT_COVERAGE_SQL = (
    "WITH "
    + PARSED_LOG_SQL
    + _VALIDATE_CTES
    + ", report AS ("
    + _VALIDATE_SELECT
    + r"""),
files AS (
  SELECT subject_id, count(*) AS files, count(*) FILTER (WHERE NOT accepted) AS rejected_files
  FROM report GROUP BY 1
),
lines AS (
  SELECT subject_id, count(*) AS lines, min(start_ts) AS first_start, max(start_ts) AS last_start
  FROM p GROUP BY 1
)
SELECT coalesce(f.subject_id, l.subject_id) AS subject_id,
       CAST(coalesce(f.files, 0) AS BIGINT) AS files,
       CAST(coalesce(f.rejected_files, 0) AS BIGINT) AS rejected_files,
       CAST(coalesce(l.lines, 0) AS BIGINT) AS lines,
       l.first_start, l.last_start
FROM files f FULL OUTER JOIN lines l ON f.subject_id = l.subject_id
"""
)
