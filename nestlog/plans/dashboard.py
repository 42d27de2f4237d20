"""The subject dashboard: every report table for every subject, built in one
run and then refreshed per subject as new lines arrive.

Layout under an output folder:

- ``parsed_log``: the parsed-log store (``nestlog.plans.ingest``), with the
  rejected exports as a side part.
- ``enriched``: the enriched log E of the last full build, written once and
  read by every report, so the reports share one trimmed and enriched input
  instead of recomputing it, and a lost executor does not send them back to
  the raw lines.
- ``reports``: a store whose versions hold one part per report plus a
  ``_subjects`` part listing the subjects the version covers. A full build is
  a *base* version covering every subject. A refresh adds a version holding
  only the touched subjects' rows. Reading a report takes, for each subject,
  the rows of the newest version that covers it, so untouched subjects' rows
  are never rewritten, a touched subject's rows are replaced whole, and a
  refresh becomes visible for all reports at once when its version commits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlog.operators import daily, enrich, growth, nights, timeline
from nestlog.plans import ingest
from nestlog.session import output_root
from nestlog.sources import store
from nestlog.sources.exports import RAW_SCHEMA, read_activity_log


def _growth_measurements(e: DataFrame) -> DataFrame:
    return growth.growth_measurements(e).select(*growth.GROWTH_COLUMNS)


def _growth_step_series(e: DataFrame) -> DataFrame:
    return growth.growth_step_series(growth.growth_measurements(e))


# Report tables of the dashboard, each a function of the enriched log.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "headline_metrics": daily.headline_metrics,
    "daily_sleep_hours": daily.daily_sleep_hours,
    "daily_sleep_count": daily.daily_sleep_count,
    "daily_feed_count": daily.daily_feed_count,
    "mean_sleep_by_period": daily.mean_sleep_by_period,
    "daily_night_share": daily.daily_night_share,
    "daytime_nap_stats": nights.daytime_nap_stats,
    "growth_measurements": _growth_measurements,
    "growth_step_series": _growth_step_series,
    "best_days_stats": nights.best_days_stats,
    "worst_days_stats": nights.worst_days_stats,
    "best_days_timeline": timeline.best_days_timeline,
    "worst_days_timeline": timeline.worst_days_timeline,
}

SUBJECTS_PART = "_subjects"


def _materialize(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as a new version at ``root`` and read it back, cutting
    the lineage so later stages restart from the written table."""
    v = store.commit_version(spark, root, {"rows": df})
    return spark.read.schema(df.schema).parquet(v.part("rows"))


def _report_parts(e: DataFrame) -> dict[str, DataFrame]:
    return {name: fn(e) for name, fn in REPORTS.items()}


def _write_reports(
    spark: SparkSession, root: str, parts: dict[str, DataFrame], subjects: DataFrame, meta: dict
) -> store.Version:
    return store.commit_version(spark, f"{root}/reports", {**parts, SUBJECTS_PART: subjects}, meta=meta)


def _build_reports(spark: SparkSession, root: str, since_date) -> DataFrame:
    """Every report for every subject of the stored log."""
    log_root = f"{root}/parsed_log"
    version = store.versions(spark, log_root)[-1].number
    parsed = ingest.read_parsed_log(spark, log_root)
    e = _materialize(spark, enrich.enrich(parsed, since_date), f"{root}/enriched")
    since = None if since_date is None else str(since_date)
    meta = {"kind": "base", "since_date": since, "log_version": version}
    _write_reports(spark, root, _report_parts(e), parsed.select("subject_id").distinct(), meta)
    return read_report(spark, root, "headline_metrics")


def build_dashboard(
    spark: SparkSession, raw: DataFrame, root: str, since_date=None
) -> DataFrame:
    """Full build from raw delivered lines; returns the headline metrics."""
    ingest.write_base(spark, raw, f"{root}/parsed_log")
    return _build_reports(spark, root, since_date)


def _report_chain(spark: SparkSession, root: str) -> list[store.Version]:
    return store.chain(spark, f"{root}/reports")


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current rows of one report table."""
    chain = _report_chain(spark, root)
    if not chain:
        raise FileNotFoundError(f"no dashboard under {root}")
    if len(chain) == 1:
        return spark.read.parquet(chain[0].part(name))
    rows = None
    covered = None
    for v in chain:
        r = spark.read.parquet(v.part(name)).withColumn("_v", F.lit(v.number))
        s = spark.read.parquet(v.part(SUBJECTS_PART)).withColumn("_v", F.lit(v.number))
        rows = r if rows is None else rows.unionByName(r)
        covered = s if covered is None else covered.unionByName(s)
    newest = covered.groupBy("subject_id").agg(F.max("_v").alias("_v"))
    return rows.join(newest, ["subject_id", "_v"], "left_semi").drop("_v")


def refresh_dashboard(spark: SparkSession, batch_raw: DataFrame, root: str) -> DataFrame:
    """Merge newly arrived raw lines and recompute every report for the
    subjects they touch; returns those subjects' headline metrics.

    Every version of the reports names the log version that it covers. A run
    that stopped after merging its lines is thus made good by the next one, and
    so is a first build that stopped before its reports: they are then built
    from the whole stored log.
    """
    log_root = f"{root}/parsed_log"
    chain = _report_chain(spark, root)
    ingest.merge_batch(spark, batch_raw, log_root)
    if not chain:
        touched = batch_raw.select("subject_id").distinct()
        return _build_reports(spark, root, None).join(touched, "subject_id", "left_semi")
    since_date = chain[0].meta.get("since_date")
    covered = chain[-1].meta.get("log_version", 0)
    newer = [v for v in store.versions(spark, log_root) if v.number > covered]
    if not newer:
        return spark.read.parquet(chain[-1].part("headline_metrics")).limit(0)
    touched = ingest.subjects_of(spark, newer)
    # Trimming and ranking depend on a subject's whole history, so touched
    # subjects are recomputed from all of their stored lines.
    touched = _materialize(spark, touched, f"{root}/touched")
    parsed = ingest.read_parsed_log(spark, log_root).join(touched, "subject_id", "left_semi")
    e = enrich.enrich(parsed, since_date)
    parts = _report_parts(e)
    version = _write_reports(
        spark, root, parts, touched, {"kind": "refresh", "log_version": newer[-1].number}
    )
    return spark.read.parquet(version.part("headline_metrics"))


def erase_accounts(
    spark: SparkSession, root: str, subjects: DataFrame, accounts: DataFrame
) -> tuple[DataFrame, list[store.Version]]:
    """Erase the children of some accounts from the stored log and all reports.

    ``subjects`` maps subject_id to account_id; ``accounts`` lists account_id.
    Every table gets a new version without the children, and what arrives for
    them later stays out. Older versions are deleted if this process wrote them.
    Returns the parsed log and the older versions still in place, which the
    owner of the folder has to delete to complete the erasure. Running it again
    changes nothing more.
    """
    children = subjects.join(accounts, "account_id", "left_semi").select("subject_id").distinct()
    log_root, enriched_root, reports_root = (f"{root}/{name}" for name in ("parsed_log", "enriched", "reports"))
    # Bring the reports up to date with the log, in case a refresh was stopped.
    refresh_dashboard(spark, spark.createDataFrame([], RAW_SCHEMA), root)
    older = [v for s in (log_root, enriched_root, reports_root, f"{root}/touched") for v in store.versions(spark, s)]
    ingest.erase_subjects(spark, log_root, children)
    erased = ingest.erased_subjects(spark, log_root)
    chain = _report_chain(spark, root)
    covered = spark.read.parquet(*(v.part(SUBJECTS_PART) for v in chain)).distinct()
    _write_reports(
        spark,
        root,
        {name: read_report(spark, root, name).join(erased, "subject_id", "left_anti") for name in REPORTS},
        covered.join(erased, "subject_id", "left_anti"),
        {**chain[0].meta, "log_version": store.latest(spark, log_root).number},
    )
    e = spark.read.parquet(store.latest(spark, enriched_root).part("rows"))
    _materialize(spark, e.join(erased, "subject_id", "left_anti"), enriched_root)
    return ingest.read_parsed_log(spark, log_root), store.retire(spark, older)


def subject_dashboard(
    spark: SparkSession, folder: str, root: str | None = None, since_date=None
) -> DataFrame:
    """Full dashboard build over a data folder's delivered lines."""
    root = root or output_root(spark, "subject_dashboard")
    return build_dashboard(spark, read_activity_log(spark, folder), root, since_date)
