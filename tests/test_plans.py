"""Plan checks: reports stay in the JVM, read only the columns they need,
and the whole-log metrics equal the per-subject metrics of a single log."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from nestlog.operators import daily, enrich
from nestlog.plans import reports
from nestlog.sources import exports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["daily_sleep_hours", "headline_metrics", "best_days_stats", "merged_sleep_episodes", "growth_step_series"],
)
def test_reports_run_without_python_and_skip_notes(spark, data_root, name):
    df = getattr(reports, name)(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    scans = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scans and not any("notes" in line for line in scans)


def test_rejecting_exports_moves_no_lines(spark, data_root):
    """Lines are exchanged for the trimming bounds and for the report only, and
    their times are not taken apart by a regular expression for each field."""
    text = plan_text(reports.daily_sleep_hours(spark, os.path.join(data_root, "sf0.001")))
    assert text.count("REPARTITION_BY_COL") == 2
    assert "split(" not in text


def test_unreadable_lines_are_sought_in_rejected_exports(spark, data_root):
    """Lines of other exports are left out before the exchange."""
    raw = exports.read_activity_log(spark, os.path.join(data_root, "sf0.001"))
    _, exchange, below = plan_text(exports.bad_lines(raw)).partition("REPARTITION_BY_COL")
    assert exchange and "LeftSemi" in below


def test_trimming_and_rejection_exchange_no_lines(spark, data_root):
    """However large the log is, lines meet the lists of exports and the bounds of
    each subject where they are read."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        text = plan_text(reports.enriched(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


@pytest.mark.parametrize("name", ["nightly_mean_sleep", "overlapping_sleeps", "feed_intervals"])
def test_filters_parse_no_times(spark, data_root, name):
    """A filter on a time reads the parsed column, wherever Spark moves it."""
    text = plan_text(getattr(reports, name)(spark, os.path.join(data_root, "sf0.001")))
    filters = [line for line in text.splitlines() if "Filter " in line]
    assert filters and not any("try_cast" in line for line in filters)


def test_hours_asleep_take_no_times_apart(spark, data_root):
    """Above the generator, which gives a row for each hour, are only numbers."""
    text = plan_text(reports.sleep_minutes_by_hour(spark, os.path.join(data_root, "sf0.001")))
    above, generator, _ = text.partition("Generate explode")
    assert generator and "secondwithfraction" not in above


def test_whole_log_metrics_equal_a_single_subject(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    whole = reports.whole_log_headline_metrics(spark, folder).collect()
    one = reports.parsed(spark, folder, keep_notes=False).withColumn("subject_id", F.lit(0).cast("long"))
    per = daily.headline_metrics(enrich.enrich(one)).drop("subject_id").collect()
    assert whole == per
