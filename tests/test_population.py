"""Reports without an exact SQL statement, checked against plain Python
(rolling means, nearest-rank percentiles) or against exact counts (the
approximate distinct counts stay within 5%)."""

from __future__ import annotations

import datetime as dt
import math
import os

from nestlog.plans import reports


def test_rolling_seven_days_skips_missing_dates(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    daily = {(r.subject_id, r.start_date): r.sleep_hours for r in reports.daily_sleep_hours(spark, folder).collect()}
    for r in reports.rolling_7day_sleep_hours(spark, folder).collect():
        window = [
            v for (s, d), v in daily.items()
            if s == r.subject_id and r.start_date - dt.timedelta(days=6) <= d <= r.start_date
        ]
        assert r.days == len(window)
        assert math.isclose(r.mean_sleep_hours, sum(window) / len(window), rel_tol=1e-9)


def test_approximate_active_subjects_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {r.start_date: r for r in reports.active_subjects_daily(spark, folder).collect()}
    for r in reports.approx_active_subjects_daily(spark, folder).collect():
        e = exact[r.start_date]
        assert abs(r.subjects - e.subjects) <= 0.05 * e.subjects
        assert abs(r.sleeping_subjects - e.sleeping_subjects) <= 0.05 * e.sleeping_subjects


def test_sleep_quantiles_are_nearest_rank_values(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    e = reports.enriched(spark, folder).filter("type = 'Sleep' AND duration_us IS NOT NULL")
    groups = {}
    for r in e.select("subject_id", "period", "duration_us").collect():
        groups.setdefault((r.subject_id, r.period), []).append(r.duration_us / 6e7)
    for r in reports.sleep_duration_quantiles(spark, folder).collect():
        values = sorted(groups[(r.subject_id, r.period)])
        assert r.sleeps == len(values)
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            rank = max(1, math.ceil(q * len(values)))
            assert abs(values.index(got) + 1 - rank) <= max(0.01 * len(values), 0) or got == values[rank - 1]
