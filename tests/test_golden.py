"""Hand-derived answers for one invented child's log (tests/fixtures.py)."""

from __future__ import annotations

import datetime as dt

import pytest

from fixtures import GOLDEN, raw_df, raw_rows
from nestlog.operators import daily, enrich, nights
from nestlog.sources.exports import parse_lines

D = dt.date


@pytest.fixture(scope="module")
def e(spark):
    log = parse_lines(raw_df(spark, raw_rows(GOLDEN)))
    return enrich.enrich(log).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_trimming_keeps_the_middle_days(e):
    kept = sorted(r.line_no for r in e.select("line_no").collect())
    # first day (1), no start (20) and ends on the last day (17, 19) go
    assert kept == [2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 18]


def test_enriched_columns(e):
    got = {r.line_no: r for r in e.collect()}
    assert got[3].duration_us == 75 * 60_000_000
    assert got[3].mid_ts == dt.datetime(2024, 3, 2, 9, 37, 30)
    assert got[5].period == "Night" and got[5].night_day == D(2024, 3, 2)
    assert got[6].night_day == D(2024, 3, 4)
    assert got[7].period == "Day"
    assert got[9].period == "Day" and got[9].duration_us is None
    assert got[10].period == "Night" and got[10].night_day == D(2024, 3, 4)
    assert got[14].period == "Day" and got[14].night_day == D(2024, 3, 4)
    assert got[3].start_sec == 9 * 3600 and got[3].end_sec == 10 * 3600 + 15 * 60
    assert got[2].night_start_ts == dt.datetime(2024, 3, 2, 18, 0)


def test_daily_sleep_and_share(e):
    assert rows(daily.daily_sleep_hours(e), "start_date", "sleep_hours") == [
        (D(2024, 3, 2), 7.25),
        (D(2024, 3, 3), 8.0),
        (D(2024, 3, 4), 30.75),
        (D(2024, 3, 6), 0.0),
    ]
    assert rows(daily.daily_sleep_count(e), "start_date", "sleeps") == [
        (D(2024, 3, 2), 2),
        (D(2024, 3, 3), 5),
        (D(2024, 3, 4), 2),
        (D(2024, 3, 6), 1),
    ]
    share = dict(rows(daily.daily_night_share(e), "start_date", "night_share"))
    assert share[D(2024, 3, 2)] == pytest.approx(360 / 435)
    assert share[D(2024, 3, 3)] == pytest.approx(0.875)
    assert share[D(2024, 3, 4)] == 0.0
    assert share[D(2024, 3, 6)] is None


def test_feeds_and_means(e):
    assert rows(daily.daily_feed_count(e), "start_date", "feeds") == [
        (D(2024, 3, 2), 1),
        (D(2024, 3, 3), 1),
        (D(2024, 3, 7), 1),
    ]
    means = {(d, p): m for d, p, m in rows(daily.mean_sleep_by_period(e), "start_date", "period", "mean_hours")}
    assert means[(D(2024, 3, 2), "Day")] == 1.25
    assert means[(D(2024, 3, 3), "Night")] == pytest.approx(7 / 3)
    assert means[(D(2024, 3, 4), "Day")] == 15.375
    assert means[(D(2024, 3, 6), "Day")] is None


def test_headline_metrics_round_half_to_even(e):
    (m,) = daily.headline_metrics(e).collect()
    assert (m.sleep_hours_per_day, m.sleeps_per_day, m.night_sleep_pct, m.feeds_per_day) == (12, 2, 57, 1)


def test_naps_nights_and_rankings(e):
    naps = {r.start_date: r for r in nights.daytime_nap_stats(e).collect()}
    assert (naps[D(2024, 3, 2)].nap_hours, naps[D(2024, 3, 2)].hours_per_nap) == (1.3, 1.3)
    assert (naps[D(2024, 3, 4)].nap_hours, naps[D(2024, 3, 4)].naps) == (30.8, 2)
    assert naps[D(2024, 3, 4)].hours_per_nap == 15.4
    best = rows(nights.best_nights(e, 2), "rank", "night_day")
    worst = rows(nights.worst_nights(e, 2), "rank", "night_day")
    assert best == [(1, D(2024, 3, 2)), (2, D(2024, 3, 4))]
    assert worst == [(1, D(2024, 3, 3)), (2, D(2024, 3, 4))]
    stats = nights.best_days_stats(e, 10).collect()
    assert [(r.date, r.night_mean_hours) for r in stats] == [
        ("2024-03-02", 6.0),
        ("2024-03-03", 2.0),
        ("2024-03-04", 2.5),
    ]
    evening = rows(nights.nightly_mean_sleep_evening(e), "night_date", "mean_hours")
    assert evening == [(D(2024, 3, 2), 4.5), (D(2024, 3, 3), 2.0)]
