"""Sleeps beside the feed before them, on a made-up log."""

from __future__ import annotations

import datetime as dt

from fixtures import raw_df, raw_rows
from nestlog.operators import enrich, feeds
from nestlog.sources.exports import parse_lines


def test_ties_carries_and_sleeps_without_a_feed(spark):
    feed = lambda n, start, kind, amount=None: (n, "Feed", start, None, None, kind, amount)
    sleep = lambda n, start, end: (n, "Sleep", start, end, None, None, None)
    first = [
        sleep(1, "2024-03-01 09:00", "2024-03-01 10:00"),
        sleep(2, "2024-03-02 07:00", "2024-03-02 08:00"),
        feed(3, "2024-03-02 09:00", "Bottle", "90ml"),
        feed(4, "2024-03-02 09:00", "Breast"),
        sleep(5, "2024-03-02 09:00", "2024-03-02 08:30"),
        sleep(6, "2024-03-05 09:10", None),
        feed(7, "2024-03-05 09:11", "Later"),
        sleep(8, "2024-03-07 09:10", "2024-03-08 09:00"),
    ]
    second = [feed(1, "2024-03-02 09:00", "Other file")]
    rows = raw_rows(first, file_id=5) + raw_rows(second, file_id=6) + raw_rows(first[1:3], file_id=7, subject_id=2)
    e = enrich.enrich(parse_lines(raw_df(spark, rows)))
    found = {(r.file_id, r.line_no): tuple(r)[3:] for r in feeds.last_feed_before_sleep(e).collect()}
    nine = dt.datetime(2024, 3, 2, 9)
    assert found == {
        (5, 2): ("Day", 1.0, None, None, None, None),
        (5, 5): ("Day", -0.5, nine, 0.0, "Bottle", "90ml"),
        (5, 6): ("Day", None, nine, 3 * 1440 + 10.0, "Bottle", "90ml"),
    }


def test_no_window_gathers_the_lines_of_a_subject(spark):
    e = enrich.enrich(parse_lines(raw_df(spark, raw_rows([]))))
    plan = feeds.last_feed_before_sleep(e)._jdf.queryExecution().optimizedPlan().toString()
    carried = [line for line in plan.split("\n") if "Window [last(feed" in line]
    assert len(carried) == 2 and sum("start_date" in line.split("], [")[1] for line in carried) >= 1
