"""Small invented logs that pin the awkward rules: trimming order, subjects,
ties, joins that drop rows, bad input and wall-clock time."""

from __future__ import annotations

import datetime as dt

import pytest

from fixtures import raw_df, raw_rows
from nestlog.operators import daily, enrich, nights, quality
from nestlog.sources.exports import export_flags, parse_lines, validate_exports

D = dt.date


def enriched(spark, lines, **kw):
    return enrich.enrich(parse_lines(raw_df(spark, raw_rows(lines, **kw))))


def sleep(n, start, end):
    return (n, "Sleep", start, end, None, None, None)


def test_all_on_one_date_gives_empty_reports_and_null_whole_log_metrics(spark):
    lines = [sleep(1, "2024-03-02 09:00", "2024-03-02 10:00"), sleep(2, "2024-03-02 13:00", "2024-03-02 14:00")]
    e = enriched(spark, lines)
    assert e.count() == 0
    assert daily.headline_metrics(e).count() == 0
    (m,) = daily.headline_metrics(e, keys=()).collect()
    assert m.sleep_hours_per_day is None and m.feeds_per_day is None


def test_last_day_uses_rows_kept_by_first_cut(spark):
    # the first-day row ends latest, but the second cut only looks at rows
    # that survived the first one
    lines = [
        sleep(1, "2024-03-01 09:00", "2024-03-09 10:00"),
        sleep(2, "2024-03-02 09:00", "2024-03-02 10:00"),
        sleep(3, "2024-03-03 09:00", "2024-03-03 10:00"),
        sleep(4, "2024-03-04 09:00", "2024-03-04 10:00"),
    ]
    assert sorted(r.line_no for r in enriched(spark, lines).collect()) == [2, 3]


def test_feed_only_first_day_still_trims_that_day(spark):
    lines = [
        (1, "Feed", "2024-03-01 09:00", None, None, None, None),
        sleep(2, "2024-03-02 09:00", "2024-03-02 10:00"),
        sleep(3, "2024-03-03 09:00", "2024-03-03 10:00"),
        sleep(4, "2024-03-04 09:00", "2024-03-04 10:00"),
    ]
    assert sorted(r.line_no for r in enriched(spark, lines).collect()) == [2, 3]


def test_subjects_are_trimmed_and_ranked_alone(spark):
    a = raw_rows([sleep(1, "2024-03-01 20:00", "2024-03-02 06:00"), sleep(2, "2024-03-02 20:00", "2024-03-03 06:00"),
                  sleep(3, "2024-03-03 20:00", "2024-03-04 06:00")], file_id=1, subject_id=1)
    b = raw_rows([sleep(1, "2024-05-01 20:00", "2024-05-02 06:00"), sleep(2, "2024-05-02 21:00", "2024-05-03 06:00"),
                  sleep(3, "2024-05-03 20:00", "2024-05-04 06:00")], file_id=2, subject_id=2)
    both = enrich.enrich(parse_lines(raw_df(spark, a + b)))
    alone = enrich.enrich(parse_lines(raw_df(spark, a))).unionByName(enrich.enrich(parse_lines(raw_df(spark, b))))
    assert both.exceptAll(alone).count() == 0 and alone.exceptAll(both).count() == 0
    ranked = nights.best_nights(both, 1).collect()
    assert sorted((r.subject_id, r.night_day) for r in ranked) == [(1, D(2024, 3, 2)), (2, D(2024, 5, 2))]


def test_ties_at_rank_k_go_to_the_earlier_night(spark):
    rows = [sleep(1, "2024-03-01 20:00", "2024-03-02 04:00")]
    for i in range(12):
        day = dt.date(2024, 3, 2) + dt.timedelta(days=i)
        hours = 5 if i in (3, 7) else 6 + (i % 3)
        end = dt.datetime.combine(day, dt.time(20)) + dt.timedelta(hours=hours)
        rows.append(sleep(i + 2, f"{day} 20:00", end.strftime("%Y-%m-%d %H:%M")))
    rows.append(sleep(99, "2024-03-20 20:00", "2024-03-21 04:00"))
    worst = nights.worst_nights(enriched(spark, rows), 1).collect()
    assert [r.night_day for r in worst] == [D(2024, 3, 5)]


def test_ranked_night_without_naps_is_dropped(spark):
    lines = [
        sleep(1, "2024-03-01 20:00", "2024-03-02 04:00"),
        sleep(2, "2024-03-02 20:00", "2024-03-03 04:00"),
        sleep(3, "2024-03-03 12:00", "2024-03-03 13:00"),
        sleep(4, "2024-03-03 20:00", "2024-03-04 05:00"),
        sleep(5, "2024-03-05 20:00", "2024-03-06 04:00"),
    ]
    e = enriched(spark, lines)
    assert nights.best_nights(e, 10).count() == 2
    assert [r.date for r in nights.best_days_stats(e, 10).collect()] == ["2024-03-03"]


@pytest.mark.parametrize(
    "bad", ["junk", "2024-02-30 09:00", "2024-03-02 09:05:10", "13/03/2024 07:15", "2024-03-02 24:00"]
)
def test_unreadable_time_rejects_the_whole_export(spark, bad):
    good = raw_rows([sleep(1, "2024-3-2 9:05", "2024-03-02 10:00")], file_id=1)
    rejected = raw_rows([sleep(1, "2024-03-02 09:00", None), sleep(2, bad, None)], file_id=2)
    raw = raw_df(spark, good + rejected)
    p = parse_lines(raw)
    assert [(r.file_id, r.start_ts) for r in p.collect()] == [(1, dt.datetime(2024, 3, 2, 9, 5))]
    manifest = spark.createDataFrame([(2, 1, "x.csv", dt.datetime(2024, 3, 3), 3, "1")],
                                     "file_id long, subject_id long, file_name string, uploaded_at timestamp_ntz, row_count int, app_version string")
    report = {r.file_id: r for r in validate_exports(raw, manifest).collect()}
    assert (report[2].bad_lines, report[2].accepted, report[2].short) == (1, False, True)
    assert (report[1].has_manifest, report[1].accepted, report[1].claimed_rows) == (False, True, None)


def test_redelivery_counts_once_with_earliest_arrival(spark):
    first = raw_rows([sleep(1, "2024-03-02 09:00", None)], arrival=dt.datetime(2024, 3, 3, 8, 0))
    again = raw_rows([sleep(1, "2024-03-02 09:00", None)], arrival=dt.datetime(2024, 3, 9, 8, 0))
    (line,) = parse_lines(raw_df(spark, again + first)).collect()
    assert line.ingested_at == dt.datetime(2024, 3, 3, 8, 0)


def test_wall_clock_ignores_daylight_saving(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        lines = [sleep(1, "2024-03-09 09:00", None), sleep(2, "2024-03-10 01:00", "2024-03-10 04:00"),
                 sleep(3, "2024-03-10 02:30", "2024-03-10 03:10"), sleep(4, "2024-03-11 09:00", "2024-03-12 10:00")]
        got = {r.line_no: r.duration_us for r in enriched(spark, lines).collect()}
        assert got[2] == 180 * 60_000_000 and got[3] == 40 * 60_000_000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_correlation_is_null_without_spread(spark):
    days = range(1, 9)
    lines = [sleep(d, f"2024-03-{d:02} 13:00", f"2024-03-{d:02} 14:00") for d in days]
    lines += [sleep(10 + d, f"2024-03-{d:02} 20:00", f"2024-03-{d + 1:02} 0{d % 3 + 3}:00") for d in days]
    (row,) = nights.nap_night_correlation(enriched(spark, lines)).collect()
    assert row.pairs >= 3 and row.r is None


def test_label_variants_skip_unknown_labels(spark):
    start = "2024-03-02 09:00"
    labels = ["Bath", "Sleep\t", " feed", "Sleep"]
    lines = [(n, label, start, None, None, None, None) for n, label in enumerate(labels, 1)]
    found = quality.type_label_variants(parse_lines(raw_df(spark, raw_rows(lines)))).collect()
    assert {(r.type, r.canonical) for r in found} == {("Sleep\t", "Sleep"), (" feed", "Feed")}


def test_a_time_followed_by_a_line_break_is_unreadable(spark):
    lines = [sleep(1, "2024-03-02 09:05\n", None)]
    assert parse_lines(raw_df(spark, raw_rows(lines))).count() == 0


def test_redelivered_and_unreadable_exports_are_found_by_block_of_lines(spark):
    line = lambda n, start="2024-03-02 08:00": (n, "Feed", start, None, None, None, None)
    at = dt.datetime(2024, 3, 5, 8)
    numbers = {1: [0, 1, 63, 64, 65, 128], 2: [7, 71, 7], 3: [-1, 63, -65], 4: [-1, -1], 5: [500]}
    rows = [r for f, found in numbers.items() for r in raw_rows([line(n) for n in found], f, 1, at)]
    # An unreadable time made up for the test.
    rows += raw_rows([line(1, "noon"), line(2), line(2)], 6, 1, at)
    flags = export_flags(raw_df(spark, rows))
    found = {r.file_id: (r.bad, r.redelivered) for r in flags.collect()}
    assert found == {
        1: (False, False), 2: (False, True), 3: (False, False), 4: (False, True), 5: (False, False), 6: (True, True)
    }
