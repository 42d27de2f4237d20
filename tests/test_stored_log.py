"""Reports on a stored enriched log, start dates and the choice of night label."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from fixtures import GOLDEN, raw_df, raw_rows
from nestlog.operators import enrich, nights
from nestlog.sources.exports import parse_lines


def test_night_label_can_be_the_evening(spark):
    log = parse_lines(raw_df(spark, raw_rows(GOLDEN)))
    coded, evening = (
        {r.line_no: r.night_day.day for r in enrich.enrich(log, night_rule=rule).collect()}
        for rule in ("forward", "evening")
    )
    # Sleeps from 19:00 on 2 March, from 2:00 on 3 March, and an open one at 21:00.
    assert [coded[n] for n in (5, 6, 9)] == [2, 4, 3]
    assert [evening[n] for n in (5, 6, 9)] == [2, 2, 3]
    e = enrich.enrich(log, night_rule="evening")
    # Both end with the mean in hours.
    want = {(r[1], r[-1]) for r in nights.nightly_mean_sleep_evening(e).collect()}
    assert {(r[1], r[-1]) for r in nights.nightly_mean_sleep(e).collect()} == want
    with pytest.raises(ValueError):
        enrich.enrich(log, night_rule="morning")
