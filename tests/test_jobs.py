"""Stored tables: reruns, incremental merges and dashboard refreshes give the
same tables as one full run over the same lines."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from nestlog.plans import dashboard
from nestlog.sources.exports import read_activity_log


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def split(raw):
    q = raw.select(F.percentile_approx(F.unix_micros(F.col("ingested_at").cast("timestamp")), [0.6]).alias("q")).first()["q"][0]
    cut = F.timestamp_micros(F.lit(q)).cast("timestamp_ntz")
    return raw.filter(F.col("ingested_at") <= cut), raw.filter(F.col("ingested_at") > cut)


def test_refresh_equals_full_rebuild(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    raw = read_activity_log(spark, folder)
    first, rest = split(raw)
    inc = tempfile.mkdtemp(prefix="run-dash-", dir="/tmp")
    dashboard.build_dashboard(spark, first, inc)
    touched = dashboard.refresh_dashboard(spark, rest, inc)
    assert touched.count() == rest.select("subject_id").distinct().count()
    full = tempfile.mkdtemp(prefix="run-dash-", dir="/tmp")
    dashboard.build_dashboard(spark, raw, full)
    for name in dashboard.REPORTS:
        assert same(dashboard.read_report(spark, inc, name), dashboard.read_report(spark, full, name)), name
