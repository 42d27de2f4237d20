"""Streaming ingestion on invented lines delivered in three files: a
redelivery, a bad line that arrives after its export's good lines, and a stop
and restart in between."""

from __future__ import annotations

import datetime as dt
import tempfile

import pandas as pd
from fixtures import raw_df, raw_rows
from nestlog.operators import daily, enrich
from nestlog.sources.exports import parse_lines
from nestlog.streaming import headline, ingest

T0 = dt.datetime(2024, 3, 5, 8, 0)


def sleep(n, start, end):
    return (n, "Sleep", start, end, None, None, None)


def deliveries():
    a = [sleep(1, "2024-03-02 20:00", "2024-03-03 06:00"), sleep(2, "2024-03-03 13:00", "2024-03-03 14:00")]
    b_good = [sleep(1, "2024-03-02 21:00", "2024-03-03 05:00")]
    b_bad = [sleep(2, "2024-03-03 25:00", None)]
    return [
        raw_rows(a, file_id=1, subject_id=1, arrival=T0) + raw_rows(b_good, file_id=2, subject_id=2, arrival=T0),
        raw_rows(b_bad, file_id=2, subject_id=2, arrival=T0 + dt.timedelta(seconds=30))
        + raw_rows([sleep(3, "2024-03-03 14:10", "2024-03-03 15:00")], file_id=1, subject_id=1, arrival=T0 + dt.timedelta(seconds=40)),
        raw_rows(a, file_id=1, subject_id=1, arrival=T0 + dt.timedelta(days=3)),
    ]


def test_gate_keeps_no_more_state_partitions_than_cores(spark):
    scratch = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    raw_df(spark, deliveries()[0]).write.parquet(f"{scratch}/src/piece=0")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 50)
    try:
        q = ingest.start_ingest(ingest.read_raw_stream(spark, f"{scratch}/src"), f"{scratch}/out", f"{scratch}/ckpt", 1)
        q.processAllAvailable()
        state = next(p for p in q.recentProgress if p.numInputRows).stateOperators[0]
        q.stop()
        assert state.numShufflePartitions == spark.sparkContext.defaultParallelism
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


class Stored:
    """State of one group between calls of the gate."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_gate_takes_several_exports_in_one_call():
    lines = lambda *numbers: pd.DataFrame(
        [{**dict.fromkeys(ingest._GATE_IN), "file_id": f, "line_no": n, "subject_id": 1, "ingested_us": at, "bad": False}
         for f, n, at in numbers]
    )
    gate, state = ingest._make_gate(), Stored()
    let_through = lambda batch: [
        (r.file_id, r.line_no, r.ingested_us) for found in gate((0,), iter([batch]), state) for r in found.itertuples()
    ]
    assert let_through(lines((7, 1, 5), (2**62 + 1, 1, 6), (7, 2, 5), (7, 1, 4))) == [(7, 1, 4), (7, 2, 5), (2**62 + 1, 1, 6)]
    assert let_through(lines((2**62 + 1, 2, 8), (7, 2, 8), (2**62 + 1, 1, 8), (7, 3, 8))) == [(7, 3, 8), (2**62 + 1, 2, 8)]
    assert let_through(lines((7, 3, 9), (2**62 + 1, 2, 9))) == []


def test_headline_metrics_follow_the_stream_across_restarts(spark):
    """After each delivery the table equals the batch report over all lines so
    far: a late line moves the first day, and a bad one takes its export out."""
    days = lambda first, last: [
        sleep(i, f"2024-03-{d:02d} {h}:00", f"2024-03-{d:02d} {h + 1 + d % 3}:00")
        for i, (d, h) in enumerate([(d, h) for d in range(first, last) for h in (1, 9, 19)], start=1)
    ]
    at = lambda hours: T0 + dt.timedelta(hours=hours)
    parts = [
        raw_rows(days(5, 9), 1, 1, at(0)) + raw_rows(days(5, 9), 2, 2, at(0)),
        raw_rows(days(9, 12), 3, 1, at(1)) + raw_rows(days(5, 9), 1, 1, at(1)),
        raw_rows([sleep(1, "2024-02-20 10:00", "2024-02-20 12:00")], 4, 1, at(2)),
        raw_rows([sleep(99, "noon", None)], 3, 1, at(3)),
        raw_rows([sleep(99, "noon", None)], 2, 2, at(4)),
    ]
    scratch = tempfile.mkdtemp(prefix="run-stream-", dir="/tmp")
    src, out, root = f"{scratch}/src", f"{scratch}/out", f"{scratch}/headline"
    for i in range(len(parts)):
        raw_df(spark, parts[i]).coalesce(1).write.parquet(f"{src}/piece={i}")
        gate = ingest.start_ingest(ingest.read_raw_stream(spark, src), out, f"{scratch}/gate", 1)
        gate.processAllAvailable()
        gate.stop()
        q = headline.start_headline_metrics(
            ingest.read_gated_stream(spark, out), root, f"{scratch}/metrics", 1, compact_every=2
        )
        q.processAllAvailable()
        q.stop()
        lines = parse_lines(raw_df(spark, [r for p in parts[: i + 1] for r in p]))
        want = sorted(map(tuple, daily.headline_metrics(enrich.enrich(lines)).collect()))
        assert sorted(map(tuple, headline.read_headline_metrics(spark, root).collect())) == want, i
    assert [r[0] for r in want] == [1]
