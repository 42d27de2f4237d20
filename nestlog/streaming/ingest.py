"""Continuous ingestion of delivered export lines.

Lines arrive as a stream of ``activity_log`` rows. The stream is cut into
micro-batches by Structured Streaming; a stateful gate
(``applyInPandasWithState``) lets each (file_id, line_no) through once, at
its first arrival, so a redelivered export adds nothing. Its state is the
set of line numbers already seen, kept as ranges ("1-412"), a few bytes per
export. Exports go through it in groups by a hash of their id, since a call for
each export would cost more than its lines. Times are parsed by Spark expressions before the gate, so the Python
code only de-duplicates.

The gate writes every first arrival, with a ``bad`` flag for unreadable
times, to a Parquet file sink; the sink's commit log and the query
checkpoint make each line appear exactly once across stops and restarts, and
an empty micro-batch writes nothing. An export is rejected as a whole when
any of its lines is bad, whenever that line arrives, so the verdict is
applied when the table is read: the parsed log is the gate's output minus
every export with a bad line, and the rejected-export side table lists those
exports with their first bad line.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from nestlog.functions.time import parse_wallclock, wall_micros
from nestlog.sources.exports import PARSED_COLUMNS, RAW_SCHEMA


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


# Columns carried through the gate; times as wall-clock microseconds.
_TEXT = ["type", "start_condition", "start_location", "end_condition", "notes", "start_raw", "end_raw"]
_GATE_IN = ["file_id", "line_no", "subject_id", "start_us", "end_us", "ingested_us", "bad", *_TEXT]

GATE_SCHEMA = (
    "file_id long, line_no int, subject_id long, start_us long, end_us long, ingested_us long, "
    "bad boolean, type string, start_condition string, start_location string, "
    "end_condition string, notes string, start_raw string, end_raw string"
)
_STATE_SCHEMA = "seen string"

# Groups of exports that share one state; a checkpoint is bound to their number.
# Each call of the gate costs some ten milliseconds, however few lines it gets.
GROUPS = 128

_PARTITIONS = "spark.sql.shuffle.partitions"


def _to_us(ts):
    return wall_micros(ts)


def _from_us(us):
    return F.timestamp_add("MICROSECOND", us, _epoch())


def read_raw_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw lines as a stream from a folder of Parquet files (new files placed
    directly in it, or in ``name=value`` sub-folders)."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _prepare(raw: DataFrame) -> DataFrame:
    start, end = F.col("start_ts"), F.col("end_ts")
    # Parsed in a step of their own, as several columns use them.
    parsed = raw.select(
        "*", parse_wallclock(F.col("start_raw")).alias("start_ts"), parse_wallclock(F.col("end_raw")).alias("end_ts")
    )
    bad = (F.col("start_raw").isNotNull() & start.isNull()) | (F.col("end_raw").isNotNull() & end.isNull())
    return parsed.select(
        "file_id",
        "line_no",
        "subject_id",
        _to_us(start).alias("start_us"),
        _to_us(end).alias("end_us"),
        _to_us(F.col("ingested_at")).alias("ingested_us"),
        bad.alias("bad"),
        *_TEXT,
    )


def _make_gate():
    """The gate function. Everything it uses is defined inside, so Spark
    ships it to the Python workers whole, without importing this package
    there."""
    columns = list(_GATE_IN)
    long_columns = ["file_id", "subject_id", "start_us", "end_us", "ingested_us"]

    def parse(ranges):
        seen = set()
        for part in (ranges or "").split(","):
            if part:
                lo, _, hi = part.partition("-")
                seen.update(range(int(lo), int(hi or lo) + 1))
        return seen

    def render(seen):
        parts, run = [], None
        for n in sorted(seen):
            if run and n == run[1] + 1:
                run[1] = n
            else:
                if run:
                    parts.append(f"{run[0]}-{run[1]}" if run[1] > run[0] else str(run[0]))
                run = [n, n]
        if run:
            parts.append(f"{run[0]}-{run[1]}" if run[1] > run[0] else str(run[0]))
        return ",".join(parts)

    def gate(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(list(batches), ignore_index=True)[columns]
        exports = json.loads(state.get[0]) if state.exists else {}
        new = new.sort_values(["ingested_us", "line_no"], kind="stable")
        new = new.drop_duplicates(["file_id", "line_no"]).sort_values("file_id", kind="stable")
        files, starts = np.unique(new["file_id"].to_numpy(), return_index=True)
        fresh = np.ones(len(new), dtype=bool)
        numbers = np.split(new["line_no"].to_numpy(), starts[1:])
        for file_id, start, arrived in zip(files.tolist(), starts.tolist(), numbers):
            arrived = arrived.tolist()
            seen = parse(exports.get(str(file_id)))
            if seen:
                fresh[start : start + len(arrived)] = [n not in seen for n in arrived]
            seen.update(arrived)
            exports[str(file_id)] = render(seen)
        if fresh.any():
            state.update((json.dumps(exports),))
            found = new[fresh].copy()
            for c in long_columns:
                found[c] = found[c].astype("Int64")
            found["line_no"] = found["line_no"].astype("Int32")
            found["bad"] = found["bad"].astype(bool)
            yield found

    return gate


def gated_lines(raw: DataFrame) -> DataFrame:
    """The gate over a raw-line stream: each (file_id, line_no) once, at its
    first arrival, with its ``bad`` flag."""
    grouped = _prepare(raw).withColumn("exports", F.pmod(F.xxhash64("file_id"), F.lit(GROUPS)))
    return grouped.groupBy("exports").applyInPandasWithState(
        _make_gate(),
        outputStructType=GATE_SCHEMA,
        stateStructType=_STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def start_ingest(raw: DataFrame, out_dir: str, checkpoint_dir: str, trigger_seconds: int = 10):
    """Start the ingestion query; returns the running ``StreamingQuery``.

    Every micro-batch opens and commits the state of every partition, however
    few lines it brings, so a new checkpoint gets no more partitions than the
    session has cores. A restart keeps the number its checkpoint began with.
    """
    spark = raw.sparkSession
    partitions = spark.conf.get(_PARTITIONS)
    writer = (
        _typed(gated_lines(raw))
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(processingTime=f"{trigger_seconds} seconds")
    )
    # The query copies the session's settings when it starts.
    spark.conf.set(_PARTITIONS, min(int(partitions), spark.sparkContext.defaultParallelism))
    try:
        return writer.start(out_dir)
    finally:
        spark.conf.set(_PARTITIONS, partitions)


def _typed(gated: DataFrame) -> DataFrame:
    return gated.select(
        "file_id",
        "line_no",
        "subject_id",
        "type",
        _from_us(F.col("start_us")).alias("start_ts"),
        _from_us(F.col("end_us")).alias("end_ts"),
        "start_condition",
        "start_location",
        "end_condition",
        "notes",
        _from_us(F.col("ingested_us")).alias("ingested_at"),
        "bad",
        "start_raw",
        "end_raw",
    )


TYPED_SCHEMA = (
    "file_id long, line_no int, subject_id long, type string, start_ts timestamp_ntz, "
    "end_ts timestamp_ntz, start_condition string, start_location string, end_condition string, "
    "notes string, ingested_at timestamp_ntz, bad boolean, start_raw string, "
    "end_raw string"
)


def read_gated(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything the gate has committed."""
    return spark.read.schema(TYPED_SCHEMA).parquet(out_dir)


def read_gated_stream(spark: SparkSession, out_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The gate's committed output as a stream, for downstream reports."""
    reader = spark.readStream.schema(TYPED_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(out_dir)


def bad_files(gated: DataFrame) -> DataFrame:
    """Exports with at least one unreadable time among the lines seen."""
    return gated.filter(F.col("bad")).select("file_id").distinct()


def accepted_lines(gated: DataFrame) -> DataFrame:
    """Gate output minus every export with a bad line."""
    return gated.join(bad_files(gated), "file_id", "left_anti")


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The parsed log the stream has built so far."""
    return accepted_lines(read_gated(spark, out_dir)).select(*PARSED_COLUMNS)


def read_stream_rejected(spark: SparkSession, out_dir: str) -> DataFrame:
    """Side table: rejected exports with their first bad line and its text."""
    bad = read_gated(spark, out_dir).filter(F.col("bad"))
    return bad.groupBy("file_id").agg(
        F.min(F.struct("line_no", "subject_id", "start_raw", "end_raw")).alias("f"),
        F.count(F.lit(1)).alias("bad_lines"),
    ).select(
        "file_id",
        F.col("f.subject_id").alias("subject_id"),
        "bad_lines",
        F.col("f.line_no").alias("first_bad_line"),
        F.col("f.start_raw").alias("bad_start_raw"),
        F.col("f.end_raw").alias("bad_end_raw"),
    )
