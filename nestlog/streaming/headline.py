"""Headline metrics kept current from the line stream.

The four figures of a subject depend on its first and last logged day, which any
late line can move, and on exports that a single bad line takes out again. So
nothing is trimmed or rejected when a line arrives. Each micro-batch adds up its
lines to *day totals*: one row per subject, export, start date and end date.
All rules work on whole days and whole exports, so the totals are enough to
apply them again at any time, and to take anything back:

- a moved first or last day only changes which totals count;
- a rejected export's totals are left out, those counted earlier included.

After each micro-batch the figures of the subjects it touches are computed from
their totals and replace the stored ones. Totals are laid out by a hash of the
subject, so a small micro-batch reads few of them. Every micro-batch commits one
version of the totals and then one of the figures, both numbered by its id; a
batch that runs again after a restart finds what is committed and does the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlog.operators import daily, enrich
from nestlog.sources import store

PARTS = 32
METRICS_SCHEMA = (
    "subject_id long, sleep_hours_per_day long, sleeps_per_day long, night_sleep_pct long, feeds_per_day long"
)
TOTALS_SCHEMA = (
    "subject_id long, file_id long, start_date date, end_date date, sleeps long, sleep_us long, "
    "night_us long, feeds long, part int"
)
_KEYS = ["subject_id", "file_id", "start_date", "end_date"]
_SUMS = ["sleeps", "sleep_us", "night_us", "feeds"]


def day_totals(lines: DataFrame) -> DataFrame:
    """Lines that passed the ingestion gate, added up by subject, export, start
    date and end date."""
    return (
        enrich.add_enrichment(lines)
        .groupBy(*_KEYS)
        .agg(*daily.day_measures())
        .withColumn("part", F.pmod(F.hash("subject_id"), F.lit(PARTS)))
    )


def metrics_of(totals: DataFrame) -> DataFrame:
    """The headline metrics from day totals of accepted exports."""
    # Trimming looks at the dates of both times only.
    dated = totals.withColumns({"start_ts": F.col("start_date"), "end_ts": F.col("end_date")})
    days = enrich.trim_log(dated).groupBy("subject_id", "start_date").agg(*(F.sum(c).alias(c) for c in _SUMS))
    return daily.headline_from_daily(days, ["subject_id"])


def _read(spark: SparkSession, versions: list[store.Version], part: str, schema: str) -> DataFrame:
    found = spark.createDataFrame([], schema)
    for v in versions:
        found = found.unionByName(store.read_part(spark, v, part, schema))
    return found


def _commit_totals(spark: SparkSession, root: str, batch: DataFrame, number: int, compact_every: int) -> None:
    """Store a batch's day totals and the exports it rejects. Every
    ``compact_every`` versions all totals are written together, so that reading
    never goes through more versions than that."""
    totals, kind = day_totals(batch), "delta"
    rejected = batch.where("bad").select("file_id").distinct()
    if number % compact_every == 0:
        before, kind = store.chain(spark, root), "base"
        totals = totals.unionByName(_read(spark, before, "totals", TOTALS_SCHEMA))
        totals = totals.groupBy(*_KEYS, "part").agg(*(F.sum(c).alias(c) for c in _SUMS))
        rejected = rejected.union(_read(spark, before, "rejected", "file_id long")).distinct()
    store.commit_version(
        spark,
        root,
        {"totals": totals.repartition("part"), "rejected": rejected, "touched": _touched(spark, root, batch)},
        meta={"kind": kind},
        partition_by={"totals": ["part"]},
        number=number,
    )


def _touched(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Subjects with a line in the batch, or in an export that it rejects."""
    rejected = batch.where("bad").select("file_id").distinct()
    if rejected.isEmpty():
        return batch.select("subject_id").distinct()
    stored = _read(spark, store.chain(spark, root), "totals", TOTALS_SCHEMA)
    return batch.select("subject_id").union(stored.join(rejected, "file_id").select("subject_id")).distinct()


def start_headline_metrics(
    gate_stream: DataFrame, root: str, checkpoint_dir: str, trigger_seconds: int = 10, compact_every: int = 64
):
    """Start the running report; returns the ``StreamingQuery``.

    ``gate_stream`` is the ingestion gate's output as a stream
    (``ingest.read_gated_stream``), in which every line comes once.
    """
    totals_root, table_root = f"{root}/totals", f"{root}/metrics"

    def commit(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, batch_id + 1
        done = store.latest(spark, table_root)
        if batch.isEmpty() or (done is not None and done.number >= number):
            return
        stored = store.latest(spark, totals_root)
        if stored is None or stored.number < number:
            _commit_totals(spark, totals_root, batch, number, compact_every)
        versions = store.chain(spark, totals_root)
        touched = store.read_part(spark, versions[-1], "touched", "subject_id long")
        parts = [r[0] for r in touched.select(F.pmod(F.hash("subject_id"), F.lit(PARTS))).distinct().collect()]
        totals = (
            _read(spark, versions, "totals", TOTALS_SCHEMA)
            .where(F.col("part").isin(parts))
            .join(touched, "subject_id", "left_semi")
            .join(_read(spark, versions, "rejected", "file_id long"), "file_id", "left_anti")
        )
        store.commit_delta(spark, table_root, metrics_of(totals), touched, number, ["subject_id"], compact_every)

    return (
        gate_stream.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(commit)
        .trigger(processingTime=f"{trigger_seconds} seconds")
        .start()
    )


def read_headline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The current figures, one row per subject that has any day left."""
    return store.read_current(spark, f"{root}/metrics", ["subject_id"], METRICS_SCHEMA)
