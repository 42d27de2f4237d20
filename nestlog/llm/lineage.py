"""Cutting the lineage of a DataFrame in a folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nestlog.session import output_root

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def durable(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and keep it in the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs only the tasks
    it was running. Spark removes the files once nothing refers to them, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set. The shuffle
    files that led to the rows are removed at once, as nothing reads them again.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = output_root(df.sparkSession, "checkpoints")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(folder)
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, None)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        # A plan of its own, so that no shuffle of ``df`` itself is removed.
        return df.select("*").checkpoint()
    finally:
        if before is None:
            conf.unset(_FREE_SHUFFLES)
        else:
            conf.set(_FREE_SHUFFLES, before)
