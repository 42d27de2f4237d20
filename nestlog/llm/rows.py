"""Keys that tell documents apart where their doc_ids don't."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlog.llm.lineage import durable

KEY = "_row_key"


def keyed(docs: DataFrame) -> DataFrame:
    """Add the column KEY, equal only for rows with the same doc_id and text.

    It is the doc_id itself unless that is null or stands for different texts.
    Those rows get a hash above 2^62, so that they come after the others.
    """
    number = F.col("doc_id").cast("long")
    content = F.xxhash64("doc_id", "text")
    hashed = content.bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    known = docs.where(number.isNotNull()).withColumn(KEY, number)
    lone = docs.where(number.isNull()).withColumn(KEY, hashed)
    texts = known.groupBy(KEY).agg(F.min(content).alias("lo"), F.max(content).alias("hi"))
    shared = durable(texts.where("lo != hi").select(KEY))
    if shared.isEmpty():
        return known.union(lone)
    return (
        known.join(shared, KEY, "left_anti")
        .select(*docs.columns, KEY)
        .union(known.join(shared, KEY, "left_semi").select(*docs.columns, hashed.alias(KEY)))
        .union(lone)
    )
