"""Quality selection by importance resampling.

Two generative models of hashed word n-grams are counted, one over documents of
known good quality (the target) and one over all documents (the raw text). The
weight of a document is how much likelier it is under the target, brought to a
length of 100 n-grams so that long documents aren't judged by their languages or
subjects alone. The selection samples a given number of documents by weight,
without replacement: each gets the logarithm of its weight plus Gumbel noise as
its key, and the largest keys are taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlog.llm import text
from nestlog.llm.lineage import durable
from nestlog.llm.rows import KEY, keyed

BUCKET_BITS = 14
# So many occurrences of each bucket are taken to be as frequent in both models.
PRIOR = 10.0
NORMAL_LENGTH = 100
# The target model is learnt from so many documents at most.
TARGET_DOCUMENTS = 20_000
_REPEATED = np.uint64(0x5245504541544544)

# Runs of word characters and runs of punctuation are words of their own.
_KINDS = np.where(text.WORD_BYTES, 1, np.where(text.NOT_SPACE, 2, 0)).astype(np.uint8)
_KINDS[ord("_")] = 1


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the document of each.

    A word that follows itself counts as the pair "repeated", whatever it is.
    """
    hashes, _, _, first = text.words(data, offsets, _KINDS)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    same = doc[1:] == doc[:-1]
    pairs = np.where(hashes[1:] == hashes[:-1], _REPEATED, text.window_hashes(hashes, 2))[same]
    buckets = np.concatenate([hashes, text.mix(pairs)]) >> np.uint64(64 - BUCKET_BITS)
    return buckets.astype(np.int64), np.concatenate([doc, doc[1:][same]])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task, how often each bucket occurs in all and in target documents."""
    totals = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for rows, data, offsets in text.blocks(batches):
        buckets, doc = features(data, offsets)
        target = rows.column("target").to_numpy(zero_copy_only=False).astype(bool)
        for total, chosen in zip(totals, (buckets, buckets[target[doc]]), strict=True):
            total += np.bincount(chosen, minlength=1 << BUCKET_BITS)
    used = np.flatnonzero(totals[0])
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(totals[0, used]), pa.array(totals[1, used])], names=["bucket", "raw", "target"]
    )


def _weighed(ratios):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_ratio = ratios.value
        for rows, data, offsets in text.blocks(batches):
            buckets, doc = features(data, offsets)
            n = len(offsets) - 1
            length = np.bincount(doc, minlength=n)
            weight = np.bincount(doc, weights=log_ratio[buckets], minlength=n) * NORMAL_LENGTH / np.maximum(length, 1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.array(length), pa.array(weight)],
                names=["doc_id", "n_features", "log_weight"],
            )

    return run


def importance_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    """The log importance weight of every document: doc_id, n_features,
    log_weight.

    ``docs`` needs doc_id and text; ``target`` lists in doc_id which of them
    are of the target. The raw model counts all documents, the target model
    at most 20,000 of those listed, drawn by a hash of their doc_id; so few ids
    go to every task, and no text is shuffled. Null and empty texts have no
    features and the weight 1 (log 0). Without a target document all weights
    are 1. Repeated rows count each time; very long texts count whole.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    drawn = target.select(F.col("doc_id").cast("long")).distinct().orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = drawn.limit(TARGET_DOCUMENTS).withColumn("target", F.lit(True))
    marked = texts.join(F.broadcast(drawn), "doc_id", "left").withColumn("target", F.coalesce("target", F.lit(False)))
    counted = (
        marked.mapInArrow(_counts, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toArrow()  # one row for each bucket at most
    )
    raw, wanted = np.zeros((2, 1 << BUCKET_BITS))
    raw[counted["bucket"].to_numpy()] = counted["raw"].to_numpy()
    wanted[counted["bucket"].to_numpy()] = counted["target"].to_numpy()
    expected = raw * wanted.sum() / max(raw.sum(), 1)
    ratios = np.log((wanted + PRIOR) / (expected + PRIOR))
    return texts.mapInArrow(
        _weighed(docs.sparkSession.sparkContext.broadcast(ratios)), "doc_id long, n_features long, log_weight double"
    )


def _kth_largest(values: DataFrame, k: int, bins: int = 1024, few: int = 10_000) -> float:
    """The k-th largest of column ``key``, by ever finer histograms.

    Only counts of at most ``bins`` ranges, and in the end at most ``few``
    values, leave the executors.
    """
    low, high = values.agg(F.min("key"), F.max("key")).first()
    while low < high:
        step = (high - low) / bins
        inside = values.where(F.col("key").between(low, high))
        place = F.least(F.floor((F.col("key") - low) / step), F.lit(bins - 1))
        ranges = inside.groupBy(place.alias("place")).agg(F.count("*").alias("n"), F.min("key"), F.max("key"))
        for _, n, low_here, high_here in sorted(ranges.collect(), reverse=True):
            if n >= k:
                break
            k -= n
        low, high = low_here, high_here
        if n <= few:
            found = values.where(F.col("key").between(low, high)).select("key").toArrow()["key"].to_numpy()
            return float(np.sort(found)[-k])
    return low


def sampled(weighed: DataFrame, k: int, seed: int = 5) -> DataFrame:
    """Draw ``k`` rows without replacement, in proportion to their weights: adds
    key (log_weight plus Gumbel noise) and selected.

    The noise depends on doc_id and ``seed`` alone, so reruns agree, and rows
    with equal doc_id and weight are selected together.
    """
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / (1 << 52)
    weighed = durable(weighed.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))))
    least = _kth_largest(weighed, k) if k else float("inf")
    return weighed.withColumn("selected", F.col("key") >= least)


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 5) -> DataFrame:
    """Sample ``share`` of the documents by importance: the columns of
    ``importance_weights`` and ``sampled``."""
    return sampled(importance_weights(docs, target), round(share * docs.count()), seed)


def selected(docs: DataFrame, target: DataFrame, share: float) -> DataFrame:
    """The sampled documents, with all their columns.

    Different texts with one doc_id are judged by themselves, and none of them
    counts as of the target. Rows without a doc_id are kept.
    """
    known = keyed(docs.where("doc_id IS NOT NULL"))
    found = resample(known.select(F.col(KEY).alias("doc_id"), "text"), target, share)
    rejected = found.where("NOT selected").select(F.col("doc_id").alias(KEY)).distinct()
    left = known.join(rejected, KEY, "left_anti").select(docs.columns)
    return left.union(docs.where("doc_id IS NULL"))
