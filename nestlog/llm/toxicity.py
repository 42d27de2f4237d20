"""Toxicity scores by logistic regression, trained with FTRL-proximal.

The features of a text are its words, word pairs and pairs with one word
between them, hashed, each counted once. FTRL-proximal gives every feature its
own learning rate and leaves the weights of uninformative ones at exactly 0, so
that the model is a short list of features and weights, which is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestlog.llm import text

FEATURE_BITS = 20
SAMPLE_DOCUMENTS = 10_000


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each document, and the index of each
    document's first one (one more at the end)."""
    hashes, _, _, first = text.words(data, offsets, text.WORD_BYTES)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    found, owners = [hashes], [doc]
    for gap, salt in ((1, 1), (2, 2)):
        inside = doc[gap:] == doc[:-gap]
        pairs = text.mix(hashes[:-gap] * np.uint64(2 * salt + 1) + text.mix(hashes[gap:]))
        found.append(pairs[inside])
        owners.append(doc[gap:][inside])
    keys = np.concatenate(owners) << FEATURE_BITS
    keys |= (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    keys.sort()
    keys = keys[np.diff(keys, prepend=-1) != 0]
    return keys & ((1 << FEATURE_BITS) - 1), np.searchsorted(keys >> FEATURE_BITS, np.arange(len(offsets)))


def ftrl(
    examples: list[tuple[np.ndarray, int]], rate=0.5, beta=1.0, l1=8.0, l2=0.0, passes: int = 3
) -> np.ndarray:
    """Weights learnt from (features, label) pairs; the last one is the bias."""
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - np.where(at == size - 1, 0, l1), 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / rate + l2)

    for _ in range(passes):
        for found, label in examples:
            at = np.append(found, size - 1)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / rate * w
            n[at] += slope**2
    return weights(np.arange(size))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text.blocks(batches):
        found, first = features(data, offsets)
        sets = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(found, pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [rows.column("place"), rows.column("label"), sets], names=["place", "label", "features"]
        )


def _trained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples = [
        (found.values.to_numpy(), label)
        for rows in batches
        for found, label in zip(rows.column("features"), rows.column("label").to_pylist(), strict=True)
    ]
    if examples:
        weights = ftrl(examples)
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["feature", "weight"])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Learn from labelled documents; rows (feature, weight) with weight not 0.

    ``docs`` needs doc_id and text, ``labels`` doc_id and label (0 or 1; null
    is ignored). About ``sample`` of the labelled documents, chosen by a hash
    of their ids, are learnt from in one task; their features take some 8 KB
    each.
    """
    known = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.col("label").cast("int"), F.xxhash64("doc_id", F.lit(1)).alias("place")
    )
    share = min(1.0, sample / max(known.count(), 1))
    chosen = known.where(F.pmod("place", F.lit(1_000_000)) < share * 1_000_000)
    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .join(F.broadcast(chosen), "doc_id")
        .select("place", "label", "text")
        .mapInArrow(_examples, "place long, label int, features array<int>")
        .repartition(1)
        .sortWithinPartitions("place")
        .mapInArrow(_trained, "feature long, weight double")
    )


def _scored(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, values = model.value
        weights = np.zeros((1 << FEATURE_BITS) + 1)
        weights[at] = values
        for rows, data, offsets in text.blocks(batches):
            found, first = features(data, offsets)
            sums = np.concatenate([[0], np.cumsum(weights[found])])[first]
            score = 1 / (1 + np.exp(-np.clip(np.diff(sums) + weights[-1], -35, 35)))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.array(score)], names=["doc_id", "score"]
            )

    return run


def score(docs: DataFrame, model: DataFrame) -> DataFrame:
    """The score of every row of ``docs`` (0 to 1, higher: more likely label 1).

    Returns doc_id and score. A null or empty text gets the score of a text
    without features. An empty model scores 0.5.
    """
    learnt = model.toArrow()  # at most one row for each possible feature
    weights = (learnt["feature"].to_numpy(), learnt["weight"].to_numpy())
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _scored(docs.sparkSession.sparkContext.broadcast(weights)), "doc_id long, score double"
    )
