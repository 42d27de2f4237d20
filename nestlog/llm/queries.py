"""The text operators applied to a folder of Parquet tables.

Tables: documents (doc_id, text, source), labels (doc_id, quality, toxic),
benchmark (item_id, text), embeddings (vec_id, embedding). Each function takes
the session and the folder, and returns its operator's result for the whole
table with the digests that a report needs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nestlog.llm import (
    alignment,
    clusters,
    decontamination,
    importance,
    language_model,
    mixing,
    near_duplicates,
    neighbours,
    personal_data,
    repeated_text,
    token_files,
    toxicity,
)
from nestlog.session import output_root


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def byte_bpe(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer file in ``folder`` or $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_bpe(folder: str | None = None) -> str:
    """The sentencepiece model in ``folder`` or $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    hits = decontamination.benchmark_hits(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of each document and the one kept of it."""
    return near_duplicates.near_duplicates(_table(spark, sf_dir, "documents"))


def good_documents(labels: DataFrame) -> DataFrame:
    """The documents labelled as of good quality."""
    return labels.where("quality = 1").select("doc_id")


def good_share(labels: DataFrame) -> float:
    """The share of good documents among those with a label; all, if none has."""
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    return 1.0 if share is None else share


def quality_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The importance weight of each document and whether it is sampled. As
    many are as the labels say are good."""
    labels = _table(spark, sf_dir, "labels")
    return importance.resample(_table(spark, sf_dir, "documents"), good_documents(labels), good_share(labels))


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and report what those hold."""
    path = f"{output_root(spark, 'tokens')}/{uuid.uuid4().hex}"
    token_files.write_tokens(_table(spark, sf_dir, "documents"), path, byte_bpe())
    return token_files.read_documents(spark, path)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that the training mix takes of each document, and when."""
    return mixing.mixture(_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for each document, learnt from three quarters of the
    labelled ones; ``held_out`` marks the quarter that is never learnt from."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    known = labels.where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scores = toxicity.score(docs, toxicity.train(docs, known))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The log10 probability of each document, learnt from six sevenths of
    them; ``held_out`` marks the rest."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = language_model.perplexity(_table(spark, sf_dir, "documents").withColumn("learn", ~held_out))
    return scores.withColumn("held_out", held_out)


def repeated_text_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is repeated elsewhere, and what remains."""
    return repeated_text.remove_repeats(_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.begin)").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = _table(spark, sf_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def vector_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every vector, its distance from the centroid, and how
    tight the clusters are."""
    return clusters.cluster_vectors(_table(spark, sf_dir, "embeddings"))


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well two tokenizations of each document go together."""
    return alignment.align(_table(spark, sf_dir, "documents"), byte_bpe(), piece_bpe())


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data. The first four kinds are
    counted, and their spans have a digest of their own."""
    counted = personal_data.KINDS[:4]
    written = lambda spans: f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.begin, s.end)), ',')"
    base = f"filter(spans, s -> s.kind IN {counted})"
    return personal_data.personal_data(_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(F.expr(f"size(filter(spans, s -> s.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in counted),
        F.sha2(F.expr(written(base)), 256).alias("base_sha256"),
        F.expr(written("spans")).alias("spans"),
    )
