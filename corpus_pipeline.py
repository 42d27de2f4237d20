"""From raw documents to token files, in five stages.

Each stage takes the session, the documents that the stage before it left, and
the folder of tables. Its result is written as Parquet and read again by the
next one. All but the last return documents with their original columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from nestlog.llm import decontamination, importance, mixing, near_duplicates, queries, token_files
from nestlog.session import output_root


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents unlike those labelled as good. Rows without a doc_id stay,
    and different texts with one doc_id are judged by themselves."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return importance.selected(docs, queries.good_documents(labels), queries.good_share(labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages. Rows without a doc_id
    stay, and different texts with one doc_id are judged by themselves."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weights, repeated or cut where the mix says so."""
    return mixing.mixed(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return what they hold for each document."""
    path = f"{output_root(spark, 'tokens')}/{uuid.uuid4().hex}"
    token_files.write_tokens(docs, path, queries.byte_bpe())
    return token_files.read_documents(spark, path)


STAGES = [
    ("quality classifier", select_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{output_root(spark, 'corpus')}/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
