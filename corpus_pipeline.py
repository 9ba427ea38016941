"""The corpus pipeline: from raw documents to token ids fit for training.

Toxic documents and those without a clear language go, one document of each group of
near-duplicates stays, documents that hold benchmark passages go, and the rest is encoded.
Each stage works on the table that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import decontamination, languages, piece_encoding, pieces, simhash, toxicity
from tessera.session import read_table, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold, learnt from the labels of those at hand."""
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_unclear_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mostly written in one known language."""
    return languages.with_clear_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each near-duplicate group."""
    return simhash.first_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return piece_encoding.encode_documents(docs, pieces.load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unclear_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each result written to shared storage and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
