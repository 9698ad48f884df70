"""Raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)``. Its result is written as Parquet and read
again as the next stage's ``docs``, so a lost executor never repeats an earlier stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revscope.llm import contamination, exact_dedup, queries, shingle_join, toxicity
from revscope.llm.storage import store


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that a model of ``labels`` finds toxic."""
    return toxicity.drop_toxic(docs, queries.fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return shingle_join.drop_similar(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that hold texts of ``benchmark``."""
    return contamination.drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of power-of-two length."""
    return queries.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("similar", drop_similar),
    ("decontamination", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; return the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), f"stage-{name}")
    return docs
