"""The operators applied to a data folder's ``documents`` and ``pages`` tables.

Every function takes ``(spark, data_dir)`` and covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revscope.llm import contamination, exact_dedup, html_text, language, licenses, packing, shingle_join, simhash, toxicity, url_rules, warc
from revscope.session import new_location

URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """The document's fold, from a checksum of its id; null ids fall into none."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _with_fold(predictions: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Mark the rows whose documents the model never saw."""
    return predictions.withColumn("held_out", F.coalesce(_fold(folds) == held_out, F.lit(False)))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), rules, keep=["page_id"])


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License names and statements in every document."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which of them stays."""
    return exact_dedup.mark_duplicates(_table(spark, data_dir, "documents"))


def pack(docs: DataFrame) -> DataFrame:
    """Pack documents with the vocabulary in ``TOKENIZER_DIR`` and store them in a folder for each length."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    sequences = packing.pack_documents(docs, packing.read_vocabulary(path), packing.read_special_tokens(path))
    return packing.write_buckets(sequences, new_location(docs.sparkSession, "sequences"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every piece of every document's tokens."""
    return pack(_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel | None:
    """A model of the labelled documents outside the held-out fifth."""
    return toxicity.fit(docs.where(_fold(5) != 0), labels.where(_fold(5) != 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    docs = _table(spark, data_dir, "documents")
    scores = toxicity.score(docs, fit_toxicity(docs, _table(spark, data_dir, "labels")))
    return _with_fold(scores, 5, 0).select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages into WARC archives and read the records back."""
    pages = _table(spark, data_dir, "pages")
    path = warc.new_archive_location(pages)
    records = warc.read_archives(warc.write_archives(pages, path), path)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned outside the held-out third."""
    docs = _table(spark, data_dir, "documents")
    predictions = language.predict(docs, language.fit(docs.where(_fold(3) != 1)))
    return _with_fold(predictions, 3, 1).select("doc_id", "held_out", "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, with the passages found."""
    leaks = contamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "coverage", "covered_words", "item_words", "passages", "longest")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return shingle_join.similar_groups(_table(spark, data_dir, "documents"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies it belongs to."""
    groups = simhash.fingerprint_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
