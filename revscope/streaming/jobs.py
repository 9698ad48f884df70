"""Structured Streaming jobs: dump lines arrive as files and are processed as they come.

Every job records its progress in a checkpoint below the session's shared
checkpoint folder, so a stopped job resumes where it stopped:

* appends go to Spark's file sink, whose commit log makes each micro-batch
  land exactly once;
* running aggregates and upserts merge each micro-batch into a stored table. The version
  that a batch writes is named after the stream's own id and the batch number, so a replayed
  batch is skipped rather than applied twice, and several streams can feed one table.

Sources are folders of Parquet files with one string column ``value``;
``pattern`` picks the dumps of a folder to read (a glob on the name), each a file or a
folder of files, and ``max_files`` bounds how many new files one micro-batch takes.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from revscope.functions.lenient import bool_value, long_value
from revscope.operators.approval import percentage, reviews_with_approval
from revscope.operators.parse import CORE, FULL, parse_reviews
from revscope.operators.sentiment import label_first_sentences, prepare_lexicon
from revscope.operators.trends import bursts, hourly_reviews
from revscope.plans import pipelines
from revscope.session import cached, new_location
from revscope.sources.lines import table_path
from revscope.sources.tables import read_appended, read_table, versions, write_version

LINE_SCHEMA = StructType([StructField("value", StringType(), True)])


def line_stream(spark: SparkSession, source: str, max_files: int | None = None,
                pattern: str | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # in braces even a plain name is a glob, which may match a single file
    return reader.parquet(f"{source.rstrip('/')}/{{{pattern}}}" if pattern else source)


def _run(writer, checkpoint: str) -> None:
    """Process everything available now, then stop (resumes from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def append_parsed(spark: SparkSession, source: str, output: str, checkpoint: str,
                  profile=CORE, max_files: int | None = None, pattern: str | None = None) -> None:
    """Validate arriving lines and append the kept rows to Parquet at ``output``."""
    rows = parse_reviews(line_stream(spark, source, max_files, pattern), profile)
    _run(rows.writeStream.format("parquet").option("path", output).outputMode("append"),
         checkpoint)


def dedup_lines(spark: SparkSession, source: str, output: str, checkpoint: str,
                max_files: int | None = None, pattern: str | None = None) -> None:
    """Pass each distinct line once.

    State keeps a SHA-256 digest of every line seen, for ever. Long-running streams need
    the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``), which keeps
    it on disk; the default store holds it in executor memory.
    """
    stream = line_stream(spark, source, max_files, pattern).withColumn(
        "_digest", F.unhex(F.sha2(F.col("value"), 256)))
    out = stream.dropDuplicates(["_digest"]).select("value")
    _run(out.writeStream.format("parquet").option("path", output).outputMode("append"),
         checkpoint)


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream when it first used ``checkpoint``."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def _sole_stream(spark: SparkSession, table: str, checkpoint: str) -> str:
    """The stream's id; refuse a table that another stream has written."""
    stream = _stream_id(spark, checkpoint)
    if any(not version.run.startswith(f"{stream}.") for version in versions(spark, table)):
        raise RuntimeError(f"{table} holds the aggregates of another stream")
    return stream


def _merge_batches(spark: SparkSession, table: str, keys, checkpoint: str, sole: bool = False):
    """foreachBatch handler: upsert each micro-batch into ``table`` exactly once.

    ``sole=True`` is for running aggregates, whose rows replace earlier ones: it refuses
    a table that another stream has written.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        stream = _sole_stream(spark, table, checkpoint) if sole else _stream_id(spark, checkpoint)
        with cached(batch) as rows:
            pipelines.upsert_table(spark, rows, table, keys=keys, run=f"{stream}.{batch_id}")

    return handle


def running_approval(spark: SparkSession, source: str, table: str, checkpoint: str,
                     max_files: int | None = None, pattern: str | None = None) -> None:
    """Keep per-game counts current in ``table`` (keyed by ``app_id``)."""
    rows = parse_reviews(line_stream(spark, source, max_files, pattern), CORE)
    b = bool_value(F.col("recommended"))
    counts = rows.groupBy("app_id").agg(
        F.count_if(b).alias("recommended_count"), F.count_if(~b).alias("not_recommended_count"))
    handler = _merge_batches(spark, table, ("app_id",), checkpoint, sole=True)
    _run(counts.writeStream.outputMode("update").foreachBatch(handler), checkpoint)


def review_bursts(spark: SparkSession, source: str, table: str, checkpoint: str,
                  max_files: int | None = None, pattern: str | None = None) -> None:
    """Keep each game's bursts of reviews current in ``table`` (:func:`revscope.operators.trends.bursts`).

    A late review may extend a burst or join two, so the stream's state keeps every game's
    hours with reviews, and each batch writes all bursts anew. The result doesn't depend on
    the order in which lines arrive.
    """
    hours = hourly_reviews(parse_reviews(line_stream(spark, source, max_files, pattern), FULL))

    def handle(batch: DataFrame, batch_id: int) -> None:
        stream = _sole_stream(spark, table, checkpoint)
        write_version(bursts(batch), table, run=f"{stream}.{batch_id}")

    _run(hours.writeStream.outputMode("complete").foreachBatch(handle), checkpoint)


def daily_volume(spark: SparkSession, source: str, table: str, checkpoint: str,
                 lateness: str = "2 days", max_files: int | None = None, pattern: str | None = None) -> None:
    """Reviews and recommending reviews per UTC creation day.

    A day's count closes once the watermark (latest creation time seen minus
    ``lateness``) passes its end; reviews arriving after that are dropped.
    """
    rows = parse_reviews(line_stream(spark, source, max_files, pattern), FULL)
    timed = rows.select(
        F.timestamp_seconds(long_value(F.col("timestamp_created"))).alias("created_at"),
        bool_value(F.col("recommended")).alias("rec"),
    ).where(F.col("created_at").isNotNull())
    counts = (
        timed.withWatermark("created_at", lateness)
        .groupBy(F.window("created_at", "1 day"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("rec")).alias("recommended"))
        .select(F.to_date(F.col("window.start")).alias("day"), "reviews", "recommended")
    )
    handler = _merge_batches(spark, table, ("day",), checkpoint, sole=True)
    _run(counts.writeStream.outputMode("update").foreachBatch(handler), checkpoint)


def labelled_appends(spark: SparkSession, source: str, table: str, checkpoint: str,
                     dictionary: DataFrame, lexicon: DataFrame,
                     max_files: int | None = None, pattern: str | None = None) -> None:
    """Label each arriving core-profile review and append it to ``table``, once.

    Each batch is stored on its own; :func:`read_appended` reads them all.
    """
    rows = parse_reviews(line_stream(spark, source, max_files, pattern), CORE)
    weights = prepare_lexicon(lexicon)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as reviews:
            labelled = label_first_sentences(reviews, weights, dictionary)
            write_version(labelled.select("index", "review_id", "review", "predicted_sentiment"), table,
                          run=f"{_stream_id(spark, checkpoint)}.{batch_id}")

    _run(rows.writeStream.foreachBatch(handle), checkpoint)


def continuous_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                      max_files: int | None = None, pattern: str | None = None) -> None:
    """Merge later lines into the keyed table of full-profile reviews on ``index``.

    The table holds no approval, since that depends on all reviews of a game and not on
    one micro-batch; :func:`read_with_approval` attaches it.
    """
    rows = parse_reviews(line_stream(spark, source, max_files, pattern), FULL)
    _run(rows.writeStream.foreachBatch(_merge_batches(spark, table, ("index",), checkpoint)), checkpoint)


def read_with_approval(spark: SparkSession, table: str) -> DataFrame:
    """The stored reviews, each with its game's approval over the whole table."""
    return reviews_with_approval(read_table(spark, table))


# -- named queries over a data folder ---------------------------------------
DUMP = "review_lines.parquet"
LATER_DUMP = "review_update_lines.parquet"


def streaming_parse_append(spark, data_dir):
    out = new_location(spark, "stream_parsed")
    append_parsed(spark, data_dir, f"{out}/rows", f"{out}/_checkpoint", pattern=DUMP)
    return spark.read.parquet(f"{out}/rows")


def streaming_dedup_lines(spark, data_dir):
    out = new_location(spark, "stream_dedup")
    dedup_lines(spark, data_dir, f"{out}/rows", f"{out}/_checkpoint", pattern=DUMP)
    return spark.read.parquet(f"{out}/rows")


def streaming_approval(spark, data_dir):
    out = new_location(spark, "stream_approval")
    running_approval(spark, data_dir, f"{out}/table", f"{out}/_checkpoint", pattern=DUMP)
    t = read_table(spark, f"{out}/table")
    return t.select("app_id", "recommended_count", "not_recommended_count",
                    percentage(F.col("recommended_count"), F.col("not_recommended_count"))
                    .alias("percentage_liked"))


def streaming_review_bursts(spark, data_dir):
    out = new_location(spark, "stream_bursts")
    review_bursts(spark, data_dir, f"{out}/table", f"{out}/_checkpoint", pattern=DUMP)
    return read_table(spark, f"{out}/table")


def streaming_daily_volume_late_drop(spark, data_dir):
    out = new_location(spark, "stream_daily")
    daily_volume(spark, data_dir, f"{out}/table", f"{out}/_checkpoint", pattern=DUMP)
    return read_table(spark, f"{out}/table")


def streaming_sentiment_labels(spark, data_dir):
    out = new_location(spark, "stream_labels")
    labelled_appends(spark, data_dir, f"{out}/table",
                     f"{out}/_checkpoint",
                     spark.read.parquet(table_path(data_dir, "spelling_dictionary")),
                     spark.read.parquet(table_path(data_dir, "sentiment_lexicon")),
                     pattern=DUMP)
    return read_appended(spark, f"{out}/table")


def streaming_upsert(spark, data_dir):
    out = new_location(spark, "stream_upsert")
    table = f"{out}/table"
    base = spark.read.parquet(table_path(data_dir, "review_lines")).select("value")
    pipelines.upsert_table(spark, parse_reviews(base, FULL), table)
    continuous_upsert(spark, data_dir, table, f"{out}/_checkpoint",
                      pattern=LATER_DUMP)
    return read_with_approval(spark, table)
