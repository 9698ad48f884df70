"""Exact duplicates: frequent texts are settled on the map side, the others by a shuffle.

Copies are found by the SHA-256 digest of the text. A Misra-Gries summary names the
digests that may hold more than a thousandth of all rows. Their real winners, a
thousand rows at most, are broadcast, so beaten copies of frequent texts never enter
a shuffle, and no shuffled group holds more than that share of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.llm.storage import store

#: Share of all rows above which a digest is settled on the map side.
FREQUENT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, lower-case hexadecimal; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def frequent_winners(rows: DataFrame) -> DataFrame:
    """The winner and the size of every group that may hold FREQUENT_SHARE of the rows.

    ``rows`` has ``digest`` and ``order``; the largest order wins. The summary keeps 1 / FREQUENT_SHARE
    digests at most, which bounds the result.
    """
    frequent = rows.stat.freqItems(["digest"], FREQUENT_SHARE).select(F.explode("digest_freqItems").alias("digest"))
    return (
        rows.join(F.broadcast(frequent), "digest").groupBy("digest")
        .agg(F.max("order").alias("winner"), F.count("*").alias("frequent_size"))
        .where("frequent_size > 1")
    )


def _split(rows: DataFrame, winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Beaten copies of frequent texts, and all other rows."""
    rows = rows.join(F.broadcast(winners), "digest", "left")
    beaten = F.col("frequent_size").isNotNull() & ~F.col("order").eqNullSafe(F.col("winner"))
    return rows.where(beaten), rows.where(~beaten)


def _first_copy() -> Column:
    return F.row_number().over(Window.partitionBy("digest").orderBy(F.desc("order"))) == 1


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """Tell for every row of ``docs`` which row with the same text stays.

    Reads ``doc_id`` and ``text``; a null text is an empty one. The largest ``doc_id``
    stays; a null one loses to any other. Of rows that repeat both id and text, one
    stays. Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, one row per input row.
    """
    # a number of its own for every row, kept with the digests, breaks ties between equal ids
    order = F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("order")
    rows = store(docs.select("doc_id", order, text_digest(F.col("text")).alias("digest")), "digests")
    winners = store(frequent_winners(rows), "winners")
    beaten, others = _split(rows, winners)
    group = Window.partitionBy("digest")
    settled = others.select(
        "doc_id", F.max("doc_id").over(group).alias("keep_id"),
        F.coalesce("frequent_size", F.count("*").over(group)).alias("group_size"), _first_copy().alias("kept"), "digest",
    )
    beaten = beaten.select("doc_id", F.col("winner.doc_id").alias("keep_id"), F.col("frequent_size").alias("group_size"),
                           F.lit(False).alias("kept"), "digest")
    return settled.unionByName(beaten).withColumnRenamed("digest", "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay by the rules of ``mark_duplicates``, with all columns."""
    columns = docs.columns
    row = F.struct(*[docs[c] for c in columns]).alias("row")
    rows = docs.select(row, F.struct(docs["doc_id"]).alias("order"), text_digest(docs["text"]).alias("digest"))
    winners = store(frequent_winners(rows.select("order", "digest")), "winners")
    _, others = _split(rows, winners)
    return others.select("row", _first_copy().alias("first_copy")).where("first_copy").select("row.*")
