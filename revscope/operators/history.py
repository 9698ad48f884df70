"""Versions of reviews: every state that dumps delivered, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.lenient import int_value
from revscope.operators.parse import FIELD_NAMES, SEPARATOR, apply_types

VERSION_COLUMNS = ("version", "valid_from", "valid_to", "is_current")


def review_versions(rows: DataFrame) -> DataFrame:
    """One row per review id and update time, numbered in order of time.

    ``rows`` has the 23 text columns and ``delivery``, the number of the dump that brought
    the row. Of rows with the same id and time, the latest delivery wins, then the row whose
    joined fields come first. The result can be put in again beside new rows, so a
    history grows dump by dump, and a dump that is loaded twice changes nothing.
    """
    # no field holds a comma, so the joined text is also the row itself
    best = F.min(F.struct((-F.col("delivery")).alias("order"), F.concat_ws(SEPARATOR, *FIELD_NAMES).alias("text")))
    winners = rows.groupBy("review_id", int_value(F.col("timestamp_updated")).cast("bigint").alias("valid_from")).agg(best.alias("best"))
    by_time = Window.partitionBy("review_id").orderBy("valid_from")
    numbered = winners.select(
        F.split("best.text", SEPARATOR, -1).alias("fields"), (-F.col("best.order")).alias("delivery"),
        F.row_number().over(by_time).cast("int").alias("version"), "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))
    return numbered.select(
        *[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(FIELD_NAMES)],
        "version", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "delivery")


def newest_reviews(rows: DataFrame) -> DataFrame:
    """One typed row per review id, read as an int: the one that was updated last.

    ``rows`` has the 23 text columns and ``realigned``. Of rows updated at the same time, the
    one whose texts come first counts, compared column by column.
    """
    best = F.min(F.struct((-int_value(F.col("timestamp_updated"))).alias("order"), F.array(*FIELD_NAMES).alias("fields"), "realigned"))
    winners = rows.groupBy(int_value(F.col("review_id")).alias("id")).agg(best.alias("best"))
    return apply_types(winners.select(
        *[F.get("best.fields", F.lit(i)).alias(name) for i, name in enumerate(FIELD_NAMES)], "best.realigned"))


def with_newer_reviews(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """``stored`` with the reviews of ``arrived`` that are new or were not updated earlier.

    Both come from :func:`newest_reviews` or this function.
    """
    both = stored.withColumn("_arrived", F.lit(0)).unionByName(arrived.withColumn("_arrived", F.lit(1)))
    newest = F.max_by(F.struct(*stored.columns), F.struct("timestamp_updated", "_arrived"))
    return both.groupBy("review_id").agg(newest.alias("newest")).select("newest.*")
