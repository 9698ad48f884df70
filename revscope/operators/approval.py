"""Approval: per-game recommendation counts and percentage, and attaching them.

Aggregations run as hash aggregates with a map-side partial step, so a game that
holds a large share of all reviews costs one partial row per input partition,
never one huge task. The join that attaches approval to reviews is an equi-join
on the game key against one row per game; adaptive execution broadcasts that side
when its measured size is small and otherwise falls back to a shuffle join with
skew splitting on the review side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.functions.lenient import bool_value

COUNT_COLUMNS = ("recommended_count", "not_recommended_count")
APPROVAL_COLUMNS = COUNT_COLUMNS + ("percentage_liked",)


def percentage(yes: Column, no: Column) -> Column:
    """``yes / (yes + no) * 100`` as a double: divided first, NULL when both are 0."""
    return F.try_divide(yes, yes + no) * F.lit(100)


def vote_counts(df: DataFrame, keys=("app_id",), flag: str = "recommended") -> DataFrame:
    """Per key, rows whose flag reads true and rows whose flag reads false."""
    b = bool_value(F.col(flag))
    return df.groupBy(*keys).agg(
        F.count_if(b).alias("recommended_count"),
        F.count_if(~b).alias("not_recommended_count"),
    )


def approval(df: DataFrame, keys=("app_id",), flag: str = "recommended") -> DataFrame:
    """:func:`vote_counts` plus ``percentage_liked``."""
    return vote_counts(df, keys, flag).withColumn(
        "percentage_liked",
        percentage(F.col("recommended_count"), F.col("not_recommended_count")),
    )


def attach_approval(df: DataFrame, approval_df: DataFrame, key: str = "app_id") -> DataFrame:
    """Left join each row to its key's approval; the key moves to the front.

    A stored approval table (:func:`revscope.session.materialize`) has a known size, so
    Spark broadcasts it below its threshold and the rows are not shuffled at all.
    """
    return df.join(approval_df, on=key, how="left")


def reviews_with_approval(df: DataFrame, key: str = "app_id", flag: str = "recommended") -> DataFrame:
    """Every row with its game's approval counts and percentage attached."""
    return attach_approval(df, approval(df, (key,), flag), key)


def collect_votes(df: DataFrame, key: str = "app_id", flag: str = "recommended") -> DataFrame:
    """Per key, the sorted list of every flag text (``recommended_values``).

    Rows are first counted per (key, flag text) with a partial aggregate, so the
    shuffle and the per-key buffers hold one entry per distinct text; the list is
    expanded from those counts only when the output row is built. The output row
    itself still grows with the key's row count.
    """
    counts = df.groupBy(key, F.col(flag).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    per_key = counts.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("_v", "_n"))).alias("_vc"))
    expanded = F.flatten(F.transform(
        F.col("_vc"), lambda x: F.array_repeat(x.getField("_v"), x.getField("_n").cast("int"))))
    return per_key.select(key, expanded.alias("recommended_values"))
