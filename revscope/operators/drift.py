"""How far a later dump's values are from those of an earlier one, column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.operators.parse import FIELD_NAMES, TYPED, split_fields, typed_value
from revscope.operators.trends import totals_before
from revscope.session import materialize

#: Columns whose values name or describe one review, so that no two dumps share them.
UNIQUE_COLUMNS = ("index", "review_id", "review", "authorSteamid")
#: Numbers that only name something, and so have no order that means anything.
NAMES = ("app_id",)
#: Slices that a column's distinct numbers are cut into.
SLICES = 256


def _value_counts(lines: DataFrame, side: str) -> DataFrame:
    """How often each column has each value, in ``side``: as a text, an integer or a double."""
    fields = split_fields(lines).where(F.col("n_fields") == len(FIELD_NAMES))
    cells = []
    for at, name in enumerate(FIELD_NAMES):
        if name in UNIQUE_COLUMNS:
            continue
        value, kind = typed_value(name, F.get("fields", F.lit(at))), TYPED.get(name)
        ordered = kind in ("int", "bigint") and name not in NAMES
        cells.append(F.struct(
            F.lit(name).alias("column_name"),
            (F.lit(None) if ordered or kind == "double" else value).cast("string").alias("text"),
            (value if ordered else F.lit(None)).cast("bigint").alias("whole"),
            (F.nanvl(value, F.lit(None).cast("double")) if kind == "double" else F.lit(None)).cast("double").alias("real")))
    values = fields.select(F.inline(F.array(*cells)))
    return values.groupBy(*values.columns).agg(F.count("*").alias(side))


def dump_drift(later: DataFrame, base: DataFrame) -> DataFrame:
    """Shares of missing values in both dumps, and the distance of the others, for each column.

    Lines with a wrong number of fields are left out; invalid values count as missing. For names
    and flags the distance is half the sum of all differences between the values' shares; for
    numbers it is the largest difference between the shares of values up to any number. It is 0
    for equal distributions and 1 for those without a common value or range. Without any value
    on one side it is null.

    Only distinct values are put in order, in slices of about equal size, so a dump of any length
    and a value that most lines share are no burden for one task.
    """
    key = ["column_name", "text", "whole", "real"]
    sides = [_value_counts(base, "base").withColumn("later", F.lit(0)), _value_counts(later, "later").withColumn("base", F.lit(0))]
    counts = materialize(sides[0].unionByName(sides[1]).groupBy(*key).agg(F.sum("base").alias("base"), F.sum("later").alias("later")), "value-counts")
    given = F.coalesce(F.col("text"), F.col("whole").cast("string"), F.col("real").cast("string")).isNotNull()
    totals = counts.groupBy("column_name").agg(
        *[F.sum(s).alias(f"{s}_lines") for s in ("base", "later")],
        *[F.sum(F.when(given, F.col(s)).otherwise(0)).alias(f"{s}_values") for s in ("base", "later")])
    totals = materialize(totals, "value-totals")
    apart = F.abs(F.try_divide("base", "base_values") - F.try_divide("later", "later_values"))

    names = counts.where("text is not null").join(totals, "column_name").groupBy("column_name").agg((F.sum(apart) / 2).alias("distance"))
    numbers = counts.where("whole is not null or real is not null").select(
        "column_name", F.struct("whole", "real").alias("number"), F.coalesce("real", F.col("whole").cast("double")).alias("size"), "base", "later")
    cuts = numbers.groupBy("column_name").agg(F.percentile_approx("size", [i / SLICES for i in range(1, SLICES)], 10 * SLICES).alias("cuts"))
    placed = numbers.join(F.broadcast(cuts), "column_name").withColumn(
        "slice", F.size(F.filter("cuts", lambda cut: cut < F.col("size")))).drop("cuts", "size")
    # the shares below each number are those up to the number before it
    below = totals_before(placed, "number", F.col("slice"), ["base", "later"], ["column_name"])
    ranges = below.join(totals, "column_name").groupBy("column_name").agg(F.max(apart).alias("distance"))

    columns = base.sparkSession.createDataFrame([(n,) for n in FIELD_NAMES if n not in UNIQUE_COLUMNS], "column_name string")
    return columns.join(totals, "column_name", "left").join(names.union(ranges), "column_name", "left").select(
        "column_name", *[(1 - F.try_divide(f"{s}_values", f"{s}_lines")).alias(f"{s}_missing") for s in ("base", "later")], "distance")
