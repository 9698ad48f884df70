"""Upsert (merge) of a source DataFrame into a target DataFrame on key columns.

Semantics, as SQL ``MERGE`` with plain equality on the keys:

* a NULL key never matches;
* every target row whose key equals a source row's is updated: the listed update
  columns take the source values, the others keep theirs;
* two *different* source rows matching one target row is an error (identical
  source rows count once); the write that evaluates it fails and nothing commits;
* source rows with no match are inserted; columns outside the insert list get
  NULL; several new rows with one key are all inserted.

Plan shape, chosen for skewed keys at scale: the source is reduced to one row per
key (with the number of distinct rows under it), and the target is left-joined to
it, so a target key held by a large share of rows can be split by adaptive skew
handling and no row ever multiplies. New rows come from an anti join of the
source against the target's distinct keys, which a map-side partial aggregate
makes small even for a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CARDINALITY_ERROR = (
    "MERGE_CARDINALITY_VIOLATION: several different source rows match one target row"
)


def merge_rows(target: DataFrame, source: DataFrame, keys=("index",),
               update_cols=None, insert_cols=None, update: bool = True,
               insert: bool = True, dedupe_source: bool = True) -> DataFrame:
    """The target's rows after merging ``source`` into it, as a new DataFrame.

    ``update_cols`` / ``insert_cols`` default to every column (the whole source
    row is written). ``update=False`` or ``insert=False`` skip that clause.
    """
    keys = list(keys)
    cols = target.columns
    update_cols = set(cols if update_cols is None else update_cols)
    insert_cols = set(cols if insert_cols is None else insert_cols)
    src = source.select(*cols)
    if dedupe_source:
        src = src.distinct()

    if update:
        keyed = (
            src.where(_all_not_null(keys))
            .groupBy(*keys)
            .agg(
                F.count(F.lit(1)).alias("_merge_rows"),
                F.any_value(F.struct(*[F.col(c) for c in cols])).alias("_merge_row"),
            )
        )
        t, s = target.alias("_t"), keyed.alias("_s")
        joined = t.join(s, on=[F.col(f"_t.{k}") == F.col(f"_s.{k}") for k in keys], how="left")
        matched = F.col("_s._merge_rows").isNotNull()
        violation = matched & (F.col("_s._merge_rows") > 1)
        out = []
        for i, c in enumerate(cols):
            value = F.col(f"_t.`{c}`")
            if c in update_cols:
                value = F.when(matched, F.col("_s._merge_row").getField(c)).otherwise(value)
            if i == 0:
                value = F.when(violation, F.raise_error(F.lit(CARDINALITY_ERROR))).otherwise(
                    value).cast(target.schema[c].dataType)
            out.append(value.alias(c))
        updated = joined.select(*out)
    else:
        updated = target

    if not insert:
        return updated
    target_keys = target.select(*keys).where(_all_not_null(keys)).distinct()
    new_rows = src.join(target_keys, on=keys, how="left_anti").select(
        *[
            (F.col(c) if c in insert_cols else F.lit(None).cast(target.schema[c].dataType)).alias(c)
            for c in cols
        ]
    )
    return updated.unionByName(new_rows)


def merge_batches(target: DataFrame, source: DataFrame, order: str, keys=("index",)) -> DataFrame:
    """The target's rows after merging the batches of ``source`` one after the other.

    ``order`` is the column that numbers the batches; rows are distinct. The first batch with a
    key that the target lacks inserts its rows, and every later batch with the key updates them,
    so each row ends as its key's newest batch has it. Leave out batches from
    :func:`first_conflict` on.
    """
    keys, cols = list(keys), target.columns
    newest = source.groupBy(*keys).agg(F.min(order).alias("_first"), F.max(order).alias("_last"),
                                       F.max_by(F.struct(*cols), order).alias("_row"))
    stored = target.select(*keys).where(_all_not_null(keys)).distinct()
    new = source.join(stored, keys, "left_anti").join(newest.select(*keys, "_first"), keys, "left").where(
        F.col("_first").isNull() | (F.col(order) == F.col("_first"))).select(*cols, F.col(order).alias("_since"))
    rows = target.withColumn("_since", F.lit(None).cast(source.schema[order].dataType)).unionByName(new)
    updated = F.col("_last").isNotNull() & (F.col("_since").isNull() | (F.col("_since") < F.col("_last")))
    return rows.join(newest.drop("_first"), keys, "left").select(
        *[F.when(updated, F.col("_row").getField(c)).otherwise(F.col(c)).alias(c) for c in cols])


def first_conflict(target: DataFrame, source: DataFrame, order: str, keys=("index",)):
    """The first batch of ``source`` in which different rows match one row, None if there is none."""
    keys = list(keys)
    several = source.where(_all_not_null(keys)).groupBy(*keys, order).count().where("count > 1").drop("count")
    if several.isEmpty():
        return None
    first = source.groupBy(*keys).agg(F.min(order).alias("_first"))
    updating = several.join(first, keys).where(F.col(order) > F.col("_first")).select(order)
    stored = several.join(target.select(*keys), keys, "left_semi").select(order)
    return updating.union(stored).agg(F.min(order)).first()[0]


def _all_not_null(keys):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
