"""Upsert semantics on small frames, and table-level create / merge / rerun."""

import pytest

from revscope.operators.merge import merge_rows
from revscope.sources.tables import read_table

SCHEMA = "index string, review string, language string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple("" if v is None else v for v in r))


def frame(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def test_default_merge_updates_whole_rows_and_inserts(spark):
    target = frame(spark, [("1", "old", "en"), ("2", "stay", "fr")])
    source = frame(spark, [("1", "new", "de"), ("3", "add", "es")])
    out = merge_rows(target, source)
    assert rows(out) == [("1", "new", "de"), ("2", "stay", "fr"), ("3", "add", "es")]
    # applying the same source again changes nothing
    assert rows(merge_rows(out, source)) == rows(out)


def test_listed_columns_reproduce_the_original_merge(spark):
    target = frame(spark, [("1", "old", "en"), ("2", "stay", "fr")])
    source = frame(spark, [("1", "new", "de"), ("3", "add", "es")])
    out = merge_rows(target, source, update_cols=["review"], insert_cols=["review"])
    assert rows(out) == [(None, "add", None), ("1", "new", "en"), ("2", "stay", "fr")]


def test_null_keys_never_match(spark):
    target = frame(spark, [(None, "t", "x"), ("1", "a", "y")])
    source = frame(spark, [(None, "s", "z")])
    out = rows(merge_rows(target, source))
    assert len(out) == 3


def test_two_source_rows_for_one_target_row_fail(spark):
    target = frame(spark, [("1", "old", "en")])
    source = frame(spark, [("1", "a", "de"), ("1", "b", "de")])
    with pytest.raises(Exception, match="MERGE_CARDINALITY_VIOLATION"):
        merge_rows(target, source).collect()


def test_identical_source_rows_count_once(spark):
    target = frame(spark, [("1", "old", "en")])
    source = frame(spark, [("1", "a", "de"), ("1", "a", "de")])
    assert rows(merge_rows(target, source)) == [("1", "a", "de")]


def test_new_rows_sharing_a_key_are_all_inserted(spark):
    target = frame(spark, [("1", "old", "en")])
    source = frame(spark, [("5", "a", "de"), ("5", "b", "de")])
    assert len(rows(merge_rows(target, source))) == 3


def test_every_target_row_with_the_key_is_updated(spark):
    target = frame(spark, [("1", "x", "en"), ("1", "y", "en")])
    source = frame(spark, [("1", "z", "it")])
    assert rows(merge_rows(target, source)) == [("1", "z", "it"), ("1", "z", "it")]


def test_update_only_and_insert_only(spark):
    target = frame(spark, [("1", "old", "en")])
    source = frame(spark, [("1", "new", "de"), ("3", "add", "es")])
    assert rows(merge_rows(target, source, insert=False)) == [("1", "new", "de")]
    assert rows(merge_rows(target, source, update=False)) == [("1", "old", "en"), ("3", "add", "es")]


def test_empty_source_changes_nothing(spark):
    target = frame(spark, [("1", "old", "en")])
    assert rows(merge_rows(target, frame(spark, []))) == [("1", "old", "en")]


def _line(index, app, review, updated, rec="True"):
    return (f"{index},{app},G,{index},english,{review},1600000000,{updated},{rec},1,0,0.5,0,True,"
            f"False,False,76561198000000001,1,1,1.0,0.0,1.0,1.0")
