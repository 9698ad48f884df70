"""Stored review jobs over a small made-up data folder, with results written by hand."""

import pytest
from revscope.sources.tables import read_table
from revscope.streaming import jobs as streams

DAY = 86400


def line(index, app, review, recommended, updated=0):
    return (f"{index},{app},Game,{index},english,{review},{DAY},{DAY + updated},{recommended},1,0,0.5,0,True,"
            f"False,False,76561198000000001,1,1,1.0,0.0,1.0,1.0")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reviews"))
    tables = {
        "review_lines": ("value string", [(line(1, 10, "Good game", True),), (line(2, 10, "bad. good", False),), ("cut,short",)]),
        "review_update_lines": ("value string", [(line(2, 10, "goood now", True, DAY),), (line(3, 11, "bad", False),)]),
        "sentiment_lexicon": ("term string, weight int", [("good", 1), ("bad ", -1)]),
        "spelling_dictionary": ("word string, freq bigint", [("good", 5), ("game", 3)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select("index", *columns).collect()), key=str)


def test_stream_over_a_dump_in_a_folder_keeps_approval(spark, folder):
    got = streams.streaming_approval(spark, folder).collect()
    assert [tuple(r) for r in got] == [("10", 1, 1, 50.0)]


def test_stream_over_a_dump_in_a_folder_merges(spark, folder):
    assert rows(streams.streaming_upsert(spark, folder), "review") == [("1", "Good game"), ("2", "goood now"), ("3", "bad")]


def test_stream_over_a_dump_in_a_folder_counts_days(spark, folder):
    got = streams.streaming_daily_volume_late_drop(spark, folder).collect()
    assert [(str(r["day"]), r["reviews"], r["recommended"]) for r in got] == [("1970-01-02", 2, 1)]


def test_stream_over_a_dump_in_a_folder_passes_lines_once(spark, folder):
    got = sorted(r["value"] for r in streams.streaming_dedup_lines(spark, folder).collect())
    assert got == sorted([line(1, 10, "Good game", True), line(2, 10, "bad. good", False), "cut,short"])


def test_stream_over_a_dump_in_a_folder_finds_bursts(spark, folder):
    got = streams.streaming_review_bursts(spark, folder).collect()
    assert [tuple(r) for r in got] == [("10", DAY, DAY, 2, 1)]


def test_stream_over_a_dump_in_a_folder_appends_reviews(spark, folder):
    assert rows(streams.streaming_parse_append(spark, folder), "review") == [("1", "Good game"), ("2", "bad. good")]


def test_stream_over_a_dump_in_a_folder_labels_reviews(spark, folder):
    got = rows(streams.streaming_sentiment_labels(spark, folder), "predicted_sentiment")
    assert got == [("1", "positive"), ("2", "negative")]
