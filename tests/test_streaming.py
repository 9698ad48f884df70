"""Streaming jobs over lines delivered as several files, with restarts."""

import os

import pytest

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from oracle_compare import diff, spark_rows
from revscope.operators.approval import approval, reviews_with_approval
from revscope.operators.parse import parse_reviews
from revscope.sources.tables import read_appended, read_table
from revscope.streaming import jobs


_CLOCK = [1_700_000_000]


def write_file(path, values):
    """Write one delivery; modification times increase so arrival order is fixed."""
    pq.write_table(pa.table({"value": pa.array(values, pa.string())}), path)
    _CLOCK[0] += 10
    os.utime(path, (_CLOCK[0], _CLOCK[0]))


def deliver(spark, lines, folder, parts):
    """Write the (small) test dump as ``parts`` Parquet files in order."""
    values = [r.value for r in lines.withColumn("_n", F.monotonically_increasing_id())
              .orderBy("_n").select("value").collect()]
    size = (len(values) + parts - 1) // parts
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        paths.append(f"{folder}/part{i:03d}.parquet")
        write_file(paths[-1], values[i * size:(i + 1) * size])
    return paths


def lines_of(spark, data_dir):
    return spark.read.parquet(f"{data_dir('sf0.001')}/review_lines.parquet")


def test_parse_append_survives_restart(spark, data_dir, scratch):
    lines = lines_of(spark, data_dir)
    src = f"{scratch}/in"
    parts = deliver(spark, lines, f"{scratch}/staging", 4)
    os.makedirs(src)
    out, chk = f"{scratch}/out", f"{scratch}/chk"
    # first run sees two deliveries, the restarted run all four
    for p in parts[:2]:
        os.rename(p, f"{src}/{os.path.basename(p)}")
    jobs.append_parsed(spark, src, out, chk, max_files=1)
    for p in parts[2:]:
        os.rename(p, f"{src}/{os.path.basename(p)}")
    jobs.append_parsed(spark, src, out, chk, max_files=1)
    got = spark_rows(spark.read.parquet(out))
    assert diff(got, spark_rows(parse_reviews(lines, "core"))) == ""


def test_running_approval_and_dedup(spark, data_dir, scratch):
    lines = lines_of(spark, data_dir)
    deliver(spark, lines, f"{scratch}/in", 3)
    jobs.running_approval(spark, f"{scratch}/in", f"{scratch}/appr", f"{scratch}/c1", max_files=1)
    got = read_table(spark, f"{scratch}/appr")
    want = approval(parse_reviews(lines, "core")).drop("percentage_liked")
    assert diff(spark_rows(got), spark_rows(want)) == ""
    jobs.dedup_lines(spark, f"{scratch}/in", f"{scratch}/dd", f"{scratch}/c2", max_files=1)
    assert diff(spark_rows(spark.read.parquet(f"{scratch}/dd")),
                spark_rows(lines.distinct())) == ""


def test_daily_volume_drops_only_late_rows(spark, scratch):
    def line(i, ts):
        return (f"{i},10,G,{i},english,ok,{ts},{ts},True,1,0,0.5,0,True,False,False,"
                f"76561198000000001,1,1,1.0,0.0,1.0,1.0")
    day = 86400
    # the watermark that drops late rows trails by one micro-batch
    batches = [[line(1, 10 * day), line(2, 10 * day + 5)],
               [line(3, 20 * day)],
               [line(5, 19 * day)],        # within the allowance
               [line(6, 20 * day + 9)],
               [line(4, 10 * day + 7)]]    # ten days late: dropped
    os.makedirs(f"{scratch}/in")
    for i, b in enumerate(batches):
        write_file(f"{scratch}/in/b{i}.parquet", b)
    jobs.daily_volume(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/c",
                      lateness="2 days", max_files=1)
    got = {str(r.day): r.reviews for r in read_table(spark, f"{scratch}/t").collect()}
    assert got == {"1970-01-11": 2, "1970-01-20": 1, "1970-01-21": 2}


def review(i, text="ok", recommended=True):
    """One made-up full-profile line."""
    return (f"{i},10,G,{i},english,{text},86400,86400,{recommended},1,0,0.5,0,True,False,False,"
            f"76561198000000001,1,1,1.0,0.0,1.0,1.0")


def test_two_feeds_into_one_table_both_arrive(spark, scratch):
    for feed in ("a", "b"):
        os.makedirs(f"{scratch}/{feed}")
        write_file(f"{scratch}/{feed}/1.parquet", [review(1 if feed == "a" else 2)])
    for feed in ("a", "b", "a"):  # the last run is a restart with nothing new
        jobs.continuous_upsert(spark, f"{scratch}/{feed}", f"{scratch}/t", f"{scratch}/chk-{feed}")
    assert sorted(r["index"] for r in read_table(spark, f"{scratch}/t").collect()) == ["1", "2"]


def test_running_counts_refuse_another_streams_table(spark, scratch):
    os.makedirs(f"{scratch}/in")
    write_file(f"{scratch}/in/1.parquet", [review(1)])
    jobs.running_approval(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/c1")
    with pytest.raises(Exception, match="another stream"):
        jobs.running_approval(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/c2")


def test_upserted_approval_does_not_depend_on_batches(spark, scratch):
    lines = [review(1), review(2, recommended=False), review(1, "edited", False), review(3)]
    os.makedirs(f"{scratch}/in")
    for run, line in enumerate(lines):  # a restart for every file
        write_file(f"{scratch}/in/{run}.parquet", [line])
        jobs.continuous_upsert(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/chk", max_files=1)
    got = jobs.read_with_approval(spark, f"{scratch}/t")
    want = reviews_with_approval(parse_reviews(spark.createDataFrame([(x,) for x in lines[1:]], "value string"), "full"))
    assert diff(spark_rows(got), spark_rows(want.select(*got.columns))) == ""


def test_labels_stay_when_the_word_list_changes(spark, scratch):
    os.makedirs(f"{scratch}/in")
    words = spark.createDataFrame([("good", 5)], "word string, freq bigint")
    lists = [[("good", 1)], [("good", -1)] + [(f"word{k}", 1) for k in range(3000)]]
    for run, terms in enumerate(lists):
        write_file(f"{scratch}/in/{run}.parquet", [review(run, "goood game"), review(10 + run, "")])
        jobs.labelled_appends(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/chk", words,
                              spark.createDataFrame(terms, "term string, weight int"))
    got = {(r["index"], r["predicted_sentiment"]) for r in read_appended(spark, f"{scratch}/t").collect()}
    assert got == {("0", "positive"), ("10", None), ("1", "negative"), ("11", None)}


def test_plain_text_dump(spark, scratch):
    from revscope.sources.lines import read_lines

    with open(f"{scratch}/dump.csv", "w", encoding="utf-8") as file:
        file.write("\n".join(["index,app_id", review(1, '"Good", ünd'), "", review(2, " good ")]))
    rows = parse_reviews(read_lines(spark, f"{scratch}/dump.csv"), "full").collect()
    assert [(r["index"], r["review"]) for r in rows] == [("2", " good ")]
    assert read_lines(spark, f"{scratch}/dump.csv", spread=True).count() == 4
