"""Stored tables and the CSV export round trip."""

import pytest
from pyspark.sql import functions as F

from revscope.sources.csv_export import READ_OPTIONS, export_csv, read_csv_export
from revscope.sources.tables import TableExistsError, create_table, read_appended, read_table, versions, write_version

# made-up review texts that are hard to write as CSV
HARD_TEXTS = ["", None, "  padded  ", 'say "hi"', "a,b", "tab\there", "cr\rhere", "line\nbreak",
              "crlf\r\nx", "emoji 🎮", "Кириллица", "\\N", "NULL", '""', "trailing\n"]


def test_csv_round_trip(spark, scratch):
    data = [(str(i), t, float(i) / 3 if i % 4 else None, i * 10**12) for i, t in enumerate(HARD_TEXTS)]
    df = spark.createDataFrame(data, "id string, review string, pct double, n bigint")
    export_csv(spark, df, f"{scratch}/export")
    back = read_csv_export(spark, f"{scratch}/export", df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    # a second export replaces the first for readers
    export_csv(spark, df.limit(2), f"{scratch}/export")
    assert read_csv_export(spark, f"{scratch}/export", df.schema).count() == 2


def test_export_location_is_plain_csv(spark, scratch):
    location = f"{scratch}/e"
    for rows in ([("1", "x"), ("2", "y")], [("3", "z")]):
        export_csv(spark, spark.createDataFrame(rows, "a string, b string"), location)
        back = spark.read.options(**READ_OPTIONS).csv(location)
        assert back.columns == ["a", "b"] and sorted(map(tuple, back.collect())) == rows


def column(df):
    return sorted(r["a"] for r in df.collect())


def test_readers_skip_unfinished_versions(spark, scratch):
    path = f"{scratch}/t"
    one, two = (spark.createDataFrame([(x,)], "a string") for x in "12")
    write_version(one, path)
    broken = two.select(F.raise_error(F.lit("stopped")).cast("string").alias("a"))
    with pytest.raises(Exception, match="stopped"):
        write_version(broken, path, "load/1 é")
    assert column(read_table(spark, path)) == ["1"]
    for df in (two, one):  # the second run of the same name is skipped
        assert write_version(df, path, "load/1 é").number == 2
    assert column(read_table(spark, path)) == ["2"]


def test_create_refuses_existing_table(spark, scratch):
    df = spark.createDataFrame([("1",)], "a string")
    create_table(df, f"{scratch}/t")
    with pytest.raises(TableExistsError):
        create_table(df, f"{scratch}/t")


def test_versions_stay_readable(spark, scratch):
    path = f"{scratch}/t"
    with pytest.raises(FileNotFoundError):
        read_table(spark, path)
    for values in ("1", "23"):
        write_version(spark.createDataFrame([(x,) for x in values], "a string"), path)
    assert column(read_table(spark, path, 1)) == ["1"]
    assert column(read_table(spark, path)) == ["2", "3"]
    assert column(read_appended(spark, path)) == ["1", "2", "3"]
    assert [v.number for v in versions(spark, path)] == [1, 2]
