"""Edge lines: each changes one field of a base line that every profile accepts."""

import pytest
from pyspark.sql import functions as F

from revscope.operators import parse
from revscope.operators.parse import apply_types, parse_reviews, rejected_lines, split_fields

BASE = ("0,10,Game,500,english,nice,1600000000,1600000001,True,2,0,0.5,1,True,False,False,"
        "76561198000000001,3,4,10.0,0.0,9.0,1610000000.0")


def with_field(pos, text):
    f = BASE.split(",")
    f[pos] = text
    return ",".join(f)


# (line, kept by full, kept by core, kept by text)
CASES = [
    (with_field(5, ""), True, True, True),                    # empty review stays
    (with_field(5, '"nice"'), True, True, True),              # quotes stay in the value
    (with_field(5, '"nice, short"'), False, False, False),    # comma shifts later fields
    (with_field(5, "a,b,c,yes"), False, True, True),          # shifted but valid survivor
    (with_field(0, "x"), False, False, True),                 # bad index
    (with_field(1, "010"), True, True, True),                 # zero-padded key
    (with_field(9, "1.9"), True, True, True),                 # decimal in an int field
    (with_field(9, "1e3"), False, False, False),              # exponent is no int
    (with_field(10, "4294967295"), False, True, True),        # int overflow
    (with_field(12, "n/a"), True, False, False),              # comment count as text
    (with_field(8, "yes"), True, True, True),                 # boolean spelling
    (with_field(8, "2"), False, False, False),                # bad boolean
    (with_field(19, "NaN"), True, True, True),                # NaN playtime
    (with_field(19, ""), False, False, False),                # empty playtime
    (with_field(22, "1.0,extra"), True, True, True),          # extra field ignored
    (",".join(BASE.split(",")[:19]), False, False, False),   # cut to 19 fields
    (",".join(BASE.split(",")[:20]), False, True, True),     # cut to 20 fields
    ("", False, False, False),                                # blank line
    ("index,app_id,app_name,review_id", False, False, False),  # header
]


@pytest.mark.parametrize("line,full,core,text", CASES)
def test_profiles(spark, line, full, core, text):
    df = spark.createDataFrame([(line,)], "value string")
    assert parse_reviews(df, "full").count() == int(full)
    assert parse_reviews(df, "core").count() == int(core)
    assert parse_reviews(df, "text").count() == int(text)


def test_kept_values_are_unchanged_text(spark):
    df = spark.createDataFrame([(with_field(5, ' "Quoted",'),)], "value string")
    assert parse_reviews(df, "full").count() == 0
    df = spark.createDataFrame([(with_field(5, '\t Mixed CASE \r'),)], "value string")
    row = parse_reviews(df, "core").first()
    assert row.review == "\t Mixed CASE \r" and row.app_id == "10"


def test_split_keeps_empty_fields(spark):
    df = spark.createDataFrame([("a,,b,",), ("",)], "value string")
    rows = {r.value: (r.fields, r.n_fields) for r in split_fields(df).collect()}
    assert rows["a,,b,"] == (["a", "", "b", ""], 4)
    assert rows[""] == ([""], 1)


def test_first_failing_position(spark):
    df = spark.createDataFrame([(with_field(12, "n/a"),), (with_field(9, "1e3"),), ("",)],
                               "value string")
    got = sorted(r.first_bad_position for r in rejected_lines(df, "full").collect())
    assert got == [0, 9]


def test_typed_values(spark):
    df = spark.createDataFrame([(with_field(9, " 1.9 "),), (with_field(1, "010"),)], "value string")
    rows = apply_types(parse_reviews(df, "full")).collect()
    assert sorted(r.votes_helpful for r in rows) == [1, 2]
    assert {r.app_id for r in rows} == {10}
    assert all(r.authorSteamid == 76561198000000001 for r in rows)


def test_parsing_never_throws_under_ansi(spark):
    # made-up garbage lines for the test
    junk = ["\u0000,￿", "9" * 40 + "," * 30, ",,,,,,,,,,,,,,,,,,,,,,", "-,+,.,e,NaN,inf"]
    df = spark.createDataFrame([(j,) for j in junk], "value string")
    for profile in ("full", "core", "text"):
        parse_reviews(df, profile).collect()
    apply_types(parse_reviews(df, "full")).collect()


@pytest.mark.parametrize("profile", list(parse.PROFILES.values()), ids=lambda p: p.name)
def test_line_pattern_agrees_with_field_checks(spark, profile):
    """Every odd form (made up for the test) at every position, and lines of every length."""
    good = "1,2,n,3,l,r,4,5,True,1,1,0.5,0,True,False,0,77,1,1,1.0,2.0,NaN,5.0".split(",")
    odd = [" 12", "12\n", "+7", "-2147483648", "-2147483649", "2147483647", "2147483648", "0002147483647", "1.", ".5", ".", "", "-", "1e3",
           " \t5\r", "٤", "99999999999", "true", " T ", "yEs", "-Inf", "1e5d", "x"]
    lines = [",".join([*good[:p], text, *good[p + 1:]]) for p in range(23) for text in odd]
    lines += [",".join(good[:k]) for k in range(24)] + [",".join(good) + ",,", None]
    found = spark.createDataFrame([(x,) for x in lines], "value string").select(
        F.coalesce(parse.line_check(F.col("value"), profile), F.lit(False)).alias("line"),
        F.coalesce(parse.profile_predicate(F.split("value", ",", -1), profile), F.lit(False)).alias("fields")).collect()
    assert all(r["line"] == r["fields"] for r in found)
    assert 100 < sum(r["line"] for r in found) < len(lines) - 50
