"""Property tests on generated lines and frames (all inputs are made up for the test)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revscope.operators.approval import approval, reviews_with_approval
from revscope.operators.merge import merge_rows
from revscope.operators.parse import apply_types, parse_reviews, rejected_lines
from revscope.operators.sentiment import first_sentence_labels

FIELD = st.sampled_from(["", "0", "1", "1.9", "-3", "1e3", "True", "false", "yes", "NaN", "inf",
                         "n/a", " 7 ", "010", "4294967295", '"q"', "x", "Très bien. Not bad!",
                         "\t", "9" * 30, "0x1F", ".5", "+", "-Infinity", "1.5d"])
LINE = st.lists(FIELD, min_size=0, max_size=26).map(",".join)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(LINE, min_size=1, max_size=30))
def test_parsing_never_throws_and_partitions_lines(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    kept = parse_reviews(df, "full").count()
    rejected = rejected_lines(df, "full").count()
    assert kept + rejected == len(lines)
    apply_types(parse_reviews(df, "full")).collect()
    for profile in ("core", "text"):
        parse_reviews(df, profile).collect()


BASE = ("0,10,Game,500,english,nice,1600000000,1600000001,True,2,0,0.5,1,True,False,False,"
        "76561198000000001,3,4,10.0,0.0,9.0,1610000000.0")


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["10", "010", "11", " 12"]),
                          st.sampled_from(["True", "false", "yes", "0", "T"]),
                          st.sampled_from(["Good game.", "Bad.", "", "!!!", "not good at all"])),
                min_size=1, max_size=40),
       st.integers(min_value=1, max_value=5))
def test_counts_and_row_preservation(spark, rows, parts):
    lines = []
    for i, (app, rec, text) in enumerate(rows):
        f = BASE.split(",")
        f[0], f[1], f[8], f[5] = str(i), app, rec, text
        lines.append(",".join(f))
    df = spark.createDataFrame([(x,) for x in lines], "value string").repartition(parts)
    core = parse_reviews(df, "core")
    a = approval(core).collect()
    assert sum(r.recommended_count + r.not_recommended_count for r in a) == len(rows)
    assert reviews_with_approval(core).count() == len(rows)
    fixes = spark.createDataFrame([], "token string, corrected string")
    weights = spark.createDataFrame([("good", 1), ("bad", -1), ("not_good", -1)], "term string, weight bigint")
    labelled = first_sentence_labels(core, fixes, weights)
    assert labelled.count() == len(rows)
    one = first_sentence_labels(core.coalesce(1), fixes, weights)
    key = ["index", "predicted_sentiment"]
    assert sorted(map(tuple, labelled.select(key).collect()), key=str) == sorted(
        map(tuple, one.select(key).collect()), key=str)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 20), st.text(max_size=3)), max_size=15, unique_by=lambda r: r[0]),
       st.lists(st.tuples(st.integers(0, 30), st.text(max_size=3)), max_size=15, unique_by=lambda r: r[0]))
def test_default_upsert_is_idempotent_on_unique_keys(spark, target, source):
    schema = "k string, v string"
    t = spark.createDataFrame([(str(k), v) for k, v in target], schema)
    s = spark.createDataFrame([(str(k), v) for k, v in source], schema)
    once = merge_rows(t, s, keys=("k",))
    twice = merge_rows(once, s, keys=("k",))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.select("k").distinct().count() == len({k for k, _ in target} | {k for k, _ in source})
    assert once.where(F.col("k").isin([str(k) for k, _ in source])).count() == len(source)
