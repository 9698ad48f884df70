"""Every query with reference SQL equals DuckDB's answer on the same tables."""

import pytest

from oracle_compare import diff, duck, duck_rows, spark_rows
from revscope.plans import queries as q
from revscope.plans.expected_sql import EXPECTED_SQL
from revscope.streaming import jobs

FAST = sorted(EXPECTED_SQL)


def query(name):
    return getattr(q, name, None) or getattr(jobs, name)


@pytest.mark.parametrize("name", FAST)
def test_matches_expected_sql_small(spark, data_dir, name):
    folder = data_dir("sf0.001")
    got = spark_rows(query(name)(spark, folder))
    want = duck_rows(duck(folder), EXPECTED_SQL[name])
    assert diff(got, want) == ""


@pytest.mark.parametrize("name", FAST)
def test_matches_expected_sql_odd_rows(spark, data_dir, name):
    folder = data_dir("odd")
    got = spark_rows(query(name)(spark, folder))
    want = duck_rows(duck(folder), EXPECTED_SQL[name])
    assert diff(got, want) == ""


@pytest.mark.parametrize("name", ["approval_by_app", "parse_full_profile", "first_sentence_sentiment",
                                  "spelling_corrections",
                                  "naive_bayes_weights", "dump_changes"])
def test_matches_expected_sql_larger(spark, data_dir, name):
    folder = data_dir("sf0.01")
    got = spark_rows(query(name)(spark, folder))
    want = duck_rows(duck(folder), EXPECTED_SQL[name])
    assert diff(got, want) == ""
