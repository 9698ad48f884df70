"""Plan shape: no Python evaluation, parsing without shuffles, scalable joins."""

from revscope.operators.approval import attach_approval, approval
from revscope.operators.parse import parse_reviews
from revscope.plans import queries as q


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parsing_is_narrow_and_jvm_only(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/review_lines.parquet")
    p = plan(parse_reviews(lines, "full"))
    assert "Exchange" not in p and "Python" not in p and "ArrowEval" not in p


def test_labelling_has_no_python(spark, data_dir):
    p = plan(q.first_sentence_sentiment(spark, data_dir("sf0.001")))
    assert "Python" not in p and "ArrowEval" not in p


def test_small_stored_approval_is_broadcast(spark, data_dir):
    p = plan(q.reviews_with_stored_approval(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in p and "hashpartitioning" not in p


def test_registered_parse_has_no_exchange(spark, data_dir):
    assert "Exchange" not in plan(q.parse_full_profile(spark, data_dir("sf0.001")))


def test_overall_scores_shuffle_each_text_once(spark, data_dir):
    """One exchange brings equal reviews together, the other one the rows without their texts."""
    p = plan(q.review_overall_sentiment(spark, data_dir("sf0.001")))
    assert p.count("hashpartitioning(_review#") == 2
