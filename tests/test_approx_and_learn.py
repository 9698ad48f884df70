"""Approximate reports against exact answers, and the learned model's plumbing."""

from collections import Counter

from pyspark.sql import functions as F

from revscope.plans import queries as q


def test_approx_distinct_authors(spark, data_dir):
    folder = data_dir("sf0.01")
    exact = {r.app_id: r.n for r in q.full_rows(spark, folder).groupBy("app_id").agg(
        F.count_distinct("authorSteamid").alias("n")).collect()}
    got = {r.app_id: r.approx_authors for r in q.approx_distinct_authors_by_app(spark, folder).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[a] - exact[a]) <= 0.05 * exact[a] for a in exact)
    assert close >= 0.95 * len(exact) and min(got.values()) >= 1


def test_approx_quantiles(spark, data_dir):
    folder = data_dir("sf0.01")
    rows = q.approx_playtime_quantiles_by_app(spark, folder).collect()
    plays = {}
    for r in q.core_rows(spark, folder).select("app_id", "authorPlaytime_forever").collect():
        try:
            v = float(r.authorPlaytime_forever)
        except ValueError:
            continue
        if v == v and abs(v) != float("inf"):
            plays.setdefault(r.app_id, []).append(v)
    for r in rows:
        vals = sorted(plays[r.app_id])
        n = len(vals)
        assert r.reviews == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1


def test_approx_top_terms(spark, data_dir):
    folder = data_dir("sf0.01")
    tokens = [t for r in q.sentence_tokens(spark, folder).select("token").collect() for t in [r.token]]
    exact = Counter(tokens)
    total = len(tokens)
    got = {r.token: r.approx_count for r in q.approx_top_terms(spark, folder).collect()}
    for t, c in exact.items():
        if c >= 0.01 * total:
            assert t in got
    for t, c in got.items():
        assert exact[t] >= 0.009 * total and abs(c - exact[t]) <= 0.001 * total


def test_evaluation_agrees_with_mllib(spark, data_dir):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    folder = data_dir("sf0.01")
    learned = q._learned(spark, folder)
    mine = q.classifier_evaluation(spark, folder).first()
    codes = {"positive": 0.0, "negative": 1.0, "neutral": 2.0}
    code = F.create_map(*[F.lit(x) for kv in codes.items() for x in kv])
    truth = F.when(F.col("recommended").rlike("(?i)^\\s*(true|t|yes|y|1)\\s*$"), "positive").otherwise("negative")
    df = learned.select(code[truth].alias("label"),
                        code[F.coalesce(F.col("predicted"), F.lit("neutral"))].alias("prediction"))
    for metric, mine_value in (("accuracy", mine.accuracy), ("weightedRecall", mine.weighted_recall)):
        ev = MulticlassClassificationEvaluator(metricName=metric)
        assert abs(ev.evaluate(df) - mine_value) < 1e-9
    assert 0.5 < mine.accuracy <= 1.0


def test_text_classifier_predicts_held_out_rows(spark, data_dir):
    folder = data_dir("sf0.01")
    out = q.text_classifier_predictions(spark, folder)
    rows = out.collect()
    held = q.core_rows(spark, folder).where(q._held_out(F.col("review_id"))).count()
    assert len(rows) == held
    accuracy = sum(r.truth == r.predicted for r in rows) / len(rows)
    assert accuracy > 0.6
