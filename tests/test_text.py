"""Sentence, token, spelling and scoring rules on hand-made reviews."""

from pyspark.sql import functions as F

from revscope.functions.text import first_sentence, sentences_of, tokens_of
from revscope.operators.sentiment import first_sentence_labels, prepare_lexicon, sentence_scores
from revscope.operators.text import spelling_corrections


def one(spark, expr, text):
    return spark.createDataFrame([(text,)], "t string").select(expr(F.col("t")).alias("x")).first().x


def test_sentences(spark):
    assert one(spark, sentences_of, "Good game. Bad ending.") == ["Good game.", "Bad ending."]
    assert one(spark, sentences_of, "!!!") == []
    assert one(spark, sentences_of, "") == []
    assert one(spark, sentences_of, "  Wow!!  ok?\tfine") == ["Wow!!", "ok?", "fine"]
    assert one(spark, first_sentence, "...") is None


def test_tokens(spark):
    assert one(spark, tokens_of, "Not good") == ["not", "good"]
    assert one(spark, tokens_of, "don't co-op") == ["don", "t", "co", "op"]
    assert one(spark, tokens_of, "Très bien") == ["très", "bien"]
    assert one(spark, tokens_of, "ΣΑΣ İ") == ["σασ", "i"]


def model(spark):
    lexicon = spark.createDataFrame(
        [("good", 1), ("great", 1), ("Great", 1), ("bad", -1), (" not_good", -1), ("game ", 0)],
        "term string, weight int")
    dictionary = spark.createDataFrame([("game", 10), ("good", 5), ("gone", 7)],
                                       "word string, freq bigint")
    return prepare_lexicon(lexicon), dictionary


def test_lexicon_is_normalised(spark):
    weights, _ = model(spark)
    got = {r.term: r.weight for r in weights.collect()}
    assert got == {"good": 1, "great": 1, "bad": -1, "not_good": -1, "game": 0}


def test_spelling(spark):
    _, dictionary = model(spark)
    toks = spark.createDataFrame([("gamme",), ("goid",), ("game",), ("xyzzy",), ("gam",)], "token string")
    got = {r.token: r.corrected for r in spelling_corrections(toks, dictionary).collect()}
    # 'goid' is one edit from 'good' only; 'gam' is too short to correct
    assert got == {"gamme": "game", "goid": "good"}


def test_labels(spark):
    weights, dictionary = model(spark)
    reviews = ["Good game. Bad ending.", "Not good", "", "!!!", "NOT GOOD", "goood fun"]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(reviews)], "index string, review string")
    toks = rows.select(F.explode(tokens_of(F.col("review"))).alias("token"))
    fixes = spelling_corrections(toks, dictionary)
    got = {r["index"]: r.predicted_sentiment
           for r in first_sentence_labels(rows, fixes, weights).collect()}
    assert got == {"0": "positive", "1": "negative", "2": None, "3": None, "4": "negative",
                   "5": "positive"}
    scores = {(r["index"], r.sentence_no): r.score for r in
              sentence_scores(rows.withColumn("review_id", F.col("index")), fixes, weights).collect()}
    assert scores[("0", 1)] == -1 and scores[("1", 0)] == -1


