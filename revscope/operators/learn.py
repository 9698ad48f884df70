"""Learning sentiment from reviews labelled by their own recommendation.

* :func:`naive_bayes_weights` fits a two-class multinomial naive Bayes model with
  add-one smoothing and expresses it as integer term weights (millionths of a
  log-likelihood ratio) plus a bias, so it plugs into the same scoring as a
  hand-kept word list.
* :func:`evaluate_labels` computes accuracy and class-weighted precision, recall
  and F1 with one grouped count.
* :func:`tfidf` gives exact per-document term weights; :func:`fit_text_classifier`
  fits MLlib's hashed TF-IDF + naive Bayes pipeline.

All training statistics are grouped aggregates (map-side partial, then one
shuffle keyed by term); model totals enter as scalar subqueries, not joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.functions.lenient import bool_value
from revscope.functions.text import TOKEN_PATTERN, first_sentence, negated_terms, tokens_of
from revscope.operators.sentiment import label_of
from revscope.operators.trends import totals_before

SCALE = 1_000_000  # weights are integer millionths


def with_first_sentence_terms(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add the uncorrected, negation-marked terms of the first sentence (NULL: none).

    Tokens are materialised in their own column first, so the negation lambda,
    which looks at each token's predecessor, reads an array instead of
    re-running the tokenizer per element.
    """
    tokens = df.withColumn("_fs_tokens", tokens_of(first_sentence(F.col(text_col))))
    return tokens.withColumn(out_col, negated_terms(F.col("_fs_tokens"))).drop("_fs_tokens")


def naive_bayes_weights(train: DataFrame, text_col: str = "review",
                        label_col: str = "recommended") -> DataFrame:
    """``(term, weight)`` rows plus one row with a NULL term holding the bias.

    weight = round(1e6 * (ln((p+1)/(P+V)) - ln((n+1)/(N+V)))), where p, n are a
    term's occurrences in positive and negative rows, P, N all term occurrences
    per class and V the number of distinct terms; bias = round(1e6 * ln(rows
    positive / rows negative)). Rounding is half away from zero.
    """
    rows = with_first_sentence_terms(
        train.select(F.coalesce(bool_value(F.col(label_col)), F.lit(False)).alias("_pos"),
                     F.col(text_col)), text_col, "_terms")
    terms = rows.select("_pos", F.explode_outer("_terms").alias("term")).where("term is not null")
    counts = terms.groupBy("term").agg(
        F.count_if(F.col("_pos")).alias("p"), F.count_if(~F.col("_pos")).alias("n")
    )
    # one scalar subquery (evaluated once, reusing the counts' shuffle) for all totals
    totals = counts.agg(F.struct(F.sum("p").alias("P"), F.sum("n").alias("N"),
                                 F.count(F.lit(1)).alias("V"))).scalar()
    P, N, V = totals.getField("P"), totals.getField("N"), totals.getField("V")
    weight = F.round(
        F.lit(float(SCALE)) * (
            F.ln((F.col("p") + 1) / (P + V)) - F.ln((F.col("n") + 1) / (N + V))
        )
    ).cast("bigint")
    class_rows = rows.agg(
        F.count_if(F.col("_pos")).alias("n_pos"), F.count_if(~F.col("_pos")).alias("n_neg"))
    bias = class_rows.select(
        F.lit(None).cast("string").alias("term"),
        F.round(F.lit(float(SCALE)) * F.ln(F.try_divide(F.col("n_pos"), F.col("n_neg"))))
        .cast("bigint").alias("weight"),
    )
    return counts.select("term", weight.alias("weight")).unionByName(bias)


def learned_labels(rows: DataFrame, model: DataFrame, text_col: str = "review") -> DataFrame:
    """Rows with ``score`` (bias + term weights of the first sentence) and ``predicted``.

    Each distinct term sequence is scored once and joined back.
    """
    weights = model.where(F.col("term").isNotNull())
    bias = model.where(F.col("term").isNull()).agg(F.sum("weight")).scalar()
    keyed = with_first_sentence_terms(rows, text_col, "_terms")
    keyed = keyed.withColumn("_tkey", F.array_join(F.col("_terms"), " ")).drop("_terms")
    distinct_keys = keyed.select("_tkey").where(F.col("_tkey").isNotNull()).distinct()
    terms = distinct_keys.select("_tkey", F.explode(F.split(F.col("_tkey"), " ")).alias("term"))
    w = weights.select(F.col("term").alias("_term"), F.col("weight").alias("_w"))
    scores = terms.join(w, terms["term"] == w["_term"], "left").groupBy("_tkey").agg(
        (F.sum(F.coalesce(F.col("_w"), F.lit(0).cast("bigint"))) + F.coalesce(bias, F.lit(0)))
        .cast("bigint").alias("score")
    )
    out = keyed.join(scores, on="_tkey", how="left")
    return out.select(*rows.columns, "score", label_of(F.col("score")).alias("predicted"))


def truth_label(flag: Column) -> Column:
    return F.when(F.coalesce(bool_value(flag), F.lit(False)), F.lit("positive")).otherwise(
        F.lit("negative"))


def evaluate_labels(df: DataFrame, truth_col: str = "truth", prediction_col: str = "predicted") -> DataFrame:
    """One row: rows, accuracy, weighted precision, recall and F1.

    A NULL prediction counts as ``neutral``, which matches no truth. Per-class
    statistics come from one grouped count of (truth, prediction) pairs.
    """
    pairs = df.select(
        F.col(truth_col).alias("t"), F.coalesce(F.col(prediction_col), F.lit("neutral")).alias("p")
    ).groupBy("t", "p").count()
    stats = pairs.agg(
        F.sum("count").alias("rows"),
        F.sum(F.when(F.col("t") == F.col("p"), F.col("count")).otherwise(0)).alias("correct"),
        *[
            F.sum(F.when(F.col("t") == c, F.col("count")).otherwise(0)).alias(f"truth_{c}")
            for c in ("positive", "negative")
        ],
        *[
            F.sum(F.when(F.col("p") == c, F.col("count")).otherwise(0)).alias(f"pred_{c}")
            for c in ("positive", "negative")
        ],
        *[
            F.sum(F.when((F.col("t") == c) & (F.col("p") == c), F.col("count")).otherwise(0)).alias(f"hit_{c}")
            for c in ("positive", "negative")
        ],
    )
    cols = {}
    for c in ("positive", "negative"):
        hit, pred, truth = F.col(f"hit_{c}"), F.col(f"pred_{c}"), F.col(f"truth_{c}")
        prec = F.coalesce(F.try_divide(hit, pred), F.lit(0.0))
        rec = F.coalesce(F.try_divide(hit, truth), F.lit(0.0))
        f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
        share = F.try_divide(truth, F.col("rows"))
        cols[c] = (prec * share, rec * share, f1 * share)
    return stats.select(
        F.col("rows").cast("bigint").alias("rows"),
        F.try_divide(F.col("correct"), F.col("rows")).alias("accuracy"),
        (cols["positive"][0] + cols["negative"][0]).alias("weighted_precision"),
        (cols["positive"][1] + cols["negative"][1]).alias("weighted_recall"),
        (cols["positive"][2] + cols["negative"][2]).alias("weighted_f1"),
    )


def ranking_quality(df: DataFrame, truth_col: str = "truth", score_col: str = "score") -> DataFrame:
    """One row: positives, negatives and the area under the ROC curve of the integer scores.

    That is the share of pairs of a positive and a negative row in which the positive one has the
    higher score; equal scores count half. Rows without a score don't count. Rows are summed per
    score first, and the sums of lower scores come slice by slice, so no task sorts them all.
    """
    scores = df.where(F.col(score_col).isNotNull()).groupBy(F.col(score_col).cast("bigint").alias("score")).agg(
        F.count_if(F.col(truth_col) == "positive").alias("positives"), F.count_if(F.col(truth_col) == "negative").alias("negatives"))
    lower = totals_before(scores.select("score", F.col("negatives").alias("lower")), "score", F.floor(F.col("score") / SCALE), ["lower"])
    won = F.sum(F.col("positives") * (F.col("lower") + F.col("negatives") / 2))
    sums = scores.join(lower, "score").agg(F.coalesce(F.sum("positives"), F.lit(0)).alias("positives"),
                                           F.coalesce(F.sum("negatives"), F.lit(0)).alias("negatives"), won.alias("won"))
    return sums.select("positives", "negatives", F.try_divide("won", F.col("positives").cast("double") * F.col("negatives")).alias("auc"))


def tfidf(docs: DataFrame, text_col: str = "review", id_cols=("index", "review_id")) -> DataFrame:
    """One row per document and distinct term: tf, idf = ln((N+1)/(df+1)), tf*idf.

    Every input row is its own document (repeats included). Terms are counted inside the
    row, as runs of its sorted tokens; only document frequencies and their join by term
    move data.
    """
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    # as a generator's output, the list isn't built again for the filter
    sorted_tokens = docs.select(*id_cols, F.explode(F.array(F.array_sort(tokens_of(F.col(text_col))))).alias("_t")).where(F.size("_t") > 0)
    starts = F.filter(F.sequence(F.lit(0), F.size("_t") - 1),
                      lambda i: (i == 0) | (F.get(F.col("_t"), i) != F.get(F.col("_t"), i - 1)))
    runs = sorted_tokens.select(*id_cols, "_t", starts.alias("_s"))
    # (term, count) pairs are built before the explode, so no row carries the whole text's tokens
    counted = F.transform(F.sequence(F.lit(0), F.size("_s") - 1), lambda k: F.struct(
        F.get(F.col("_t"), F.get(F.col("_s"), k)).alias("term"),
        (F.coalesce(F.get(F.col("_s"), k + 1), F.size("_t")) - F.get(F.col("_s"), k)).cast("bigint").alias("tf")))
    tf = runs.select(*id_cols, F.inline_outer(counted)).where("term is not null")
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = df_.select("term", F.ln((n_docs + F.lit(1.0)) / (F.col("df") + 1)).alias("idf"))
    return tf.join(idf, on="term").select(
        *id_cols, "term", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def fit_text_classifier(train: DataFrame, text_col: str = "review", label_col: str = "label",
                        num_features: int = 1 << 18):
    """Fit tokenizer -> hashed TF -> IDF -> label index -> naive Bayes (MLlib)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer

    tokenizer = RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=TOKEN_PATTERN,
                               gaps=False, toLowercase=True)
    tf = HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=num_features)
    idf = IDF(inputCol="_tf", outputCol="_features")
    indexer = StringIndexer(inputCol=label_col, outputCol="_label", handleInvalid="keep")
    nb = NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                    modelType="multinomial", smoothing=1.0)
    model = Pipeline(stages=[tokenizer, tf, idf, indexer, nb]).fit(train)
    labels = model.stages[3].labels
    to_label = IndexToString(inputCol="_prediction", outputCol="predicted_label", labels=labels)
    return model, to_label
