"""Sentiment scoring with a weighted word list (lexicon) and spelling correction.

A sentence's score is the sum of the weights of its terms (see
:func:`revscope.operators.text.sentence_terms`); above 0 is ``positive``, below 0
``negative``, 0 ``neutral``. A review's label is its first sentence's label, NULL
when it has no sentence.

Scores depend only on a sentence's token sequence, so each distinct sequence is
scored once and the result joined back to the rows. The scoring joins (token to
correction, term to weight) run against stored tables, which Spark broadcasts when
their size allows it and shuffles otherwise; the plan is the same for any word list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.functions.text import first_sentence, lower_chars, sentences_of, tokens_of
from revscope.operators.text import review_sentences, sentence_terms, spelling_corrections, text_tokens
from revscope.session import materialize

EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def prepare_lexicon(lexicon: DataFrame, term_col: str = "term", weight_col: str = "weight") -> DataFrame:
    """Normalise a hand-kept word list: trim and lower-case terms, count equal rows
    once, and sum the weights of a term left with several."""
    clean = lexicon.select(
        lower_chars(F.regexp_replace(F.col(term_col), EDGE_SPACE_PATTERN, "")).alias("term"),
        F.col(weight_col).cast("bigint").alias("weight"),
    ).distinct()
    return clean.groupBy("term").agg(F.sum("weight").alias("weight"))


def label_of(score: Column) -> Column:
    return (
        F.when(score > 0, F.lit("positive"))
        .when(score < 0, F.lit("negative"))
        .when(score == 0, F.lit("neutral"))
    )


def token_key(sentence: Column) -> Column:
    """Space-joined tokens: everything a sentence's score depends on."""
    return F.array_join(tokens_of(sentence), " ")


def score_keys(keys: DataFrame, corrections: DataFrame, weights: DataFrame,
               bias: Column | int = 0) -> DataFrame:
    """Score each distinct token key: ``(tkey, score)``.

    ``weights`` is ``(term, weight)``; unknown terms weigh 0. ``bias`` is added.
    """
    distinct_keys = keys.select("tkey").where(F.col("tkey").isNotNull()).distinct()
    terms = sentence_terms(distinct_keys.withColumnRenamed("tkey", "sentence")
                           .withColumn("tkey", F.col("sentence")),
                           corrections, keep=("tkey",))
    w = weights.select(F.col("term").alias("_term"), F.col("weight").alias("_w"))
    scored = terms.join(w, terms["term"] == w["_term"], "left").groupBy("tkey").agg(
        F.sum(F.coalesce(F.col("_w"), F.lit(0).cast("bigint"))).alias("score")
    )
    bias_col = bias if isinstance(bias, Column) else F.lit(bias)
    return scored.select("tkey", (F.col("score") + bias_col).cast("bigint").alias("score"))


def sentence_scores(rows: DataFrame, corrections: DataFrame, weights: DataFrame,
                    text_col: str = "review", id_cols=("index", "review_id")) -> DataFrame:
    """One row per sentence: ids, ``sentence_no``, ``score`` and ``label``."""
    sents = review_sentences(rows, text_col, id_cols).withColumn("tkey", token_key(F.col("sentence")))
    scores = score_keys(sents, corrections, weights)
    return sents.join(scores, on="tkey", how="left").select(
        *id_cols, "sentence_no", "score", label_of(F.col("score")).alias("label")
    )


def first_sentence_labels(rows: DataFrame, corrections: DataFrame, weights: DataFrame,
                          text_col: str = "review", label_col: str = "predicted_sentiment",
                          bias: Column | int = 0, score_col: str | None = None) -> DataFrame:
    """Every row with the label of its first sentence appended (NULL: no sentence).

    Row count and columns are kept; only ``label_col`` (and ``score_col`` if
    named) are added.
    """
    keyed = rows.withColumn("_tkey", token_key(first_sentence(F.col(text_col))))
    scores = score_keys(keyed.select(F.col("_tkey").alias("tkey")), corrections, weights, bias)
    scores = scores.select(F.col("tkey").alias("_tkey"), F.col("score").alias("_score"))
    out = keyed.join(scores, on="_tkey", how="left")
    extra = [label_of(F.col("_score")).alias(label_col)]
    if score_col:
        extra.insert(0, F.col("_score").alias(score_col))
    return out.select(*rows.columns, *extra)


def label_first_sentences(rows: DataFrame, weights: DataFrame, dictionary: DataFrame | None,
                          text_col: str = "review",
                          label_col: str = "predicted_sentiment") -> DataFrame:
    """Append each row's first-sentence label (NULL when it has no sentence).

    Spelling is corrected once per distinct token of the first sentences.
    """
    if dictionary is None:
        fixes = rows.sparkSession.createDataFrame([], "token string, corrected string")
    else:
        tokens = text_tokens(rows.select(first_sentence(F.col(text_col)).alias("first")), "first")
        fixes = materialize(spelling_corrections(tokens, dictionary), "spelling-fixes")
    return first_sentence_labels(rows, fixes, weights, text_col, label_col)


def overall_scores(rows: DataFrame, corrections: DataFrame, weights: DataFrame,
                   text_col: str = "review", id_cols=("index", "review_id")) -> DataFrame:
    """Per row: the sum of all its sentence scores and the number of sentences.

    Equal reviews are scored once. The rows meet the scores by a digest of the review's
    tokens, so each distinct text is shuffled once and the rows go without theirs.
    """
    keyed = rows.withColumn("_keys", F.transform(sentences_of(F.col(text_col)), lambda s: token_key(s)))
    keyed = keyed.withColumn("_review", F.unhex(F.sha2(F.array_join("_keys", "\n"), 256)))
    distinct_reviews = keyed.where(F.size("_keys") > 0).groupBy("_review").agg(F.any_value("_keys").alias("_keys"))
    terms = sentence_terms(distinct_reviews.select("_review", F.explode_outer("_keys").alias("sentence")),
                           corrections, keep=("_review",))
    totals = terms.join(weights.select("term", "weight"), "term", "left").groupBy("_review").agg(
        F.sum(F.coalesce("weight", F.lit(0).cast("bigint"))).alias("total_score"))
    out = keyed.select(*id_cols, "_review", F.size("_keys").alias("n_sentences")).join(totals, "_review", "left")
    return out.select(
        *id_cols,
        F.col("total_score").cast("bigint").alias("total_score"),
        F.col("n_sentences").cast("int").alias("n_sentences"),
        label_of(F.col("total_score")).alias("overall_sentiment"),
    )
