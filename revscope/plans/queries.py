"""Named queries over a data folder of review tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds
``review_lines.parquet`` (the raw dump), ``review_update_lines.parquet`` (a later
dump of changed and new reviews), ``sentiment_lexicon.parquet`` and
``spelling_dictionary.parquet``, and returns a DataFrame. Jobs that store tables
write them below the session's shared checkpoint folder, in a fresh location per
call, and return what they read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revscope.functions.lenient import bool_value, double_value, int_value
from revscope.operators import approval as appr
from revscope.operators import (
    drift,
    learn,
    phrases,
    ratings,
    reports,
    sentiment,
    suggestions,
    text,
    trends,
    typing_errors,
)
from revscope.operators.parse import (
    CORE,
    FULL,
    TEXT,
    apply_types,
    drop_incomplete,
    parse_reviews,
    profile_summary,
    realigned_reviews,
    rejected_lines,
    split_fields,
    unrecoverable_lines,
)
from revscope.operators.sentiment import label_first_sentences
from revscope.session import materialize, new_location
from revscope.sources.csv_export import read_csv_export
from revscope.sources.lines import read_lines, table_path
from revscope.sources.tables import read_table

HOLDOUT_MODULUS = 5  # reviews whose id is divisible by this are held out


# -- inputs ------------------------------------------------------------------
def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, "review_lines"))


def update_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, table_path(data_dir, "review_update_lines"))


def core_rows(spark, data_dir) -> DataFrame:
    return parse_reviews(lines(spark, data_dir), CORE)


def full_rows(spark, data_dir) -> DataFrame:
    return parse_reviews(lines(spark, data_dir), FULL)


def lexicon(spark, data_dir) -> DataFrame:
    return sentiment.prepare_lexicon(spark.read.parquet(table_path(data_dir, "sentiment_lexicon")))


def dictionary(spark, data_dir) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "spelling_dictionary"))


def corrections_for(spark, data_dir, rows: DataFrame, text_col: str = "review") -> DataFrame:
    """Spelling fixes for every distinct token of ``rows``' texts, computed once."""
    return materialize(
        text.spelling_corrections(text.text_tokens(rows, text_col), dictionary(spark, data_dir)))


def labelled_core(spark, data_dir) -> DataFrame:
    return label_first_sentences(core_rows(spark, data_dir), lexicon(spark, data_dir),
                                 dictionary(spark, data_dir))


# -- parsing -----------------------------------------------------------------
def split_line_fields(spark, data_dir):
    return split_fields(lines(spark, data_dir))


def field_count_histogram(spark, data_dir):
    return reports.field_count_histogram(split_fields(lines(spark, data_dir)))


def parse_full_profile(spark, data_dir):
    return full_rows(spark, data_dir)


def parse_core_profile(spark, data_dir):
    return core_rows(spark, data_dir)


def parse_text_profile(spark, data_dir):
    return parse_reviews(lines(spark, data_dir), TEXT)


def rejected_lines_report(spark, data_dir):
    """Quarantine: store the lines the full profile rejects, then read them back."""
    return materialize(rejected_lines(lines(spark, data_dir), FULL), "rejected_lines")


def realigned_review_table(spark, data_dir):
    """Store the intact reviews with those that commas had shifted; quarantine all other lines."""
    dump = lines(spark, data_dir)
    materialize(unrecoverable_lines(dump), "unrecoverable_lines")
    return materialize(realigned_reviews(dump), "realigned_reviews")


def rejected_lines_by_cause(spark, data_dir):
    """Rejected dump lines counted by first failing position and number of fields."""
    return rejected_lines(lines(spark, data_dir), FULL).groupBy(
        "first_bad_position", "n_fields").agg(F.count(F.lit(1)).alias("lines"))


def parse_profile_summary(spark, data_dir):
    return profile_summary(lines(spark, data_dir))


def typed_reviews(spark, data_dir):
    return apply_types(full_rows(spark, data_dir))


def complete_typed_reviews(spark, data_dir):
    return drop_incomplete(typed_reviews(spark, data_dir))


def preview_first_rows(spark, data_dir, n: int = 20):
    rows = core_rows(spark, data_dir)
    order = [int_value(F.col("index")).asc_nulls_last(),
             int_value(F.col("review_id")).asc_nulls_last(), F.col("review").asc()]
    first = rows.orderBy(*order).limit(n)
    # ranks the n rows already taken; the window sees at most n rows
    w = Window.orderBy(*order)
    return first.select(F.row_number().over(w).cast("int").alias("pos"), *rows.columns)


# -- approval ----------------------------------------------------------------
def vote_counts_by_app(spark, data_dir):
    return appr.vote_counts(core_rows(spark, data_dir))


def approval_by_app(spark, data_dir):
    return appr.approval(core_rows(spark, data_dir))


def approval_by_app_full(spark, data_dir):
    return appr.approval(full_rows(spark, data_dir))


def recommended_values_by_app(spark, data_dir):
    return appr.collect_votes(full_rows(spark, data_dir))


def reviews_with_approval(spark, data_dir):
    return appr.reviews_with_approval(core_rows(spark, data_dir))


def reviews_with_stored_approval(spark, data_dir):
    """Approval attached from a table stored first, which Spark broadcasts when it is small."""
    rows = core_rows(spark, data_dir)
    return appr.attach_approval(rows, materialize(appr.approval(rows), "approval"))


def approval_by_app_language(spark, data_dir):
    return reports.grouped_approval(core_rows(spark, data_dir), ["app_id", "language"])


def approval_by_purchase_source(spark, data_dir):
    rows = full_rows(spark, data_dir)
    return reports.grouped_approval(rows, [
        "app_id",
        bool_value(F.col("steam_purchase")).alias("steam_purchase"),
        bool_value(F.col("received_for_free")).alias("received_for_free"),
    ])


def approval_by_month(spark, data_dir):
    rows = full_rows(spark, data_dir)
    return reports.grouped_approval(
        rows, ["app_id", reports.epoch_month(F.col("timestamp_created")).alias("month")])


def approval_by_early_access(spark, data_dir):
    """Approval per game split by whether the review was written during early access."""
    rows = full_rows(spark, data_dir)
    return reports.grouped_approval(rows, [
        "app_id",
        bool_value(F.col("written_during_early_access")).alias("written_during_early_access"),
    ])


def language_share_by_app(spark, data_dir):
    """Per game and language: reviews and the language's share of the game's reviews.

    Per-game totals come from a second aggregate joined back by game, not from
    a window over the game, so a popular game is never one task.
    """
    rows = core_rows(spark, data_dir)
    per_lang = rows.groupBy("app_id", "language").agg(F.count(F.lit(1)).alias("reviews"))
    totals = per_lang.groupBy("app_id").agg(F.sum("reviews").alias("_total"))
    return per_lang.join(totals, on="app_id").select(
        "app_id", "language", "reviews",
        (F.col("reviews") / F.col("_total") * 100).alias("share_pct"))


def top_apps_by_approval(spark, data_dir, k: int = 10):
    a = approval_by_app(spark, data_dir).withColumn(
        "reviews", F.col("recommended_count") + F.col("not_recommended_count"))
    order = [F.col("percentage_liked").desc_nulls_last(), F.col("reviews").desc(),
             F.col("app_id").asc()]
    top = a.orderBy(*order).limit(k)
    w = Window.orderBy(*order)  # over the k rows already taken
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "app_id",
                      "percentage_liked", "reviews")


# -- reports -----------------------------------------------------------------
def review_volume_by_day(spark, data_dir):
    return reports.review_volume_by_day(full_rows(spark, data_dir))


def most_helpful_reviews_per_app(spark, data_dir):
    return reports.most_helpful_reviews(full_rows(spark, data_dir))


def author_review_summary(spark, data_dir):
    return reports.author_summary(full_rows(spark, data_dir))


def playtime_by_recommendation(spark, data_dir):
    return reports.playtime_by_recommendation(core_rows(spark, data_dir))


def edited_reviews(spark, data_dir):
    return reports.edited_reviews(full_rows(spark, data_dir))


def duplicate_lines_report(spark, data_dir):
    return reports.duplicate_lines(lines(spark, data_dir))


def repeated_review_ids(spark, data_dir):
    return reports.repeated_review_ids(full_rows(spark, data_dir))


def dump_changes(spark, data_dir):
    return reports.dump_changes(parse_reviews(update_lines(spark, data_dir), FULL),
                                full_rows(spark, data_dir))


def app_name_variants(spark, data_dir):
    return reports.app_name_variants(core_rows(spark, data_dir))


def review_length_by_app(spark, data_dir):
    return reports.review_length_by_app(core_rows(spark, data_dir))


def worst_review_week_by_app(spark, data_dir):
    return reports.worst_review_weeks(full_rows(spark, data_dir))


def author_approval_bias(spark, data_dir, least_reviews: int = 10):
    return reports.author_bias(full_rows(spark, data_dir), approval_by_app_full(spark, data_dir), least_reviews)


def account_and_game_ratings(spark, data_dir):
    return ratings.mutual_ratings(full_rows(spark, data_dir))


def games_liked_together(spark, data_dir, k: int = 10):
    return reports.games_liked_together(full_rows(spark, data_dir), k)


def game_suggestions(spark, data_dir, k: int = 10):
    return suggestions.game_suggestions(full_rows(spark, data_dir), k)


def dump_drift_report(spark, data_dir):
    """The later dump's columns against those of the first, to be read before they are merged."""
    return drift.dump_drift(update_lines(spark, data_dir), lines(spark, data_dir))


# -- development over time ---------------------------------------------------
def approval_when_written(spark, data_dir):
    return trends.approval_when_written(full_rows(spark, data_dir))


def adjusted_approval_by_app(spark, data_dir):
    return trends.adjusted_approval(materialize(approval_by_app_full(spark, data_dir), "approval"))


def approval_periods_by_app(spark, data_dir):
    return trends.approval_periods(full_rows(spark, data_dir))


def rolling_audience_by_app(spark, data_dir):
    """Each game's audience over 28 days, read from stored daily summaries."""
    return trends.rolling_audience(materialize(trends.daily_summaries(full_rows(spark, data_dir)), "daily_audience"))


# -- approximate -------------------------------------------------------------
def approx_distinct_authors_by_app(spark, data_dir, rsd: float = 0.01):
    return full_rows(spark, data_dir).groupBy("app_id").agg(
        F.greatest(F.approx_count_distinct("authorSteamid", rsd), F.lit(1)).cast("bigint")
        .alias("approx_authors"),
        F.count(F.lit(1)).alias("reviews"),
    )


def approx_playtime_quantiles_by_app(spark, data_dir, accuracy: int = 10_000):
    play = double_value(F.col("authorPlaytime_forever"))
    rows = core_rows(spark, data_dir).select("app_id", play.alias("play")).where(
        reports.finite(F.col("play")))
    q = F.percentile_approx("play", [0.5, 0.9], accuracy)
    return rows.groupBy("app_id").agg(F.count(F.lit(1)).alias("reviews"), q.alias("_q")).select(
        "app_id", "reviews", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_terms(spark, data_dir, share: float = 0.01):
    """Tokens making up at least ``share`` of all tokens.

    Counts are exact per-token aggregates (map-side partial, then one shuffle of
    at most one row per distinct token and partition); the threshold compares
    with the total as a scalar subquery.
    """
    toks = text.text_tokens(core_rows(spark, data_dir))
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("approx_count"))
    total = counts.agg(F.sum("approx_count")).scalar()
    return counts.where(F.col("approx_count") >= total * F.lit(share))


# -- text and sentiment ------------------------------------------------------
def review_documents(spark, data_dir):
    return text.review_documents(core_rows(spark, data_dir))


def review_sentences(spark, data_dir):
    return text.review_sentences(core_rows(spark, data_dir))


def sentence_tokens(spark, data_dir):
    return text.sentence_tokens(text.review_sentences(core_rows(spark, data_dir)))


def corpus_dictionary(spark, data_dir, min_count: int = 50):
    return text.corpus_dictionary(text.text_tokens(core_rows(spark, data_dir)), min_count)


def spelling_corrections(spark, data_dir):
    toks = text.text_tokens(core_rows(spark, data_dir))
    fixes = text.spelling_corrections(toks, dictionary(spark, data_dir))
    counts = toks.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    return fixes.join(counts, on="token").select("token", "corrected", "occurrences")


def learned_spelling_corrections(spark, data_dir):
    return typing_errors.learned_corrections(text.text_tokens(core_rows(spark, data_dir)), dictionary(spark, data_dir))


def sentence_scores(spark, data_dir):
    rows = core_rows(spark, data_dir)
    return sentiment.sentence_scores(rows, corrections_for(spark, data_dir, rows),
                                     lexicon(spark, data_dir))


def first_sentence_sentiment(spark, data_dir):
    return labelled_core(spark, data_dir).select("index", "review_id", "review",
                                                 "predicted_sentiment")


def review_overall_sentiment(spark, data_dir):
    rows = core_rows(spark, data_dir)
    return sentiment.overall_scores(rows, corrections_for(spark, data_dir, rows),
                                    lexicon(spark, data_dir))


def sentiment_by_app(spark, data_dir):
    lab = F.col("predicted_sentiment")
    return labelled_core(spark, data_dir).groupBy("app_id").agg(
        F.count_if(lab == "positive").alias("positive"),
        F.count_if(lab == "negative").alias("negative"),
        F.count_if(lab == "neutral").alias("neutral"),
        F.count_if(lab.isNull()).alias("unlabelled"),
    )


def sentiment_recommendation_agreement(spark, data_dir):
    lab = F.col("predicted_sentiment")
    rec = bool_value(F.col("recommended"))
    agree = ((lab == "positive") & rec) | ((lab == "negative") & ~rec)
    disagree = ((lab == "positive") & ~rec) | ((lab == "negative") & rec)
    out = labelled_core(spark, data_dir).groupBy("app_id").agg(
        F.count_if(F.coalesce(agree, F.lit(False))).alias("agree"),
        F.count_if(F.coalesce(disagree, F.lit(False))).alias("disagree"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return out.select(
        "app_id", "agree", "disagree",
        (F.col("_rows") - F.col("agree") - F.col("disagree")).alias("undecided"),
        appr.percentage(F.col("agree"), F.col("disagree")).alias("agreement_pct"),
    )


def sentiment_by_language(spark, data_dir):
    return labelled_core(spark, data_dir).groupBy(
        "language", F.col("predicted_sentiment").alias("label")).agg(
        F.count(F.lit(1)).alias("reviews"))


def sentiment_share_by_month(spark, data_dir):
    """Per game and UTC month of writing: reviews, positive and negative first-sentence
    labels, and the positive share in percent."""
    rows = label_first_sentences(full_rows(spark, data_dir), lexicon(spark, data_dir),
                                 dictionary(spark, data_dir))
    lab = F.col("predicted_sentiment")
    out = rows.groupBy("app_id", reports.epoch_month(F.col("timestamp_created")).alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(lab == "positive").alias("positive"),
        F.count_if(lab == "negative").alias("negative"),
    )
    return out.withColumn("positive_pct", F.col("positive") / F.col("reviews") * 100)


def top_terms_by_app(spark, data_dir, k: int = 10):
    toks = text.text_tokens(core_rows(spark, data_dir), keep=("app_id",))
    counts = toks.groupBy("app_id", "token").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = reports.top_k_per_group(counts, ["app_id"],
                                     [F.col("occurrences").desc(), F.col("token").asc()], k)
    return ranked.select("app_id", F.col("rank").cast("int"), "token", "occurrences")


def common_phrases(spark, data_dir):
    return phrases.common_phrases(text.review_sentences(core_rows(spark, data_dir)))


def praise_and_complaints_by_app(spark, data_dir):
    return phrases.praise_and_complaints(core_rows(spark, data_dir))


def negated_terms_count(spark, data_dir):
    rows = core_rows(spark, data_dir)
    sents = text.review_sentences(rows)
    return text.negated_term_counts(sents, corrections_for(spark, data_dir, rows))


# -- learned models ----------------------------------------------------------
def _held_out(review_id):
    return F.pmod(int_value(review_id), F.lit(HOLDOUT_MODULUS)) == 0


def naive_bayes_weights(spark, data_dir):
    rows = core_rows(spark, data_dir)
    return learn.naive_bayes_weights(rows.where(~_held_out(F.col("review_id"))))


def _learned(spark, data_dir):
    rows = core_rows(spark, data_dir)
    model = materialize(learn.naive_bayes_weights(rows.where(~_held_out(F.col("review_id")))))
    return learn.learned_labels(rows.where(_held_out(F.col("review_id"))), model)


def learned_sentiment_labels(spark, data_dir):
    return _learned(spark, data_dir).select("index", "review_id", "recommended", "score",
                                            "predicted")


def classifier_evaluation(spark, data_dir):
    rows = _learned(spark, data_dir).withColumn("truth", learn.truth_label(F.col("recommended")))
    return learn.evaluate_labels(rows)


def classifier_ranking_quality(spark, data_dir):
    return learn.ranking_quality(_learned(spark, data_dir).withColumn("truth", learn.truth_label(F.col("recommended"))))


def held_out_accuracy_by_app(spark, data_dir):
    rows = _learned(spark, data_dir)
    hit = F.col("predicted") == learn.truth_label(F.col("recommended"))
    out = rows.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(hit, F.lit(False))).alias("correct"))
    return out.withColumn("accuracy_pct", F.try_divide(F.col("correct"), F.col("rows")) * 100)


def lexicon_vs_learned_agreement(spark, data_dir):
    rows = core_rows(spark, data_dir)
    held = rows.where(_held_out(F.col("review_id")))
    model = materialize(learn.naive_bayes_weights(rows.where(~_held_out(F.col("review_id")))))
    learned = learn.learned_labels(held, model)
    both = label_first_sentences(learned, lexicon(spark, data_dir), dictionary(spark, data_dir),
                                 label_col="lexicon_label")
    return both.groupBy("lexicon_label", F.col("predicted").alias("learned_label")).agg(
        F.count(F.lit(1)).alias("reviews"))


def tfidf_features(spark, data_dir):
    return learn.tfidf(core_rows(spark, data_dir))


def text_classifier_predictions(spark, data_dir):
    """Hashed TF-IDF + naive Bayes (MLlib), trained on the non-held-out reviews."""
    rows = core_rows(spark, data_dir).withColumn(
        "label", learn.truth_label(F.col("recommended")))
    model, to_label = learn.fit_text_classifier(rows.where(~_held_out(F.col("review_id"))))
    scored = to_label.transform(model.transform(rows.where(_held_out(F.col("review_id")))))
    return scored.select("index", "review_id", "recommended", F.col("label").alias("truth"),
                         F.col("predicted_label").alias("predicted"))
