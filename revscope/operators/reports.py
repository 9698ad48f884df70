"""Reports over parsed reviews and raw lines: volumes, rankings, data quality.

Rankings within a group use :func:`top_k_per_group`, which ranks inside salted
sub-groups first, so a game holding a large share of all reviews is spread over
many tasks and only ``k`` candidates per sub-group reach the final ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.lenient import bool_value, double_value, int_value, long_value
from revscope.operators.approval import percentage
from revscope.operators.parse import FIELD_NAMES

SALT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group_cols, order_cols, k: int, rank_col: str = "rank",
                    salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """The first ``k`` rows of each group under ``order_cols``, ranked 1..k.

    Stage one ranks within (group, salt) where the salt hashes the whole row, so
    a hot group is split across ``salt_buckets`` tasks; stage two ranks the at most
    ``k * salt_buckets`` survivors of each group.
    """
    group_cols = list(group_cols)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    survivors = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (
        survivors.withColumn(rank_col, F.row_number().over(w2))
        .where(F.col(rank_col) <= k)
        .drop("_salt", "_r")
    )


def epoch_day(seconds_text: Column) -> Column:
    """UTC calendar date of an epoch-seconds text (integer part)."""
    secs = long_value(seconds_text)
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def epoch_month(seconds_text: Column) -> Column:
    """UTC calendar month ``YYYY-MM`` of an epoch-seconds text."""
    return F.substring(epoch_day(seconds_text).cast("string"), 1, 7)


def grouped_approval(df: DataFrame, group_cols: list) -> DataFrame:
    """Recommending / not recommending counts and percentage per group."""
    b = bool_value(F.col("recommended"))
    return df.groupBy(*group_cols).agg(
        F.count_if(b).alias("recommended_count"),
        F.count_if(~b).alias("not_recommended_count"),
    ).withColumn(
        "percentage_liked",
        percentage(F.col("recommended_count"), F.col("not_recommended_count")),
    )


def field_count_histogram(split: DataFrame) -> DataFrame:
    return split.groupBy("n_fields").agg(F.count(F.lit(1)).alias("line_count"))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    return (
        lines.groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= 2)
    )


def review_volume_by_day(full: DataFrame) -> DataFrame:
    b = bool_value(F.col("recommended"))
    return full.groupBy(epoch_day(F.col("timestamp_created")).alias("day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(b).alias("recommended")
    )


def most_helpful_reviews(full: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` distinct reviews of each game with the most helpful votes.

    Repeated lines share a dense rank, so the candidates of each salted sub-group are
    found first and repeats removed among them only.
    """
    rows = full.withColumns({"_votes": int_value(F.col("votes_helpful")), "_rid": int_value(F.col("review_id"))})
    order = [F.col("_votes").desc_nulls_last(), F.col("_rid").asc_nulls_last(), F.col("index").asc()]
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in full.columns]), F.lit(SALT_BUCKETS))
    candidates = rows.withColumn("_salt", salt).withColumn("_place", F.dense_rank().over(
        Window.partitionBy("app_id", "_salt").orderBy(*order, *full.columns)))
    candidates = candidates.where(F.col("_place") <= k).distinct()
    place = F.row_number().over(Window.partitionBy("app_id").orderBy(*order))
    return candidates.withColumn("rank", place.cast("int")).where(F.col("rank") <= k).select(
        "app_id", "rank", "review_id", "index", F.col("_votes").alias("votes_helpful"), "review")


def author_summary(full: DataFrame) -> DataFrame:
    b = bool_value(F.col("recommended"))
    return full.groupBy("authorSteamid").agg(
        F.count_distinct("review_id").alias("reviews"),
        F.count_distinct("app_id").alias("apps"),
        F.count_distinct(F.when(b, F.col("review_id"))).alias("recommended"),
    )


def finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def playtime_by_recommendation(core: DataFrame) -> DataFrame:
    play = double_value(F.col("authorPlaytime_forever"))
    kept = F.when(finite(play), play)
    return core.groupBy("app_id", bool_value(F.col("recommended")).alias("recommended")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(kept).alias("avg_playtime"),
        F.min(kept).alias("min_playtime"),
        F.max(kept).alias("max_playtime"),
    )


def edited_reviews(full: DataFrame) -> DataFrame:
    created = long_value(F.col("timestamp_created"))
    updated = long_value(F.col("timestamp_updated"))
    return full.distinct().select(
        "index", "review_id", "app_id", created.alias("created"), updated.alias("updated"),
        bool_value(F.col("recommended")).alias("recommended"),
    ).where(F.col("updated") > F.col("created"))


def repeated_review_ids(full: DataFrame) -> DataFrame:
    pairs = full.select("review_id", "index").distinct()
    return (
        pairs.groupBy("review_id").agg(
            F.count(F.lit(1)).alias("n_indexes"),
            F.sort_array(F.collect_list("index")).alias("indexes"),
        ).where(F.col("n_indexes") >= 2)
    )


def app_name_variants(core: DataFrame) -> DataFrame:
    return (
        core.groupBy(int_value(F.col("app_id")).alias("app_num")).agg(
            F.sort_array(F.collect_set("app_id")).alias("id_texts"),
            F.sort_array(F.collect_set("app_name")).alias("names"),
            F.count(F.lit(1)).alias("reviews"),
        ).where((F.size("id_texts") > 1) | (F.size("names") > 1))
    )


def review_length_by_app(core: DataFrame) -> DataFrame:
    n = F.char_length(F.col("review"))
    return core.groupBy("app_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(n).alias("avg_chars"),
        F.max(n).cast("int").alias("max_chars"),
        F.count_if(F.col("review") == F.lit("")).alias("empty_reviews"),
    )


def dump_changes(later: DataFrame, base: DataFrame) -> DataFrame:
    """Classify each distinct later row as new, changed or unchanged against ``base``.

    Base rows whose ``index`` the later dump doesn't have are left out before any shuffle
    of whole rows.
    """
    cols = list(FIELD_NAMES)
    base = base.join(later.select("index").distinct(), "index", "left_semi")
    b = bool_value(F.col("recommended"))
    base_keys = base.groupBy("index").agg(
        F.max(F.when(b, 1).otherwise(0)).alias("_has_true"),
        F.max(F.when(~b, 1).otherwise(0)).alias("_has_false"),
    )
    same = base.select(*cols).distinct().withColumn("_same", F.lit(True))
    rows = later.select(*cols).distinct()
    joined = rows.join(same, on=cols, how="left").join(base_keys, on="index", how="left")
    change = (
        F.when(F.col("_has_true").isNull(), F.lit("new"))
        .when(F.col("_same"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    rb = bool_value(F.col("recommended"))
    flipped = (change == "changed") & (
        (rb & (F.col("_has_false") == 1)) | (~rb & (F.col("_has_true") == 1))
    )
    return joined.select("index", "review_id", change.alias("change"),
                         F.coalesce(flipped, F.lit(False)).alias("flipped"))


def worst_review_weeks(full: DataFrame) -> DataFrame:
    """Each game's seven days with the most negative reviews, beside its usual week.

    Rows equal in all columns count once; a digest stands for them in the shuffle. What
    remains per game is one row per day.
    """
    digest = F.sha2(F.concat_ws(",", *full.columns), 256)  # no field holds a comma
    reviews = full.select(
        "app_id", F.unix_date(epoch_day(F.col("timestamp_created"))).alias("day"),
        (~bool_value(F.col("recommended"))).cast("int").alias("negative"), digest.alias("digest")).distinct()
    days = reviews.groupBy("app_id", "day").agg(F.sum("negative").alias("negative"), F.count("*").alias("reviews"))
    week = Window.partitionBy("app_id").orderBy("day").rangeBetween(0, 6)
    runs = days.select("*", F.sum("negative").over(week).alias("week_negative"), F.sum("reviews").over(week).alias("week_reviews"))
    start = F.struct((-F.col("week_negative")).alias("order"), "day", "week_negative", "week_reviews")
    span = F.greatest(F.max("day") - F.min("day") + 1, F.lit(7))
    return runs.groupBy("app_id").agg(
        F.min(F.when(F.col("negative") > 0, start)).alias("worst"), (F.sum("negative") * 7 / span).alias("usual_negative"),
    ).where("worst is not null").select(
        "app_id", F.date_from_unix_date("worst.day").alias("week_start"), F.col("worst.week_negative").alias("negative_reviews"),
        F.col("worst.week_reviews").alias("reviews"), "usual_negative")


def author_bias(full: DataFrame, approval: DataFrame, least_reviews: int = 10) -> DataFrame:
    """How much more often than others an account recommends the games it reviews.

    ``approval`` has ``percentage_liked`` per ``app_id``. Repeated reviews count once.
    """
    reviews = full.select("authorSteamid", "review_id", "app_id", bool_value(F.col("recommended")).alias("liked")).distinct()
    return reviews.join(approval.select("app_id", "percentage_liked"), "app_id", "left").groupBy("authorSteamid").agg(
        F.count("*").alias("reviews"), (F.count_if("liked") / F.count("*") * 100).alias("approval_pct"),
        F.avg("percentage_liked").alias("expected_pct"),
    ).where(F.col("reviews") >= least_reviews).withColumn("bias", F.round(F.col("approval_pct") - F.col("expected_pct"), 6))


def similar_games(likes: DataFrame, block: int = 1000) -> DataFrame:
    """All pairs of games that an account likes both of, in both directions.

    ``likes`` has distinct rows of ``account`` and ``app_id``. Similarity is the share of accounts liking both among those liking either. The games of
    an account are cut into blocks of about ``block``, and every two blocks meet in a join
    group of their own, so an account that likes very many games is spread over many tasks.
    """
    accounts = likes.groupBy("account").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("games"))
    placed = likes.join(accounts.where("games > 1"), "account").withColumn("own", F.pmod(F.hash("app_id"), "blocks"))
    first = placed.select("account", F.col("own").alias("i"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"), F.col("app_id").alias("a"))
    second = placed.select("account", F.explode(F.sequence(F.lit(0), "own")).alias("i"), F.col("own").alias("j"), F.col("app_id").alias("b"))
    pairs = first.join(second, ["account", "i", "j"]).where("i < j or a < b")
    shared = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("shared"))
    fans = likes.groupBy("app_id").agg(F.count("*").alias("fans"))
    counted = shared.join(fans.toDF("a", "fans_a"), "a").join(fans.toDF("b", "fans_b"), "b")
    counted = counted.withColumn("similarity", F.col("shared") / (F.col("fans_a") + F.col("fans_b") - F.col("shared")))
    both = [counted.select(F.col(x).alias("app_id"), F.col(y).alias("other_app_id"), "shared", "similarity") for x, y in ("ab", "ba")]
    return both[0].union(both[1])


def games_liked_together(full: DataFrame, k: int = 10, block: int = 1000) -> DataFrame:
    """For each game, the ``k`` games whose recommending accounts overlap most with its own."""
    likes = full.where(bool_value(F.col("recommended"))).select(
        F.col("authorSteamid").alias("account"), int_value(F.col("app_id")).alias("app_id")).distinct()
    order = [F.desc("similarity"), F.desc("shared"), F.asc("other_app_id")]
    ranked = top_k_per_group(similar_games(likes, block), ["app_id"], order, k)
    return ranked.select("app_id", F.col("rank").cast("int").alias("rank"), "other_app_id", "shared", "similarity")


def label_shares(labelled: DataFrame, label: str = "predicted_sentiment") -> DataFrame:
    """Per game, the rows that have a label and the percentage of them labelled positive."""
    counts = labelled.groupBy("app_id").agg(F.count(label).alias("labelled"), F.count_if(F.col(label) == "positive").alias("_positive"))
    return counts.select("app_id", "labelled", (F.try_divide("_positive", "labelled") * 100).alias("positive_pct"))
