"""Words that belong together, and words that set praise and complaints apart.

Both compare counts with what chance would give, by the log-likelihood ratio of a table of
two by two counts. All counts are grouped sums, made before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.functions.lenient import bool_value
from revscope.functions.text import tokens_of
from revscope.operators.reports import top_k_per_group


def association(both: Column, first: Column, second: Column, total: Column) -> Column:
    """Log-likelihood ratio for two events: how often ``both``, each and anything happened."""
    cells = [(both, first, second), (first - both, first, total - second), (second - both, total - first, second),
             (total - first - second + both, total - first, total - second)]
    return 2 * sum(F.when(n > 0, n * F.ln(n * total / (row.cast("double") * column))).otherwise(0.0) for n, row, column in cells)


def common_phrases(sentences: DataFrame, least: int = 5, least_strength: float = 10.83) -> DataFrame:
    """Pairs of neighbouring words in ``sentences`` that occur together more often than chance explains.

    At the default strength, chance would make one pair in a thousand look as strong.
    """
    tokens = sentences.select(tokens_of("sentence").alias("_words"))
    pairs = tokens.select(F.inline_outer(F.transform("_words", lambda word, i: F.struct(
        word.alias("first_word"), F.get("_words", i + 1).alias("second_word"))))).where("second_word is not null")
    counts = pairs.groupBy("first_word", "second_word").agg(F.count("*").alias("occurrences"))
    total = counts.agg(F.sum("occurrences")).scalar()
    first, second = (counts.groupBy(side).agg(F.sum("occurrences").alias(f"_{side}")) for side in ("first_word", "second_word"))
    n = F.col("occurrences")
    kept = counts.where(n >= least).join(first, "first_word").join(second, "second_word").withColumn("_total", total)
    expected = F.col("_first_word").cast("double") * F.col("_second_word") / F.col("_total")
    strength = association(n, F.col("_first_word"), F.col("_second_word"), F.col("_total"))
    return kept.where(n > expected).select("first_word", "second_word", "occurrences", strength.alias("strength")).where(
        F.col("strength") >= least_strength)


def praise_and_complaints(core: DataFrame, k: int = 10, least: int = 3) -> DataFrame:
    """Per game, the ``k`` words that most set recommending reviews apart from the others, and the reverse.

    Rows equal in all columns count once, and so does a word within a review.
    """
    reviews = core.distinct().select("app_id", bool_value(F.col("recommended")).alias("liked"), F.array_distinct(tokens_of("review")).alias("words"))
    sides = [F.count_if("liked").alias("yes"), F.count_if(~F.col("liked")).alias("no")]
    games = reviews.groupBy("app_id").agg(*sides).toDF("app_id", "_yes", "_no").where("_yes > 0 and _no > 0")
    words = reviews.select("app_id", "liked", F.explode_outer("words").alias("word")).where("word is not null").groupBy("app_id", "word").agg(*sides)
    both = words.where(F.greatest("yes", "no") >= least).join(games, "app_id")
    ahead = F.col("yes") * F.col("_no") - F.col("no") * F.col("_yes")
    strength = association(F.col("yes"), F.col("_yes"), F.col("yes") + F.col("no"), F.col("_yes") + F.col("_no"))
    told = both.where(ahead != 0).select("app_id", (ahead > 0).alias("recommended"), "word", F.when(ahead > 0, F.col("yes")).otherwise(F.col("no")).alias("reviews"),
                                         F.round(strength, 6).alias("strength")).where(F.col("reviews") >= least)
    ranked = top_k_per_group(told, ["app_id", "recommended"], [F.desc("strength"), F.asc("word")], k)
    return ranked.select("app_id", "recommended", F.col("rank").cast("int").alias("rank"), "word", "reviews", "strength")
