"""Spelling corrections by how likely each typing error is.

An error adds a letter, drops one, types one as another or swaps two neighbours. How often each
happens is learned from the misspelled words themselves: a word that several dictionary words
explain counts for each of them by its frequency times the rate of the error that it takes.

There are at most a few thousand different errors, since they are made of one or two letters.
Their rates and what the words say about each two of them are all that the driver holds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.operators.text import eligible, with_one_deleted
from revscope.session import materialize

#: Greatest relative error of a learned rate.
TOLERANCE = 1e-4


def _letter(word: str, place: str) -> Column:
    return F.substr(F.col(word), F.col(place), F.lit(1))


def explanations(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each misspelled word with every dictionary word that one error turns into it.

    Returns ``token``, ``occurrences``, ``word``, ``freq`` and ``error``, which is written as
    the letters meant and the letters typed. Words and tokens meet when they are equal after
    one letter was deleted from either or both; the deleted places tell the error.
    """
    misspelled = tokens.where(eligible("token")).groupBy("token").agg(F.count("*").alias("occurrences")).join(
        dictionary.select(F.col("word").alias("token")), "token", "left_anti")
    typed = misspelled.select("*", F.posexplode(with_one_deleted(F.col("token"))).alias("at", "key"))
    meant = dictionary.where("freq > 0").select(
        "word", F.col("freq").cast("double").alias("freq"), F.posexplode(with_one_deleted(F.col("word"))).alias("place", "key"))
    at, place = F.col("at"), F.col("place")
    written, wanted = _letter("token", "at"), _letter("word", "place")
    error = (
        F.when((at == 0) & (place > 0), F.concat(wanted, F.lit(">")))
        .when((at > 0) & (place == 0), F.concat(F.lit(">"), written))
        .when((at > 0) & (at == place), F.concat(wanted, F.lit(">"), written))
        .when((place > 0) & (at == place + 1) & (written == wanted),
              F.concat(wanted, _letter("token", "place"), F.lit(">"), _letter("token", "place"), written)))
    found = typed.join(meant, "key").select("token", "occurrences", "word", "freq", error.alias("error"))
    return found.where("error is not null").distinct()


def error_rates(found: DataFrame, tolerance: float = TOLERANCE) -> dict[str, float]:
    """The likeliest rate of each error, if each was seen once more than the words show.

    ``found`` comes from :func:`explanations`. The expected counts of the errors minimise a
    convex function. Each round reads the ambiguous words once and takes a Newton step; where
    that does not help, the counts that the words suggest are taken, which always does.
    """
    spark = found.sparkSession
    options = found.groupBy("token", "occurrences", "error").agg(F.sum("freq").alias("freq"))
    options = materialize(options, "error-options")
    errors = sorted(r["error"] for r in options.select("error").distinct().collect())
    if not errors:
        return {}
    numbers = spark.createDataFrame(list(enumerate(errors)), "id int, error string")
    words = materialize(options.join(numbers, "error").groupBy("token", "occurrences").agg(
        F.collect_list(F.struct("id", "freq")).alias("options")), "error-words")
    sure = np.zeros(len(errors))
    for r in words.where("size(options) = 1").groupBy(F.col("options")[0]["id"].alias("id")).agg(F.sum("occurrences").alias("n")).collect():
        sure[r["id"]] = r["n"]
    unsure = words.where("size(options) > 1")

    def read(counts: np.ndarray) -> tuple[float, np.ndarray]:
        """The function's value, and how often each two errors explain the same word."""
        known = F.split(F.lit(" ".join(map(repr, counts.tolist()))), " ").cast("array<double>")
        weighed = unsure.select("occurrences", F.transform("options", lambda o: F.struct(
            o["id"].alias("id"), (o["freq"] * F.get(known, o["id"])).alias("w"))).alias("o"))
        weighed = weighed.withColumn("total", F.aggregate("o", F.lit(0.0), lambda s, o: s + o["w"]))
        pairs = weighed.select("occurrences", "total", "o", F.explode("o").alias("a")).select(
            "occurrences", "total", "a", F.explode("o").alias("b"))
        share = F.col("occurrences") * (F.col("a.w") / F.col("total")) * (F.col("b.w") / F.col("total"))
        value = weighed.select(F.lit(-1).alias("i"), F.lit(-1).alias("j"), (F.col("occurrences") * F.ln("total")).alias("x"))
        sums = value.union(pairs.select("a.id", "b.id", share)).groupBy("i", "j").agg(F.sum("x").alias("x")).collect()
        together, logs = np.diag(sure), np.sum((sure + 1) * np.log(counts))
        for i, j, x in sums:
            if i < 0:
                logs += x
            else:
                together[i, j] += x
        return counts.sum() - logs, together

    counts = sure + 1
    value, together = read(counts)
    while True:
        suggested = together.sum(1) + 1
        step = np.linalg.solve(together + np.eye(len(errors)), suggested - counts)
        # bounds the relative error of every count, since the function is self-concordant
        off = np.sqrt(max(step @ (suggested - counts), 0))
        if off <= tolerance:
            return dict(zip(errors, (counts / counts.sum()).tolist(), strict=True))
        following = counts * (1 + step * min(1, 0.9 / max(-step.min(), 0.9)))
        next_value, next_together = read(following)
        if off > 0.25 and next_value >= value:
            following = suggested
            next_value, next_together = read(following)
        counts, value, together = following, next_value, next_together


def learned_corrections(tokens: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``token``, ``corrected`` and ``occurrences`` of every misspelled word with an explanation.

    The correction is the dictionary word with the greatest frequency times rate of the error;
    ties go to the word first in code-point order.
    """
    found = materialize(explanations(tokens, dictionary), "explanations")
    rates = found.sparkSession.createDataFrame(list(error_rates(found).items()), "error string, rate double")
    best = F.min(F.struct((-F.col("freq") * F.col("rate")).alias("order"), "word"))
    return found.join(rates, "error").groupBy("token", "occurrences").agg(best.alias("best")).select(
        "token", F.col("best.word").alias("corrected"), "occurrences")
