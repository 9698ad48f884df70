"""Games and accounts rated by each other's votes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.functions.lenient import bool_value
from revscope.session import materialize

#: Votes of the average that every game and account starts with.
PRIOR_VOTES = 5
#: How far a game's rating may be from what the others' ratings ask for.
TOLERANCE = 1e-9


def mutual_ratings(full: DataFrame, prior: int = PRIOR_VOTES, tolerance: float = TOLERANCE) -> DataFrame:
    """Rate games and accounts so that each game's rating allows for how lenient its voters are.

    A vote is a distinct account, game and verdict, worth 100 or 0. A game's rating is the sum
    of value - mean - voter's rating over its votes, divided by their number plus ``prior``; an
    account's is the same with the game's rating. The result has ``kind``, ``id``, ``votes`` and
    ``rating`` in percentage points.

    With the accounts' equations put into the games', conjugate gradients solve for the games
    alone. A round joins the votes with one number a game, then with one an account. Its
    results are stored, so a lost executor costs no more than the current round.
    """
    spark = full.sparkSession
    votes = full.select(F.col("authorSteamid").alias("account"), F.col("app_id").alias("game"),
                        bool_value(F.col("recommended")).alias("liked")).distinct()
    votes = materialize(votes.groupBy("account", "game").agg(F.count("*").alias("n"), (F.count_if("liked") * 100.0).alias("value")), "votes")
    mean = votes.agg(F.sum("value") / F.sum("n")).first()[0]

    def side(name):
        """Votes, weight and the sum of value - mean of each game or account."""
        sums = votes.groupBy(F.col(name).alias("id")).agg(F.sum("n").alias("n"), F.sum(F.col("value") - F.lit(mean) * F.col("n")).alias("sum"))
        return sums.withColumn("weight", F.col("n") + prior)

    def gathered(values, given, wanted):
        """For each ``wanted`` side, the sum of the other side's values over its votes."""
        joined = votes.join(values.toDF(given, "_value"), given)
        return joined.groupBy(F.col(wanted).alias("id")).agg(F.sum(F.col("n") * F.col("_value")).alias("gathered"))

    accounts = materialize(side("account"), "accounts")
    games = side("game").join(gathered(accounts.select("id", F.col("sum") / F.col("weight")), "account", "game"), "id")
    left = F.col("sum") - F.col("gathered")
    state = games.select("id", "n", "sum", "weight", F.lit(0.0).alias("rating"), left.alias("left"), (left / F.col("weight")).alias("way"))
    while mean is not None:
        through = gathered(state.select("id", "way"), "game", "account").join(accounts, "id")
        back = gathered(through.select("id", F.col("gathered") / F.col("weight")), "account", "game")
        state = materialize(state.join(back, "id").withColumn("change", F.col("weight") * F.col("way") - F.col("gathered")).drop("gathered"), "ratings")
        s = state.agg(F.max(F.abs(F.col("left")) / F.col("weight")).alias("off"), F.sum(F.col("way") * F.col("change")).alias("slope"),
                      *[F.sum(F.col(a) * F.col(b) / F.col("weight")).alias(a[0] + b[0]) for a, b in (("left", "left"), ("left", "change"), ("change", "change"))]).first()
        if s["off"] <= tolerance:
            break
        step = s["ll"] / s["slope"]
        turn = (s["ll"] - 2 * step * s["lc"] + step * step * s["cc"]) / s["ll"]
        left = F.col("left") - step * F.col("change")
        state = state.select("id", "n", "sum", "weight", (F.col("rating") + step * F.col("way")).alias("rating"), left.alias("left"),
                             (left / F.col("weight") + turn * F.col("way")).alias("way"))
    if mean is None:
        return spark.createDataFrame([], "kind string, id string, votes bigint, rating double")
    lenient = accounts.join(gathered(state.select("id", "rating"), "game", "account"), "id")
    return state.select(F.lit("game").alias("kind"), "id", F.col("n").alias("votes"), "rating").union(
        lenient.select(F.lit("account"), "id", "n", (F.col("sum") - F.col("gathered")) / F.col("weight")))
