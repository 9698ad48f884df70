"""How opinion and audience develop: approval at a point in time, periods, rolling windows, bursts.

A popular game may hold a large share of all reviews, so no window here runs over a game's
reviews. Reviews are first summed per second, hour or day; a game has a bounded number of
those however many reviews it gets, and only they are put in order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.lenient import bool_value, double_value, long_value
from revscope.operators.approval import percentage
from revscope.operators.reports import epoch_day, finite

DAY, HOUR = 86400, 3600
#: Fewest reviews in a period of steady approval, and what each further period costs.
LEAST_REVIEWS, PENALTY = 20, 3.0
#: Sizes of the sketches in a daily summary: standard errors of 1.6 % and 0.7 %.
REVIEWER_BITS, PLAYTIME_K = 12, 400


def totals_before(rows: DataFrame, order: str, slice_of: Column, sums, keys=()) -> DataFrame:
    """Replace each of ``sums`` by its total over the rows of the same keys with a smaller ``order``.

    ``rows`` has one row for each value of ``order`` and the keys. ``slice_of`` cuts them into
    slices and never falls where ``order`` grows. One window adds up the slices' totals, another
    the rows inside a slice, so no task has to sort more than a slice or one row for each slice.
    """
    sliced = rows.withColumn("_slice", slice_of)
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)

    def running(df, window):
        return df.withColumns({s: F.coalesce(F.sum(s).over(window), F.lit(0)) for s in sums})

    slices = sliced.groupBy(*keys, "_slice").agg(*[F.sum(s).alias(s) for s in sums])
    before = running(slices, earlier.partitionBy(*keys or [F.lit(0)]).orderBy("_slice"))
    within = running(sliced, earlier.partitionBy(*keys, "_slice").orderBy(order))
    joined = within.join(before.withColumnsRenamed({s: f"_{s}" for s in sums}), [*keys, "_slice"])
    return joined.select(*[(F.col(c) + F.col(f"_{c}")).alias(c) if c in sums else c for c in rows.columns])


def approval_when_written(full: DataFrame) -> DataFrame:
    """Every review with its game's approval over all reviews written earlier.

    Reviews of the same second don't count for each other. The first ones have no percentage.
    """
    rows = full.select("index", "review_id", "app_id", long_value(F.col("timestamp_created")).alias("created"),
                       bool_value(F.col("recommended")).alias("recommended"))
    seconds = rows.groupBy("app_id", "created").agg(
        F.count_if("recommended").alias("recommended_before"), F.count_if(~F.col("recommended")).alias("not_recommended_before"))
    before = totals_before(seconds, "created", F.floor(F.col("created") / DAY), ["recommended_before", "not_recommended_before"], ["app_id"])
    return rows.join(before, ["app_id", "created"]).select(
        *rows.columns, "recommended_before", "not_recommended_before",
        percentage(F.col("recommended_before"), F.col("not_recommended_before")).alias("percentage_before"))


def adjusted_approval(approval: DataFrame) -> DataFrame:
    """Each game's approval, drawn towards that of all reviews the fewer reviews it has.

    A beta distribution of approval over games is fitted to the games by its moments; each
    game gets the mean of what it leaves likely after the game's own votes. Where games differ
    no more than chance would make them, all get the overall approval.
    """
    liked, n = F.col("recommended_count"), F.col("reviews")
    games = approval.select("app_id", (liked + F.col("not_recommended_count")).alias("reviews"), "percentage_liked", liked)
    mean = games.agg(F.sum(liked) / F.sum(n)).scalar()
    spread = n * F.pow(liked / n - F.col("mean"), F.lit(2))
    fit = games.withColumn("mean", mean).agg(
        F.struct(F.count("*").alias("games"), F.sum(n).alias("n"), F.sum(n.cast("double") * n).alias("squares"),
                 F.sum(spread).alias("spread"), F.first("mean").alias("mean"))).scalar()
    rows = games.withColumn("fit", fit)
    m, others = F.col("fit.mean"), F.col("fit.games") - 1
    differ = F.try_divide(F.col("fit.spread") - others * m * (1 - m), F.col("fit.n") - F.col("fit.squares") / F.col("fit.n") - others)
    prior = F.greatest(m * (1 - m) / F.col("differ") - 1, F.lit(0.0))
    return rows.withColumn("differ", differ).select(
        "app_id", "reviews", "percentage_liked",
        (F.when(F.col("differ") > 0, (liked + prior * m) / (n + prior)).otherwise(m) * 100).alias("adjusted_pct"))


def steady_periods(yes: np.ndarray, no: np.ndarray, least: int = LEAST_REVIEWS, penalty: float = PENALTY) -> list[int]:
    """Where to cut a series of days so that approval is steady in between, as first days of periods.

    Among all divisions whose periods hold at least ``least`` reviews, this is one with the
    greatest likelihood less ``penalty`` times the logarithm of all reviews for each cut. The best
    division up to each day follows from those up to earlier days; the time grows with the
    square of the days.
    """
    def weighted_log(x, total):
        return x * np.log(np.maximum(x, 1) / total)

    yes, no = np.append(0, np.cumsum(yes)), np.append(0, np.cumsum(no))
    reviews = yes + no
    cut = penalty * np.log(reviews[-1])
    cost, start = np.full(len(reviews), np.inf), np.zeros(len(reviews), int)
    cost[0] = -cut
    for end in range(1, len(reviews)):
        n = np.searchsorted(reviews, reviews[end] - least, "right")
        if n:
            total = reviews[end] - reviews[:n]
            own = -2 * (weighted_log(yes[end] - yes[:n], total) + weighted_log(no[end] - no[:n], total))
            costs = cost[:n] + own + cut
            start[end] = np.argmin(costs)
            cost[end] = costs[start[end]]
    firsts = [int(start[-1])]
    while firsts[0]:
        firsts.insert(0, int(start[firsts[0]]))
    return firsts


def approval_periods(full: DataFrame) -> DataFrame:
    """Each game's history cut into periods of steady approval. Rows equal in all columns count once.

    Games are compared day by day, so what one task holds of a game is bounded by the calendar.
    """
    digest = F.sha2(F.concat_ws(",", *full.columns), 256)  # no field holds a comma
    reviews = full.select("app_id", epoch_day(F.col("timestamp_created")).alias("day"),
                          bool_value(F.col("recommended")).alias("liked"), digest.alias("digest")).distinct()
    days = reviews.groupBy("app_id", "day").agg(F.count_if("liked").alias("yes"), F.count_if(~F.col("liked")).alias("no"))

    def cut(game: pd.DataFrame) -> pd.DataFrame:
        game = game.sort_values("day")
        firsts = steady_periods(game["yes"].to_numpy(), game["no"].to_numpy())
        yes, no = (np.add.reduceat(game[side].to_numpy(), firsts) for side in ("yes", "no"))
        lasts = [*(f - 1 for f in firsts[1:]), len(game) - 1]
        return pd.DataFrame({
            "app_id": game["app_id"].iloc[0], "period": range(1, len(firsts) + 1), "first_day": game["day"].iloc[firsts].to_numpy(),
            "last_day": game["day"].iloc[lasts].to_numpy(), "reviews": yes + no, "percentage_liked": yes / (yes + no) * 100})

    return days.groupBy("app_id").applyInPandas(
        cut, "app_id string, period int, first_day date, last_day date, reviews bigint, percentage_liked double")


def daily_summaries(full: DataFrame) -> DataFrame:
    """One row per game and day: the number of reviews, and sketches of their accounts and playtimes.

    A sketch has a bounded size whatever it covers. Summaries of days can be merged to answer
    for any span, and those of new days simply added to the stored ones.
    """
    played = double_value(F.col("authorPlaytime_forever"))
    return full.groupBy("app_id", epoch_day(F.col("timestamp_created")).alias("day")).agg(
        F.count("*").alias("reviews"), F.hll_sketch_agg("authorSteamid", REVIEWER_BITS).alias("reviewers"),
        F.kll_sketch_agg_double(F.when(finite(played), played), PLAYTIME_K).alias("playtime"))


def rolling_audience(summaries: DataFrame, days: int = 28) -> DataFrame:
    """Reviews, accounts and median playtime of each game over the last ``days`` days, from :func:`daily_summaries`."""
    numbered = summaries.withColumn("_day", F.unix_date("day"))
    span = Window.partitionBy("app_id").orderBy("_day").rangeBetween(1 - days, 0)
    merged = numbered.select(
        "app_id", "day", F.sum("reviews").over(span).alias("reviews"),
        F.hll_sketch_estimate(F.hll_union_agg("reviewers").over(span)).alias("approx_reviewers"),
        F.kll_merge_agg_double("playtime").over(span).alias("_playtime"))
    median = F.when(F.kll_sketch_get_n_double("_playtime") > 0, F.kll_sketch_get_quantile_double("_playtime", F.lit(0.5)))
    return merged.select("app_id", "day", "reviews", F.greatest("approx_reviewers", F.lit(1)).alias("approx_reviewers"),
                         median.alias("approx_median_playtime"))


def hourly_reviews(full: DataFrame) -> DataFrame:
    """Per game and hour with reviews: their number and the times of the first and the last."""
    created = long_value(F.col("timestamp_created"))
    return full.groupBy("app_id", F.floor(created / HOUR).alias("hour")).agg(
        F.min(created).alias("first"), F.max(created).alias("last"), F.count("*").alias("reviews"),
        F.count_if(bool_value(F.col("recommended"))).alias("recommended"))


def bursts(hours: DataFrame) -> DataFrame:
    """Runs of a game's reviews with less than an hour between one and the next, from :func:`hourly_reviews`.

    Reviews of one clock hour always belong together, so the hours are all it takes.
    """
    by_hour = Window.partitionBy("app_id").orderBy("hour")
    starts = hours.withColumn("_new", F.coalesce(F.col("first") - F.lag("last").over(by_hour) >= HOUR, F.lit(True)).cast("int"))
    return starts.withColumn("_burst", F.sum("_new").over(by_hour)).groupBy("app_id", "_burst").agg(
        F.min("first").alias("burst_start"), F.max("last").alias("burst_end"), F.sum("reviews").alias("reviews"),
        F.sum("recommended").alias("recommended")).drop("_burst")
