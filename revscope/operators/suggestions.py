"""Games suggested to accounts from what accounts with similar taste recommend."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.functions.lenient import bool_value, int_value
from revscope.operators.reports import similar_games
from revscope.session import materialize

SCORES_AT_ONCE = 300_000  # cells of accounts by games that a task holds


def game_suggestions(full: DataFrame, k: int = 10, group_rows: int = 100_000, group_pairs: int = 4_000_000) -> DataFrame:
    """For each account, the ``k`` games it has not reviewed that are most like those it likes.

    A game scores the sum of its similarities (:func:`similar_games`) to all games that the
    account likes. Repeated reviews count once, and one recommending review is enough to like a
    game. Accounts without a suggestion don't appear; ties go to the lower game id.

    An account has hundreds of candidates, so they are summed and ranked where they arise, and
    only the best leave the task. Groups of about ``group_rows`` verdicts meet all similar games,
    or, beyond ``group_pairs`` pairs, one block of them after the other.
    """
    verdicts = materialize(full.groupBy(F.col("authorSteamid"), int_value(F.col("app_id")).alias("app_id")).agg(
        F.bool_or(bool_value(F.col("recommended"))).alias("liked")), "verdicts")
    likes = verdicts.where("liked").select(F.col("authorSteamid").alias("account"), "app_id")
    similar = materialize(similar_games(likes).select("app_id", "other_app_id", "similarity"), "similar-games")
    groups, blocks = verdicts.count() // group_rows + 1, similar.count() // group_pairs + 1
    accounts = verdicts.select("*", F.pmod(F.hash("authorSteamid"), F.lit(groups)).alias("group"),
                               F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    pairs = similar.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"),
                           F.pmod(F.hash("other_app_id"), F.lit(blocks)).alias("block"))
    best = accounts.groupBy("group", "block").cogroup(pairs.groupBy("group", "block")).applyInArrow(
        partial(_best_games, k=k), "authorSteamid string, rank int, app_id int, score double")
    if blocks == 1:
        return best
    order = Window.partitionBy("authorSteamid").orderBy(F.desc("score"), "app_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _best_games(verdicts: pa.Table, pairs: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of the games in ``pairs`` for each account in ``verdicts``."""
    names = verdicts["authorSteamid"].combine_chunks().dictionary_encode()
    if isinstance(names, pa.ChunkedArray):
        names = names.combine_chunks()
    by_account = np.argsort(names.indices.to_numpy(), kind="stable")
    account, game, liked = (x[by_account] for x in (
        names.indices.to_numpy().astype(np.int64), verdicts["app_id"].to_numpy(), verdicts["liked"].to_numpy()))
    by_game = np.argsort(pairs["app_id"].to_numpy(), kind="stable")
    games, place = np.unique(pairs["other_app_id"].to_numpy()[by_game], return_inverse=True)
    similarity, liked_game = pairs["similarity"].to_numpy()[by_game], pairs["app_id"].to_numpy()[by_game]
    start = np.searchsorted(liked_game, game)
    count = np.where(liked, np.searchsorted(liked_game, game, side="right") - start, 0)
    own = np.searchsorted(games, game)
    found = [(np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0))]
    step = max(1, SCORES_AT_ONCE // max(1, len(games)))
    for low in range(0, len(names.dictionary) if len(games) else 0, step):
        rows = slice(*np.searchsorted(account, (low, low + step)))
        row, n = account[rows] - low, count[rows]
        pair = np.repeat(start[rows] - np.cumsum(n) + n, n) + np.arange(n.sum())
        score = np.bincount(np.repeat(row, n) * len(games) + place[pair], similarity[pair], step * len(games)).reshape(step, -1)
        known = games[np.minimum(own[rows], len(games) - 1)] == game[rows]
        score[row[known], own[rows][known]] = 0
        score = np.where(score > 0, np.round(score, 9), -1)
        least = np.partition(score, -k, axis=1)[:, -k:-k + 1 or None] if k < len(games) else 0
        who, what = np.nonzero((score >= least) & (score >= 0))
        order = np.lexsort((what, -score[who, what], who))
        who, what = who[order], what[order]
        rank = np.arange(len(who)) - np.searchsorted(who, who) + 1
        who, what, rank = (x[rank <= k] for x in (who, what, rank))
        found.append((who + low, rank.astype(np.int32), games[what], score[who, what]))
    who, rank, what, score = map(np.concatenate, zip(*found, strict=True))
    return pa.table({"authorSteamid": names.dictionary.take(pa.array(who)), "rank": rank,
                     "app_id": what.astype(np.int32), "score": score})
