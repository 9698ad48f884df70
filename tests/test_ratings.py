"""Mutual ratings against a direct solution of their equations."""

import random

import numpy as np
import pytest
from test_trends import line, rows

from revscope.operators.ratings import PRIOR_VOTES, mutual_ratings


def solved(votes):
    """Ratings of all games and accounts from one system of linear equations."""
    nodes = sorted({("game", g) for _, g, _ in votes} | {("account", a) for a, _, _ in votes})
    at = {n: k for k, n in enumerate(nodes)}
    mean = np.mean([100 * liked for *_, liked in votes])
    matrix, right = np.eye(len(nodes)) * PRIOR_VOTES, np.zeros(len(nodes))
    for account, game, liked in votes:
        a, g = at["account", account], at["game", game]
        for x, y in ((a, g), (g, a)):
            matrix[x, x] += 1
            matrix[x, y] += 1
            right[x] += 100 * liked - mean
    return dict(zip(nodes, np.linalg.solve(matrix, right)))


def test_ratings_satisfy_all_equations(spark):
    rng = random.Random(4)
    # one game with most of the votes, one account that votes on everything, and some that say both
    votes = {(a, rng.choice([10, 10, 10, *range(11, 25)]), rng.random() < 0.7) for a in range(300) for _ in range(3)}
    votes |= {(1000, g, g % 3 > 0) for g in range(10, 25)} | {(2000, 99, True)}
    lines = [line(k, app=g, author=a, liked=liked) for k, (a, g, liked) in enumerate(sorted(votes))]
    got = {(r["kind"], int(r["id"])): r for r in mutual_ratings(rows(spark, lines + lines[:50])).collect()}
    want = solved(votes)
    assert got.keys() == want.keys()
    assert max(abs(got[n]["rating"] - want[n]) for n in want) < 1e-7
    assert got["game", 99]["votes"] == 1 and got["account", 1000]["votes"] == 15


def test_no_votes(spark):
    assert mutual_ratings(rows(spark, ["cut,short"])).count() == 0


def test_all_votes_alike(spark):
    ratings = [r["rating"] for r in mutual_ratings(rows(spark, [line(k, app=k % 3, author=k) for k in range(9)])).collect()]
    assert ratings == pytest.approx([0] * 12)
