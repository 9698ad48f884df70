"""Approval over time, rolling audiences and bursts, against plain Python."""

import itertools
import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from test_streaming import write_file

from revscope.operators import trends
from revscope.operators.parse import FULL, parse_reviews
from revscope.streaming import jobs
from revscope.sources.tables import read_table


def line(n, app=10, created=0, liked=True, author=1, played="1.0"):
    """One made-up review; every ``n`` gives another text."""
    return f"{n},{app},G,{n},english,t{n},{created},1,{liked},1,0,0.5,0,True,False,False,{author},1,1,{played},0.0,1.0,1.0"


def rows(spark, lines):
    return parse_reviews(spark.createDataFrame([(x,) for x in lines], "value string"), FULL)


def test_approval_when_written_with_most_reviews_on_one_game(spark):
    rng = random.Random(1)
    votes = [(n, 10 if n % 3 else 11, rng.choice([-5, 0, 86399, 86400, 500000, n]), rng.random() < 0.6) for n in range(400)]
    got = trends.approval_when_written(rows(spark, [line(*v) for v in votes])).collect()
    for r in got:
        earlier = [liked for _, app, created, liked in votes if str(app) == r["app_id"] and created < r["created"]]
        assert (r["recommended_before"], r["not_recommended_before"]) == (sum(earlier), len(earlier) - sum(earlier))
        assert r["percentage_before"] == (sum(earlier) / len(earlier) * 100 if earlier else None)
    assert len(got) == 400


def test_adjusted_approval(spark):
    def adjusted(games):
        counts = spark.createDataFrame([(a, y, n, y / (y + n) * 100) for a, (y, n) in games.items()],
                                       "app_id string, recommended_count bigint, not_recommended_count bigint, percentage_liked double")
        return {r["app_id"]: r["adjusted_pct"] for r in trends.adjusted_approval(counts).collect()}

    # by hand: mean 1/2, spread 16, variance (16 - 1/4) / (100 - 50 - 1) = 9/28, which is above 1/4 and leaves no prior
    assert adjusted({"a": (45, 5), "b": (5, 45)}) == pytest.approx({"a": 90, "b": 10})
    # mean 1/2, spread 4, variance 15/196, prior 49/15 - 1 = 34/15
    assert adjusted({"a": (35, 15), "b": (15, 35)})["a"] == pytest.approx(100 * (35 + 17 / 15) / (50 + 34 / 15))
    assert adjusted({"a": (3, 1)}) == {"a": 75}
    assert adjusted({"a": (2, 2), "b": (5, 5)}) == {"a": 50, "b": 50}
    many = {str(k): (60 + k, 40 - k) for k in range(-30, 31, 5)} | {"one": (0, 1)}
    got = adjusted(many)
    assert 50 < got["one"] < 60 and 85 < got["30"] < 90


def total_cost(yes, no, firsts):
    cost = trends.PENALTY * math.log(sum(yes) + sum(no)) * (len(firsts) - 1)
    for a, b in zip(firsts, [*firsts[1:], len(yes)]):
        y, n = sum(yes[a:b]), sum(no[a:b])
        if len(firsts) > 1 and y + n < trends.LEAST_REVIEWS:
            return math.inf
        cost -= 2 * sum(x * math.log(x / (y + n)) for x in (y, n) if x)
    return cost


def test_steady_periods_cost_least():
    rng = np.random.default_rng(2)
    for trial in range(60):
        days = int(rng.integers(1, 9))
        levels = rng.choice([0, 0.5, 1], days)
        votes = rng.integers(1, 30, days)
        yes = rng.binomial(votes, levels)
        no = votes - yes
        best = min(total_cost(yes, no, [0, *cuts]) for k in range(days) for cuts in itertools.combinations(range(1, days), k))
        assert total_cost(yes, no, trends.steady_periods(yes, no)) == pytest.approx(best)


def test_planted_changes_are_found_and_steady_games_stay_whole(spark):
    lines = [line(1000 * d + k, app, d * 86400, k % 10 < (9 if d < 30 or app == 11 else 3)) for app in (10, 11) for d in range(60) for k in range(10)]
    got = sorted(map(tuple, trends.approval_periods(rows(spark, lines + lines)).collect()))
    day = lambda n: date(1970, 1, 1) + timedelta(n)
    assert got == [("10", 1, day(0), day(29), 300, 90.0), ("10", 2, day(30), day(59), 300, 30.0), ("11", 1, day(0), day(59), 600, 90.0)]


def test_rolling_audience_from_summaries(spark):
    rng = random.Random(3)
    votes = [(n, rng.choice([10, 10, 11]), rng.choice([*range(5), 27, 28, 29, 70]), rng.randint(1, 900)) for n in range(4000)]
    played = {n: rng.choice(["NaN", "Infinity", str(rng.random() * 100)]) if n % 2 else str(n / 7) for n in range(4000)}
    lines = [line(n, app, day * 86400 + 5, True, author, played[n]) for n, app, day, author in votes] + [line(9999, 12, 0, played="nan")]
    got = trends.rolling_audience(trends.daily_summaries(rows(spark, lines))).collect()
    assert len(got) == len({v[1:3] for v in votes}) + 1
    for r in got:
        day = (r["day"] - date(1970, 1, 1)).days
        seen = [v for v in votes if str(v[1]) == r["app_id"] and day - 28 < v[2] <= day]
        if r["app_id"] == "12":
            assert tuple(r)[2:] == (1, 1, None)
            continue
        authors, times = len({v[3] for v in seen}), sorted(float(played[v[0]]) for v in seen if math.isfinite(float(played[v[0]])))
        assert r["reviews"] == len(seen)
        assert abs(r["approx_reviewers"] - authors) <= max(1, 0.05 * authors)
        assert abs(times.index(r["approx_median_playtime"]) - len(times) / 2) <= max(1, 0.02 * len(times))


def test_bursts_with_late_lines_and_restarts(spark, tmp_path):
    # an hour apart is too far; the last file joins two bursts
    batches = [[(1, 3590), (2, 3600)], [(3, 7200), (4, 20000), (5, 13000)], [(6, 16500), (6, 16500), (7, -10)]]
    for run, batch in enumerate(batches):  # a restart for every file
        (tmp_path / "in").mkdir(exist_ok=True)
        write_file(f"{tmp_path}/in/{run}.parquet", [line(n, created=t, liked=n != 2) for n, t in batch])
        jobs.review_bursts(spark, f"{tmp_path}/in", f"{tmp_path}/t", f"{tmp_path}/chk", max_files=1)
    got = sorted(tuple(r)[1:] for r in read_table(spark, f"{tmp_path}/t").collect())
    assert got == [(-10, -10, 1, 1), (3590, 3600, 2, 1), (7200, 7200, 1, 1), (13000, 20000, 4, 4)]
