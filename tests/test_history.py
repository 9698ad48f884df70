"""Review history, refreshed approval, realigned lines and game overlaps, over lines made up for the test."""

import itertools

from revscope.operators.parse import FULL, parse_reviews, realigned_reviews, unrecoverable_lines
from revscope.operators.reports import games_liked_together
from revscope.operators.suggestions import game_suggestions
from revscope.sources.tables import read_table


def line(index, text="fine", app=10, updated=5, recommended=True, author=7, title="Game"):
    return (f"{index},{app},{title},{index},english,{text},1,{updated},{recommended},1,0,0.5,0,True,False,False,{author},"
            f"1,1,1.0,0.0,1.0,1.0")


def dump(spark, *lines):
    return spark.createDataFrame([(x,) for x in lines], "value string")


def test_commas_in_title_and_review_are_put_back(spark):
    kept = [line(1), line(2) + ",", line(3, "good, not great, ok"), line(4, title="Run, 5,Gun"), line(5, ",", title=",")]
    lost = ["", "a,b", line(6).replace("english", "English") + ",x", line(7, "a,b").replace("True", "maybe"), line(8) + ",,"]
    df = dump(spark, *kept, *lost)
    got = sorted((r["index"], r["app_name"], r["review"], r["realigned"]) for r in realigned_reviews(df).collect())
    assert got == [("1", "Game", "fine", False), ("2", "Game", "fine", False), ("3", "Game", "good, not great, ok", True),
                   ("4", "Run, 5,Gun", "fine", True), ("5", ",", ",", True)]
    assert sorted(r["value"] for r in unrecoverable_lines(df).collect()) == sorted(lost)


def test_overlaps_do_not_depend_on_how_an_account_is_cut_into_blocks(spark):
    likes = {1: range(1, 9), 2: range(3, 6), 3: [4], 4: [4, 5]}
    rows = parse_reviews(dump(spark, *[line(100 * a + g, app=g, author=a) for a, games in likes.items() for g in games]), FULL)
    fans = {g: {a for a, games in likes.items() if g in games} for g in range(1, 9)}
    want = {}
    for a, b in itertools.permutations(fans, 2):
        if fans[a] & fans[b]:
            want.setdefault(a, []).append((-len(fans[a] & fans[b]) / len(fans[a] | fans[b]), -len(fans[a] & fans[b]), b))
    want = sorted((a, rank, p[2], -p[1], -p[0]) for a, others in want.items() for rank, p in enumerate(sorted(others)[:3], 1))
    for block in (1000, 3, 1):
        assert sorted(map(tuple, games_liked_together(rows, 3, block).collect())) == want


def test_suggestions_are_the_same_in_any_groups_and_never_shuffled_as_candidates(spark):
    """Made-up likes, scored by hand; account 9 has reviewed a game without liking it."""
    likes = {1: {1, 2, 3}, 2: {1, 2}, 3: {2, 4}, 4: {1, 5}, 9: {1}}
    lines = [line(10 * a + g, app=g, author=a) for a, games in likes.items() for g in games]
    rows = parse_reviews(dump(spark, *lines, line(99, app=2, author=9, recommended=False)), FULL)
    fans = {g: {a for a, games in likes.items() if g in games} for g in range(1, 6)}
    want = []
    for a, games in likes.items():
        scores = {b: round(sum(len(fans[g] & fans[b]) / len(fans[g] | fans[b]) for g in games), 9)
                  for b in fans if b not in games and (a, b) != (9, 2)}
        best = sorted((-s, b) for b, s in scores.items() if s)[:2]
        want += [(str(a), rank, b, -s) for rank, (s, b) in enumerate(best, 1)]
    for sizes in ({}, {"group_rows": 2}, {"group_rows": 3, "group_pairs": 4}):
        got = game_suggestions(rows, 2, **sizes)
        assert sorted(map(tuple, got.collect())) == sorted(want)
    assert "hashpartitioning(authorSteamid" not in game_suggestions(rows)._jdf.queryExecution().executedPlan().toString()
