"""Learned typing errors against a plain search for the likeliest rates."""

import math
import random
from collections import defaultdict

import pytest

from revscope.operators.typing_errors import error_rates, explanations, learned_corrections

LETTERS = "abcdeo"


def errors(word, letters=LETTERS):
    """Every text that one error makes of a word, with that error."""
    found = set()
    for i in range(len(word) + 1):
        found |= {(word[:i] + x + word[i:], f">{x}") for x in letters}
    for i, x in enumerate(word):
        found.add((word[:i] + word[i + 1:], f"{x}>"))
        found |= {(word[:i] + y + word[i + 1:], f"{x}>{y}") for y in letters if y != x}
        if word[i + 1:] and word[i + 1] != x:
            found.add((word[:i] + word[i + 1] + x + word[i + 2:], f"{x}{word[i + 1]}>{word[i + 1]}{x}"))
    return found


@pytest.fixture(scope="module")
def sample(spark):
    """Made-up words and misspellings: swaps are common, dropped letters rare."""
    rng = random.Random(3)
    words = {"".join(rng.choices(LETTERS, k=rng.choice([4, 5, 6]))): rng.choice([1, 5, 40, 900]) for _ in range(60)}
    words |= {"abba": 7, "café": 50, "dead": 0}
    typed = defaultdict(int)
    for word in words:
        for token, error in errors(word):
            if rng.random() < 0.3:
                typed[token] += rng.choice([1, 2, 300 if error[2:3] == ">" else 3])
    typed |= {"abc": 9, "zzzzzz": 4, "abba": 3}
    tokens = spark.createDataFrame([(t,) for t, n in typed.items() for _ in range(n)], "token string")
    want = defaultdict(dict)
    for word, freq in words.items():
        for token, error in errors(word):
            if freq and token in typed and token not in words and token.isascii() and len(token) >= 4:
                want[token][word] = (freq, error)
    return tokens, spark.createDataFrame(list(words.items()), "word string, freq long"), typed, want


def test_explanations_are_all_single_errors(sample):
    tokens, dictionary, typed, want = sample
    got = {(r["token"], r["word"], r["freq"], r["error"], r["occurrences"]) for r in explanations(tokens, dictionary).collect()}
    assert got == {(t, w, f, e, typed[t]) for t, ws in want.items() for w, (f, e) in ws.items()}


def test_rates_are_the_likeliest(sample):
    tokens, dictionary, typed, want = sample
    rates = error_rates(explanations(tokens, dictionary))
    assert math.isclose(sum(rates.values()), 1) and min(rates.values()) > 0
    # at the greatest likelihood, each rate is the share that the words then suggest
    suggested = dict.fromkeys(rates, 1.0)
    for token, ws in want.items():
        total = sum(f * rates[e] for f, e in ws.values())
        for f, e in ws.values():
            suggested[e] += typed[token] * f * rates[e] / total
    everything = sum(suggested.values())
    assert suggested.keys() == {e for ws in want.values() for _, e in ws.values()}
    assert all(math.isclose(rates[e], n / everything, rel_tol=1e-3) for e, n in suggested.items())

    got = {r["token"]: (r["corrected"], r["occurrences"]) for r in learned_corrections(tokens, dictionary).collect()}
    assert got.keys() == want.keys()
    for token, (word, n) in got.items():
        weights = {w: f * rates[e] for w, (f, e) in want[token].items()}
        assert n == typed[token] and weights[word] >= max(weights.values()) * 0.999


def test_common_errors_outweigh_frequent_words(spark):
    """Neighbours are often swapped here, so "blot" means "bolt", although "boat" is more frequent."""
    swapped = ["tset", "wrod", "gmae", "paly"]
    words = [("test", 10), ("word", 10), ("game", 10), ("play", 10), ("bolt", 10), ("boat", 14)]
    tokens = spark.createDataFrame([(t,) for t in [*swapped, "blot"] for _ in range(50)], "token string")
    got = {r["token"]: r["corrected"] for r in learned_corrections(tokens, spark.createDataFrame(words, "word string, freq long")).collect()}
    assert got == {"tset": "test", "wrod": "word", "gmae": "game", "paly": "play", "blot": "bolt"}


def test_nothing_to_correct(spark):
    none = spark.createDataFrame([], "token string")
    assert learned_corrections(none, spark.createDataFrame([("word", 1)], "word string, freq long")).count() == 0
