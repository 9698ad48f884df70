"""Fingerprint groups, the prefix trie and spelling variants against brute force."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from revscope.llm import prefix_trie, simhash, spelling_variants


# -- fingerprints --------------------------------------------------------------
def plain_fingerprint(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]).encode(), 42) for k in range(max(len(words) - 3, 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """The least index that links of at most four bits lead to."""
    group = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return group


def test_a_mask_leaves_out_any_four_bits():
    rng = random.Random(1)
    every = (1 << 64) - 1
    for free in (every, every & ~simhash.covering_masks()[6]):
        masks, bits = simhash.covering_masks(free), [b for b in range(64) if free >> b & 1]
        assert len(masks) == 31 and all(m and not m & ~free for m in masks)
        for _ in range(3000):
            differing = sum(1 << b for b in rng.sample(bits, 4))
            assert any(not m & differing for m in masks)


@pytest.mark.parametrize("bucket", [4096, 8])
def test_near_prints_link_all_groups(spark, monkeypatch, bucket):
    """Also when buckets are too large to compare and have to be covered again."""
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    rng = random.Random(bucket)
    prints = [rng.getrandbits(64) for _ in range(40)]
    for _ in range(260):
        prints.append(rng.choice(prints[20:]) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_prints(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    at, group = {p: k for k, p in enumerate(signed)}, list(range(len(prints)))
    for a, b in links:
        assert (prints[at[a]] ^ prints[at[b]]).bit_count() <= 4
        low, high = sorted((group[at[a]], group[at[b]]))
        group = [low if g == high else g for g in group]
    assert group == plain_groups(prints)


def test_fingerprint_groups(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("ab cd ef gh ij kl mn op".split()) + str(rng.randint(0, 99)) for _ in range(120)) for _ in range(4)]
    texts = [None, "", " \t\n", "One", "one", "one two\x0bthree", "Ünd ÜND", "\x1cx", *base, base[0].upper(), base[1] + " end", "a " * 70000]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(3, "one", "repeated"), (None, base[2], "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    prints = [plain_fingerprint(r[1]) for r in rows]
    groups = plain_groups(prints)
    want = [(r[0], p, min(x[0] for x, g in zip(rows, groups) if g == mine and x[0] is not None)) for r, p, mine in zip(rows, prints, groups)]
    got = [(r[0], r[1] % (1 << 64), r[2]) for r in simhash.fingerprint_groups(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert simhash.fingerprint_groups(docs.limit(0)).count() == 0


# -- conversation prefixes -----------------------------------------------------
def plain_trie(turns, more=()):
    """``turns`` maps ids to lists of (role, text)."""
    paths = {c: tuple(t) for c, t in turns.items()} | {c: () for c in more if c not in turns}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(all(m[: len(n)] != n or m == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in convs if paths[c] == node)))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), leaves, saved,
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def said(spark, turns):
    # made-up chat turns
    rows = [(c, k if k else None, r or None, t or None, "x") for c, said in turns.items() for k, (r, t) in enumerate(said)]
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")


def test_prefix_trie(spark):
    rng = random.Random(5)
    turns = {c: [(rng.choice(["user", ""]), rng.choice(["hi", "", "grüß", "ok"])) for _ in range(rng.randint(1, 6))] for c in range(-3, 60)}
    turns |= {c: turns[2] for c in range(60, 80)} | {80: [("user", "x")] * 300}
    more = spark.createDataFrame([(5,), (100,), (100,)], "conv_id long")
    got = prefix_trie.prefix_trie(said(spark, turns).repartition(7), more)
    assert sorted(map(tuple, got.collect()), key=str) == plain_trie(turns, [5, 100])


def test_prefix_trie_of_odd_rows(spark):
    rows = said(spark, {})
    assert prefix_trie.prefix_trie(rows).count() == 0
    odd = spark.createDataFrame([(None, 1, "user", "lost"), (1, 1, "user", "b"), (1, 1, "user", "a"), (2, 1, "user", "a"), (2, 1, "user", "b"),
                                 (3, None, None, None), (3, None, None, None)], "conv_id long, turn int, role string, text string")
    got = {(r["conv_id"], r["depth"]): r["n_convs"] for r in prefix_trie.prefix_trie(odd).collect()}
    assert got == {(1, 0): 3, (1, 1): 2, (1, 2): 2, (3, 1): 1, (3, 2): 1}


def test_slots_are_minimal_and_checked():
    rng = np.random.default_rng(0)
    a, b = rng.integers(-2**63, 2**63, 5000), rng.integers(0, 3, 5000)
    a[:2500] = a[2500:]
    b[:2500] = b[2500:] + 5
    table = prefix_trie.SlotTable(a, b)
    assert sorted(table.find(a, b)) == list(range(5000))
    with pytest.raises(KeyError):
        table.find(a[:1], b[:1] + 100)


def test_checksums_do_not_depend_on_batches(spark):
    turns = said(spark, {c: [("user", "same")] for c in range(3000)})
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
        got = {r["depth"]: r["ends_sha256"] for r in prefix_trie.prefix_trie(turns).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert got == {0: hashlib.sha256(b"").hexdigest(), 1: hashlib.sha256(",".join(map(str, range(3000))).encode()).hexdigest()}


# -- spelling variants ---------------------------------------------------------
def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(a == b[:k] + b[k + 1 :] for k in range(len(b)))


def plain_variants(words, shortest, least, factor):
    n = {w: k for w, k in Counter(w for w in words if w is not None).items() if len(w) >= shortest and k >= least}
    near = {w: [v for v in n if one_apart(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= factor * n[w] else None
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], len(near[w]), n[form[w]] if form[w] else None))
    return sorted(rows)


@pytest.mark.parametrize("letters, factor", [("ab", 2), ("abé", 3), ("abcdefgh😀", 2)])
def test_spelling_variants(spark, letters, factor):
    rng = random.Random(letters)
    known = ["".join(rng.choice(letters) for _ in range(rng.randint(2, 6))) for _ in range(120)]
    words = [w for w in known for _ in range(int(2 ** rng.randint(0, 7)))] + [None, "", "a" * 30000, "a" * 30000, "a" * 30001, "a" * 30001]
    got = spelling_variants.spelling_variants(spark.createDataFrame([(w, 1) for w in words], "word string, n int"), 3, 2, factor)
    assert sorted(map(tuple, got.collect())) == plain_variants(words, 3, 2, factor)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Größe ÀB c3po_DEF, abcdefg×", "x"), (2, None, "x"), (3, "", "x"), (None, "xyz", "x")],
                                 "doc_id long, text string, word string")
    got = sorted(((r[0] or 0, r[1]) for r in spelling_variants.text_words(docs).collect()))
    assert got == [(0, "xyz"), (1, "abcdefg×"), (1, "c"), (1, "def"), (1, "größe"), (1, "po"), (1, "Àb")]
    assert [r[1] for r in spelling_variants.text_words(docs, 7).collect()] == ["abcdefg×"]
    assert spelling_variants.spelling_variants(docs.select("word").limit(0)).count() == 0
