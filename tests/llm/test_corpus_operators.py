"""Duplicates, leaks, archives, packing and toxicity, against brute force and round trips."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revscope.llm import contamination, exact_dedup, packing, shingle_join, toxicity, warc
from revscope.llm.components import components
from revscope.llm.wordhash import PUNCTUATION, word_hashes

# texts made up for the test: repeated rows and ids, nulls, an empty and a very long one
ODD = [(1, "same text"), (2, "same text"), (2, "same text"), (5, "other"), (None, "same text"), (None, None), (7, ""), (8, None), (9, "long " * 60000), (9, "x")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(d, t, "en", "s", 1) for d, t in ODD], "doc_id long, text string, lang string, source string, n_chars long")


@pytest.mark.parametrize("copies", [1, 700])
def test_exact_duplicates(spark, copies):
    """With 700 copies, the frequent text is settled by broadcast winners."""
    rows = [(d, t) for d, t in ODD for _ in range(copies if t == "same text" else 1)] + [(100 + k, f"text {k}") for k in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("clash")).repartition(5)
    groups = {}
    for d, t in rows:
        groups.setdefault(t or "", []).append(d)
    marked = exact_dedup.mark_duplicates(docs).collect()
    assert len(marked) == len(rows)
    digest = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for row in marked:
        ids = digest[row["text_sha256"]]
        assert (row["keep_id"], row["group_size"]) == (max((i for i in ids if i is not None), default=None), len(ids))
        assert not row["kept"] or row["doc_id"] == row["keep_id"]
    assert sum(r["kept"] for r in marked) == len(groups)
    left = exact_dedup.drop_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(left.select(F.coalesce("text", F.lit(""))).toPandas().iloc[:, 0]) == sorted(groups)


def near_copies(seed=3):
    """Made-up texts: originals, and copies with some words changed, in chains."""
    rng = random.Random(seed)
    rows = []
    for _ in range(25):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([3, 5, 30, 120]))]
        for _ in range(rng.choice([1, 2, 8])):
            rows.append(" ".join(words))
            for _ in range(rng.choice([0, 1, 3])):
                words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    rng.shuffle(rows)
    return [(3 * k, t) for k, t in enumerate(rows)] + [(10**6, None), (10**6 + 1, ""), (10**6 + 2, " \n"), (0, rows[0])]


def brute_groups(rows):
    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()

    sets, root, links = [shingles(t) for _, t in rows], list(range(len(rows))), [0] * len(rows)
    for a, x in enumerate(sets):
        links[a] = sum(a != b and bool(x and y) and 100 * len(x & y) >= 80 * len(x | y) for b, y in enumerate(sets))
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    ids = {r: min(d for (d, _), own in zip(rows, root) if own == r) for r in root}
    return sorted((d, len(s), ids[r], n) for (d, _), s, r, n in zip(rows, sets, root, links))


@pytest.mark.parametrize("block", [1024, 4])
def test_similar_groups_equal_brute_force(spark, monkeypatch, block):
    """With blocks of four sets, larger clusters are compared block by block."""
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", block)
    rows = near_copies()
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("set_id", F.lit(0)).repartition(4)
    expected = brute_groups(rows)
    assert len({e[2] for e in expected}) < len(expected) - 20
    assert sorted(map(tuple, shingle_join.similar_groups(docs).collect())) == expected
    left = shingle_join.drop_similar(docs)
    assert left.columns == docs.columns
    assert {r["doc_id"] for r in left.collect()} == {e[2] for e in expected}


def test_one_row_of_each_similar_group_stays(spark):
    """Ids that repeat or are null neither save a near copy nor cost a clean document."""
    words = [f"w{k}" for k in range(60)]
    near = [" ".join([*words, f"end{k}"]) for k in range(5)]
    docs = [(1, near[0]), (1, near[1]), (1, near[1]), (2, near[2]), (2, "a clean text of its own"), (None, near[3]), (None, near[4]), (None, "another clean text"),
            (None, "only null ids here"), (None, "only null ids here"), (3, None), (3, None), (4, "")]
    left = shingle_join.drop_similar(spark.createDataFrame(docs, "doc_id long, text string").withColumn("row", F.lit("clash"))).collect()
    similar = [r for r in left if r["text"] in near]
    assert [r["doc_id"] for r in similar] == [1]
    assert sorted((r["text"] or "" for r in left if r not in similar)) == ["", "", "", "a clean text of its own", "another clean text", "only null ids here"]


@pytest.mark.parametrize("partitions", [1, 30])
def test_shared_shingles_do_not_depend_on_batches(spark, partitions):
    """One passage that all texts share, and copies of whole texts, dealt over few or many batches."""
    passage = " ".join(f"p{k}" for k in range(40))
    rows = [(k, f"{passage} own{k % 20} " + " ".join(f"w{k % 20}-{j}" for j in range(k % 20))) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    found = shingle_join._fragments(docs, 3).toPandas()
    shared = {}
    for _, group in found.groupby("fragment"):
        counts = shingle_join._count_shared(pa.Table.from_pandas(group, preserve_index=False), 1).to_pydict()
        for ids, n in zip(counts["ids"], counts["shared"], strict=True):
            for key, count in zip(np.frombuffer(ids, np.int64), np.frombuffer(n, np.uint32), strict=True):
                shared[int(key)] = shared.get(int(key), 0) + int(count)
    sets = {r["set_id"] for r in shingle_join._describe(docs).collect()}
    assert len(sets) == 20 and {shared[s] for s in sets} == {36}


def test_components(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = components(spark.createDataFrame(random.Random(1).sample(edges, len(edges)), "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(k, 0) for k in range(1, 41)} | {(k, 100) for k in range(101, 130)} | {(201, 200)}


def test_leaks_in_any_order(spark):
    item = [f"t{k}" for k in range(40)]
    other = " ".join(f"x{k}" for k in range(30))
    docs = [
        (1, f"{other} {' '.join(item)} {other}"), (2, f"{' '.join(item[20:])}, {other} {' '.join(item[:20]).upper()}"), (3, " ".join(item[:12])),
        (4, other), (5, None), (6, ""), (7, " ".join(item[k] for k in range(0, 40, 2))), (1, other), (None, " ".join(item)),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("row", F.lit("clash"))
    tests = spark.createDataFrame([(9, " ".join(item)), (10, "too short"), (11, None)], "item_id long, text string")
    rows = {(r["doc_id"], r["item_id"]): (r["coverage"], r["passages"]) for r in contamination.find_leaks(docs, tests).collect()}
    assert rows == {(1, 9): (1.0, 1), (2, 9): (1.0, 2), (None, 9): (1.0, 1)}
    left = contamination.drop_leaks(docs, tests)
    assert left.columns == docs.columns
    assert sorted((r["doc_id"], r["text"] == other) for r in left.collect()) == [(1, True), (3, False), (4, True), (5, False), (6, False), (7, False)]
    assert contamination.find_leaks(docs, tests.limit(0)).count() == 0


def test_leaks_among_items_that_share_wording(spark):
    """Half of the made-up documents repeat a phrase that all items begin with; a few hold an item."""
    phrase = "choose the best of these answers"
    own = [" ".join(f"w{k}x{j}" for j in range(20)) for k in range(30)]
    texts = [f"{phrase} " * 20 if k % 2 else f"text {k}" for k in range(300)] + [f"so {own[k]} end" for k in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    tests = spark.createDataFrame([(k, f"{phrase} {text}") for k, text in enumerate(own)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["covered_words"]) for r in contamination.find_leaks(docs, tests).collect()}
    assert got == {(300 + k, k, 20) for k in range(5)}
    assert contamination.find_leaks(docs, tests, 0.2).count() == 150 * 30 + 5


def test_short_items_are_found_as_a_whole(spark):
    texts = ["What is love?", "so what is love, what is love", "what is", "love is what it is", "what is this love", "is", "", None, "What", "is love"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tests = spark.createDataFrame([(1, "what is LOVE"), (2, "Is"), (3, "it is, it is"), (4, "")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["covered_words"], r["passages"], r["longest"]) for r in contamination.find_leaks(docs, tests).collect()}
    assert got == {(d, 1, 3, 1, 3) for d in (0, 1)} | {(d, 2, 1, 1, 1) for d in (0, 1, 2, 3, 4, 5, 9)}


def brute_tiles(doc, item, least):
    """Greedy string tiling as defined: search for the longest unmarked common passage again and again."""
    in_doc, in_item, tiles = set(), set(), []
    while True:
        best = (0, 0, 0)
        for d in range(len(doc)):
            for i in range(len(item)):
                n = 0
                while d + n < len(doc) and i + n < len(item) and doc[d + n] == item[i + n] and d + n not in in_doc and i + n not in in_item:
                    n += 1
                best = max(best, (n, -d, -i))
        n, d, i = best[0], -best[1], -best[2]
        if n < least:
            return tiles
        tiles.append((d, i, n))
        in_doc.update(range(d, d + n))
        in_item.update(range(i, i + n))


def test_tiling_equals_brute_force():
    rng = random.Random(4)
    for _ in range(60):
        doc, item = [rng.randrange(2) for _ in range(30)], [rng.randrange(2) for _ in range(20)]
        seeds = [(d, i) for d in range(26) for i in range(16) if doc[d : d + 5] == item[i : i + 5]]
        found = contamination.tile(np.array([s[0] for s in seeds]), np.array([s[1] for s in seeds])) if seeds else []
        assert found == brute_tiles(doc, item, 5)


def test_archives_give_back_all_records(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 2000)
    html = {k: f"<p>é{random.Random(k).random()}" * 60 for k in range(40)}
    rows = [(k, f"http://x.org/{k}", html[k % 13]) for k in range(40)] + [(50, None, None), (51, "http://y\r\nz", "short"), (52, "", "short"), (39, "again", html[0])]
    # one id with other payloads between equal ones, and pages without an id
    rows += [(60, u, "<p>" + x * 1200) for u, x in ("ax", "by", "cx")] + [(None, u, "<p>" + x * 1200) for u, x in ("ax", "bz", "cz")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    manifest = warc.write_archives(pages, f"file://{scratch}/warc")
    assert manifest.count() > 3
    found = sorted((tuple(r) for r in warc.read_archives(manifest, f"file://{scratch}/warc").drop("url").collect()), key=str)
    holder = {}
    for k, _, text in rows:
        holder[text] = max((k, holder.get(text)), key=lambda i: -1 if i is None else i)
    expected, held = [], set()
    for k, _, text in rows:
        data = (text or "").encode()
        first = len(data) < 1000 or k == holder[text] and text not in held
        held |= {text} if first else set()
        expected.append((k, len(data), hashlib.sha1(data).hexdigest(), "response" if first else "revisit", None if first else holder[text]))
    assert found == sorted(expected, key=str)
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"file://{scratch}/none"), f"file://{scratch}/none").count() == 0
    names = lambda m: sorted((r["shard"], r["part"], r["records"], r["bytes"]) for r in m.collect())
    assert names(warc.write_archives(pages.repartition(7), f"file://{scratch}/again")) == names(manifest)


def test_packing_gives_back_all_tokens(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coder = Tokenizer.from_file(path)
    more = [(20, "<|endoftext|>"), (20, "a <|endoftext|><|endoftext|>\n"), (20, " " * 20000 + "<|endoftext|>" + " " * 20000 + "x"), (20, "naïve 日本 text\t \n  x <|endoftext|> 'll I'd"), (21, "a" * 3000), (22, "    ")]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    pieces = packing.pack_documents(docs.withColumn("length", F.lit("clash")), packing.read_vocabulary(path), packing.read_special_tokens(path)).collect()
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    assert all(p["length"] in {1 << k for k in range(11)} and len(p["token_ids"]) == 4 * p["length"] for p in pieces)
    joined, at = [], 0
    for p in pieces:  # pieces of one row follow each other
        if p["start"] == 0:
            joined.append((p["doc_id"], []))
        assert p["start"] == len(joined[-1][1])
        joined[-1][1].extend(np.frombuffer(p["token_ids"], "<u4").tolist())
        at += 1
    expected = [(r["doc_id"], coder.encode(r["text"] or "", add_special_tokens=False).ids + [0]) for r in docs.collect()]
    assert sorted(joined, key=str) == sorted(expected, key=str)


def test_equal_lengths_share_a_folder(spark, odd, scratch):
    pieces = packing.pack_documents(odd, {bytes([b]): b for b in range(256)})
    assert sorted(map(tuple, packing.write_buckets(pieces, f"{scratch}/buckets").collect()), key=str) == sorted(map(tuple, pieces.collect()), key=str)
    assert packing.write_buckets(pieces.limit(0), f"{scratch}/none").count() == 0
    assert spark.read.parquet(f"{scratch}/buckets/length=1024").count() == pieces.where("length = 1024").count() > 0


def test_word_hashes_tell_words_apart():
    texts = ["One two, one", None, "", "ONE" + " two" * 500000, "two"]
    hashes, bounds = word_hashes(pa.array(texts), PUNCTUATION)
    assert np.diff(bounds).tolist() == [3, 0, 0, 500001, 1]
    assert hashes[0] == hashes[2] == hashes[3] != hashes[1] == hashes[-1] and (hashes[4:] == hashes[1]).all()


def test_network_gradients():
    rng = np.random.default_rng(2)
    model = toxicity.ToxicityModel(np.arange(5, dtype=np.uint64), np.zeros(5))
    for name, value in model.p.items():
        model.p[name] = value.astype(np.float64)
    x, real, label = rng.standard_normal((4, 6, 2 * toxicity.VECTOR)), np.arange(6) < np.array([[6], [3], [1], [6]]), np.array([1, 0, 1, 0])

    def loss():
        both = np.stack([x.transpose(1, 0, 2), x.transpose(1, 0, 2)[::-1]])
        logit = model.read(model.project(both.reshape(2, -1, 2 * toxicity.VECTOR)).reshape(2, 6, 4, -1), real)[2]
        return np.mean(np.log1p(np.exp(logit)) - label * logit)

    gradients, to_input = model.gradients(x, real, label)
    for values, gradient in [(model.p[k], g) for k, g in gradients.items()] + [(x, to_input)]:
        at = tuple(rng.integers(0, values.shape))
        values[at] += 1e-2
        above = loss()
        values[at] -= 2e-2
        below = loss()
        values[at] += 1e-2
        assert gradient[at] == pytest.approx((above - below) / 2e-2, abs=2e-4)


def test_toxicity_of_unseen_documents(spark, data_dir, odd):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit(docs.where("doc_id % 4 > 0"), labels.where("doc_id % 4 > 0"))
    found = toxicity.score(docs.where("doc_id % 4 = 0"), model).join(labels, "doc_id").toPandas()
    right = (found["score"] >= 0.5) == (found["toxic"] == 1)
    assert right[found["toxic"] == 1].mean() > 0.8 and right[found["toxic"] == 0].mean() > 0.98
    scores = toxicity.score(odd, model).toPandas()["score"]
    assert len(scores) == len(ODD) and scores.between(0, 1).all()
    assert toxicity.drop_toxic(odd, model).columns == odd.columns


def test_toxicity_without_labels(spark, odd):
    model = toxicity.fit(odd, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r["score"] for r in toxicity.score(odd, model).collect()} == {0.0}
    assert toxicity.drop_toxic(odd, model).count() == len(ODD)


def test_pipeline_on_odd_documents(spark, odd, tmp_path):
    spark.createDataFrame([(1, 0, 0), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, docs in (("odd", odd), ("none", odd.limit(0))):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path))
            assert docs.columns == odd.columns
        assert (docs.count(), corpus_pipeline.pack(spark, docs, str(tmp_path)).count() > 0) == ((5, True) if name == "odd" else (0, False))


def test_pipeline_keeps_clean_documents(spark, data_dir):
    packed = corpus_pipeline.run(spark, data_dir("sf0.01"))
    assert 700 < packed.select("doc_id").distinct().count() < 950
    assert packed.agg(F.sum("length")).first()[0] == packed.select("doc_id", "doc_tokens").distinct().agg(F.sum("doc_tokens")).first()[0]
