"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Each word enters as its own vector, when training saw the word, joined with the mean
vector of its character trigrams. The network reads a text in overlapping windows in both
directions, weighs the states by attention, and the window that speaks most for toxicity
gives the text's score. Training and scoring use numpy only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.storage import slices
from revscope.llm.wordhash import PUNCTUATION, mix, shingle_hashes, word_hashes, word_places

#: Words per window, and words from one window's start to the next.
WINDOW, STRIDE = 48, 36
#: Labelled documents that are read for training.
TRAINING_DOCUMENTS = 8000
#: A word needs this many training documents to get a vector of its own.
LEAST_DOCUMENTS = 4
VECTOR, STATES, TRIGRAM_BITS = 6, 8, 12
STEPS, BATCH, RATE = 300, 256, 0.01
SCHEMA = "doc_id long, score double"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word places of all windows of all texts, which of them are real, and each window's text."""
    sizes = np.diff(bounds)
    count = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(sizes)), count)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    places = (bounds[:-1][owner] + nth * STRIDE).astype(np.int32)[:, None] + np.arange(WINDOW, dtype=np.int32)
    real = places < bounds[1:][owner].astype(np.int32)[:, None]
    places *= real
    return places, real, owner


class Words:
    """The distinct words of a text column and where they occur."""

    def __init__(self, column: pa.Array):
        data, hashes, first, last, self.bounds = word_places(column, PUNCTUATION)
        self.hashes, at, self.word = np.unique(hashes, return_index=True, return_inverse=True)
        self.word = self.word.astype(np.int32)
        self.length = (last - first)[at].astype(np.int32)
        self.owner, inside = _spread(self.length)
        letters = data[first[at][self.owner] + inside]
        letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint32)
        # three neighbouring bytes, with zeros around the word, mixed into one number
        code = letters * np.uint32(0x85EBCA6B)
        code[1:] += np.where(inside[1:] > 0, letters[:-1], 0).astype(np.uint32) * np.uint32(0xC2B2AE35)
        code[:-1] += np.where(inside[1:] > 0, letters[1:], 0).astype(np.uint32) * np.uint32(0x27D4EB2F)
        self.trigram = ((code ^ (code >> np.uint32(15))) * np.uint32(0x9E3779B1) >> np.uint32(32 - TRIGRAM_BITS)).astype(np.int32)


def _spread(length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items of the given lengths laid end to end: each place's item, and its place inside."""
    owner = np.repeat(np.arange(len(length), dtype=np.int32), length)
    return owner, np.arange(len(owner), dtype=np.int32) - np.repeat((np.cumsum(length) - length).astype(np.int32), length)


class ToxicityModel:
    """Network weights as plain arrays, which travel with a Spark task."""

    def __init__(self, vocabulary: np.ndarray, evidence: np.ndarray, seed: int = 11):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        self.vocabulary = vocabulary
        self.p = {
            "word": draw(len(vocabulary) + 1, VECTOR, scale=0.05), "trigram": draw(1 << TRIGRAM_BITS, VECTOR, scale=0.05),
            "in": draw(2, 2 * VECTOR, 3 * STATES, scale=0.3), "state": draw(2, STATES, 3 * STATES, scale=0.3),
            "bias": np.zeros((2, 1, 3 * STATES), np.float32), "attention": draw(2 * STATES, scale=0.3),
            "out": draw(2 * STATES, scale=0.3), "base": np.zeros(1, np.float32),
        }
        # the first number of a word's vector starts at how strongly labels and word go together
        self.p["word"][:-1, 0] = evidence
        self.p["word"][-1] = 0

    def inputs(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """A vector for each distinct word, and its row in the word table (the last: unknown)."""
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        row = np.where(self.vocabulary[at] == words.hashes, at, len(self.vocabulary))
        letters = np.stack([np.bincount(words.owner, self.p["trigram"][words.trigram, k], len(row)) for k in range(VECTOR)], 1)
        return np.concatenate([self.p["word"][row], letters / np.maximum(words.length, 1)[:, None]], 1).astype(np.float32), row

    def read(self, x: np.ndarray, real: np.ndarray, keep: list | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """States of both directions, attention weights and logits; ``x`` is (2, time, windows, 3 * STATES)."""
        steps, count = x.shape[1:3]
        h = np.zeros((2, count, STATES), np.float32)
        states = np.empty((steps, count, 2 * STATES), np.float32)
        on = np.stack([real.T, real.T[::-1]]).astype(np.float32)[..., None]
        for t in range(steps):
            u = h @ self.p["state"]
            gates = _sigmoid(x[:, t, :, : 2 * STATES] + u[..., : 2 * STATES])
            z, r = gates[..., :STATES], gates[..., STATES:]
            n = np.tanh(x[:, t, :, 2 * STATES :] + r * u[..., 2 * STATES :])
            new = h + on[:, t] * (1 - z) * (n - h)
            if keep is not None:
                keep.append((h, z, r, n, u[..., 2 * STATES :], on[:, t]))
            h = new
            states[t, :, :STATES], states[steps - 1 - t, :, STATES:] = h[0], h[1]
        weight = np.where(real.T, states @ self.p["attention"], -1e9)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        return states, weight, pooled @ self.p["out"] + self.p["base"][0]

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.p["in"] + self.p["bias"]

    def gradients(self, vectors: np.ndarray, real: np.ndarray, label: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the log loss for windows of word vectors (windows, time, 2 * VECTOR)."""
        forward = vectors.transpose(1, 0, 2)
        both = np.stack([forward, forward[::-1]])
        steps, count = forward.shape[:2]
        keep: list = []
        states, weight, logit = self.read(self.project(both.reshape(2, -1, 2 * VECTOR)).reshape(2, steps, count, -1), real, keep)
        error = ((_sigmoid(logit) - label) / count).astype(np.float32)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        g = {"out": pooled.T @ error, "base": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.p["out"]
        d_weight = np.einsum("bh,tbh->tb", d_pooled, states)
        d_score = weight * (d_weight - (weight * d_weight).sum(0))
        g["attention"] = np.einsum("tb,tbh->h", d_score, states)
        d_states = weight[..., None] * d_pooled + d_score[..., None] * self.p["attention"]
        d_x = np.zeros((2, steps, count, 3 * STATES), np.float32)
        g["state"] = np.zeros_like(self.p["state"])
        carried = np.zeros((2, count, STATES), np.float32)
        for t in range(steps - 1, -1, -1):
            h, z, r, n, u, on = keep[t]
            d = carried + np.stack([d_states[t, :, :STATES], d_states[steps - 1 - t, :, STATES:]])
            d_n = d * on * (1 - z) * (1 - n * n)
            d_z = d * on * (h - n) * z * (1 - z)
            d_r = d_n * u * r * (1 - r)
            d_u = np.concatenate([d_z, d_r, d_n * r], -1)
            d_x[:, t] = np.concatenate([d_z, d_r, d_n], -1)
            g["state"] += h.transpose(0, 2, 1) @ d_u
            carried = d * (1 - on * (1 - z)) + d_u @ self.p["state"].transpose(0, 2, 1)
        flat = d_x.reshape(2, -1, 3 * STATES)
        g["in"], g["bias"] = both.reshape(2, -1, 2 * VECTOR).transpose(0, 2, 1) @ flat, flat.sum(1, keepdims=True)
        d_in = (flat @ self.p["in"].transpose(0, 2, 1)).reshape(2, steps, count, -1)
        return g, (d_in[0] + d_in[1][::-1]).transpose(1, 0, 2)

    def logits(self, column: pa.Array) -> np.ndarray:
        """The largest logit among each text's windows; minus infinity for texts without words."""
        words = Words(column)
        best = np.full(len(column), -np.inf)
        places, real, owner = windows(words.bounds)
        if len(owner):
            x = self.project(self.inputs(words)[0])
            for at in range(0, len(owner), 2048):
                part = words.word[places[at : at + 2048]].T
                logit = self.read(np.stack([x[0][part], x[1][part[::-1]]]), real[at : at + 2048])[2]
                np.maximum.at(best, owner[at : at + 2048], logit)
        return best


def first_versions(texts: list[str], sketches: int = 4) -> list[int]:
    """Numbers of the texts that no earlier text resembles, by shared least shingle hashes.

    Copies of one toxic text would make all of its words look toxic.
    """
    words, bounds = word_hashes(pa.array(texts, pa.large_string()), PUNCTUATION)
    seen: set[tuple[int, int]] = set()
    chosen = []
    for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
        shingles = shingle_hashes(words[a:b])
        if len(shingles):
            least = {(n, int(mix(shingles + np.uint64(n)).min())) for n in range(sketches)}
            if not least & seen:
                chosen.append(k)
            seen |= least
    return chosen


def train(texts: list[str], toxic: list[int], seed: int = 5) -> ToxicityModel:
    """Fit the network on labelled texts, without near copies.

    Of each text, training reads the window whose words go most with the toxic label. As
    many windows of clean texts are added.
    """
    rng = np.random.default_rng(seed)
    chosen = first_versions(texts)
    texts, toxic = [texts[k] for k in chosen], [toxic[k] for k in chosen]
    words, label = Words(pa.array(texts, pa.large_string())), np.array(toxic, bool)
    bad, good = np.zeros(len(words.hashes), np.int32), np.zeros(len(words.hashes), np.int32)
    for a, b, toxic_text in zip(words.bounds[:-1], words.bounds[1:], label, strict=True):
        (bad if toxic_text else good)[np.unique(words.word[a:b])] += 1
    known = np.flatnonzero(bad + good >= LEAST_DOCUMENTS)
    bad, good = bad[known] + 0.5, good[known] + 0.5
    odds = np.log(bad / (label.sum() + 1)) - np.log(good / ((~label).sum() + 1))
    evidence = np.clip(odds / np.sqrt(1 / bad + 1 / good) / 4, -2, 3).astype(np.float32)
    evidence[np.abs(evidence) < 0.75] = 0  # weaker ties than three standard errors are chance
    model = ToxicityModel(words.hashes[known], evidence)

    places, real, owner = windows(words.bounds)
    row = model.inputs(words)[1]
    known_ties = model.p["word"][row, 0]
    strength = np.concatenate([(known_ties[words.word[places[k : k + 4096]]] * real[k : k + 4096]).sum(1) for k in range(0, len(owner), 4096)])
    order = np.lexsort((rng.random(len(owner)), -strength, owner))
    first = order[np.concatenate([[True], np.diff(owner[order]) != 0])]
    other = rng.permutation(np.flatnonzero(~label[owner]))[: len(first)]
    chosen = np.concatenate([first, other])
    moment = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in model.p.items()}
    for step in range(1, STEPS + 1):
        part = rng.choice(chosen, min(BATCH, len(chosen)), replace=False)
        at = words.word[places[part]]
        seen, back = np.unique(at, return_inverse=True)
        vectors, row = _some_inputs(model, words, seen)
        g, d_in = model.gradients(vectors[back.reshape(at.shape)], real[part], label[owner[part]])
        d_in = (d_in * real[part][..., None]).reshape(-1, 2 * VECTOR)
        g["word"], g["trigram"] = np.zeros_like(model.p["word"]), np.zeros_like(model.p["trigram"])
        summed = np.stack([np.bincount(back.ravel(), d_in[:, k], len(seen)) for k in range(2 * VECTOR)], 1)
        np.add.at(g["word"], row, summed[:, :VECTOR])
        g["word"][-1] = 0
        letters, holder = _letters(words, seen)
        np.add.at(g["trigram"], letters, (summed[:, VECTOR:] / np.maximum(words.length[seen], 1)[:, None])[holder])
        for k, v in model.p.items():
            m, s = moment[k]
            m += 0.1 * (g[k] - m)
            s += 0.001 * (g[k] ** 2 - s)
            v -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return model


def _letters(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Trigrams of the chosen distinct words, and which of them each belongs to."""
    length = words.length[chosen]
    start = (np.cumsum(words.length) - words.length)[chosen]
    holder, inside = _spread(length)
    return words.trigram[start[holder] + inside], holder


def _some_inputs(model: ToxicityModel, words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    some = Words.__new__(Words)
    some.hashes, some.length = words.hashes[chosen], words.length[chosen]
    some.trigram, some.owner = _letters(words, chosen)
    return model.inputs(some)


def fit(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel | None:
    """Train on at most ``limit`` labelled documents, chosen by a hash of their id.

    Joins ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic``); rows with
    nulls or an empty text are left out. Without both toxic and clean documents there is
    nothing to learn; the result is None, by which every text scores 0.
    """
    chosen = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = (
        docs.where("length(text) > 0").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .orderBy("doc_id", "text").limit(limit).collect()
    )
    if len({r["toxic"] for r in rows}) < 2:
        return None
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """The toxicity of every whole text, from 0 to 1, as ``doc_id`` and ``score``.

    Null and empty texts, and texts without any word, score 0.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(_sigmoid(model.logits(batch["text"])))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(rate, SCHEMA)


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    if model is None:
        return docs

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(_sigmoid(model.logits(batch["text"])) < threshold))

    return docs.mapInArrow(choose, docs.schema)
