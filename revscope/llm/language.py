"""Language identification with string kernels.

Two texts are alike when they share many character n-grams, whatever how often they
occur: a blended-spectrum presence kernel over one to three characters. Landmark texts
stand for the training set (Nyström approximation), and one ridge regression per language
turns the kernel values into scores. Both are linear in the n-grams, so the fitted model is
one weight per n-gram and language. N-grams of any script are hashed into one wide table.
Texts are cut into windows, and a batch of windows is scored by one matrix product.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.storage import slices

#: Code points per window; a text's score is the mean over its windows.
WINDOW = 1000
#: Labelled documents that are read for training, and landmark windows of each language.
TRAINING_DOCUMENTS = 6000
LANGUAGE_LANDMARKS = 40
RIDGE = 0.1
#: Bits of an n-gram's hash, and the odd factors of its letters for each length.
GRAM_BITS = 22
FACTORS = [[0x9E3779B1], [0x85EBCA77, 0xC2B2AE3D], [0x27D4EB2F, 0x165667B1, 0xD3A2646D]]
#: Windows scored at once, and the n-gram cells that they may take.
BATCH_WINDOWS, BATCH_CELLS = 1024, 1 << 26
UNDETERMINED = "und"
SCHEMA = "doc_id long, lang_pred string, score double"


def _code_points(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    texts = [t or "" for t in texts]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), bounds


def _lowered(texts: list[str | None]) -> list[str]:
    """Lower-cased texts of unchanged length (some capitals have two-letter small forms)."""
    return [low if len(low := (t or "").lower()) == len(t or "") else "".join(c.lower()[:1] for c in t) for t in texts]


def letters() -> np.ndarray:
    """True at every code point that is a letter."""
    return np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


class LanguageModel:
    """The fitted kernel machine: plain arrays that travel with a Spark task."""

    def __init__(self, texts: list[str], languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.is_letter = letters()
        self.languages = sorted(set(languages))
        landmarks: list[str] = []
        for name in self.languages:
            places = [(text, at) for text, own in zip(texts, languages, strict=True) if own == name for at in range(0, len(text), WINDOW)]
            chosen = rng.permutation(len(places))[:LANGUAGE_LANDMARKS]
            landmarks += [places[k][0][places[k][1] : places[k][1] + WINDOW] for k in chosen]
        # only n-grams of landmarks can add to a kernel value
        grams, window, owner = self._grams(*self._read(landmarks))
        known = np.unique(np.concatenate(grams))
        self.columns = np.full(1 << GRAM_BITS, -1, np.int32)
        self.columns[known] = np.arange(len(known))
        presence = self._presence(grams, window, len(owner))
        landmarks = presence.T / np.sqrt(np.maximum(presence.sum(1), 1))
        values, vectors = np.linalg.eigh(self._product(presence, landmarks).astype(float))
        root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
        inner, target = RIDGE * np.eye(len(root)), np.zeros((len(root), len(self.languages)))
        label = np.where(np.array(languages)[:, None] == np.array(self.languages), 1.0, -1.0)
        for at in range(0, len(texts), 250):
            for owner, kernel in self._products(*self._read(texts[at : at + 250]), landmarks):
                features = kernel @ root
                inner += features.T @ features
                target += features.T @ label[at + owner]
        self.weights = landmarks @ (root @ np.linalg.solve(inner, target)).astype(np.float32)

    def _read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        points, bounds = _code_points(_lowered(texts))
        return self._codes(points), bounds

    def _codes(self, points: np.ndarray) -> np.ndarray:
        """The code point of every letter, and 0 for anything else."""
        return points * self.is_letter[points]

    @staticmethod
    def _grams(codes: np.ndarray, bounds: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """N-gram hashes for each length, the window of each position, and each window's text."""
        per_text = -(-np.diff(bounds) // WINDOW)
        owner = np.repeat(np.arange(len(per_text)), per_text)
        first = np.concatenate([[0], np.cumsum(per_text)])[:-1]
        text = np.repeat(np.arange(len(per_text)), np.diff(bounds))
        window = first[text] + (np.arange(len(codes)) - bounds[:-1][text]) // WINDOW
        # a gram may reach into the next window or text by two characters; its start decides
        grams = []
        for factors in FACTORS:
            size = max(0, len(codes) - len(factors) + 1)
            total = np.full(size, len(factors) * 0x2545F491 & 0xFFFFFFFF, np.uint32)
            for k, factor in enumerate(factors):
                total += codes[k : k + size] * np.uint32(factor)
            grams.append(total >> np.uint32(32 - GRAM_BITS))
        return grams, window, owner

    def _presence(self, grams: list[np.ndarray], window: np.ndarray, windows: int) -> np.ndarray:
        table = np.zeros((windows, int(self.columns.max()) + 2), np.float32)
        for g in grams:
            table[window[: len(g)], self.columns[g]] = 1  # unknown grams go to the last column
        return table[:, :-1]

    @staticmethod
    def _product(presence: np.ndarray, columns: np.ndarray) -> np.ndarray:
        return presence @ columns / np.sqrt(np.maximum(presence.sum(1), 1))[:, None]

    def _products(self, codes: np.ndarray, bounds: np.ndarray, columns: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Batches of windows: each window's text, and the product of its n-grams with ``columns``."""
        grams, window, owner = self._grams(codes, bounds)
        size = min(BATCH_WINDOWS, max(1, BATCH_CELLS // len(columns)))
        for at in range(0, len(owner), size):
            a, b = np.searchsorted(window, [at, at + size])
            part = owner[at : at + size]
            yield part, self._product(self._presence([g[a:b] for g in grams], window[a:b] - at, len(part)), columns)

    def scores(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the share of each language, and whether the text has a letter."""
        codes, bounds = self._read(texts)
        total, windows = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for owner, score in self._products(codes, bounds, self.weights):
            np.add.at(total, owner, score)
            np.add.at(windows, owner, 1)
        share = np.exp(4 * total / np.maximum(windows, 1)[:, None])
        lettered = np.bincount(np.searchsorted(bounds, np.flatnonzero(codes), "right") - 1, minlength=len(texts)) > 0
        return share / share.sum(1, keepdims=True), lettered


def fit(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LanguageModel | None:
    """Fit on ``text`` and ``lang`` of at most ``limit`` documents, chosen by a hash of their id.

    Without any labelled text the result is None, by which every text is ``und``.
    """
    known = docs.where("lang is not null and text is not null and length(text) > 0")
    ids = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = known.join(F.broadcast(ids.distinct()), "doc_id", "left_semi").select("doc_id", "text", "lang")
    rows = rows.orderBy("doc_id", "text").limit(limit).collect()
    if not rows:
        return None
    return LanguageModel([r["text"] for r in rows], [r["lang"] for r in rows])


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The likeliest language of every whole text, as ``doc_id``, ``lang_pred`` and ``score``.

    Reads ``doc_id`` and ``text``. A null text, or one without any letter, gives ``und``
    with score 0. Ties go to the language that comes first in the alphabet.
    """
    if model is None:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            share, lettered = model.scores(batch["text"].to_pylist())
            names = np.where(lettered, np.array(model.languages, object)[share.argmax(1)], UNDETERMINED)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(np.where(lettered, share.max(1), 0.0))],
                ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(label, SCHEMA)
