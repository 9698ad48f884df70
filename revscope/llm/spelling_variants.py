"""Spelling variants: words one insertion, deletion or replacement apart, grouped by use.

Every prefix of a word is a node of the forward trie, every suffix one of the reversed trie.
A node's number is a 64-bit hash of its path, so all tasks number both tries alike without
sharing them. A word that is cut before its character i is the pair (prefix node i, suffix
node i); with that character skipped it is the pair (prefix node i, suffix node i + 1). Two
words are one replacement apart exactly if they share a pair of the second kind, and one
insertion or deletion apart if a pair of the first kind equals one of the second.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revscope.llm.storage import slices, store
from revscope.llm.wordhash import mix

#: Letters of words: A-Z, a-z and the upper half of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"

# What a pair says about its word: whole, one character skipped, or the same character once
# more after an equal one (skipping either gives one word, so only the first counts there).
WHOLE, SKIPPED, SKIPPED_AGAIN = 0, 1, 2

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_words(docs: DataFrame, shortest: int = 1, keep: Iterable[str] = ("doc_id",)) -> DataFrame:
    """Every run of LETTERS of at least ``shortest`` characters, A-Z lower-cased, as ``word`` beside the columns to keep."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    word = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select(*keep, F.explode(runs).alias("run")).select(*keep, word.alias("word"))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def node_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of all words: the word's place in the list, prefix node, suffix node and kind."""
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    sizes = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(sizes)
    power, inverse = _powers(_BASE, len(codes) + 1), _powers(_INVERSE, len(codes) + 1)
    total = np.append(np.uint64(0), np.cumsum(mix(codes + np.uint64(1)) * power[:-1]))
    # one cut before each character and one after the last
    owner = np.repeat(np.arange(len(words)), sizes + 1)
    cut = np.arange(len(owner)) - owner
    start, end = (ends - sizes)[owner], ends[owner]
    prefix = mix((total[cut] - total[start]) * inverse[start])
    suffix = mix((total[end] - total[cut]) * inverse[cut])
    inside = np.flatnonzero(cut < end)
    again = (cut[inside] > start[inside]) & (codes[cut[inside]] == codes[cut[inside] - 1])
    kind = np.concatenate([np.full(len(owner), WHOLE), np.where(again, SKIPPED_AGAIN, SKIPPED)])
    return np.append(owner, owner[inside]), np.append(prefix, prefix[inside]), np.append(suffix, suffix[inside + 1]), kind


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "word"):
        owner, prefix, suffix, kind = node_pairs(batch["word"].to_pylist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(prefix.view(np.int64)), pa.array(suffix.view(np.int64)), batch["id"].take(pa.array(owner)),
             batch["n"].take(pa.array(owner)), pa.array(kind.astype(np.int32))], ["prefix", "suffix", "id", "n", "kind"])


def _neighbours(words: DataFrame) -> DataFrame:
    """For each word with near ones, their number and the most frequent one.

    The words of one pair differ in a single character, so their list is no longer than the
    alphabet. It is sorted by frequency once, and each word finds the best other one at its top.
    """
    pairs = words.mapInArrow(_pairs, "prefix long, suffix long, id long, n long, kind int")
    one = F.struct((-F.col("n")).alias("order"), "id", "kind")
    members = pairs.groupBy("prefix", "suffix").agg(F.array_sort(F.collect_list(one)).alias("all")).where(F.size("all") > 1)

    def those(condition) -> Column:
        return F.filter("all", lambda m: condition(m["kind"]))

    lists = members.select("all", those(lambda k: k == WHOLE).alias("whole"), those(lambda k: k != WHOLE).alias("skipped"),
                           those(lambda k: k == SKIPPED).alias("first"))
    rows = lists.select(F.explode("all").alias("m"), F.get("whole", F.lit(0)).alias("whole"), F.size("skipped").alias("others"),
                        F.slice("skipped", 1, 2).alias("top"), F.size("first").alias("shorter"), F.get("first", F.lit(0)).alias("best_first"))
    other = F.when(F.get("top", F.lit(0))["id"] == F.col("m.id"), F.get("top", F.lit(1))).otherwise(F.get("top", F.lit(0)))
    both = F.least(other, F.col("whole"))
    kind = F.col("m.kind")
    near = F.when(kind == WHOLE, F.col("shorter")).otherwise(
        F.col("others") - 1 + F.when((kind == SKIPPED) & F.col("whole").isNotNull(), 1).otherwise(0))
    best = F.when(kind == WHOLE, F.col("best_first")).when(kind == SKIPPED, both).otherwise(other)
    return rows.select("m.id", near.alias("near"), best.alias("best")).where("near > 0").groupBy("id").agg(
        F.sum("near").alias("n_near"), F.min("best").alias("best"))


def _roots(forms: DataFrame, steps: int) -> DataFrame:
    """Follow ``id`` to ``form`` to its last form, twice as far each round."""
    roots = forms.select("id", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        further = roots.select(F.col("id").alias("root"), F.col("root").alias("further"))
        roots = store(roots.join(further, "root", "left").select("id", F.coalesce("further", "root").alias("root")), "roots")
    return roots


def spelling_variants(words: DataFrame, shortest: int = 7, least: int = 2, factor: int = 10) -> DataFrame:
    """Every word with the form that it is most likely a variant of.

    ``words`` has one row per occurrence, in ``word``; nulls don't count. Words shorter than
    ``shortest`` characters or with fewer than ``least`` occurrences are left out. Two words
    are near if one character is inserted, deleted or replaced between them. A word's ``form``
    is its near word with the most occurrences (of equals, the first in code-point order), if
    those are at least ``factor`` times its own, else null. ``root`` is where the forms lead,
    the word itself without one. Further columns: ``n``, ``n_near`` and ``form_n``. Words may
    have any length; a word of k characters costs 2 k + 1 pairs.
    """
    counts = words.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    # numbers rise in code-point order, so they also settle ties
    words = store(counts.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"), "words")
    near = store(_neighbours(words), "near-words")
    usual = (-F.col("best.order") >= factor * F.col("n"))
    forms = store(words.join(near, "id").where(usual).select("id", F.col("best.id").alias("form"), (-F.col("best.order")).alias("form_n")), "forms")
    longest, steps = words.agg(F.max("n")).first()[0] or 1, 0
    while factor ** (steps + 1) <= longest:
        steps += 1
    named = words.join(near.select("id", "n_near"), "id", "left").join(forms, "id", "left").join(_roots(forms, steps), "id", "left")
    form, root = (words.select(F.col("id").alias(c), F.col("word").alias(f"{c}_word")) for c in ("form", "root"))
    return named.join(form, "form", "left").join(root, "root", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
