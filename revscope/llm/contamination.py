"""Benchmark texts inside documents, found by greedy string tiling.

Documents and benchmark items are joined on shared five-word seeds, found by rolling
hashes. For each pair, the longest common passage that overlaps no earlier one is marked
again and again. The share of the item's words that lie in marked passages tells a leak,
whatever the order of the passages, so reordered copies are caught as well. An item of
fewer than five words is one seed of its own length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.storage import hash_filter, may_hold, slices, store
from revscope.llm.wordhash import PUNCTUATION, SHINGLE_WORDS, shingle_hashes, word_hashes

#: Share of an item's words that must be covered by common passages.
LEAST_COVERAGE = 0.5
PAIR_SCHEMA = "doc_id long, row long, item_id long, item_words long, covered_words long, passages long, longest long"


def _seeds(table: DataFrame, key: str, sizes: list[int], wanted: bytes | None) -> DataFrame:
    """Hashes of the seeds of each of ``sizes`` words, with their places.

    With a filter ``wanted``, only those that it may hold. Without one, seeds of fewer than
    SHINGLE_WORDS words come only from texts of that length.
    """
    def hash_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, bounds = word_hashes(batch["text"], PUNCTUATION)
            length = np.diff(bounds)
            for size in sizes:
                if len(words) < size:
                    continue
                seeds = shingle_hashes(words, size)
                at = np.arange(len(seeds))
                row = np.searchsorted(bounds, at, "right") - 1
                fits = at + size <= bounds[row + 1]
                if wanted is not None:
                    fits &= may_hold(wanted, seeds)
                elif size < SHINGLE_WORDS:
                    fits &= length[row] == size
                at, row, seeds = at[fits], row[fits], seeds[fits]
                yield pa.RecordBatch.from_arrays(
                    [batch[key].take(pa.array(row)), batch["row"].take(pa.array(row)), pa.array(seeds.view(np.int64)),
                     pa.array(at - bounds[row]), pa.array(length[row])], [key, "row", "seed", "at", "words"])

    rows = table.select(F.col(key).cast("long").alias(key), "text", F.monotonically_increasing_id().alias("row"))
    return rows.mapInArrow(hash_rows, f"{key} long, row long, seed long, at long, words long")


def tile(doc_at: np.ndarray, item_at: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy tiling from seed places: (start in document, start in item, words), longest first.

    Seeds that follow each other in both texts form one passage. The longest passage is
    marked; others lose the words that it took from them, and are dropped when fewer than
    SHINGLE_WORDS remain. Ties go to the earliest place.
    """
    order = np.lexsort((doc_at, doc_at - item_at))
    doc_at, item_at = doc_at[order], item_at[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(doc_at) != 1) | (np.diff(item_at) != 1)]))
    lengths = np.diff(np.append(new, len(doc_at))) + SHINGLE_WORDS - 1
    runs = sorted(zip((-lengths).tolist(), doc_at[new].tolist(), item_at[new].tolist(), strict=True))
    in_doc, in_item, tiles = set(), set(), []
    while runs:
        size, d, i = heapq.heappop(runs)
        free = [k for k in range(-size) if d + k not in in_doc and i + k not in in_item]
        if len(free) == -size:
            tiles.append((d, i, -size))
            in_doc.update(range(d, d - size))
            in_item.update(range(i, i - size))
        elif len(free) >= SHINGLE_WORDS:
            parts = np.split(np.array(free), np.flatnonzero(np.diff(free) != 1) + 1)
            for part in parts:
                if len(part) >= SHINGLE_WORDS:
                    heapq.heappush(runs, (-len(part), d + int(part[0]), i + int(part[0])))
    return tiles


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least the share ``least``.

    Reads ``doc_id`` and ``text`` of the documents, ``item_id`` and ``text`` of the
    benchmark. Case and punctuation don't matter. Items of fewer than five words must stand
    in the document as a whole. Null and empty texts match nothing. Returns ``doc_id``, ``row`` (tells apart documents that
    repeat an id), ``item_id``, ``item_words``, ``covered_words``, ``passages``,
    ``longest`` and ``coverage``.
    """
    items = store(_seeds(benchmark, "item_id", list(range(1, SHINGLE_WORDS + 1)), None), "benchmark-seeds")
    sizes = sorted(r["size"] for r in items.select(F.least("words", F.lit(SHINGLE_WORDS)).alias("size")).distinct().collect())
    found = store(_seeds(docs, "doc_id", sizes, hash_filter(items, "seed")).drop("words"), "document-seeds")
    items = items.select("item_id", F.col("row").alias("item_row"), "seed", F.col("at").alias("item_at"), F.col("words").alias("item_words"))
    # a shared seed covers five words of an item at most, so wording that many items share makes no pairs by itself
    places = items.groupBy("item_row", "item_words", "seed").agg(F.count("*").alias("places"))
    likely = found.select("row", "seed").distinct().join(places, "seed").groupBy("row", "item_row", "item_words").agg(
        F.sum("places").alias("places")).where(F.col("places") * SHINGLE_WORDS >= F.col("item_words") * least)
    hits = found.join(likely.select("row", "item_row"), "row").join(items, ["item_row", "seed"])

    def cover(table: pa.Table) -> pa.Table:
        first = {c: table[c][:1] for c in ("doc_id", "row", "item_id", "item_words")}
        words = first["item_words"][0].as_py()
        tiles = [(0, 0, words)] if words < SHINGLE_WORDS else tile(table["at"].to_numpy(), table["item_at"].to_numpy())
        return pa.table(first | {"covered_words": [sum(t[2] for t in tiles)], "passages": [len(tiles)], "longest": [tiles[0][2]]})

    pairs = hits.groupBy("doc_id", "row", "item_row").applyInArrow(cover, PAIR_SCHEMA)
    return pairs.withColumn("coverage", F.col("covered_words") / F.col("item_words")).where(F.col("coverage") >= least)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERAGE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns.

    Each row is judged by its own text, whatever its id: a hash of the text stands for it.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = store(find_leaks(texts, benchmark, least).select(F.col("doc_id").alias("leak")).distinct(), "leaks")
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["leak"], "left_anti")
