"""Similar documents by the Jaccard similarity of their word shingles, joined by fragments.

The global order of all shingle hashes is cut into fragments, and every document's set
into the same fragments. Each fragment finds on its own which of its shingles several sets
share; summed per document, these counts leave only sets that can reach the similarity at
all. Candidates then meet in clusters, where the overlaps of all pairs are counted fragment
by fragment as matrix products and summed per pair. The links are exact: no pair of
different texts is missed, and equal sets are handled as one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from revscope.llm.components import components
from revscope.llm.storage import hash_filter, may_hold, slices, store
from revscope.llm.wordhash import mix, shingle_sets

#: Documents link when 100 * shared shingles >= PERCENT * all their shingles.
PERCENT = 80
#: Documents per fragment of the global order, and the least number of fragments.
DOCUMENTS_PER_FRAGMENT, LEAST_FRAGMENTS = 8192, 32
#: Sets compared at once, and shingles counted by one matrix product.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 4096


def _set_id(shingles: np.ndarray) -> int:
    """A 64-bit number of the set, as a signed one; equal sets have equal numbers."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def _describe(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (null for an empty set) and ``row``, a hash of id and text, of every row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
                 batch["row"]], ["doc_id", "n_shingles", "set_id", "row"])

    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    return rows.mapInArrow(run, "doc_id long, n_shingles long, set_id long, row long")


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _repeated(values: np.ndarray) -> np.ndarray:
    """True for every value that occurs more than once."""
    order = np.argsort(values, kind="stable")
    same = values[order[1:]] == values[order[:-1]]
    found = np.zeros(len(values), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def _fragments(docs: DataFrame, bits: int) -> DataFrame:
    """All sets, cut at the same places: one row per batch and fragment.

    A row packs the parts of many sets: their ids, their sizes, and 32 bits of each
    shingle's hash below the ``bits`` that number the fragment. Shingles that several sets
    of a batch share are only counted (``known``); one more set, made up of them, tells
    other batches. A passage on a third of all documents is thus sent once per batch.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = {_set_id(s): s for s in shingle_sets(batch["text"]) if len(s)}
            if not sets:
                continue
            hashes = np.concatenate(list(sets.values()))
            several = _repeated(hashes)
            common = np.unique(hashes[several])
            ids, hashes = np.array([*sets, ~_set_id(common)]), np.concatenate([hashes, common])
            owner = np.repeat(np.arange(len(ids)), [*map(len, sets.values()), len(common)])
            fragment = (hashes >> np.uint64(64 - bits)).astype(np.uint32)
            order = np.argsort(fragment, kind="stable")
            fragment, owner, sent = fragment[order], owner[order], np.append(~several, np.ones(len(common), bool))[order]
            low = (hashes[order][sent] >> np.uint64(32 - bits)).astype(np.uint32)
            part, first = _runs(fragment.astype(np.int64) * len(ids) + owner), _runs(fragment)
            sizes = np.add.reduceat(sent, part, dtype=np.uint32)
            known = np.diff(np.append(part, len(order))).astype(np.uint32) - sizes
            cut = np.searchsorted(part, np.append(first, len(order)))
            edge = np.append(0, np.cumsum(sent))[np.append(first, len(order))]
            packed = [[values[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)]
                      for values, at in ((ids[owner[part]], cut), (sizes, cut), (known, cut), (low, edge))]
            yield pa.RecordBatch.from_arrays([pa.array(fragment[first].astype(np.int64)), *(pa.array(p, pa.binary()) for p in packed)],
                                             ["fragment", "ids", "sizes", "known", "shingles"])

    return docs.mapInArrow(run, "fragment long, ids binary, sizes binary, known binary, shingles binary")


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _count_shared(table: pa.Table, parts: int) -> pa.Table:
    """In one fragment, how many shingles of each set occur in another set too."""
    ids, shingles = _joined(table["ids"], np.int64), _joined(table["shingles"], np.uint32)
    sizes, known = (_joined(table[c], np.uint32).astype(np.int64) for c in ("sizes", "known"))
    chosen = np.zeros(len(ids), bool)
    chosen[np.unique(ids, return_index=True)[1]] = True  # equal sets count once
    shared = np.append(0, np.cumsum(_repeated(shingles[np.repeat(chosen, sizes)])))
    ids, sizes, known = ids[chosen], sizes[chosen], known[chosen]
    end = np.cumsum(sizes)
    counts, sizes = shared[end] - shared[end - sizes] + known, sizes + known
    found = counts > 0
    ids, counts, sizes = ids[found], counts[found], sizes[found]
    part = ids % parts
    order = np.argsort(part, kind="stable")
    first = np.append(_runs(part[order]), len(order))
    pieces = [order[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
    return pa.table({
        "part": pa.array([int(part[p[0]]) for p in pieces], pa.int64()), "ids": pa.array([ids[p].tobytes() for p in pieces], pa.binary()),
        "shared": pa.array([counts[p].astype(np.uint32).tobytes() for p in pieces], pa.binary()),
        "sizes": pa.array([sizes[p].astype(np.uint32).tobytes() for p in pieces], pa.binary())})


def _able(table: pa.Table) -> pa.Table:
    """Sets of which the shared shingles make up at least the similarity asked for."""
    ids, at = np.unique(_joined(table["ids"], np.int64), return_inverse=True)
    shared, sizes = (np.bincount(at, _joined(table[c], np.uint32), len(ids)) for c in ("shared", "sizes"))
    return pa.table({"set_id": ids[100 * shared >= PERCENT * sizes]})


def _link(table: pa.Table) -> pa.Table:
    """Links among the sets of one block, or between those of two blocks.

    They come as a forest, in which ``a`` and ``b`` belong together, with ``links``, the
    number of documents that ``a`` is linked with. Two blocks count only the links from one
    to the other, so each link counts once. The overlaps of all pairs are sums of one presence matrix product per fragment of the
    shingle order.
    """
    ids = table["set_id"].to_numpy()
    sizes = pc.list_value_length(table["shingles"]).to_numpy().astype(np.int64)
    _, column, count = np.unique(table["shingles"].combine_chunks().flatten().to_numpy(), return_inverse=True, return_counts=True)
    owner, several = np.repeat(np.arange(len(ids)), sizes), count > 1
    column = np.where(several, np.cumsum(several) - 1, -1)[column]
    overlap = np.zeros((len(ids), len(ids)), np.float32)
    order = np.argsort(column, kind="stable")
    for start in range(0, int(several.sum()), BLOCK_SHINGLES):
        a, b = np.searchsorted(column, [start, start + BLOCK_SHINGLES], sorter=order)
        present = np.zeros((len(ids), BLOCK_SHINGLES), np.float32)
        present[owner[order[a:b]], column[order[a:b]] - start] = 1
        overlap += present @ present.T
    overlap = overlap.astype(np.int64)
    linked = 100 * overlap >= PERCENT * (sizes[:, None] + sizes - overlap)
    block, copies = table["block"].to_numpy(), table["copies"].to_numpy()
    counted = linked & (block[:, None] != block if table["across"][0].as_py() else ~np.eye(len(ids), dtype=bool))
    links = np.where(counted, copies, 0).sum(1)
    root = np.arange(len(ids))
    while True:  # every set takes the least number among its links until nothing changes
        least = np.where(linked, root, len(ids)).min(1, initial=len(ids))
        least = np.minimum(root, least)
        least = least[least]
        if (least == root).all():
            break
        root = least
    found = (root != np.arange(len(ids))) | (links > 0)
    return pa.table({"a": ids[found], "b": ids[root[found]], "links": links[found]})


def _grouped(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``_describe`` with ``component``, and the links between different sets.

    ``component`` is a number that linked sets share, null without shingles. The second
    table is that of ``_link``.
    """
    docs = docs.select("doc_id", "text")
    sets = store(_describe(docs), "shingle-sets")
    bits = max(LEAST_FRAGMENTS, sets.count() // DOCUMENTS_PER_FRAGMENT).bit_length() - 1
    shared = _fragments(docs, bits).groupBy("fragment").applyInArrow(
        lambda table: _count_shared(table, 1 << bits), "part long, ids binary, shared binary, sizes binary")
    able = store(shared.groupBy("part").applyInArrow(_able, "set_id long"), "able-sets")
    # one document stands for all that have the same set
    chosen = store(sets.join(able, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")), "chosen-sets")
    wanted = hash_filter(chosen, "set_id", "doc_id")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [(_set_id(s), d, s) for d, s in zip(batch["doc_id"].to_pylist(), shingle_sets(batch["text"]), strict=True) if len(s)]
            keep = may_hold(wanted, np.array([f[0] for f in found], np.int64), np.array([f[1] or 0 for f in found], np.int64))
            found = [f for f, kept in zip(found, keep, strict=True) if kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()),
                 pa.array([f[2].view(np.int64) for f in found], pa.list_(pa.int64()))], ["set_id", "doc_id", "shingles"])

    texts = docs.mapInArrow(read, "set_id long, doc_id long, shingles array<long>").alias("t")
    same = (F.col("t.set_id") == F.col("c.set_id")) & F.col("t.doc_id").eqNullSafe(F.col("c.doc_id"))
    members = store(texts.join(chosen.alias("c"), same).select("t.*", "copies").dropDuplicates(["set_id"]), "members")

    # two linked sets share one of their rarest shingles; sets that do meet in one cluster
    rows = members.select("set_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    frequency = rows.groupBy("shingle").agg(F.count("*").alias("frequency")).where("frequency > 1")
    place = F.row_number().over(Window.partitionBy("set_id").orderBy(F.coalesce("frequency", F.lit(1)), "shingle"))
    rarest = store(
        rows.join(frequency, "shingle", "left").withColumn("place", place)
        .where(f"place <= n - ceil(n * {PERCENT} / 100) + 1 and frequency > 1").select("set_id", "shingle"), "rarest-shingles")
    first = rarest.groupBy("shingle").agg(F.min("set_id").alias("first"))
    clusters = components(rarest.join(first, "shingle").select(F.col("set_id").alias("a"), F.col("first").alias("b")))

    # a large cluster is cut into blocks, and every two blocks meet once
    sizes = clusters.groupBy("component").agg(F.ceil((F.count("*") + 1) / BLOCK_SETS).alias("blocks"))
    placed = members.join(
        clusters.select(F.col("node").alias("set_id"), "component").union(clusters.select("component", "component").distinct()), "set_id"
    ).join(sizes, "component").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = placed.withColumn("across", F.col("block") != F.col("other"))
    links = store(placed.groupBy("component", F.least("block", "other"), F.greatest("block", "other"))
                  .applyInArrow(_link, "a long, b long, links long"), "links")
    groups = components(links.select("a", "b")).select(F.col("node").alias("set_id"), "component")

    return sets.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")), links


def similar_groups(docs: DataFrame) -> DataFrame:
    """Which documents hang together by similarity links: one row per row of ``docs``.

    Reads ``doc_id`` and ``text``. A set holds the distinct shingles of five words (runs
    without ASCII white space, A-Z lower-cased); a shorter text is one shingle. Returns
    ``doc_id``, ``n_shingles``, ``component_id``, the smallest ``doc_id`` that links lead to,
    and ``n_links``, the number of other rows that are similar to this one itself. Null and empty texts have no shingles and stand alone. Rows that repeat an id
    are compared each by its own text.
    """
    named, links = _grouped(docs)
    copies = named.where("set_id is not null").groupBy("set_id").agg((F.count("*") - 1).alias("links")).where("links > 0")
    links = copies.union(links.where("links > 0").select("a", "links")).groupBy("set_id").agg(F.sum("links").alias("n_links"))
    names = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(names, "component", "left").join(links, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_similar(docs: DataFrame) -> DataFrame:
    """One row of each group of similar documents, with all columns: that of the smallest ``doc_id``.

    A null id loses to any other. Texts without shingles all stay.
    """
    rows = _grouped(docs)[0].where("component is not null")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    groups = rows.groupBy("component").agg(first.alias("first"), F.count("*").alias("size")).where("size > 1")
    judged = rows.join(groups, "component").groupBy(F.col("row").alias("judged"))
    judged = judged.agg(F.max(F.col("row") == F.col("first")).alias("stays"), F.count("*").alias("copies"))
    judged = store(judged.where("not stays or copies > 1"), "similar-documents")
    row = F.xxhash64(docs["doc_id"], docs["text"])
    repeated = judged.where("stays")
    if repeated.isEmpty():
        return docs.join(judged, row == judged["judged"], "left_anti")
    one = docs.join(repeated, row == repeated["judged"], "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(judged, row == judged["judged"], "left_anti").unionByName(one)
