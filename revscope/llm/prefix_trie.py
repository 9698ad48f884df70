"""The trie of conversation prefixes: which turns conversations share, and what that saves.

A node is a distinct sequence of first turns. Its key is a digest of that sequence, so the
conversations are never compared with each other. Spark counts the conversations of every
node. What a node needs from the nodes below it is summed up in shards of conversations:
each shard enumerates its prefixes, gives them slots by a minimal perfect hash that is
checked against the keys, scatters the counts into flat arrays and adds every slot to its
parent's, deepest first. A node is counted by its first conversation alone, so the sums of
all shards add up, and a prefix on a third of all conversations is spread over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revscope.llm.storage import store
from revscope.llm.wordhash import mix

#: Turns per shard, and the least number of shards.
TURNS_PER_SHARD, LEAST_SHARDS = 1 << 18, 32

_PREFIX = ["a", "b"]  # the two halves of a prefix's digest; both are 0 at the root


class SlotTable:
    """A minimal perfect hash: each of n different two-part keys has a slot from 0 to n - 1.

    Keys that meet no other in a level's table get the next slots there; the others go on
    to the next level. The keys are kept by slot, and every look-up is checked against them.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray):
        self.a, self.b = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64)
        self.levels: list[np.ndarray] = []
        left, used = np.arange(len(a)), 0
        while len(left):
            place = self._place(a[left], b[left], len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slot = np.where(alone, used + np.cumsum(alone) - 1, -1)
            self.levels.append(slot)
            settled = alone[place]
            self.a[slot[place[settled]]], self.b[slot[place[settled]]] = a[left[settled]], b[left[settled]]
            left, used = left[~settled], used + int(alone.sum())

    @staticmethod
    def _place(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(a.view(np.uint64) + mix(b.view(np.uint64) + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def find(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The slots of known keys; an unknown key is an error."""
        found, left = np.zeros(len(a), np.int64), np.arange(len(a))
        for level, slots in enumerate(self.levels):
            slot = slots[self._place(a[left], b[left], level, len(slots))]
            found[left] = slot
            left = left[slot < 0]
        if len(left) or (self.a[found] != a).any() or (self.b[found] != b).any():
            raise KeyError("a prefix has no slot of its own")
        return found


def _numbers(table: pa.Table, *columns: str) -> list[np.ndarray]:
    return [table[c].to_numpy() for c in columns]


def _sum_up(prefixes: pa.Table, nodes: pa.Table) -> pa.Table:
    """What the nodes first seen in one shard's conversations add to the nodes above them.

    ``prefixes`` has the whole paths of these conversations.
    """
    a, b, above_a, above_b, depth = _numbers(prefixes, "a", "b", "above_a", "above_b", "depth")
    order = np.lexsort((b, a))
    once = order[np.concatenate([[True], (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0)])] if len(a) else order
    slots = SlotTable(a[once], b[once])
    at = slots.find(a[once], b[once])
    parent, level = np.zeros(len(once), np.int64), np.zeros(len(once), np.int64)
    parent[at], level[at] = slots.find(above_a[once], above_b[once]), depth[once]

    sums = np.zeros((3, len(once)), np.int64)  # children, leaves, saved bytes
    a, b, depth, leaf, saved = _numbers(nodes, "a", "b", "depth", "leaf", "saved")
    own = slots.find(a, b)
    sums[1, own], sums[2, own] = leaf, saved
    by_depth = np.argsort(level, kind="stable")
    edges = np.searchsorted(level[by_depth], np.arange(int(level.max(initial=0)) + 2))
    for k in range(len(edges) - 2, 0, -1):
        here = by_depth[edges[k] : edges[k + 1]]
        for row in sums[1:]:
            np.add.at(row, parent[here], row[here])
    np.add.at(sums[0], parent[own[depth > 0]], 1)
    some = sums.any(0)
    return pa.table([slots.a[some], slots.b[some], *sums[:, some]], ["a", "b", "children", "leaves", "saved"])


def _checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its conversations, which arrive in order; none is held."""
    key, digest = None, None

    def row(keys: list, digests: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k[0] for k in keys], pa.int64()), pa.array([k[1] for k in keys], pa.int64()),
                                           pa.array(digests, pa.string())], ["a", "b", "ends_sha256"])

    for batch in batches:
        a, b = (batch[c].to_numpy() for c in _PREFIX)
        ids = batch["conv_id"].to_pylist()
        first = np.flatnonzero(np.concatenate([[True], (np.diff(a) != 0) | (np.diff(b) != 0)])) if len(a) else a
        keys, digests = [], []
        for start, end in zip(first.tolist(), [*first[1:].tolist(), len(a)], strict=True):
            joined = ",".join(map(str, ids[start:end])).encode()
            if (a[start], b[start]) == key:
                digest.update(b"," + joined)
                continue
            if key:
                keys.append(key)
                digests.append(digest.hexdigest())
            key, digest = (a[start], b[start]), hashlib.sha256(joined)
        yield row(keys, digests)
    if key:
        yield row([key], [digest.hexdigest()])


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every prefix of every conversation: ``conv_id``, ``depth``, its digest, the one above and ``last``."""
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.select("conv_id", F.lit(1).alias("kind"), "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(text, role).alias("y"),
                        F.octet_length(text).cast("long").alias("bytes"))
    nothing = F.lit(0).cast("long")
    start = ids.distinct().select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"),
                                  nothing.alias("x"), nothing.alias("y"), nothing.alias("bytes"))
    order = Window.partitionBy("conv_id").orderBy("kind", F.asc_nulls_first("turn"), "x", "y")
    placed = start.union(said).where("conv_id is not null").withColumn("depth", F.row_number().over(order).cast("long") - 1)
    # the exclusive or of each turn's hash at its place tells sequences apart and needs no state but itself
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = placed.withColumns({c: F.when(F.col("depth") > 0, F.xxhash64("depth", c)).otherwise(nothing) for c in ("x", "y")})
    digests = pieces.withColumns({"a": F.bit_xor("x").over(so_far), "b": F.bit_xor("y").over(so_far),
                                  "last": F.lead(F.lit(1)).over(order).isNull()})
    return digests.select("conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("x")).alias("above_a"),
                          F.col("b").bitwiseXOR(F.col("y")).alias("above_b"), "bytes", "last")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the trie of conversation prefixes.

    ``turns`` has ``conv_id``, ``turn`` (the order, null first), ``role`` and ``text``; a null
    role or text is an empty one. Turns of one number stand in an order that depends on their
    content alone, and repeated rows are turns of their own. Turns without a conversation id
    are left out. ``conversations`` may name further ones in ``conv_id`` that have no turns.

    A node is known by ``conv_id``, the smallest id that begins with it, and its ``depth`` in
    turns; the root has depth 0. Further columns: ``parent_conv_id``; ``n_convs``, the
    conversations that begin with it; ``n_children``; ``n_leaves`` and ``saved_bytes``, summed
    over the node and all below it: nodes without children, and text bytes that storing each
    turn once saves; ``ends_sha256``, a checksum of the ids of the conversations that end
    here (decimal, ascending, comma-joined). No conversations give no nodes. One conversation's
    turns are digested in one task, 60 bytes each.
    """
    prefixes = store(conversation_prefixes(turns, conversations), "prefixes")
    same = [F.any_value(c).alias(c) for c in ("depth", "above_a", "above_b", "bytes")]
    nodes = store(prefixes.groupBy(*_PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.every("last").cast("long").alias("leaf"), *same), "prefix-nodes")

    shards = max(LEAST_SHARDS, -(-prefixes.count() // TURNS_PER_SHARD))
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(shards)).alias("shard")
    paths = prefixes.select(shard, "a", "b", "above_a", "above_b", "depth")
    counts = nodes.select(shard, "a", "b", "depth", "leaf", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    sums = paths.groupBy("shard").cogroup(counts.groupBy("shard")).applyInArrow(
        _sum_up, "a long, b long, children long, leaves long, saved long")
    sums = sums.groupBy(*_PREFIX).agg(F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))

    ends = prefixes.where("last").select("a", "b", "conv_id").repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    ends = ends.mapInArrow(_checksums, "a long, b long, ends_sha256 string")
    above = nodes.where("leaf = 0").select(F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.join(above, ["above_a", "above_b"], "left").join(sums, _PREFIX).join(ends, _PREFIX, "left")
    return named.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_bytes", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
