"""Near duplicates by SimHash fingerprints, found with a covering family of bit masks.

Two fingerprints are linked when at most RADIUS of their 64 bits differ. Every bit has a
label, a vector of RADIUS + 1 binary digits, and every other such vector v but zero makes
a mask of the bits whose label has an odd product with v. The labels of RADIUS bits never
span the whole space, so some v is orthogonal to all of them: its mask leaves out every
differing bit, and the pair meets in that mask's table. No linked pair can be missed.

Fingerprints that agree on a mask form a bucket. A bucket too large to compare at once is
covered again by masks over its free bits, which at least keeps the guarantee and halves
the free bits, so no group of near copies has to meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.components import components
from revscope.llm.storage import slices, store

SHINGLE_WORDS = 4
SEED = 42
#: Fingerprints link when at most this many bits differ.
RADIUS = 4
#: Different fingerprints that are compared with each other at once.
BUCKET = 4096
#: Shingles whose bits are counted at once.
PIECE = 1 << 16

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def fingerprint(text: bytes) -> int:
    """The SimHash of a UTF-8 text: each bit is set if over half of its shingles' hashes set it.

    Shingles are SHINGLE_WORDS words (runs without ASCII white space, A-Z lower-cased) joined
    by spaces, repeats included; a shorter text is one shingle. Without words the result is 0.
    """
    words = b" ".join(text.translate(_LOWER).split())
    if not words:
        return 0
    spaces = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    size = min(SHINGLE_WORDS, len(spaces) + 1)
    starts = np.append(0, spaces + 1)[: len(spaces) + 2 - size]
    ends = np.append(spaces, len(words))[size - 1 :]
    counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), PIECE):
        places = zip(starts[at : at + PIECE].tolist(), ends[at : at + PIECE].tolist(), strict=True)
        hashes = np.array([digest(words[a:b], SEED) for a, b in places], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts), bitorder="little").tobytes(), "little")


def covering_masks(free: int = (1 << 64) - 1, radius: int = RADIUS) -> list[int]:
    """Masks over the ``free`` bits, of which one misses any given ``radius`` of them.

    Labels are the powers of x modulo a primitive polynomial, so any radius + 1 neighbouring
    bits have independent ones and no mask is empty where there are that many free bits.
    """
    polynomial = {1: 0b111, 2: 0b1011, 3: 0b10011, 4: 0b100101, 5: 0b1000011, 6: 0b10000011}[radius]
    labels, label = {}, 1
    for bit in range(64):
        if free >> bit & 1:
            labels[bit] = label
            label <<= 1
            if label >> (radius + 1):
                label ^= polynomial
    return [sum(1 << bit for bit, label in labels.items() if (label & v).bit_count() % 2) for v in range(1, 2 << radius)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def link_forest(prints: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all links among ``prints`` do, one less than them at most."""
    left, reached = np.arange(len(prints)), []
    found: list[tuple[np.ndarray, np.ndarray]] = [(prints[:0], prints[:0])]
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        node = reached.pop()
        near = np.bitwise_count((prints[left] ^ prints[node]).view(np.uint64)) <= radius
        found.append((prints[left[near]], np.full(near.sum(), prints[node])))
        reached += left[near].tolist()
        left = left[~near]
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = [link_forest(np.array(prints, np.int64)) for prints in batch["prints"].to_pylist()]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([link[side] for link in links])) for side in (0, 1)], ["a", "b"])


def near_prints(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within RADIUS of each other.

    ``prints`` has one row per different fingerprint, in ``print``. Buckets are counted
    before they are gathered, so only those within BUCKET fingerprints are.
    """
    spark = prints.sparkSession
    rows = prints.select("print", F.lit(0).cast("long").alias("agreed"))
    agreed, links = [0], None
    while agreed:
        masks = [(_signed(m), [_signed(m | c) for c in covering_masks(~m & (1 << 64) - 1)]) for m in (a % (1 << 64) for a in agreed)]
        masks = F.broadcast(spark.createDataFrame(masks, "agreed long, masks array<long>"))
        rows = rows.join(masks, "agreed").select("print", F.explode(F.array_distinct("masks")).alias("agreed"))
        rows = rows.withColumn("key", F.col("print").bitwiseAND(F.col("agreed")))
        sizes = store(rows.groupBy("agreed", "key").agg(F.count("*").alias("size")).where("size > 1"), "bucket-sizes")
        shared = store(rows.join(sizes, ["agreed", "key"]), "shared-buckets")
        # near copies meet in many tables; equal buckets are compared once
        buckets = shared.where(F.col("size") <= BUCKET).groupBy("agreed", "key").agg(F.array_sort(F.collect_list("print")).alias("prints"))
        found = store(buckets.select("prints").distinct().mapInArrow(_link, "a long, b long").distinct(), "near-prints")
        links = found if links is None else links.union(found)
        # at most 31 masks a level, and each level halves the bits that are free
        agreed = [r["agreed"] for r in sizes.where(F.col("size") > BUCKET).select("agreed").distinct().collect()]
        rows = shared.where(F.col("size") > BUCKET).select("print", "agreed").distinct()
    return links


def _describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = batch["text"].cast(pa.binary()).to_pylist()
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([_signed(fingerprint(t or b"")) for t in texts], pa.int64())], ["doc_id", "print"])


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """The SimHash fingerprint of every document and the group that links lead to.

    Reads ``doc_id`` and ``text``; returns one row per row of ``docs`` with ``doc_id``,
    ``print`` (the 64 bits as a long) and ``component_id``, the smallest ``doc_id`` of all
    rows that links of at most RADIUS bits lead to. Null and empty texts have fingerprint 0
    and are linked like any other. Rows that repeat an id count each by its own text. Where
    a whole group has no ids, ``component_id`` is null.
    """
    rows = store(docs.select("doc_id", "text").mapInArrow(_describe, "doc_id long, print long"), "fingerprints")
    prints = store(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "different-fingerprints")
    groups = components(near_prints(prints.select("print"))).select(F.col("node").alias("print"), "component")
    named = prints.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    first = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = store(named.join(first, "component").select("print", "component_id"), "fingerprint-groups")
    return rows.join(named, "print").select("doc_id", "print", "component_id")
