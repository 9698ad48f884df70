"""Intermediate tables and Arrow batches shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.wordhash import mix, text_buffer
from revscope.session import new_location

#: UTF-8 bytes of text that one step of an Arrow operator holds at once.
SLICE_BYTES = 4 << 20
#: Bits of a hash filter, whatever the number of its keys; 64 rows make it up.
FILTER_BITS = 1 << 24


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can reach, and the
    optimizer knows the table's size when it chooses a join.
    """
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about SLICE_BYTES of text, or one longer row."""
    for batch in batches:
        _, offsets = text_buffer(batch[text])
        at = 0
        while at < len(batch):
            to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
            to = min(max(to, at + 1), len(batch))
            yield batch.slice(at, to - at)
            at = to


def _filter_places(columns: Iterable[np.ndarray]) -> np.ndarray:
    total = np.uint64(0)
    for column in columns:
        total = mix(column.view(np.uint64) + total)
    return (total % np.uint64(FILTER_BITS)).astype(np.int64)


def hash_filter(df: DataFrame, *keys: str) -> bytes:
    """A bitmap that tells which rows can have a partner in ``df`` by the given long columns.

    It always takes FILTER_BITS bits, so tasks can carry it. It lets some rows through that
    have no partner, more when ``df`` is large; the join that follows drops them.
    """
    width = FILTER_BITS // 64

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.unique(_filter_places([batch[k].fill_null(0).to_numpy(zero_copy_only=False) for k in keys]))
            yield pa.RecordBatch.from_arrays([pa.array(places // width), pa.array(places % width)], ["part", "bit"])

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        bits = np.zeros(width, np.uint8)
        bits[table["bit"].to_numpy()] = 1
        return pa.table({"part": [key[0].as_py()], "bits": [np.packbits(bits).tobytes()]})

    places = df.select(*keys).mapInArrow(place, "part long, bit long").distinct()
    found = {r["part"]: bytes(r["bits"]) for r in places.groupBy("part").applyInArrow(fill, "part long, bits binary").collect()}
    return b"".join(found.get(k, bytes(width // 8)) for k in range(64))


def may_hold(bitmap: bytes, *columns: np.ndarray) -> np.ndarray:
    """False where no row of the filtered table has these keys."""
    places = _filter_places(columns)
    return (np.frombuffer(bitmap, np.uint8)[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1 == 1
