"""WARC archives of crawled pages: a deterministic sharded writer and its reader.

Records are range-sorted by page id into shards whose id span follows from the ids, so the
same pages give the same files on any cluster. One task writes a whole shard and starts a new file
when the compressed size passes a bound. Files are written under names that no other
attempt uses; the manifest, stored last, lists the files of the attempts that counted.
Readers open only those, so a lost executor or a repeated task leaves nothing visible.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.storage import slices, store
from revscope.session import new_location

#: Payloads shorter than this are always stored whole.
LEAST_SHARED_BYTES = 1000
#: Pages per shard when ids are spread evenly, and compressed bytes after which a shard starts a new file.
SHARD_PAGES = 4096
FILE_BYTES = 64 << 20
MANIFEST_SCHEMA = "shard long, part long, file string, records long, bytes long"
READ_SCHEMA = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One gzip member with a response, or a revisit that keeps only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    digest = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {' '.join((url or '').split())}", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: {digest(payload)}", f"WARC-Block-Digest: {digest(block)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` of all pages below ``path``; return the manifest.

    Null html is an empty payload. Of equal payloads of LEAST_SHARED_BYTES or more, the
    record with the largest ``page_id`` holds the payload and the others revisit it; of
    rows that repeat that id too, the first one written holds it. Pages without an id are
    dealt over shards of their own by payload. ``path`` is a URI that
    every executor can write, such as a shared mount or an object store.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")))
    long_enough = F.octet_length("html") >= LEAST_SHARED_BYTES
    shared = store(
        pages.where(long_enough).groupBy(digest.alias("_digest"))
        .agg(F.max("page_id").alias("_holder"), F.count("*").alias("_copies")).where("_copies > 1"), "payloads")
    ids = pages.agg(F.count("page_id").alias("n"), F.min("page_id").alias("low"), F.max("page_id").alias("high"), F.count_if(F.isnull("page_id")).alias("none")).first()
    span = max(1, -(-(ids["high"] - ids["low"] + 1) * SHARD_PAGES // ids["n"])) if ids["n"] else 1
    unnamed = -1 - F.pmod(F.xxhash64(digest), F.lit(ids["none"] // SHARD_PAGES + 1))
    shard = F.coalesce(F.floor((F.col("page_id") - F.lit(ids["low"] or 0)) / span), unnamed)
    rows = (
        pages.select("page_id", "url", "html", shard.alias("shard"), F.when(long_enough, digest).alias("_own"))
        .join(shared, F.col("_own") == F.col("_digest"), "left")
        .select("page_id", "url", "html", "_holder", "_digest", "shard")
        # equal payloads of one id follow each other, so that only the first is stored
        .repartitionByRange("shard").sortWithinPartitions("shard", "page_id", "_digest", "url", "html")
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, folder = fs.FileSystem.from_uri(path)
        attempt = uuid.uuid4().hex
        shard, out, held = None, None, (None, None)
        entry: list = []

        def closed() -> Iterator[pa.RecordBatch]:
            if out:
                out.close()
                yield pa.RecordBatch.from_pylist([dict(zip(("shard", "part", "file", "records", "bytes"), entry, strict=True))],
                                                 schema=pa.schema([("shard", pa.int64()), ("part", pa.int64()), ("file", pa.string()),
                                                                   ("records", pa.int64()), ("bytes", pa.int64())]))

        target.create_dir(folder, recursive=True)
        for batch in slices(batches, "html"):
            for row in batch.to_pylist():
                if out is None or row["shard"] != shard or entry[4] >= FILE_BYTES:
                    yield from closed()
                    part = entry[1] + 1 if out and row["shard"] == shard else 0
                    shard = row["shard"]
                    name = f"shard-{shard}-{part:05d}-{attempt}.warc.gz"
                    out, entry = target.open_output_stream(f"{folder}/{name}", compression=None), [shard, part, name, 0, 0]
                revisit = row["_digest"] is not None and (
                    row["page_id"] != row["_holder"] or (row["page_id"], row["_digest"]) == held)
                if row["_digest"] is not None and not revisit:
                    held = (row["page_id"], row["_digest"])
                data = _record(row["page_id"], row["url"], (row["html"] or "").encode(), row["_holder"], revisit, date)
                out.write(data)
                entry[3] += 1
                entry[4] += len(data)
        yield from closed()

    return store(rows.mapInArrow(write, MANIFEST_SCHEMA), "warc-manifest")


def read_archives(manifest: DataFrame, path: str) -> DataFrame:
    """Read every record of the archives that the manifest lists.

    Payload digests of responses are computed anew and must equal their headers; a
    revisit reports the length and digest of the payload that it refers to.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, folder = fs.FileSystem.from_uri(path)
        number = lambda text: None if text is None or text.endswith(":None>") else int(text.rsplit(":", 1)[1][:-1])
        names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for file in batch["file"].to_pylist():
                rows = []
                with source.open_input_stream(f"{folder}/{file}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as data:
                    while data.readline():
                        head = {}
                        while (line := data.readline().strip()):
                            key, _, value = line.decode().partition(":")
                            head[key] = value.strip()
                        http, _, payload = data.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
                        data.read(4)
                        length = int(http.rpartition(b"Content-Length: ")[2])
                        digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                        if head["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (length, digest):
                            raise ValueError(f"damaged record {head['WARC-Record-ID']} in {file}")
                        rows.append((number(head["WARC-Record-ID"]), head["WARC-Target-URI"], length, digest, head["WARC-Type"],
                                     number(head.get("WARC-Refers-To"))))
                        if len(rows) == 5000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    files = manifest.select("file").repartition(max(1, manifest.count()))  # a task for each file
    return files.mapInArrow(read, READ_SCHEMA)


def new_archive_location(df: DataFrame) -> str:
    """An unused folder below the shared checkpoint folder, as a URI."""
    path = new_location(df.sparkSession, "warc")
    return path if "://" in path or path.startswith("file:") else f"file://{path}"
