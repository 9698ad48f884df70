"""Training sequences cut from single documents: power-of-two lengths, no padding.

A document of n tokens becomes pieces of the full length and one piece for each
remaining binary digit of n, longest first. Every piece is a whole sequence, so none
holds text of two documents, and batches are drawn from one length at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.storage import slices

MAX_LENGTH = 1024
END_OF_DOCUMENT = 0
SCHEMA = "doc_id long, start long, length long, token_ids binary, doc_tokens long"
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space runs of this length would exhaust the stack of the split pattern. The class is
#: that of the split pattern, where the separators U+001C to U+001F are no white space.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE vocabulary in JSON.

    The file writes each byte as one printable character: printable Latin-1 bytes as
    themselves, the others in order from U+0100 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"] for t in model["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}


def read_special_tokens(path: str) -> dict[str, int]:
    """Tokens of the vocabulary that stand for themselves wherever a text holds their name."""
    with open(path, encoding="utf-8") as file:
        return {t["content"]: t["id"] for t in json.load(file)["added_tokens"]}


def encoder(vocabulary: dict[bytes, int], pattern: str = _PATTERN) -> tiktoken.Encoding:
    """A byte-level BPE encoder that merges within the pieces that ``pattern`` finds."""
    return tiktoken.Encoding("vocabulary", pat_str=pattern, mergeable_ranks=vocabulary, special_tokens={})


def encode(coder: tiktoken.Encoding, one_piece: Callable[[], tiktoken.Encoding], text: str) -> list[int]:
    """Token ids of a text with white space runs of any length.

    The split pattern makes a run one piece, but for its last character when a word follows.
    ``one_piece`` gives the encoder that takes any text as a single piece.
    """
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += coder.encode_ordinary(text[at : run.start()])
        ids += one_piece().encode_ordinary(text[run.start() : end])
        at = end
    return ids + coder.encode_ordinary(text[at:])


def binary_lengths(n: int, longest: int = MAX_LENGTH) -> list[int]:
    """Lengths of the pieces of a document of ``n`` tokens; their sum is ``n``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


def pack_documents(docs: DataFrame, vocabulary: dict[bytes, int], special: dict[str, int] | None = None) -> DataFrame:
    """Cut every document into sequences of power-of-two length.

    A text is first cut at the names of ``special`` tokens, which become their ids.
    Reads ``doc_id`` and ``text``; a null or empty text has only the end token. Returns
    one row per piece: ``doc_id``, ``start`` (tokens before it), ``length``,
    ``token_ids`` (little-endian 32-bit ids), ``doc_tokens`` and ``sequence_id``.
    Repeated rows are packed each on its own.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, one_piece = encoder(vocabulary), cache(lambda: encoder(vocabulary, "(?s).+"))
        end = np.array([END_OF_DOCUMENT], "<u4")
        cuts = re.compile("(" + "|".join(map(re.escape, sorted(special or {}, key=len, reverse=True))) + ")" if special else r"(?!)")
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                parts = [[special[part]] if k % 2 else encode(coder, one_piece, part) for k, part in enumerate(cuts.split(text or ""))]
                ids = np.concatenate([*(np.array(part, "<u4") for part in parts), end])
                data, start = ids.tobytes(), 0
                for length in binary_lengths(len(ids)):
                    rows.append((doc_id, start, length, data[4 * start : 4 * (start + length)], len(ids)))
                    start += length
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.binary(), pa.int64()], strict=True)],
                ["doc_id", "start", "length", "token_ids", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, SCHEMA).withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, path: str) -> DataFrame:
    """Write sequences into one folder per length, from which equal-length batches are read; return them all."""
    sequences.write.partitionBy("length").parquet(path)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(path).select(*sequences.columns)
