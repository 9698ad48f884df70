"""Main text of web pages, told from boilerplate by markup and by a suffix array per host.

Markup settles most blocks: menus, adverts or comments name themselves, and an article
element holds the article. What no markup tells apart is decided by repetition: a suffix
array over the words of all pages finds the long passages that stand on several distinct
pages of a host, and undecided blocks keep only their words outside such passages. The
array is cut into ranges by the suffixes' leading words, so every range sees all pages.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.storage import slices, store
from revscope.llm.url_rules import split_url
from revscope.llm.wordhash import mix, word_hashes

#: A passage of this many words on two distinct pages is a repeated one (a power of two).
PASSAGE_WORDS = 8
#: Pages per range of the suffix array, and the least number of ranges.
PAGES_PER_RANGE, LEAST_RANGES = 4096, 32
#: Bytes of a suffix's rank that are compared within its range.
RANK_BYTES = 5
#: Stands for all pages whose text is settled: others may repeat it, but it needs no marks.
SETTLED = 0

#: Elements that never belong to the article.
OTHER_ELEMENTS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "head", "button", "select"}
#: Whole names in class, id or role that tell a part outside the article.
OTHER_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disclaimer", "footer", "header", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "replies", "search", "share", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "widget",
}
OTHER_NAMES |= {f"{place}-{name}" for place in ("bottom", "left", "main", "page", "right", "site", "top") for name in OTHER_NAMES}
OTHER_NAMES |= {f"{name}-{kind}" for kind in ("area", "bar", "box", "list", "links", "section") for name in OTHER_NAMES}
#: Elements that hold the article, and those that no name rules out.
ARTICLES = {"article", "main"}
NEVER_OTHER = ARTICLES | {"html", "body"}
#: Elements that start and end a block of text.
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "dd", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1",
    "h2", "h3", "h4", "h5", "h6", "hr", "html", "legend", "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody",
    "td", "tfoot", "th", "thead", "tr", "ul",
} | OTHER_ELEMENTS
#: Elements inside which a paragraph goes on; all other blocks end it.
WITHIN_PARAGRAPHS = {"button", "select"}
#: Elements that the start of another one ends, unless a list or table has begun since.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}
LISTS = ("ul", "ol", "dl", "menu", "table")
#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)", re.S | re.I)
# a quoted attribute value may hold >
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*(?:"[^"]*"|'[^']*')|=)*+)>|<[!?][^>]*>""")
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def read_blocks(page: str) -> tuple[list[str], bool]:
    """The blocks of a page that may be its main text, and whether an article element holds them.

    An article (or ``main``) element within a part that its name rules out counts when no
    other one has text. Without any, all blocks that markup does not rule out are returned.
    Character references are decoded and white space runs become one space.
    """
    page = _HIDDEN.sub(" ", page)
    others, article, wrapped, text = [], [], [], []
    # element, what rules it out (1: a name, 2: an element), the article around it (2: one in a named part)
    opened: list[tuple[str, int, int]] = [("", 0, 0)]
    places: dict[str, list[int]] = defaultdict(list)  # where each element stands in opened; "": the blocks

    def close_block() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block and not opened[-1][1]:
            (others, article, wrapped)[opened[-1][2]].append(block)

    def last(*names: str) -> int:
        return max(places[n][-1] if places[n] else 0 for n in names)

    def close(at: int) -> None:
        while at and len(opened) > at:
            name = opened.pop()[0]
            places[name].pop()
            if name in BLOCKS:
                places[""].pop()

    end = 0
    for tag in _TAG.finditer(page, 0, page.rfind(">") + 1):  # no tag ends later, however many begin
        text.append(page[end : tag.start()])
        end = tag.end()
        name = (tag[2] or "").lower()
        if name in BLOCKS:
            close_block()
        elif name == "br":
            text.append(" ")
        if not name or name in VOID:
            continue
        if tag[1]:
            close(last(name))
        elif name in BLOCKS or tag[3].strip():
            if name in BLOCKS and name not in WITHIN_PARAGRAPHS and opened[last("")][0] == "p":
                close(last("p"))
            if name in ENDED_BY and last(*ENDED_BY[name]) > last(*LISTS):
                close(last(*ENDED_BY[name]))
            names = {w for m in _NAMES.finditer(tag[3]) for w in (m[1] or m[2] or m[3] or "").lower().replace("_", "-").split()}
            _, outside, inside = opened[-1]
            if name in ARTICLES and not inside:
                outside, inside = (0, 2) if outside == 1 else (outside, 1)
            elif name in OTHER_ELEMENTS:
                outside = 2
            elif name not in NEVER_OTHER and names & OTHER_NAMES:
                outside = outside or 1
            places[name].append(len(opened))
            if name in BLOCKS:
                places[""].append(len(opened))
            opened.append((name, outside, inside))
    text.append(re.sub(r"<[a-zA-Z/!?][^>]*\Z", "", page[end:]))
    close_block()
    return (article or wrapped, True) if article or wrapped else (others, False)


def suffix_ranks(words: np.ndarray) -> np.ndarray:
    """Ranks of all suffixes by their first PASSAGE_WORDS words, found by prefix doubling.

    Ranks are 64-bit hashes, so the suffixes of different pages compare without meeting.
    Shorter suffixes have none.
    """
    rank, step = words, 1
    while step < PASSAGE_WORDS:
        rank, step = mix(rank[:-step] * np.uint64(0x9E3779B97F4A7C15) + rank[step:]), 2 * step
    return rank


def on_several_pages(rank: np.ndarray, page: np.ndarray) -> np.ndarray:
    """True for suffixes whose neighbours of equal rank in the suffix array are of another page."""
    found = np.zeros(len(rank), bool)
    if len(rank):
        order = np.argsort(rank, kind="stable")
        first = np.flatnonzero(np.concatenate([[True], np.diff(rank[order]) != 0]))
        pages = page[order]
        several = np.minimum.reduceat(pages, first) != np.maximum.reduceat(pages, first)
        found[order] = np.repeat(several, np.diff(np.append(first, len(order))))
    return found


def cover(starts: np.ndarray, size: int) -> np.ndarray:
    """True for each of ``size`` words that lies in a passage beginning at one of ``starts``."""
    covered = np.zeros(size + 1, np.int64)
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + PASSAGE_WORDS, -1)
    return np.cumsum(covered[:-1]) > 0


class _Pages:
    """The suffixes of a batch of texts that lie within one page, by page, range and place.

    Pages of one host with the same words have the same ``ids``: copies count as one page.
    """

    def __init__(self, text: pa.Array, site: pa.Array, bits: int):
        words, self.bounds = word_hashes(text)
        site = site.to_numpy().view(np.uint64)
        digests = [hashlib.blake2b(words[a:b].tobytes(), digest_size=8, key=site[k].tobytes()).digest()
                   for k, (a, b) in enumerate(zip(self.bounds[:-1], self.bounds[1:], strict=True))]
        self.ids = np.frombuffer(b"".join(digests), np.int64)
        rank = suffix_ranks(words)
        at = np.arange(len(rank))
        row = np.searchsorted(self.bounds, at, "right") - 1
        inside = at + PASSAGE_WORDS <= self.bounds[row + 1]
        at, row = at[inside], row[inside]
        rank = mix(rank[inside] + site[row])
        part = (rank >> np.uint64(64 - bits)).astype(np.int64)
        order = np.lexsort((part, row))
        self.at, self.row, self.rank, self.part = at[order], row[order], rank[order], part[order]


def _deal(batches: Iterable[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """The suffixes of all pages by range: one row per batch and range, with packed columns.

    The settled pages of a batch count as one page, which has every passage once.
    """
    for batch in slices(batches):
        pages = _Pages(batch["text"], batch["site"], bits)
        settled = batch["in_article"].to_numpy(zero_copy_only=False)
        ids = np.where(settled, SETTLED, pages.ids)
        once = np.zeros(len(batch), bool)
        once[np.unique(ids, return_index=True)[1]] = True
        known = np.flatnonzero(settled[pages.row])
        known = known[np.unique(pages.rank[known], return_index=True)[1]]
        chosen = np.append(known, np.flatnonzero((once & ~settled)[pages.row]))
        row = np.where(settled, np.argmax(settled), np.arange(len(batch)))[pages.row[chosen]]
        order = np.lexsort((row, pages.part[chosen]))
        chosen, row = chosen[order], row[order]
        part = pages.part[chosen]
        ranks = np.ascontiguousarray(pages.rank[chosen].view(np.uint8).reshape(-1, 8)[:, :RANK_BYTES])
        _, share, sizes = np.unique(part * len(batch) + row, return_index=True, return_counts=True)
        parts, first = np.unique(part, return_index=True)
        edge = np.append(first, len(part))
        cut = np.searchsorted(share, edge)
        ids, sizes = ids[row[share]], sizes.astype(np.uint32)
        packed = [[values[a:b].tobytes() for a, b in zip(to[:-1], to[1:], strict=True)] for values, to in ((ids, cut), (sizes, cut), (ranks, edge))]
        yield pa.RecordBatch.from_arrays([pa.array(parts), *(pa.array(p, pa.binary()) for p in packed)], ["range", "ids", "sizes", "ranks"])


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _compare(table: pa.Table, groups: int) -> pa.Table:
    """In one range, which suffixes of each page stand on another page too; pages are dealt over ``groups``."""
    ids, sizes = _joined(table["ids"], np.int64), _joined(table["sizes"], np.uint32).astype(np.int64)
    rank = np.zeros((int(sizes.sum()), 8), np.uint8)
    rank[:, :RANK_BYTES] = _joined(table["ranks"], np.uint8).reshape(-1, RANK_BYTES)
    found = on_several_pages(rank.view(np.uint64).ravel(), np.repeat(ids, sizes))
    once = np.zeros(len(ids), bool)
    once[np.unique(ids, return_index=True)[1]] = True
    once &= ids != SETTLED
    found, ids, sizes = found[np.repeat(once, sizes)], ids[once], sizes[once]
    group = ids % groups
    order, of_suffix = np.argsort(group, kind="stable"), np.argsort(np.repeat(group, sizes), kind="stable")
    ids, sizes, found = ids[order], sizes[order].astype(np.uint32), found[of_suffix]
    names, first = np.unique(group[order], return_index=True)
    cut = np.append(first, len(ids))
    edge = np.append(0, np.cumsum(sizes, dtype=np.int64))[cut]
    return pa.table({
        "group": pa.array(names), "range": pa.array([table["range"][0].as_py()] * len(names), pa.int64()),
        "ids": pa.array([ids[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.binary()),
        "sizes": pa.array([sizes[a:b].tobytes() for a, b in zip(cut[:-1], cut[1:], strict=True)], pa.binary()),
        "found": pa.array([np.packbits(found[a:b]).tobytes() for a, b in zip(edge[:-1], edge[1:], strict=True)], pa.binary())})


def _gather(table: pa.Table) -> pa.Table:
    """One bit per suffix, by range and place, for every page with a repeated passage."""
    table = table.sort_by("range")
    ids, found = _joined(table["ids"], np.int64), []
    sizes = [np.frombuffer(s, np.uint32).astype(np.int64) for s in table["sizes"].to_pylist()]
    for bits, size in zip(table["found"].to_pylist(), sizes, strict=True):
        found.append(np.unpackbits(np.frombuffer(bits, np.uint8), count=int(size.sum())))
    owner = np.repeat(ids, np.concatenate(sizes))
    order = np.argsort(owner, kind="stable")
    found, (pages, first) = np.concatenate(found)[order], np.unique(owner[order], return_index=True)
    marks = [(int(p), np.packbits(bits).tobytes()) for p, bits in zip(pages, np.split(found, first[1:]), strict=True) if bits.any()]
    return pa.table({"id": pa.array([m[0] for m in marks], pa.int64()), "marks": pa.array([m[1] for m in marks], pa.binary())})


def _parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of every page, one line a block, before repeated passages are known."""
    for batch in slices(batches, "html"):
        found = [read_blocks(page or "") for page in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["page_id"], batch["url"], batch["site"], pa.array(["\n".join(f[0]) for f in found], pa.string()), pa.array([f[1] for f in found])],
            ["page_id", "url", "site", "text", "in_article"])


def _identify(batches: Iterable[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        yield batch.append_column("id", pa.array(_Pages(batch["text"], batch["site"], bits).ids))


def _settle(batches: Iterable[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Count the repeated words of texts that markup doesn't settle, and take them out."""
    for batch in slices(batches):
        pages = _Pages(batch["text"], batch["site"], bits)
        edge = np.searchsorted(pages.row, np.arange(len(batch) + 1))
        texts, counts = batch["text"].to_pylist(), np.zeros(len(batch), np.int64)
        for k, marks in enumerate(batch["marks"].to_pylist()):
            if marks is None:
                continue
            found = np.unpackbits(np.frombuffer(marks, np.uint8), count=int(edge[k + 1] - edge[k])) > 0
            repeated = cover(pages.at[edge[k] : edge[k + 1]][found] - pages.bounds[k], int(pages.bounds[k + 1] - pages.bounds[k]))
            counts[k] = repeated.sum()
            if not repeated.all():
                own = iter(repeated.tolist())
                blocks = [" ".join([w for w in block.split(" ") if not next(own)]) for block in texts[k].split("\n")]
                texts[k] = "\n".join(b for b in blocks if b)
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(counts)],
                                         ["page_id", "url", "text", "repeated_words"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text``, ``n_chars`` and ``repeated_words``.

    Reads ``page_id``, ``url`` and ``html``; null html gives an empty text, and repeated rows
    one each. Blocks stand in page order, one line each. An article element's text is kept
    whole, repeated or not, and has no ``repeated_words``. On other pages these are the words
    found on another page of the host and taken out. A page whose words are all repeated is a
    copy and keeps them.
    """
    bits = max(LEAST_RANGES, pages.count() // PAGES_PER_RANGE).bit_length() - 1
    schema = "page_id long, url string, site long, text string, in_article boolean"
    texts = pages.select("page_id", "url", "html", F.xxhash64(split_url(F.col("url"))[0]).alias("site")).mapInArrow(_parse, schema)
    suffixes = texts.mapInArrow(lambda batches: _deal(batches, bits), "range long, ids binary, sizes binary, ranks binary")
    compared = suffixes.groupBy("range").applyInArrow(
        lambda table: _compare(table, 1 << bits), "group long, range long, ids binary, sizes binary, found binary")
    marks = store(compared.groupBy("group").applyInArrow(_gather, "id long, marks binary"), "repeated-passages")
    undecided = texts.where("not in_article").mapInArrow(lambda batches: _identify(batches, bits), f"{schema}, id long")
    settled = undecided.join(marks, "id", "left").select("page_id", "url", "site", "text", "marks").mapInArrow(
        lambda batches: _settle(batches, bits), "page_id long, url string, text string, repeated_words long")
    whole = texts.where("in_article").select("page_id", "url", "text", F.lit(None).cast("long").alias("repeated_words"))
    return whole.union(settled).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "repeated_words")
