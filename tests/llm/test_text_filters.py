"""URL rules, license statements, page text and language, against plain Python versions."""

import re
from html.parser import HTMLParser

import numpy as np
import pytest
from pyspark.sql import functions as F

from revscope.llm import html_text, language, licenses, url_rules

# URLs made up for the test, with odd ones among them
URLS = [
    "https://a.example.org/es/9", "http://example.org/en/12?x=/es/", "http://EXAMPLE.org/en/2", "http://notexample.org/es/1",
    "http://shop.com/de/", "http://shop.com/de", "http://shop.com?q=/de/1", "http://shop.com/fr/a://b", "example.org/es/1", "",
    None, "http://", "http://x.net/" + "long/" * 2000, "ftp://x.org:80/a#b", "http://com/fr/1", "http://shop.com/de/", "a\nb://x.org/",
]
RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def judge(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_rules(spark):
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(URLS)] + [(3, URLS[3], "clash")], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = url_rules.judge_urls(pages, rules, ["page_id"]).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([(k, *judge(u)) for k, u in enumerate(URLS)] + [(3, *judge(URLS[3]))], key=str)
    nothing = url_rules.judge_urls(pages, rules.limit(0), ["page_id"], default="block").collect()
    assert len(nothing) == len(URLS) + 1 and {r["verdict"] for r in nothing} == {"block"}
    assert url_rules.judge_urls(pages.limit(0), rules, ["page_id"]).count() == 0


@pytest.mark.parametrize("template", ["a b {} a c", "a [b] [c a] b", "a {} [b] c {} b", "a [b c] {} [c] a a"])
def test_license_automata_equal_patterns(template):
    pattern = re.sub(r" ?\[([^]]*)\]", r"(?: \1)?", template).replace("{}", r"\w+(?: \w+)*?")
    pattern, automaton, rng = re.compile(rf"\b{pattern}\b"), licenses.Automaton(template), np.random.default_rng(1)
    found = set()
    for _ in range(1500):
        text = " ".join(rng.choice(list("abcd"), rng.integers(1, 14)))
        words = np.array(licenses._hashes(text), np.uint64)
        assert automaton.within(words) == bool(pattern.search(text)), text
        assert automaton.begins(words.tolist()) == bool(pattern.match(text)), text
        found.add(automaton.within(words))
    assert found == {True, False}


def labels(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("labels", F.lit("clash"))
    return [r["labels"] for r in licenses.find_licenses(docs).orderBy("doc_id").collect()]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE
OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""


def test_whole_statements(spark):
    notice = "Copyright (c) 1990, 1993 The Regents of the University of California. All rights reserved."
    altered = MIT.replace("THE SOFTWARE IS PROVIDED", "The Software shall be used for Good, not Evil. THE SOFTWARE IS PROVIDED")
    assert labels(spark, MIT, "x " * 50000 + MIT.replace("THE AUTHORS OR COPYRIGHT HOLDERS", "ACME, INC. AND ALL OF ITS MANY PARTNERS"), altered, MIT[:900],
                  notice, "Creative Commons Attribution-ShareAlike 3.0 Unported License", "Creative Commons Attribution matters to a license") == [
        "mit-text", "mit-text", "", "", "reserved", "cc-by", ""]
    assert licenses.find_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_license_names_of_a_whole_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    found = sorted(tuple(r)[:6] for r in licenses.find_licenses(docs).collect())
    expected = []
    for doc_id, text in docs.select("doc_id", "text").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = {k: label for name, label in licenses.NAMES.items() for k in range(len(words)) if words[k : k + len(name.split())] == name.split()}
        expected.append((doc_id, len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(set(places.values())))))
    assert found == sorted(expected) and any(e[2] for e in expected)


def test_licenses(spark):
    texts = [
        "Released under the MIT License. MIT-license!", "mit licensed", None, "", "Apache\nLICENSE, version 2.0", "the mit", "license only",
        "x " * 50000 + "GNU General Public License, version 3", "Licensed under CC BY-NC 4.0.", "émit license",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = {r["doc_id"]: tuple(r)[1:] for r in licenses.find_licenses(docs).collect()}
    assert rows == {
        0: (7, 2, 3, 5, "mit", "mit", 0.5), 1: (2, 0, None, None, "", "", 0.0), 2: (0, 0, None, None, "", "", 0.0), 3: (0, 0, None, None, "", "", 0.0),
        4: (5, 1, 0, 0, "apache", "apache,apache-2.0", 1.0), 5: (2, 0, None, None, "", "", 0.0), 6: (2, 0, None, None, "", "", 0.0),
        7: (50006, 1, 50001, 50001, "gpl", "gpl,gpl-versioned", 1.0), 8: (7, 0, None, None, "", "cc-by", 1.0), 9: (2, 0, None, None, "", "", 0.0),
    }


class ArticleText(HTMLParser):
    """Text of the article element's headings and paragraphs, by the standard parser."""

    def __init__(self, page):
        super().__init__(convert_charrefs=True)
        self.blocks, self.inside = [""], False
        self.feed(page)
        self.close()
        self.text = "\n".join(b for b in (" ".join(b.split()) for b in self.blocks) if b)

    def handle_starttag(self, tag, attrs):
        self.inside |= tag == "article"
        if tag in ("p", "h1"):
            self.blocks.append("")

    def handle_endtag(self, tag):
        self.inside &= tag != "article"
        if tag in ("p", "h1"):
            self.blocks.append("")

    def handle_data(self, data):
        if self.inside:
            self.blocks[-1] += data


def test_article_text_of_real_pages(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet").select("page_id", "url", "html", F.lit(1).alias("text"))
    rows = {r["page_id"]: r for r in html_text.extract_text(pages).collect()}
    for page in pages.collect():
        expected = ArticleText(page["html"]).text
        assert rows[page["page_id"]]["text"] == expected
        assert rows[page["page_id"]]["n_chars"] == len(expected)


def test_blocks_by_markup():
    page = """<html><body><div class="top-menu"><p>Home</div><main><h1>One &amp; two</h1><p>a&nbsp; b<br>c<div id='comments'>Nice!</div>
      <form><p>Name</form><script>var x = "<p>no</p>"</script><p>1 < 2 <b>bold</b></p></main><aside>More</aside><p>Cut <a hr"""
    assert html_text.read_blocks(page) == (["One & two", "a b c", "1 < 2 bold"], True)
    assert html_text.read_blocks("") == ([], False)


@pytest.mark.parametrize("page", [
    '<body class="no-sidebar"><article>Text</article>', '<div class="has-header"><article>Text</article></div>', '<article class="post comments-open">Text</article>',
    '<body class="search"><main id="menu">Text</main>', '<div class="widget"><div><article>Text<p class="ad">Buy</p></article></div></div>',
    '<article>Text</article><div class="comments-area"><article class="comment">Nice!</article></div>',
    '<main>Text<div id="comments"><article>Nice!</article></div></main>', '<article>Text</article><aside><article>More</article></aside>',
])
def test_names_around_an_article(page):
    assert html_text.read_blocks(f"<html>{page}") == (["Text"], True)


@pytest.mark.parametrize("page, blocks", [
    ('<p class="ad">Buy</p><p>One</p><p>Two</p>', ["One", "Two"]), ('<p class="ad">Buy<p>One<div>Two</div>', ["One", "Two"]),
    ('<p class="ad">Buy <span title="x">now<p>One', ["One"]), ('<ul><li class="share">Send</li><li>One</li></ul>Two', ["One", "Two"]),
    ('<ul><li class="share">Send<ul><li>it</li></ul>all<li>One</ul>Two', ["One", "Two"]), ('<table><td class="ad">Buy<td>One</table>', ["One"]),
    ("<dl><dt class='ad'>Buy<dd>One<dt>Two</dl>", ["One", "Two"]), ('<p>One <img alt="a > b" src=x>two', ["One two"]),
    ("<p>One <img alt = 'a > b' src=x>two", ["One two"]), ("""<p don't>One</p><a title="x>Two</a>""", ["One", "Two"]), ('<p data-class="ad">One', ["One"]),
])
def test_ends_of_named_parts(page, blocks):
    assert html_text.read_blocks(f"<article>{page}</article>") == (blocks, True)


def test_long_broken_pages():
    for part in ("<a ", '<a x="', "<p class=ad><span id=x>", "<li><ul>", "</b>", "<td>", "<dt id=a><i id=b></dt>", "a='"):
        html_text.read_blocks(part * 30_000)
        html_text.read_blocks(part * 30_000 + ">")


def test_names_without_an_article():
    page = '<div class="has-sidebar">Text<div class="site-footer">Contact</div><ul class="top_menu main"><li>Home</ul><div class="ad">Buy</div></div>'
    assert html_text.read_blocks(page) == (["Text"], False)


def test_repeated_passages_go_where_markup_does_not_tell(spark):
    menu = "home news sport weather travel culture shop contact about us"
    pages = [(k, f"http://a.org/{k}", f"<div>{menu}</div><div>{' '.join(f'own{k}w{n}' for n in range(12))}</div>") for k in range(3)]
    pages += [(7, "http://a.org/0?copy", pages[0][2]), (8, "http://b.org/", f"<div>{menu}</div>"), (9, None, None)]
    rows = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    own = {k: " ".join(f"own{k}w{n}" for n in range(12)) for k in range(3)}
    assert rows == own | {7: own[0], 8: menu, 9: ""}


def test_settled_pages_tell_what_others_repeat(spark):
    shared = "one two three four five six seven eight nine"
    pages = [(k, "http://a.org/", f"<article>{shared}</article>") for k in (1, 1, 2)] + [(3, "http://a.org/3", f"<div>{shared}</div><div>own</div>")]
    pages += [(4, "http://b.org/", f"<div>{shared}</div><div>own</div>")]
    rows = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["text"], r["repeated_words"]) for r in rows if r["page_id"] > 2) == [(3, "own", 9), (4, f"{shared}\nown", 0)]
    assert [(r["text"], r["repeated_words"]) for r in rows if r["page_id"] < 3] == [(shared, None)] * 3


def test_repeated_words_equal_brute_force():
    rng = np.random.default_rng(1)
    words, page = rng.integers(0, 2, 300), np.repeat(np.arange(10), 30)
    size = html_text.PASSAGE_WORDS
    expected, starts = np.zeros(300, bool), [k for k in range(300 - size + 1) if page[k] == page[k + size - 1]]
    for a in starts:
        if any(page[a] != page[b] and (words[a : a + size] == words[b : b + size]).all() for b in starts):
            expected[a : a + size] = True
    assert expected.any() and not expected.all()
    rank = html_text.suffix_ranks(words.astype(np.uint64))
    within = np.array(starts)
    repeated = within[html_text.on_several_pages(rank[within], page[within])]
    assert (html_text.cover(repeated, 300) == expected).all()


def test_every_repeat_on_a_large_host_is_found(spark):
    """Each passage stands on two of 2,400 pages, wherever these are read."""
    passage = {k: " ".join(f"p{k}w{n}" for n in range(9)) for k in range(1200)}
    rows = [(k, f"http://a.org/{k}", f"<div>{passage[k % 1200]}</div><div>own{k}</div>") for k in range(2400)]
    rows.append((2400, "http://b.org/", f"<div>{passage[0]}</div><div>other</div>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(6)
    found = {r["page_id"]: (r["text"], r["repeated_words"]) for r in html_text.extract_text(pages).collect()}
    assert found == {k: (f"own{k}", 9) for k in range(2400)} | {2400: (f"{passage[0]}\nother", 0)}


def test_language_of_unseen_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").select("doc_id", "text", "lang")
    model = language.fit(docs.where("doc_id % 3 > 0"), 1500)
    rest = docs.where("doc_id % 3 = 0")
    found = language.predict(rest, model).join(rest, "doc_id")
    assert found.where("lang_pred = lang").count() > 0.97 * rest.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "the " * 100000), (4, "И")], "doc_id long, text string")
    rows = [tuple(r) for r in language.predict(odd, model).collect()]
    assert sorted(r[1] for r in rows if r[0] < 4) == ["und"] * 3 and all(r[1] in model.languages for r in rows if r[0] == 4)
    assert all(0 <= r[2] <= 1 for r in rows)


def test_languages_of_many_scripts():
    """Made-up words: each language has 300 syllables or letters of its own script, or fewer."""
    scripts = {"ar": (0x627, 28), "el": (0x3B1, 25), "en": (0x61, 26), "ja": (0x3041, 80), "ko": (0xAC00, 300), "ru": (0x430, 32), "th": (0xE01, 46), "zh": (0x4E00, 300)}
    rng = np.random.default_rng(5)

    def text(name):
        first, size = scripts[name]
        return " ".join("".join(chr(first + k) for k in rng.integers(0, size, 4)) for _ in range(40))

    names = sorted(scripts) * 12
    model = language.LanguageModel([text(name) for name in names], names)
    share, lettered = model.scores([text(name) for name in names])
    assert lettered.all() and [model.languages[k] for k in share.argmax(1)] == names


def test_more_languages_than_letters():
    names = [f"l{k:03}" for k in range(170)]
    texts = [" ".join(chr(0x4E00 + 20 * k + n) * 2 for n in range(20)) for k in range(170)]
    model = language.LanguageModel(texts, names)
    assert [model.languages[k] for k in model.scores(texts)[0].argmax(1)] == names


def test_language_without_training_texts(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language.predict(docs, language.fit(docs)).collect()] == [(1, "und", 0.0)]


@pytest.mark.parametrize("operator", [html_text.extract_text])
def test_no_pages(spark, operator):
    assert operator(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
