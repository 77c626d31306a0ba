"""Web and vector operators on small tables with odd rows."""

from __future__ import annotations

import json
from datetime import datetime

import numpy as np
import pytest

from tessera.llm import page_text
from tessera.llm.page_text import _texts, aligned_texts, page_texts, page_tree
from tessera.llm.revisits import resolve_revisits


def test_page_texts(spark):
    """Invented pages of one host: a constant notice is template, whatever its markup."""
    page = ("<html><head><title>t{0}</title></head><body><nav>menu {0}</nav><div>Read our house rules</div><article><h1>Title {0}"
            "</h1><p>First&nbsp;<b>bo</b>ld {0}<br>line<p>a &lt; b {0}</p><script>x='</p>'</script></article>"
            "<div class='comments'>reader {0}</div><footer>f</footer>")
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(9)] + [(10, None, None), (11, "x", ""), (12, "y", "plain  text")]
    got = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert [got[i] for i in range(9)] == [f"Title {i} First bold {i} line a < b {i}" for i in range(9)]
    assert [got[i] for i in (10, 11, 12)] == ["", "", "plain text"]


@pytest.mark.parametrize("html, text", [
    ("<head><title>t</title><body><p>hello", "hello"),
    ("<title>t</title><p>hello", "hello"),
    ("<head><meta charset=x>hello", "hello"),
    ("<body><nav><ul><li>menu</ul><p>hello</body></html>", "hello"),
    ("<nav><a>menu</a><article><h1>Title</h1>hello", "Title hello"),
    ("<nav>menu</nav><article><header><h1>Headline</h1></header><p>hello</article><footer>f</footer>", "Headline hello"),
    ("<header>site</header><script>x = '<p>no</p>'</script></div></p>hello</b>", "hello"),
])
def test_pages_with_omitted_tags(html, text):
    """Invented pages that browsers read without fault."""
    assert " ".join(_texts(page_tree(html))) == text


def test_deep_and_long_pages(spark):
    """Invented pages: no text is lost to nesting or length, and long pages are aligned in seconds."""
    deep = "".join(f"<div>a{i}" for i in range(5000)) + "</div>" * 2500 + "end"
    assert " ".join(_texts(page_tree(deep))) == " ".join(f"a{i}" for i in range(5000)) + " end"
    rows = [(i, "http://h.example/", "<p>House rules" + "".join(f"<p>{i} {k}" for k in range(20_000)) + "<p>Call us") for i in range(8)]
    rows.append((8, "http://h.example/", deep))
    got = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert all(got[i] == " ".join(f"{i} {k}" for k in range(20_000)) for i in range(8))
    assert got[8].endswith("a4999 end")


def test_alignment_does_not_depend_on_length():
    """Invented pages: blocks get the same slots whether the text around them is short or long."""
    def slots(more):
        page = ["html", ["h1", "Title 1"], ["p", "Story 1"], ["div", *[["i", f"a{k}"] for k in range(more)]]]
        reference = ["html", ["ul", "Extra"], ["h1", "Title 2"], ["p", "Story 2"], ["div", *[["i", f"b{k}"] for k in range(more)]]]
        return aligned_texts(page, reference)[:3]
    assert slots(1) == slots(500) == [("Title 1", 1, False), ("Story 1", 2, False), ("a0", 3, False)]


def test_templates_of_mixed_hosts(spark):
    """Invented hosts: constant notices go although pages are short, of two layouts, copied, empty or errors."""
    short = "<body><p>House rules apply</p><h1>Title {0}</h1><p>Story {0}</p><p>Call us any time</p></body>"
    shop = "<body><div><section><p>Prices include tax</p><h2>Item {0}</h2></section><p>About {0}</p></div></body>"
    error = "<body><h1>Not found</h1></body>"
    rows, expected = [], {}
    for host in range(6):
        pages = [(short.format(i), f"Title {i} Story {i}") for i in range(20)] + [(shop.format(i), f"Item {i} About {i}") for i in range(20)]
        pages += [(short.format(0), "Title 0 Story 0")] * 15 + [("", "")] * 10 + [(error, "Not found")] * 8
        pages.append((short.format(99).replace("<h1>", "<ul><li>Extra</ul><h1>"), "Extra Title 99 Story 99"))
        for html, text in pages:
            expected[len(rows)] = text
            rows.append((len(rows), f"http://h{host}.example/{len(rows)}", html))
    got = page_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == expected


@pytest.mark.parametrize("start, kept", [
    ("body class='single has-sidebar'", True), ("div class='content no-sidebar'", True), ("main id='comments'", True),
    ("article class='post no-comments'", True), ("article class='related'", True), ("div class='navy'", True),
    ("div class='wide sidebar'", False), ("div id='site-footer'", False), ("ul class='related-posts'", False),
    ("div role='navigation'", False), ("div class='cookie-notice'", False)])
def test_elements_left_out_by_name(start, kept):
    """Only names that state an element's own purpose leave it out."""
    assert ("words" in str(page_tree(f"<{start}>words</{start.split()[0]}>"))) == kept


def test_revisits(spark):
    def at(minute):
        return datetime(2026, 1, 1, minute // 60, minute % 60)
    rows = [("a", "response", "http://www.H.example:80/x#f", at(10), "d1", {"ETag": "1", "Server": "s", "Date": "old"}),
            ("b", "revisit", "https://h.example/x", at(10), None, {"etag": "1"}),
            ("c", "revisit", "https://h.example/x", at(300), None, {"etag": "W/1", "Date": "new", "Server": "other"}),
            ("d", "revisit", "https://h.example/x", at(20), None, {"ETag": "2"}),
            ("e", "revisit", None, None, None, None), ("f", "request", "h.example/x", at(5), None, None)]
    table = spark.createDataFrame(rows, "record_id string, kind string, url string, captured timestamp, digest string, "
                                        "headers map<string,string>")
    got = {r.record_id: r for r in resolve_revisits(table).collect()}
    assert {k: r.outcome for k, r in got.items()} == {"b": "missing", "c": "resolved", "d": "changed", "e": "missing"}
    assert got["c"].response_id == "a" and got["c"].headers == {"etag": "W/1", "server": "s", "date": "new"}


def test_alignment_writes_nested_pages_once(monkeypatch):
    """However deep a page's text is nested, comparing its blocks doesn't write it out again at each level."""
    written, write = [], json.JSONEncoder.encode
    monkeypatch.setattr(json.JSONEncoder, "encode", lambda self, tree: written.append(write(self, tree)) or written[-1])
    monkeypatch.setattr(page_text, "_written", json.JSONEncoder().encode, raising=False)
    page, other = (page_tree("<div>" * 40 + f"<p>{text}</p><p>end</p>") for text in ("word " * 200, "other"))
    assert aligned_texts(page, other) == [(("word " * 200).strip(), 0, False), ("end", 1, True)]
    assert sum(map(len, written)) < 2 * len("word " * 200)
