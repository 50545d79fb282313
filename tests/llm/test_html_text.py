"""The main text of made-up pages, and of the sample pages against a plain cut at their article tags."""

from __future__ import annotations

import html
import re
import time

import pytest

from archlens.llm.html_text import main_text, page_texts

LONG = "This is a sentence, with commas, that is long enough to count as text. " * 4
TEXT = LONG.strip()

PAGES = {
    "wrappers instead of article tags": (
        f'<body><div id=header><p>Site name</p></div><div class="menu">A B C</div><div class="content has-sidebar"><h2>Title</h2>'
        f"<div class=body><p>{LONG}</p><p>Short.</p><ul><li>One item<li>Two</ul></div></div><div id=sidebar><p>{LONG}</p></div>"
        f'<div id="comments"><p>{LONG * 3}</p></div><div class="cookie-notice">{LONG}</div></body>',
        f"Title\n\n{TEXT}\n\nShort.\n\nOne item\n\nTwo",
    ),
    "comments that are articles": (
        f"<main><article><header><h1>T</h1></header><p>{LONG}<aside>x</aside><p>ok<footer>by</footer></article>"
        f"<section class=comments><article class=comment><p>{LONG * 3}</article></section></main>",
        f"T\n\n{TEXT}\n\nok",
    ),
    "no markup, with references": ("just &lt;b&gt; text&nbsp;here &amp;amp; &#233;", "just <b> text here &amp; é"),
    "menu only": ("<nav>menu</nav>", ""),
    "a form around the page": (f'<form><div><p>{LONG}</p></div><div class="search">find</div></form>', TEXT),
    "unclosed comment": (f"<p>{LONG}</p><!-- lost <p>more", TEXT),
    "unclosed script": (f"<p>{LONG}</p><script>var t = '<p>more</p>'", TEXT),
    "quotes in tags": ("<p title=\"a > b\" class='x'>Text, it's fine.</p><p don't>More text, yes.</p>", "Text, it's fine.\n\nMore text, yes."),
    "white space and line ends": (f"<p> a,\n\t b.<br>c, <b>d</b>e. </p><p>{LONG}</p>", f"a, b. c, de.\n\n{TEXT}"),
    "nothing": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, want = PAGES[name]
    assert main_text(page) == want


def test_time_grows_with_the_length_of_odd_pages():
    began = time.process_time()
    for part in ("<div>", "<p>a</div>", "<button>", '<a href="', "<", "<!--", "&amp", "</p>", "<li>"):
        main_text(part * 50_000)
    assert time.process_time() - began < 20


def test_sample_pages_keep_exactly_their_articles(spark, small):
    pages = spark.read.parquet(f"{small}/pages.parquet")

    def article(page):
        inner = re.search("<article>(.*?)</article>", page, re.DOTALL)[1]
        parts = (html.unescape(re.sub("</?b>", "", p.replace("<br>", " "))) for p in re.split("</?(?:p|h1)>", inner))
        return "\n\n".join(" ".join(p.split()) for p in parts if p.strip())

    got = {r["page_id"]: r for r in page_texts(pages).collect()}
    rows = pages.collect()
    assert len(got) == len(rows)
    for row in rows:
        assert got[row["page_id"]]["text"] == article(row["html"])
        assert got[row["page_id"]]["n_chars"] == len(article(row["html"]))


def test_null_repeated_and_clashing_rows(spark):
    rows = [(1, None, None, "x", 5), (None, "u", f"<p>{LONG}", None, 6), (None, "u", f"<p>{LONG}", None, 6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    got = page_texts(pages)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(1, None, "", 0), *[(None, "u", TEXT, len(TEXT))] * 2], key=repr)
    assert page_texts(pages.where("false")).collect() == []
