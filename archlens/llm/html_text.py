"""The main text of web pages, found by tag-path ratios.

The text of an article stands below one or a few tag paths (``html/body/article/p``), which hold
long runs of text with punctuation; menus, lists of links and notices don't.  So for each path
from the root to a text, the length of its texts and their punctuation are added up and divided
by the number of texts.  Both ratios are multiplied, smoothed over neighbouring texts, and the
paths that reach the page's standard deviation are content.

Short paragraphs and headings of the article would fail that test, so the chosen paths only
show where the article is: the smallest element that holds most of their text, or the ``article``
or ``main`` element around it.  All of its text is kept, except within elements that their
tag, role, class or id marks as menu, advert, sidebar, form, reader comments or the like.

A page is parsed in one pass, in time proportional to its length.  Blocks are joined by an empty
line; white space within a block is one blank.

Defined cases: a null or empty page, and one without text outside marked elements, gives an
empty text.  Text without any markup is content.  Unclosed elements end where browsers end them;
an unclosed comment, script or attribute runs to the end of the page.  Each row is treated alone,
so repeated rows and null ids are kept.  Other columns are not read.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from statistics import pstdev

import pyarrow as pa
from pyspark.sql import DataFrame

from archlens.llm.storage import prepare

#: A comment, a start or end tag with its attributes, or another declaration.  Quotes count only after an equals sign.
MARKUP = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?|[!?/][^>]*+>?)""", re.DOTALL
)
NAMED = re.compile(r"""(?:^|[\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s>]+))""", re.IGNORECASE)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: A page layout that a wrapper's class describes, such as "with-sidebar" or "comments-open".
LAYOUT = re.compile(r"\b(?:has|with|no|without)[-_]\w+|\w+[-_](?:open|closed|enabled|disabled)\b")
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？؟،]")

#: Elements whose content is never text of the page.  Without an end tag, those of the first line hide the rest of it.
RAW = frozenset("script style title noscript template iframe noembed noframes textarea".split())
UNSEEN = RAW | frozenset("select button svg math object audio video canvas".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var head".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset("html body div section article main td center form".split())
ARTICLES = frozenset(("article", "main"))
#: An open element of these ends where one of the names beside it begins.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"},
}

#: Elements, and words in a class, id or role, that mark what is not part of an article.
ASIDE_TAGS = frozenset("nav footer aside menu dialog form".split())
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert "
    "nav navbar navigation menu menus breadcrumb breadcrumbs masthead footer contentinfo sidebar complementary widget widgets related recommended "
    "share sharing social newsletter subscribe subscription signup login popup modal overlay dialog search toolbar pagination pager "
    "comment comments disqus replies respond".split()
)


class Element:
    """An element that forms blocks: its place in the tree, its tag path, and how much text it holds."""

    __slots__ = ("aside", "chars", "chosen", "other", "parent", "path", "tag")

    def __init__(self, tag: str, parent: Element | None, path: int, aside: bool):
        self.tag, self.parent, self.path, self.aside = tag, parent, path, aside
        self.chars = self.chosen = self.other = 0

    def up(self) -> Iterator[Element]:
        element = self
        while element is not None:
            yield element
            element = element.parent


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in ASIDE_TAGS or tag == "header" and not in_article:
        return True
    if "=" not in attributes or tag in ("html", "body"):
        return False
    words = {w.lower() for _, *values in NAMED.findall(attributes) for w in WORDS.findall(LAYOUT.sub(" ", "".join(values)))}
    return not words.isdisjoint(ASIDE_WORDS) or "header" in words and not in_article


def blocks(page: str) -> tuple[list[Element], list[tuple[Element, str]]]:
    """All elements in page order, and each block of text with the element that it stands in."""
    root = Element("html", None, 0, False)
    elements, found, text = [root], [], []
    stack, open_tags = [root], {"html": 1}
    paths, unclosed = {}, set()

    def end_block() -> None:
        if text:
            joined = " ".join("".join(text).split())
            if joined:
                found.append((stack[-1], joined))
            text.clear()

    def close() -> None:
        open_tags[stack.pop().tag] -= 1

    at = 0
    while (m := MARKUP.search(page, at)) is not None:
        if m.start() > at:
            text.append(html.unescape(page[at : m.start()]))
        at = m.end()
        if not m[2]:
            continue
        tag, ending = m[2].lower(), bool(m[1])
        if tag in UNSEEN:
            if not ending and tag not in unclosed:
                end = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(page, at)
                if end or tag in RAW:
                    at = end.start() if end else len(page)
                else:
                    unclosed.add(tag)
        elif tag in ("br", "hr"):
            text.append(" ")
            if tag == "hr":
                end_block()
        elif tag in INLINE or tag in VOID:
            continue
        elif ending:
            end_block()
            if open_tags.get(tag) and tag != "html":
                while stack[-1].tag != tag:
                    close()
                close()
        elif tag not in ("html", "body") or not open_tags.get(tag):
            end_block()
            while stack[-1].tag == "p" or tag in ENDED_BY.get(stack[-1].tag, ()):
                close()
            above = stack[-1]
            path = paths.setdefault((above.path, tag), len(paths) + 1)
            in_article = any(open_tags.get(name) for name in ARTICLES)
            elements.append(Element(tag, above, path, _is_aside(tag, m[3], in_article)))
            stack.append(elements[-1])
            open_tags[tag] = open_tags.get(tag, 0) + 1
    text.append(html.unescape(page[at:]))
    end_block()
    return elements, found


def content_paths(found: list[tuple[Element, str]]) -> set[int]:
    """The tag paths whose texts are long and punctuated for this page."""
    sums: dict[int, list[int]] = {}
    for element, text in found:
        of = sums.setdefault(element.path, [0, 0, 0])
        of[0] += len(text)
        of[1] += len(PUNCTUATION.findall(text))
        of[2] += 1
    fused = {path: chars / n * (marks / n) for path, (chars, marks, n) in sums.items()}
    raw = [fused[element.path] for element, _ in found]
    padded = [raw[0], *raw, raw[-1]]
    smooth = [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:], strict=False)]
    least = pstdev(smooth)
    best = {}
    for (element, _), value in zip(found, smooth, strict=True):
        best[element.path] = best.get(element.path, 0) + value / sums[element.path][2]
    return {path for path, value in best.items() if value >= least} or {max(best, key=best.get)}


def main_text(page: str) -> str:
    """The blocks of a page's article, joined by empty lines."""
    elements, found = blocks(page)
    for element, text in found:
        element.chars += len(text)
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
    for element in elements[1:]:
        around_most = element.tag == "form" and 2 * element.chars > elements[0].chars
        element.aside = element.parent.aside or element.aside and not around_most
    found = [(element, text) for element, text in found if not element.aside]
    if not found:
        return ""
    paths = content_paths(found)
    for element, text in found:
        if element.path in paths:
            element.chosen += len(text)
        elif element.tag not in HEADINGS:
            element.other += len(text)
    for element in reversed(elements[1:]):
        element.parent.chosen += element.chosen
        element.parent.other += element.other
    inside = {id(article_element(elements))}
    for element in elements[1:]:
        if id(element.parent) in inside:
            inside.add(id(element))
    return "\n\n".join(text for element, text in found if id(element) in inside)


def article_element(elements: list[Element]) -> Element:
    """The element that holds the article: the smallest with most of the chosen text, or the ``article`` or ``main``
    around it; else the largest around it that adds only headings and more chosen text."""
    most = 0.8 * elements[0].chosen
    smallest = next(e for e in reversed(elements) if e.tag in CONTAINERS and e.chosen >= most)
    for element in smallest.up():
        if element.tag in ARTICLES:
            return element
    while smallest.parent is not None and smallest.parent.other == smallest.other:
        smallest = smallest.parent
    return smallest


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each row of ``pages`` (``page_id, url, html``)."""
    prepare(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column("html")]
            yield pa.record_batch({
                "page_id": batch.column("page_id"), "url": batch.column("url"),
                "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64()),
            })

    rows = pages.select("page_id", "url", "html")
    return rows.mapInArrow(extract, f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")
