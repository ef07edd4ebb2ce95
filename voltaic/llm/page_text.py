"""The main text of web pages, with each site's template taken out.

A site repeats its menus, notices and boxes on page after page. Every element's
subtree gets a hash, Spark counts on how many different pages of a host each
hash stands, and subtrees that many pages share are deleted. Elements that say
what they are (menus, footers, forms, comments and so on) go in any case.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Collection, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.session import stage_table

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
DROPPED = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe object svg canvas dialog menu".split()
)
#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Blocks of running text. Inside an article they stay even where many pages share them.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th caption figcaption".split())
#: Words in an element's class, id or role that mark what surrounds an article.
MARKS = frozenset(
    "ad ads adbox advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices "
    "notification pagination popup promo promotion related reply replies respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget".split()
)
MAIN = frozenset(("article", "main"))
#: Start tags that end an open paragraph of the same kind.
ENDS_OPEN = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: Marks that also count as the first word of a longer name, such as cookie-notice or comment-list.
LEADING = MARKS - frozenset("complementary notice notices notification related replies reply respond search share sharing signup social".split())
#: Words before a mark that turn it into a remark on the layout, such as has-sidebar.
REMARKS = frozenset("has hide is no non not with without".split())
WORD = re.compile(r"[a-z0-9]+")


def is_marked(names: str) -> bool:
    """Whether one of an element's names says that it surrounds an article: by its last word or a clear first one."""
    for name in names.split():
        words = WORD.findall(name)
        if words and (words[-1] in MARKS or words[0] in LEADING) and REMARKS.isdisjoint(words):
            return True
    return False


class Element:
    """An open or closed element: its place in the tree and what its text adds up to.

    ``boxed`` says that it is dropped whatever holds its article: names of
    elements around an article do not count for it.
    """

    __slots__ = ("tag", "up", "dropped", "boxed", "main", "digest", "key", "held", "template")

    def __init__(self, tag: str, up: Element | None, dropped: bool, marked: bool) -> None:
        self.tag, self.up, self.key = tag, up, 0
        self.dropped = dropped or marked or up is not None and up.dropped
        self.boxed = dropped or up is not None and (up.boxed or marked and up.main)
        self.main = tag in MAIN or up is not None and up.main
        self.held = self.template = False
        self.digest = hashlib.blake2b(tag.encode(), digest_size=8)


class PageParser(HTMLParser):
    """Cuts a page into text blocks, each with the innermost element that holds it.

    ``keyed`` says whether subtrees get their keys, which only templates need.
    """

    def __init__(self, keyed: bool = True) -> None:
        super().__init__(convert_charrefs=True)
        self.keyed = keyed
        self.root = self.at = Element("", None, False, False)
        self.elements: list[Element] = []  # outer ones before those inside them
        self.open = Counter[str]()
        self.blocks: list[tuple[Element, str]] = []
        self.line: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.line).split())
        self.line.clear()
        if text:
            self.blocks.append((self.at, text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.line.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            self.end_block()
            self.close_open(tag)
        named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        hidden = any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
        marked = tag not in ("html", "body", *MAIN) and is_marked(named)
        header = tag == "header" and not self.at.main
        if tag in INLINE and not (marked or hidden):
            return  # plain inline elements change neither blocks nor what is kept
        if tag in INLINE:
            self.end_block()
        self.at = Element(tag, self.at, tag in DROPPED or hidden or header, marked)
        self.elements.append(self.at)
        self.open[tag] += 1
        self.at.digest.update(named.encode("utf-8", "replace"))

    def close_open(self, tag: str) -> None:
        """Ends the paragraph or list item that a new block of this kind ends without an end tag."""
        for name in ENDS_OPEN.get(tag, ("p",) if self.at.tag == "p" else ()):
            if self.at.tag == name:
                self.close_element()
                break

    def close_element(self) -> None:
        element = self.at
        self.at = element.up
        self.open[element.tag] -= 1
        if not self.keyed:
            return
        element.key = int.from_bytes(element.digest.digest(), "little", signed=True)
        self.at.digest.update(element.digest.digest())

    def handle_endtag(self, tag: str) -> None:
        if not self.open[tag]:
            if tag not in INLINE:
                self.end_block()
            return
        element = self.at
        while element.tag != tag:
            element = element.up
        self.end_block()
        while self.at is not element:
            self.close_element()
        self.close_element()

    def handle_data(self, data: str) -> None:
        self.line.append(data)
        if self.keyed and not self.at.dropped:
            self.at.digest.update(data.strip().encode("utf-8", "replace"))

    @classmethod
    def read(cls, html: str, keyed: bool = True) -> PageParser:
        parser = cls(keyed)
        parser.feed(html)
        parser.close()
        parser.end_block()
        while parser.at is not parser.root:
            parser.close_element()
        return parser


def shareable(element: Element) -> bool:
    """Whether a template could have brought the element in."""
    return element.tag not in ("html", "body", *MAIN) and not (element.main and element.tag in PROSE)


def template_candidates(page: PageParser) -> list[int]:
    """Keys of the subtrees with text that a template could have brought in."""
    for element, _ in page.blocks:
        while element is not None and not element.held:
            element.held, element = True, element.up
    return list({e.key for e in page.elements if e.held and not e.dropped and shareable(e)})


def main_text(page: PageParser, template: Collection[int]) -> str:
    """The page's blocks outside templates and marked elements; only those of its article, if it marks one.

    Where all articles lie in marked elements, they count as the main text if
    they are longer than the rest.
    """
    kept = [(e, text) for e, text in page.blocks if not e.dropped]
    if any(e.main for e, _ in kept):
        kept = [(e, text) for e, text in kept if e.main]
    else:
        inside = [(e, text) for e, text in page.blocks if e.main and not e.boxed]
        kept = max(kept, inside, key=lambda blocks: sum(len(text) for _, text in blocks))
    if template:
        for e in page.elements:
            e.template = e.up.template or e.key in template and shareable(e)
    return " ".join(text for e, text in kept if not e.template)


def site_templates(pages: DataFrame, least_pages: int) -> DataFrame:
    """``host`` and ``template``, the keys of the subtrees that many of its different pages share."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, keys, contents = [], [], []
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                page = PageParser.read(html.as_py() or "")
                content = int.from_bytes(hashlib.blake2b(main_text(page, ()).encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)
                found = template_candidates(page)
                hosts += [host] * len(found)
                keys += found
                contents += [content] * len(found)
            yield pa.record_batch([pa.array(hosts, pa.string()), pa.array(keys, pa.int64()), pa.array(contents, pa.int64())], names=["host", "key", "content"])

    found = pages.select("host", "html").mapInArrow(candidates, "host string, key long, content long")
    counted = found.distinct().groupBy("host", "key").count()
    return counted.where(F.col("count") >= least_pages).groupBy("host").agg(F.collect_list("key").alias("template"))


def extract_text(pages: DataFrame, least_pages: int = 5) -> DataFrame:
    """Extracts the main text of every page.

    A subtree belongs to a host's template when at least ``least_pages`` pages
    of different content have it, however many pages the host has. Copies of one
    page thus never make a template. An element's class, id or role can mark it as
    a surrounding, but never hides the article that it holds. Character references
    are decoded, white space inside a block becomes one space, and blocks are
    joined by one space in page order.

    Returns ``page_id``, ``url`` and ``text``, one row per input row. Null and
    empty pages, and pages that are all template, have an empty text. Pages
    without a readable URL count as one host.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    templates = stage_table(site_templates(pages, least_pages), "site-templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                main_text(PageParser.read(html.as_py() or "", template.is_valid), frozenset(template.as_py() or ()))
                for html, template in zip(batch.column(2), batch.column(3))
            ]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    joined = pages.join(templates, "host", "left").select("page_id", "url", "html", "template")
    return joined.mapInArrow(extract, "page_id long, url string, text string")
