"""Extract the main text of web pages by the tag paths of their text blocks.

A page is cut into blocks of text, each with the path of tags (and their class
and id names) that leads to it. Blocks on the same path belong together: the
paragraphs of an article are long and full of punctuation, menu entries and
labels are short and mostly links. So text length, punctuation and share of links are
summed per path, smoothed over neighbouring blocks and fused into one score.
Paths that score high enough are content, and so is whatever else stands
beside them in the same part of the page, such as headings and short lines.
Parts that say what they are (menus, forms, comments and so on) never count.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm.tables import text_of

# Content paths reach at least this share of the page's mean score, weighted by text length.
CONTENT_SHARE = 0.4

# Comments, elements whose content is no text of the page, and tags with quoted attributes.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|noscript|template|textarea|select|svg|iframe|object|title)\b.*?(?:</\1\s*+>|\Z)
    |<[!?][^>]*+(?:>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |</?[a-z][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|style|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Tags within a block, tags without content, and tags that close an open one of the same kind.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CLOSES_PARAGRAPH = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol pre section table ul".split())
# Elements nested deeper than this become siblings, as in browsers.
MAX_DEPTH = 512

# Parts of a page that are never its article: by tag, by role, and by a word in a class or id.
OTHER_TAGS = set("head nav aside footer form button dialog menu".split())
OTHER_ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar toolbar".split())
OTHER_NAMES = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer "
    "discussion disqus feedback footer login masthead menu modal nav navbar navigation newsletter notice notices notification outbrain "
    "pager pagination popup promo promotion recommended related replies reply respond share sharing sidebar signup skip social sponsor "
    "sponsored subscribe subscription taboola toolbar widget widgets".split()
)
# 'with-sidebar' and the like describe the surroundings of the content.
NOT_ITSELF = {"has", "with", "no", "without"}
KEPT_WHOLE = {"html", "body", "main", "article"}


@dataclass
class Element:
    tag: str
    name: str
    parent: Element | None
    other: bool = False
    article: bool = False
    depth: int = 0


@dataclass
class Block:
    element: Element
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def main_text_of(html: str) -> str:
    """The main text of one page: its blocks, one a line."""
    blocks = [b for b in text_blocks(html) if not b.element.other]
    return "\n".join(b.text for b in content_blocks(blocks))


def text_blocks(html: str) -> list[Block]:
    """The blocks of text in page order, white space collapsed and character references decoded.

    Missing end tags are made up for as browsers do; text outside all tags belongs to the page.
    """
    root = Element("", "", None)
    here, block, links, at, found = root, None, 0, 0, []

    def add(text: str) -> None:
        nonlocal block
        if text and (block is not None or not text.isspace()):
            if block is None:
                block = Block(here)
                found.append(block)
            block.pieces.append(text)
            block.linked += len(text) if links else 0

    for tag in MARKUP.finditer(html):
        add(html[at : tag.start()])
        at = tag.end()
        name = (tag["tag"] or "").lower()
        if name in INLINE:
            if name == "a":
                links = 0 if tag["end"] else 1
            elif name == "br":
                add(" ")
            continue
        if not name:
            continue
        block = None
        if tag["end"]:
            opened = here
            while opened is not root and opened.tag != name:
                opened = opened.parent
            if opened is not root:
                here, links = opened.parent, 0
            continue
        if name in CLOSED_BY_NEXT and here.tag in CLOSED_BY_NEXT[name] or here.tag == "p" and name in CLOSES_PARAGRAPH:
            here = here.parent
        if name not in VOID:
            here = _open(name, tag["attributes"], here if here.depth < MAX_DEPTH else here.parent)
    add(html[at:])
    for b in found:
        b.text = " ".join(unescape("".join(b.pieces)).split())
    return [b for b in found if b.text]


def _open(tag: str, attributes: str, parent: Element) -> Element:
    given = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes or "")} if attributes else {}
    names = [set(w.lower() for w in NAME_PART.findall(n)) for k in ("class", "id") for n in given.get(k, "").split()]
    inside = parent.article or tag in ("article", "main")
    other = (
        tag in OTHER_TAGS
        or (tag == "header" and not inside)
        or "hidden" in given
        or "display:none" in given.get("style", "").replace(" ", "").lower()
        or given.get("role", "").lower() in OTHER_ROLES
        or (tag not in KEPT_WHOLE and any(n & OTHER_NAMES and not n & NOT_ITSELF for n in names))
    )
    label = ".".join([tag, *sorted(" ".join(sorted(n)) for n in names)])
    return Element(tag, f"{parent.name}/{label}", parent, other or parent.other, inside, parent.depth + 1)


def content_blocks(blocks: list[Block]) -> list[Block]:
    """The blocks on content paths, and those that stand in the same part of the page."""
    if not blocks:
        return []
    paths: dict[str, int] = {}
    path = np.array([paths.setdefault(b.element.name, len(paths)) for b in blocks])
    size = np.array([len(b.text) for b in blocks], dtype=float)
    free = np.array([max(0, len(b.text) - b.linked) for b in blocks], dtype=float)
    marks = np.array([sum(map(b.text.count, ".,;:!?")) for b in blocks], dtype=float)
    n = np.bincount(path)
    per_path = np.bincount(path, free) / n * (1 + np.log1p(np.bincount(path, marks) / n)) * np.bincount(path, free) / np.bincount(path, size)
    score = per_path[path]
    around = np.r_[score[:1], score, score[-1:]]
    smooth = (around[:-2] + 2 * score + around[2:]) / 4
    fused = np.bincount(path, np.sqrt(smooth * score)) / n
    in_article = np.array([b.element.article for b in blocks])
    if in_article.any():
        fused = fused * np.where(np.bincount(path, in_article) > 0, 1.0, 0.25)
    content = (fused >= CONTENT_SHARE * np.average(fused[path], weights=size))[path]
    # The part of the page that holds a content path; the page as a whole is no such part.
    parts = {id(b.element.parent) for b, c in zip(blocks, content) if c and b.element.parent and b.element.parent.tag not in ("", "html", "body")}
    return [b for b, c in zip(blocks, content) if c or _within(b.element, parts)]


def _within(element: Element | None, parts: set[int]) -> bool:
    while element is not None:
        if id(element) in parts:
            return True
        element = element.parent
    return False


def main_text(html: Column) -> Column:
    """The main text of a column of pages; null and empty pages give an empty text.

    Each page is judged by itself, so repeated pages give equal texts. Time and
    memory grow with the length of the page. Invalid bytes become U+FFFD.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: main_text_of(bytes(page or b"").decode("utf-8", "replace")))

    return extract(html.cast("binary"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    texts = pages.select("page_id", "url", main_text(text_of(pages, "html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
