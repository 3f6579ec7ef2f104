"""Main text of web pages by boosted trees over the elements of a page.

Each element is described by its tag, the words in its class, id and role, its depth, how
dense its subtree is in text and links, and how it compares with its siblings. Boosted
trees say how likely it leads to or belongs to the main text. The choice for a page is the
most likely one in which an element is kept only within kept ones, so that no paragraph
survives in a dropped sidebar and no article is kept in a dropped frame.

The trees learn from pages whose elements say what they are (`article`, `nav`, `footer`
and so on). Each is also shown in other dress: with plain `div` elements whose classes
tell what they hold, and with parts that not every page has, such as reader comments.
"""

from __future__ import annotations

import html
import random
import re
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetry_lake.llm.boosting import BoostedTrees, fit_trees
from telemetry_lake.sources.tables import TableFolder

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S)
#: An opening tag of the main text, as most pages name it.
MAIN = re.compile(r"<(article|main)\b[^<>]*>", re.I)
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = set("script style noscript template head title svg iframe object select textarea button".split())
RAW = set("script style title textarea".split())
INLINE = set("a abbr b bdi bdo cite code data dfn del em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: An opening tag of these ends an open element of the same kind (or an open paragraph).
CLOSES_ITSELF = set("p li dt dd tr td th option".split())

#: Kinds of tags and of words in attributes, by what they hold.
TAG_KINDS = {"article": "article main", "menu": "nav menu", "frame": "header footer", "side": "aside", "form": "form fieldset",
             "list": "ul ol li dl", "text": "p h1 h2 h3 h4 blockquote pre", "box": "div section table tr td tbody body html"}
WORD_KINDS = {
    "content": "article content post entry story main body text",
    "comment": "comment comments reply replies respond disqus discussion thread reader readers",
    "menu": "nav menu navbar breadcrumb breadcrumbs pagination pager tabs toc navigation",
    "frame": "header footer masthead copyright foot banner bottom top site",
    "side": "sidebar aside related widget recommended trending popular newsletter subscribe promo teaser",
    "advert": "ad ads advert adverts advertisement sponsor sponsored sponsors promoted",
    "notice": "cookie cookies consent notice alert popup modal gdpr warning message overlay",
    "form": "form search login signup share social contact register",
}
WORD_KIND = {w: i for i, words in enumerate(WORD_KINDS.values()) for w in words.split()}
TAG_KIND = {t: i for i, tags in enumerate(TAG_KINDS.values()) for t in tags.split()}


@dataclass
class Element:
    tag: str
    words: frozenset[str]
    parent: int
    depth: int
    children: list[int] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    stops: int = 0
    elements: int = 1


def parse(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """Elements in page order, the first being the page, and pieces of text with the
    element that each stands in. Hidden elements keep no text. A block begins and ends
    with a space in the text, and so does a line break."""
    elements, pieces, stack, at = [Element("html", frozenset(), -1, 0)], [], [0], 0
    hidden = 0
    # Where the open elements of each tag, and those that are no part of a line, stand in the stack.
    places: dict[str, list[int]] = defaultdict(list)
    outer: list[int] = []

    def close(to: int) -> None:
        nonlocal hidden
        while len(stack) > to:
            tag = elements[stack.pop()].tag
            places[tag].pop()
            hidden -= tag in HIDDEN
            if tag not in INLINE:
                outer.pop()
                pieces.append((stack[-1], " "))

    def text(piece: str) -> None:
        if piece and not hidden:
            pieces.append((stack[-1], html.unescape(piece)))

    # Nothing after the last ">" is a tag; a search there would read to the end each time.
    last = page.rfind(">") + 1
    while found := TOKEN.search(page, at, last):
        text(page[at:found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if places[tag]:
                close(places[tag][-1])
            continue
        if tag not in INLINE:
            pieces.append((stack[-1], " "))
            open_at = outer[-1] if outer else 0
            if open_at and (elements[stack[open_at]].tag == "p" and tag not in VOID
                            or tag in CLOSES_ITSELF and elements[stack[open_at]].tag == tag):
                close(open_at)
        if tag in VOID or found[3].endswith("/") or tag == "html":
            continue
        words = frozenset(w for value in NAMED.findall(found[3]) for w in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower()))
        elements.append(Element(tag, words, stack[-1], len(stack)))
        elements[stack[-1]].children.append(len(elements) - 1)
        places[tag].append(len(stack))
        if tag not in INLINE:
            outer.append(len(stack))
        stack.append(len(elements) - 1)
        hidden += tag in HIDDEN
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*+>", re.I).search(page, at)
            at = end.start() if end else len(page)
    text(page[at:])
    for owner, piece in pieces:
        if piece != " ":
            elements[owner].chars += len(piece)
            elements[owner].stops += piece.count(".") + piece.count(",")
            elements[owner].link_chars += len(piece) * (elements[owner].tag == "a")
    for i in range(len(elements) - 1, 0, -1):
        up, e = elements[elements[i].parent], elements[i]
        up.chars, up.link_chars, up.stops, up.elements = (up.chars + e.chars, up.link_chars + e.link_chars, up.stops + e.stops,
                                                          up.elements + e.elements)
    return elements, pieces


def features(elements: list[Element]) -> np.ndarray:
    """A row for each element."""
    out = np.zeros((len(elements), 2 * (len(TAG_KINDS) + len(WORD_KINDS)) + 10), np.float32)
    whole = max(elements[0].chars, 1)
    place = {child: n for e in elements for n, child in enumerate(e.children)}
    for i, e in enumerate(elements):
        row = out[i]
        if e.tag in TAG_KIND:
            row[TAG_KIND[e.tag]] = 1
        for word in e.words:
            if word in WORD_KIND:
                row[len(TAG_KINDS) + WORD_KIND[word]] = 1
        at = len(TAG_KINDS) + len(WORD_KINDS)
        if e.parent >= 0:  # what the elements around it say
            row[at:2 * at] = np.maximum(out[e.parent, :at], out[e.parent, at:2 * at])
        at *= 2
        siblings = elements[e.parent].children if e.parent >= 0 else [0]
        row[at:] = (e.depth, np.log1p(e.chars), e.chars / whole, e.link_chars / max(e.chars, 1), e.chars / e.elements,
                    e.stops / max(e.chars, 1), len(e.children), len(siblings), place.get(i, 0) / len(siblings),
                    e.chars / max(elements[e.parent].chars, 1) if e.parent >= 0 else 1)
    return out


def keep_consistent(elements: list[Element], probability: np.ndarray) -> np.ndarray:
    """The most likely choice in which each kept element has a kept parent. Elements within
    a line of text, such as links, go with their parent."""
    p = np.clip(probability, 1e-4, 1 - 1e-4)
    inline = np.array([e.tag in INLINE for e in elements])
    take, drop = np.where(inline, 0, np.log(p)), np.where(inline, 0, np.log(1 - p))
    for i in range(len(elements) - 1, 0, -1):
        up = elements[i].parent
        take[up] += take[i] if inline[i] else max(take[i], drop[i])
        drop[up] += drop[i]
    keep = np.ones(len(elements), bool)
    for i in range(1, len(elements)):
        keep[i] = keep[elements[i].parent] and (inline[i] or take[i] > drop[i])
    return keep


def kept_text(pieces: list[tuple[int, str]], keep: np.ndarray) -> str:
    """Text of the kept elements, white space as single spaces."""
    return " ".join("".join(piece if keep[owner] else " " for owner, piece in pieces).split())


def labelled(elements: list[Element]) -> np.ndarray:
    """1 for elements of the main text and those around it, by what the elements say."""
    inside = np.zeros(len(elements), int)
    for i, e in enumerate(elements):
        other = e.tag in ("nav", "aside", "footer", "header", "form") or any(
            WORD_KIND.get(w, 0) > 0 for w in e.words)
        up = inside[e.parent] if i else 0
        inside[i] = 0 if other or e.tag in HIDDEN else 1 if up or e.tag in ("article", "main") or "dressed" in e.words else 0
    around = inside.copy()
    for i in range(len(elements) - 1, 0, -1):
        around[elements[i].parent] |= around[i]
    return around


def redress(page: str, other: str, chance: random.Random) -> str:
    """A page with some elements renamed and some parts added, to learn from. `other` lends
    the text of the added parts."""
    pick = lambda kind: chance.choice(WORD_KINDS[kind].split())
    lent = [html.escape(x) for x in re.findall(r"[^<>]{20,}", re.sub(r"<(script|style).*?</\1>", "", other, flags=re.S))] or ["lent text"]
    shapes = ["<p>{}</p>", "<ul><li>{}</li></ul>", "<label>{}</label><input>", "<h3>{}</h3>", "{}<br>", "<a href='#'>{}</a>"]
    said = lambda: "".join(chance.choice(shapes).format(chance.choice(lent)[:chance.choice([12, 60, 400])])
                           for _ in range(chance.randint(1, 6)))
    box = lambda kind, tags: (lambda t: f'<{t} {chance.choice(["class", "id"])}="{pick(kind)}">{said()}</{t}>')(chance.choice(tags))
    if chance.random() < 0.6:  # the word `dressed` marks the main text for `labelled` only
        page = re.sub(r"</(article|main)\s*>", "</div>", MAIN.sub(f'<div class="dressed {pick("content")}">', page), flags=re.I)
    for tag, kind in (("nav", "menu"), ("footer", "frame")):
        if chance.random() < 0.5:
            page = page.replace(f"<{tag}>", f'<div class="{pick(kind)}">').replace(f"</{tag}>", "</div>")
    added = [box(kind, tags) for kind, tags in (("side", ["aside", "div"]), ("notice", ["div", "section"]), ("frame", ["header", "div"]),
                                                ("form", ["form", "div"]), ("advert", ["div", "aside"])) if chance.random() < 0.5]
    page = page.replace("<body>", "<body>" + "".join(added))
    comments = box("comment", ["section", "div"]) if chance.random() < 0.6 else ""
    inner = chance.random() < 0.5
    end = "</article>" if "</article>" in page else "</div>" if inner else "</body>"
    head, cut, tail = page.rpartition(end)
    return head + (comments + cut if inner and end == "</article>" else cut + comments if end != "</body>" else comments + cut) + tail if cut else page


def fit_page_model(pages: DataFrame, sample: int = 300, dresses: int = 3) -> BoostedTrees | None:
    """Learn from about `sample` pages, of any length, that have an `article` or `main` element;
    None if there are none. Only these pages reach the driver."""
    named = pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]"))
    share = sample / max(named.count(), 1)
    rows = named.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000).select("html").collect()
    rows.sort(key=lambda row: row.html)
    if not rows:
        return None
    chance, x, y = random.Random(5), [], []
    for i, row in enumerate(rows):
        for dress in range(dresses + 1):
            elements, _ = parse(redress(row.html, rows[i - 1].html, chance) if dress else row.html)
            x.append(features(elements))
            y.append(labelled(elements))
    return fit_trees(np.concatenate(x), np.concatenate(y))


def main_text(page: Column, model: BoostedTrees | None) -> Column:
    """Main text of a whole page, empty if there is none or the page is null."""
    @F.arrow_udf(T.StringType())
    def extract(pages: pa.Array) -> pa.Array:
        out = []
        for start in range(0, len(pages), 256):
            parsed = [parse(p or "") for p in pages[start:start + 256].to_pylist()]
            rows = np.concatenate([features(e) for e, _ in parsed])
            likely = model.probability(rows) if model else np.ones(len(rows))
            at = 0
            for elements, pieces in parsed:
                out.append(kept_text(pieces, keep_consistent(elements, likely[at:at + len(elements)])))
                at += len(elements)
        return pa.array(out, pa.string())

    return extract(page)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    pages = TableFolder(spark, tables_dir).read("pages")
    found = pages.select("page_id", "url", main_text(F.col("html"), fit_page_model(pages)).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))
