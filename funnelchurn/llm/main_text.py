"""Main text of web pages, by rules on their text blocks.

A page is cut into blocks at its block elements. What stands in menus, forms, adverts and the like is
left out by its markup. The other blocks are judged twice. First each one by itself: long blocks with
many function words are article text, blocks that mostly consist of links are not, and the rest, such
as headings, captions and single lines, stays open. Then open blocks take the label of the nearest
decided block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
FUNCTION_WORDS = frozenset("""
    a an and are as at be but by for from had has have he her his i in is it not of on or she that the
    their they this to was we were which who will with you
    als auch auf aus bei das dem den der des die ein eine er es für im ist mit nicht noch oder sich sie
    sind so über und von war wie wir zu zum zur
    au aux avec ce cette dans de du elle en est et il ils la le les leur mais ne ou par pas plus pour
    que qui sa se ses son sont sur un une
    al como con del el ella era está la las lo los más no para pero por si sin su una y
    che di gli i non per più sono um uma do da não os ao mais het een van dat niet zijn voor met
""".split())

#: Elements that interrupt a line of text; all others run on within a block.
_BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav
    ol optgroup option p pre section summary table tbody td tfoot th thead title tr ul
""".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup, and is never shown as text of the page.
_RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements that never hold article text.
_OUTSIDE = frozenset("""
    aside audio button canvas datalist dialog footer menu nav noscript object select svg template video
""".split())
#: Words in the class, id or role of an element that say the same of it.
_MARKED = frozenset("""
    ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary
    consent contentinfo cookie cookies footer gdpr login masthead menu modal nav navbar navigation
    newsletter notice notification overlay pager pagination popup promo promoted promotion recommended
    related search share sharing sidebar signup social sponsor sponsored subscribe subscription teaser
    toolbar widget widgets
""".split())
_COMMENTS = frozenset("comment comments commentlist discussion disqus replies reply respond".split())
#: A name with one of these words may belong to a wrapper around the article, as ``with-sidebar`` does.
_WITH = frozenset("has no with without".split())
_WRAPPERS = _WITH | frozenset("article body content entry layout main page post site story".split())

_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)"
    r"(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)", re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))",
                    re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|[\s\"'])hidden(?=[\s=/]|$)|display\s*:\s*none", re.IGNORECASE)
_WORD = re.compile(r"[^\W\d_]+")
_PARTS = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")

#: Words from which on a block is judged by itself, and the least share of function words in articles.
LONG_BLOCK, FUNCTION_SHARE = 15, 0.15
#: Share of a block's characters in links from which on it counts as a menu.
LINK_SHARE = 0.5


class Block(NamedTuple):
    """Text between two borders of block elements: the innermost of them, the characters in links, and
    whether it stands in an article element or in a form or page header."""

    text: str
    element: str
    linked: int
    in_article: bool
    in_form: bool


def _never_article(name: str, attributes: str) -> bool:
    """Whether an element's name or attributes exclude article text in it."""
    if name in _OUTSIDE or _HIDDEN.search(attributes):
        return True
    if "=" not in attributes or name in ("html", "body", "main"):
        return False
    for found in _NAMES.finditer(attributes):
        for value in (found[1] or found[2] or found[3] or "").split():
            words = {w.lower() for w in _PARTS.split(value)}
            if words & _COMMENTS and not words & _WITH:
                return True
            if words & _MARKED and not words & _WRAPPERS:
                return True
    return False


def page_blocks(html: str) -> Iterator[Block]:
    """Blocks of a page that no element excludes, in page order. Broken markup is read as browsers
    do: unknown end tags are skipped, missing ones are closed with the element around them."""
    parts: list[str] = []
    linked = place = 0
    in_link = False
    stack = [("", "")]  # open elements, and whether each is "out", a "form" or an "article"
    names, kinds = Counter(), Counter()

    def block() -> Iterator[Block]:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            yield Block(text, stack[-1][0], linked, kinds["article"] > 0, kinds["form"] > 0)
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text and not kinds["out"]:
            parts.append(unescape(text))
            if in_link:
                linked += sum(map(len, parts[-1].split()))

    while found := _TOKEN.search(html, place):
        add(html[place:found.start()])
        place = found.end()
        name = (found["name"] or "").lower()
        if name in _BLOCKS and (names[name] or name == "p" or not found["end"]):
            yield from block()
        if name == "br":
            add(" ")
        elif name == "a":
            in_link = not found["end"]
        if not name or name in _VOID:
            continue
        if found["end"]:
            while names[name]:
                last, kind = stack.pop()
                names[last] -= 1
                kinds[kind] -= 1
                if last == name:
                    break
        elif name in _RAW:
            end = re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE).search(html, place)
            place = end.start() if end else len(html)
        else:
            kind = "out" if _never_article(name, found["rest"]) else ""
            if name in ("article", "main") and not kind:
                if kinds["form"]:  # a form may span the whole page
                    stack = [(n, "" if k == "form" else k) for n, k in stack]
                    kinds["form"] = 0
                kind = "article" if name == "article" else ""
            elif name in ("form", "header") and not kind:
                kind = "form" if not kinds["article"] else "out" if name == "form" else ""
            if name in _BLOCKS or kind or kinds["out"]:
                stack.append((name, kind))
                names[name] += 1
                kinds[kind] += 1
    add(html[place:])
    yield from block()


def _by_itself(block: Block) -> bool | None:
    """Whether a block is article text, as far as it can be told from the block alone."""
    prose = block.element in _HEADINGS or block.in_article and block.element == "p"
    if not prose and block.linked >= LINK_SHARE * sum(map(len, block.text.split())):
        return False
    if not block.in_article and len(block.text) < 200 and "\N{COPYRIGHT SIGN}" in block.text:
        return False
    words = _WORD.findall(block.text.lower())
    known = sum(w in FUNCTION_WORDS for w in words)
    return True if len(words) >= LONG_BLOCK and known >= FUNCTION_SHARE * len(words) else None


def article_blocks(blocks: list[Block]) -> list[Block]:
    """Those blocks that are article text.

    An open block takes the label of the nearest decided one; if two are equally near, a heading takes
    that of the next and other blocks stay. The article element around a block is nearer than any other
    block, except for a heading directly above a menu. If nothing is decided, open blocks stay. Blocks in
    forms and page headers count only on pages without other article text.
    """
    labels = [_by_itself(b) for b in blocks]
    for in_form in (False, True):
        at = [i for i, b in enumerate(blocks) if b.in_form == in_form]
        decided = [(n, labels[i]) for n, i in enumerate(at) if labels[i] is not None]
        kept, following = [], 0
        for n, i in enumerate(at):
            label, heading = labels[i], blocks[i].element in _HEADINGS
            while following < len(decided) and decided[following][0] < n:
                following += 1
            if label is None:
                near = [(abs(m - n), heading == (m < n), not value, value)
                        for m, value in decided[max(following - 1, 0):following + 1]]
                label = min(near)[-1] if near else True
                if blocks[i].in_article:
                    label = label or not heading or min(near)[0] > 1
            if label:
                kept.append(blocks[i])
        if kept:
            return kept
    return []


def main_text(html: str) -> str:
    """The article text of a page, its blocks joined by one space."""
    return " ".join(b.text for b in article_blocks(list(page_blocks(html))))


def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(html) if html else "" for html in pages.to_pylist()], pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with a column ``text``, the article text of ``html``.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and hidden elements are
    left out. Character references are decoded, white space in a block becomes one space. Null and empty
    pages and pages without article text give an empty text. Other columns stay; an existing ``text`` is
    replaced.
    """
    return pages.withColumn("text", F.arrow_udf(_main_texts, "string")("html"))
