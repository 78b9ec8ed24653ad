"""Main text of web pages, by block rules in two passes.

A page is read as blocks, the stretches of text between block-level tags. The first pass decides
the clear cases: blocks in menus, adverts, forms and the like, and blocks made of links, are
boilerplate, within an article as well, unless they are headings; long blocks with as many function words as prose has are text. What stays ambiguous,
mostly short blocks, takes the label of the nearest decided blocks in its part of the page in the
second pass. Where a part has none, blocks of the page's article are text and others are not.

Function words are known for a few languages only. On a page without an article where they find no
text, long blocks are text whatever their words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from promptlens.llm.tables import small_batches

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
the of and to in a is that it for was on are as with be by at this from or an
der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch
le la les de des et un une du en que qui est pour dans par sur au avec pas
el los las y del que en una por con para se no su al lo como es
""".split())

# Tags that do not end a block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp
small span strike strong sub sup time tt u var wbr""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup.
RAW = frozenset("script style noscript template textarea title iframe xmp".split())
# Elements that never hold a page's main text, and words in a class, id or role that say the same.
DROPPED_TAGS = frozenset("head nav footer aside form button select menu dialog svg object".split())
DROPPED_NAMES = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment
comments consent cookie cookies disclaimer disqus footer form login masthead menu modal nav navbar navigation
newsletter notice notices popup promo promotion related replies reply share sharing sidebar signup social sponsor
sponsored subscribe toolbar widget complementary contentinfo search""".split())
MAIN_TAGS = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>
                    |<[a-zA-Z/][^>]*(?:>|\Z)|([^<]+|<)""", re.S | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[^\W\d_]+")
# Chinese, Japanese and Korean characters, each of which says about as much as three letters.
_DENSE = re.compile(r"[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\U00020000-\U0003ffff]")


@dataclass
class Block:
    text: str
    linked: int  # characters within links
    part: int  # number of the article, or 0 outside
    dropped: bool
    heading: bool = False
    good: bool | None = None


def blocks(html: str) -> list[Block]:
    """All blocks with text, in page order."""
    found: list[Block] = []
    open_tags: list[tuple[str, bool, int]] = [("", False, 0)]  # tag, dropped, part
    texts: list[str] = []
    linked, links, parts, place = 0, 0, 0, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join("".join(texts).split())
        if text:
            found.append(Block(text, linked, open_tags[-1][2], open_tags[-1][1], open_tags[-1][0] in HEADINGS))
        texts.clear()
        linked = 0

    while match := _TOKEN.match(html, place):
        place = match.end()
        closing, tag, attributes, text = match.groups()
        if text is not None:
            text = unescape(text)
            texts.append(text)
            linked += len(text) if links else 0
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            texts.append(" ")
            continue
        if tag == "a":
            links = 0 if closing else 1
        if tag not in INLINE:
            end_block()
            links = 0
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            if depth:
                if tag in INLINE and any(t[0] not in INLINE for t in open_tags[depth:]):
                    continue  # an inline tag does not close the block it stands in
                del open_tags[depth:]
        elif tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, place)
            place = end.end() if end else len(html)
        elif tag not in VOID:
            _, dropped, part = open_tags[-1]
            if tag in MAIN_TAGS and not part:
                parts += 1
                part = parts
            names = {w for value in _NAMES.findall(attributes) for w in re.split(r"[\W_]+", value.lower())} if "=" in attributes else ()
            dropped = dropped or tag in DROPPED_TAGS or tag == "header" and not part or (
                tag not in ("html", "body", *MAIN_TAGS) and not DROPPED_NAMES.isdisjoint(names))
            if tag in INLINE and dropped != open_tags[-1][1]:
                end_block()
            open_tags.append((tag, dropped, part))
    end_block()
    return found


def label(found: list[Block], long: int = 70, most_links: float = 0.5, least_stop_words: float = 0.15) -> None:
    """Decide for each block whether it is main text."""
    articles = any(b.part and not b.dropped for b in found)
    for b in found:  # first pass: the block alone
        words = _WORD.findall(b.text.lower())
        if b.dropped or (b.linked > most_links * len(b.text) and not (b.part and b.heading)):
            b.good = False
        elif len(b.text) >= long and sum(w in STOP_WORDS for w in words) >= least_stop_words * len(words):
            b.good = bool(b.part) or not articles
    if not articles and not any(b.good for b in found):
        for b in found:
            if b.good is None and len(b.text) + 2 * len(_DENSE.findall(b.text)) >= long:
                b.good = True
    # What stands between an article's blocks says nothing about them.
    decided = [(i, b) for i, b in enumerate(found) if b.good or b.good is False and not b.part]
    at = 0
    for i, b in enumerate(found):  # second pass: the neighbours
        if b.good is not None:
            continue
        while at < len(decided) and decided[at][0] < i:
            at += 1
        near = [(abs(j - i), not other.good) for j, other in decided[max(0, at - 1):at + 1] if other.part == b.part]
        b.good = not min(near)[1] if near else bool(b.part)


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by spaces; empty for null and empty pages."""
    found = blocks(html or "")
    label(found)
    return " ".join(b.text for b in found if b.good)


def extract(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` and the main ``text`` of every row, repeated rows included."""
    keep = keep if keep is not None else ["page_id", "url"]
    names = [f"kept_{i}" for i in range(len(keep))]
    chosen = small_batches(pages).select(pages[html].alias("html"), *[pages[c].alias(n) for c, n in zip(keep, names)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h) for h in batch.column(0).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], [*names, "text"])

    found = chosen.mapInArrow(run, chosen.select(*names).schema.add("text", "string"))
    return found.toDF(*keep, "text")
