"""The main text of web pages, by rules over their text blocks.

Markup is cut into blocks.  A first pass decides the clear ones: menus, footers,
adverts and other marked-off parts, and blocks that are mostly links, go; longer
blocks with enough function words stay.  A second pass gives each undecided
block the label of its nearest neighbour that was decided by its text, first within
the same part of the page, then beyond it unless the block stands in the page's
article; between two equally near ones, and in an article without such blocks, the
text stays.  Marked-off parts say nothing about their neighbours.

Defined results for odd input: a null or empty page has no text; unclosed tags and
comments end with the page; a page on which no block is clearly text (short
paragraphs, or a language without listed function words) keeps all undecided blocks.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.tables import read_table

#: Comments, elements whose content is no text, and tags with their attributes.  A quote opens a value only right after "=".
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<mute>script|style|noscript|template|title|textarea|select|button|svg|iframe|object)\b[^>]*>.*?(?:</(?P=mute)\s*>|\Z)"""
    r"""|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""",
    re.DOTALL | re.IGNORECASE,
)
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
PARTS = {"article", "aside", "body", "div", "footer", "form", "header", "main", "menu", "nav", "section", "table", "ul", "ol", "dl"}
ASIDE_PARTS = {"aside", "footer", "form", "menu", "nav"}
#: Parts that hold the text, whatever their names say about the page's layout.
TEXT_PARTS = {"article", "body", "main"}
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_ASIDE = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|menu|nav\w*|newsletter|notice|promo\w*|related|respond|share|sidebar|social|sponsor\w*|subscribe|widget)"
)
#: Whole names of marked-off parts, also with a place before or a kind of box after them ("site-footer", "cookie-banner"), but not "has-sidebar".
ASIDE_NAME = re.compile(
    rf"(?:(?:bottom|global|left|main|page|primary|right|reader|secondary|site|top|user|visitor)[-_]+)*{_ASIDE}(?:[-_]+(?:{_ASIDE}|area|author|bar|body|box|buttons?|container|form|items?|links?|list|posts?|section|text|thread|\d+))*", re.IGNORECASE
)
#: Frequent function words of English, German, French and Spanish.
FUNCTION_WORDS = set(
    "a an and are as at be but by for from had has have he her his if in is it its not of on or she that the their they this to was we were which with you "
    "als auch auf aus bei das dass dem den der des die ein eine einer es für hat im ist mit nach nicht oder sich sie sind so über um und von war wie wird zu zum zur "
    "au aux avec ce ces cette dans de du elle en est et il la le les leur mais ne nous ou par pas pour qu que qui sa se ses son sont sur un une vous "
    "al como con del el ella entre era es esta este fue ha las lo los más no nos para pero por se sin sobre son su sus también una uno y ya".split()
)
MOSTLY_LINKS, LONG_BLOCK, ENOUGH_FUNCTION_WORDS = 0.4, 80, 0.1


def _named_aside(attributes: str) -> bool:
    """Whether a class, id or role names a marked-off part."""
    return any(ASIDE_NAME.fullmatch(name) for m in NAMES.finditer(attributes) for name in (m[1] or m[2] or m[3] or "").split())


@dataclass
class Block:
    text: str
    part: int
    in_article: bool
    aside: bool
    keep: bool | None


def _decide(text: str, linked: int, aside: bool) -> bool | None:
    if aside or linked > MOSTLY_LINKS * len(text):
        return False
    words = text.lower().split()
    known = sum(w.strip(".,;:!?()") in FUNCTION_WORDS for w in words)
    return True if len(text) >= LONG_BLOCK and known >= ENOUGH_FUNCTION_WORDS * len(words) else None


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page with the first pass's decisions."""
    blocks: list[Block] = []
    #: Name, whether marked off, number, and whether within the article, of each open part.
    open_parts: list[tuple[str, bool, int, bool]] = [("", False, 0, False)]
    open_names: Counter[str] = Counter()
    pieces, linked_pieces, in_link, at, part_count = [], [], False, 0, 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            linked = " ".join(html.unescape("".join(linked_pieces)).split())
            _, aside, part, in_article = open_parts[-1]
            blocks.append(Block(text, part, in_article, aside, _decide(text, len(linked), aside)))
        pieces.clear()
        linked_pieces.clear()

    def add(text: str) -> None:
        pieces.append(text)
        if in_link:
            linked_pieces.append(text)

    for m in MARKUP.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        if m["tag"] is None:
            continue
        tag, ends = m["tag"].lower(), bool(m["end"])
        if tag in INLINE:
            in_link = not ends if tag == "a" else in_link
            if tag == "br":
                add(" ")
            continue
        close_block()
        in_link = False
        if tag in PARTS and not ends:
            part_count += 1
            within_text = open_parts[-1][3]
            aside = open_parts[-1][1] or tag in ASIDE_PARTS or (tag == "header" and not within_text) or (tag not in TEXT_PARTS and _named_aside(m["attributes"]))
            open_parts.append((tag, aside, part_count, within_text or tag in ("article", "main")))
            open_names[tag] += 1
        elif open_names[tag]:
            name = None
            while name != tag:
                name = open_parts.pop()[0]
                open_names[name] -= 1
    add(page[at:])
    close_block()
    return blocks


def _neighbours(blocks: list[Block]) -> list[bool]:
    """Labels of all blocks, undecided ones from their nearest neighbour decided by its text."""
    if not any(b.keep for b in blocks):
        return [b.keep is None for b in blocks]
    labels = []
    last: list[dict[int | None, tuple[int, bool]]] = []
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        seen: dict[int | None, tuple[int, bool]] = {}
        found = {}
        for k in order:
            b = blocks[k]
            if b.keep is None:
                found[k] = {scope: seen[scope] for scope in (b.part, None) if scope in seen}
            elif not b.aside:
                seen[b.part] = seen[None] = (k, b.keep)
        last.append(found)
    for k, b in enumerate(blocks):
        label = b.keep
        for scope in (b.part,) if b.in_article else (b.part, None):
            near = [side[k][scope] for side in last if b.keep is None and scope in side[k]]
            if label is None and near:
                least = min(abs(at - k) for at, _ in near)
                label = any(keep for at, keep in near if abs(at - k) == least)
        labels.append(True if label is None else label)
    return labels


def extract(page: str | None) -> str:
    blocks = page_blocks(page or "")
    return " ".join(b.text for b, keep in zip(blocks, _neighbours(blocks)) if keep)


def main_text(page: Column) -> Column:
    """The main text of a column of HTML pages."""

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        return pa.array([extract(p.as_py()) for p in pages], pa.string())

    return extracted(page)


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", main_text(pages["html"]).alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))
