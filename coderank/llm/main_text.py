"""Main text of web pages by scoring the element tree.

Every paragraph earns points for its length and commas and passes them to its ancestors, fewer the
further away; an element's points are discounted by the share of its text that lies in links. The element with most points
holds the article. Siblings that score well beside it belong to it too, and so do bare paragraphs and headings there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coderank.llm.common import read_columns

#: A sibling is kept from this share of the best element's points, if links make up less than the second share.
SIBLING_POINTS = 0.2
SIBLING_LINKS = 0.3

#: A bare paragraph beside the best element is kept from this length; a shorter one if it ends as a sentence and has no links.
PARAGRAPH_LENGTH = 80

#: An element named as a side part is kept nevertheless if it holds more than this share of the text outside links. The second
#: share holds for readers' comments, which can be longer than the article, and for pages that mark their article.
MOST_TEXT = 0.5
NEARLY_ALL_TEXT = 0.9

#: Points halve from one ancestor to the next, down to these.
LEAST_POINTS = 0.01

#: Elements that never hold article text.
LEFT_OUT = frozenset("nav header footer aside form script style noscript template head title iframe object svg math canvas "
                     "audio video button select textarea dialog menu".split())

#: Words in the class, id or role of elements that are not part of the article.
SIDE_WORDS = frozenset("ad ads advert advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
                       "notice notification alert popup modal overlay newsletter subscribe signup paywall comment comments "
                       "disqus replies respond menu nav navbar navigation breadcrumb breadcrumbs sidebar footer header masthead "
                       "share sharing social related recommended widget toolbar pagination complementary contentinfo".split())

COMMENTS = frozenset("comment comments disqus replies respond".split())

PARAGRAPHS = frozenset("p pre blockquote".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SENTENCE_ENDS = (".", "!", "?", "…", ":", "。", "！", "？", "।", "؟", '."', ".”", "!”", "?”", ".)")

#: Elements that begin a new block of text.
BLOCKS = frozenset("html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
                   "blockquote pre figure figcaption address details summary hr fieldset center".split())

EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: What an opening tag ends without a closing tag: the elements, and those beyond which it does not look.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}

_SIDE = re.compile(r"[^a-z]+")


class Element:
    __slots__ = ("tag", "parent", "children", "left_out", "side", "points", "length", "linked", "commas")

    def __init__(self, tag: str, parent: Element | None, left_out: bool, side: frozenset[str] = frozenset()):
        self.tag, self.parent, self.left_out, self.side = tag, parent, left_out, side
        self.children: list[Element | str] = []
        self.points = 0.0
        self.length = self.linked = self.commas = 0


class Tree(HTMLParser):
    """The elements of a page; tags that are missing or in the wrong order are put right as browsers do."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None, False)
        self.open: Counter[str] = Counter()
        self.elements = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._end({"p"}, {"td", "th", "table", "button", "object"})
        if tag in ENDS:
            self._end(*ENDS[tag])
        names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role")).lower()
        side = SIDE_WORDS.intersection(_SIDE.split(names)) if names else frozenset()
        hidden = any(name == "hidden" for name, _ in attrs)
        element = Element(tag, self.at, self.at.left_out or tag in LEFT_OUT or hidden, side)
        self.at.children.append(element)
        self.elements.append(element)
        if tag not in EMPTY:
            self.at = element
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, {"td", "th"} - {tag} if tag not in BLOCKS else set())

    def handle_data(self, data: str) -> None:
        if not self.at.left_out:
            self.at.children.append(data)

    def _end(self, tags: set[str], beyond: set[str]) -> None:
        """Close the innermost open element of these tags, unless one of ``beyond`` comes first."""
        if not any(self.open[tag] for tag in tags):
            return
        element = self.at
        closed = [element.tag]
        while element.tag not in tags:
            if element.tag in beyond:
                return
            element = element.parent
            closed.append(element.tag)
        self.at = element.parent
        self.open.subtract(closed)

    def parse_html_declaration(self, i: int) -> int:
        """Sections such as ``<![if IE]>`` are comments up to the next ``>``."""
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def parse_comment(self, i: int, report: bool = True) -> int:
        """A comment that nothing ends goes on to the end of the page."""
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end


def leave_out_side_parts(tree: Tree) -> None:
    """Empty the elements named as side parts, but not those around the article, such as ``<div class="has-sidebar">``.

    The article is the longest article element that is not a side part by its own name, or else the main element.
    """
    if not any(element.side for element in tree.elements):
        return
    text: dict[Element, int] = dict.fromkeys(tree.elements, 0)
    for element in reversed(tree.elements):
        if element.tag == "a" or element.left_out:
            text[element] = 0
            continue
        text[element] += sum(len(word) for child in element.children if isinstance(child, str) for word in child.split())
        if element.parent is not None:
            text[element.parent] += text[element]
    articles = [e for e in tree.elements if e.tag == "article" and not e.side and text[e]]
    marked = articles or [e for e in tree.elements if e.tag == "main" and text[e]]
    around = set()
    holder = max(marked, key=text.__getitem__, default=None)
    while holder is not None:
        around.add(holder)
        holder = holder.parent
    for element in tree.elements:
        if element.parent is not None and element.parent.left_out:
            element.left_out = True
        elif element.side and element.tag not in ("article", "main") and element not in around:
            share = NEARLY_ALL_TEXT if articles or not COMMENTS.isdisjoint(element.side) else MOST_TEXT
            element.left_out = element.left_out or text[element] <= share * text[tree.root]
        if element.left_out:
            element.children = []


def score(tree: Tree) -> None:
    """Give each element its length, its length in links, and the points that paragraphs below pass to it."""
    for element in reversed(tree.elements):
        own = " ".join(child for child in element.children if isinstance(child, str)).split()
        length = sum(map(len, own))
        element.length += length
        element.commas += sum(word.count(",") for word in own)
        if element.tag == "a":
            element.linked = element.length
        holder = element.parent
        if element.tag in BLOCKS:
            if length or element.commas:
                points = 1 + element.commas + min(element.length / 100, 3)
                while holder is not None and points > LEAST_POINTS:
                    holder.points += points
                    holder, points = holder.parent, points / 2
        elif holder is not None:
            holder.commas += element.commas
        if element.parent is not None:
            element.parent.length += element.length
            element.parent.linked += element.linked


def worth(element: Element) -> float:
    return element.points * (1 - element.linked / max(element.length, 1))


def article(tree: Tree) -> list[Element]:
    """The elements that hold the article, in page order; all of the page if no paragraph stands out."""
    leave_out_side_parts(tree)
    score(tree)
    best = max(tree.elements, key=worth)
    holder: Element | None = best
    while holder is not None and holder.tag != "article":
        holder = holder.parent
    best = holder or best
    if best.parent is None:
        return [best]
    beside = [child for child in best.parent.children if isinstance(child, Element)]
    kept: list[Element] = []
    for e in reversed(beside):
        scores_well = worth(e) >= SIBLING_POINTS * worth(best) and e.linked < SIBLING_LINKS * e.length
        if e is best or scores_well or holder is None and (is_paragraph(e) or kept and is_heading(e)):
            kept.append(e)
    return kept[::-1]


def is_paragraph(element: Element) -> bool:
    """Whether an element beside the article is running text by its own length and links."""
    if element.tag not in PARAGRAPHS or element.linked >= SIBLING_LINKS * element.length:
        return False
    return element.length >= PARAGRAPH_LENGTH or not element.linked and "".join(blocks([element])).endswith(SENTENCE_ENDS)


def is_heading(element: Element) -> bool:
    return element.tag in HEADINGS and element.linked < SIBLING_LINKS * element.length


def blocks(elements: list[Element]) -> Iterator[str]:
    """The text of each block, with single spaces."""
    words: list[str] = []
    todo: list[Element | str | None] = elements[::-1]
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            words.append(node)
            continue
        if node is None or node.tag in BLOCKS:
            if text := " ".join("".join(words).split()):
                yield text
            words = []
        if node is None or node.left_out:
            continue
        if node.tag == "br":
            words.append(" ")
        if node.tag in BLOCKS:
            todo.append(None)
        todo.extend(reversed(node.children))
    if text := " ".join("".join(words).split()):
        yield text


def main_text(html: str | None) -> str:
    """The article of a page, one block a line; a null page or one without text gives an empty string."""
    return "\n".join(blocks(article(Tree(html)))) if html else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` of every page. Repeated rows stay."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return pages.select("page_id", "url", extracted("html").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page and its length in characters."""
    found = extract_main_text(read_columns(spark, tables_dir, "pages", "page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
