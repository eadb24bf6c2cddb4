"""Main text of web pages by tree scoring.

Every paragraph passes points for its length and commas to the elements around it, fewer the
further out, less the share of its text that is links. The element with the most points holds the
article or its longest section, and stays whole. Of what lies beside it or further out, text such as titles
stays, and so do parts that look like the article's other sections or have a fifth of its points.

Names of elements only raise a doubt: one that is named like a sidebar goes, unless it has most of the
page's points, as a wrapper named ``no-sidebar`` does.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
             "strike strong sub sup time tt u var".split())
#: Elements without article text, whatever they hold.
APART = set("head title script style noscript template svg math iframe object canvas audio video nav header footer aside "
            "button select textarea input dialog menu".split())
#: Words in class, id or role that name other parts of a page.
OTHER_PARTS = frozenset((
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disclaimer disqus footer header legal login masthead menu modal nav navbar "
    "navigation newsletter notice notices pagination popular popup promo promotion recommended related replies search share "
    "sharing sidebar signup social sponsor sponsored subscribe teaser teasers toolbar topbar trending widget").split())
COMMENTS = frozenset("comment comments disqus replies".split())
WORDS = re.compile("[a-z]+")
#: Elements that are text rather than parts of a page.
TEXT = set("address blockquote details dl figure h1 h2 h3 h4 h5 h6 ol p pre table ul".split())
#: An open element of the first kind ends where one of the second begins.
ENDS = {"p": set("address article blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
                 "pre section table ul aside".split()),
        "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
        "option": {"option"}, "head": {"body"}}
#: A comment as browsers read it; one that does not end takes the rest of the page.
COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>|.*)", re.S)


@dataclass(eq=False)
class Element:
    tag: str
    parent: Element | None
    #: Whether it is another part of the page; whether its name resembles one; whether it is named for readers' comments.
    apart: bool = False
    doubtful: bool = False
    comments: bool = False
    classes: frozenset[str] = frozenset()
    #: Points, characters, linked characters and titles of all text in it.
    inside: float = 0.0
    letters: int = 0
    linked: int = 0
    titles: int = 0
    #: Points passed on by the paragraphs in it, and those of its own text.
    points: float = 0.0
    own: float = 0.0
    #: Whether its text stays, and whether it is in the best container.
    kept: bool = False
    best: bool = False


@dataclass(frozen=True)
class Block:
    element: Element
    text: str
    linked: int

    @property
    def points(self) -> float:
        return (1 + min(len(self.text) / 100, 3) + self.text.count(",")) * (1 - self.linked / len(self.text))


def _named(tag: str, attrs: list[tuple[str, str | None]]) -> tuple[bool, bool, bool]:
    """Whether a name of the element is a word for another part of the page, has such a word in it, or one for comments."""
    if tag in ("html", "body", "main", "article"):
        return False, False, False
    names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower().split()
    words = {word for name in names for word in WORDS.findall(name)}
    return not OTHER_PARTS.isdisjoint(names), tag == "form" or not OTHER_PARTS.isdisjoint(words), not COMMENTS.isdisjoint(words)


class _Tree(HTMLParser):
    """Builds the tree and, in page order, the blocks of text with the element that each lies in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", None)]
        self.elements = [self.open[0]]
        self.tags: Counter[str] = Counter()
        self.links = 0
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.link_text = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(self.open[-1], text, min(self.link_text, len(text))))
        self.text, self.link_text = [], 0

    def parse_comment(self, i, report=1):
        """The end of the comment at ``i``; titles and text fields hold none, only its characters."""
        return i + 4 if self.open[-1].tag in ("title", "textarea") else COMMENT.match(self.rawdata, i).end()

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            self.links += tag == "a"
            return
        if tag == "br" or tag in VOID:
            self.text.append(" ")
            return
        self.end_block()
        while tag in ENDS.get(self.open[-1].tag, ()):
            self.tags[self.open.pop().tag] -= 1
        hidden = any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        apart, doubtful, comments = _named(tag, attrs)
        classes = frozenset(" ".join(v for k, v in attrs if k == "class" and v).split())
        parent = self.open[-1]
        self.open.append(Element(tag, parent, parent.apart or hidden or tag in APART or apart, doubtful, comments, classes))
        self.elements.append(self.open[-1])
        self.tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.end_block()
        if self.tags[tag]:
            while self.open[-1].tag != tag:
                self.tags[self.open.pop().tag] -= 1
            self.open.pop()
            self.tags[tag] -= 1
            self.links = 0

    def handle_data(self, data):
        if not self.open[-1].apart:
            self.text.append(data)
            self.link_text += len(data) if self.links else 0


def _measure(elements: list[Element], blocks: list[Block]) -> None:
    """Sum up what is in each element; children come after their parents in ``elements``."""
    for e in elements:
        e.inside = e.points = e.own = 0.0
        e.letters = e.linked = e.titles = 0
    for block in blocks:
        e = block.element
        e.own += block.points
        e.letters += len(block.text)
        e.linked += block.linked
        e.titles += e.tag == "h1"
    for e in reversed(elements):
        e.inside += e.own
        around = e.parent or e
        around.points += e.own
        if e.parent is not None:
            around.points += e.points / 2
            around.inside += e.inside
            around.letters += e.letters
            around.linked += e.linked
            around.titles += e.titles


def _set_apart(elements: list[Element]) -> None:
    """Decide about elements whose names resemble another part: one with most of the page's points holds the article.

    Comments can outweigh a short article, so they also need the page's title.
    """
    page = elements[0]
    for e in elements[1:]:
        article = 2 * e.inside > page.inside and (not e.comments or e.titles > 0 or page.titles == 0)
        e.apart = e.apart or e.parent.apart or e.doubtful and not article


def _score(e: Element) -> float:
    return e.points * (1 - e.linked / e.letters) * (2 if e.tag in ("article", "main") else 1) if e.letters else 0.0


def _belongs(e: Element, beside: Element, best: Element) -> bool:
    """Whether ``e``, next to ``beside`` which holds the article, is a piece of it: text, a section like it, or a weighty one."""
    alike = e.tag in TEXT or not e.classes or bool(e.classes & beside.classes)
    return 2 * e.linked <= e.letters and (alike or 5 * e.inside >= best.inside)


def _keep_article(elements: list[Element]) -> None:
    """Mark the best container with all it holds, and what belongs to it around it, up to the main element."""
    best = top = max(elements, key=_score)
    holders: dict[Element | None, Element] = {}
    while top.parent is not None and top.tag != "main":
        holders[top.parent] = top
        top = top.parent
    for e in elements:
        holder = holders.get(e.parent)
        e.best = e is best or e.parent is not None and e.parent.best
        if e is top or e is holder:
            e.kept = True
        elif e.parent is not None:
            e.kept = e.parent.kept if holder is None else _belongs(e, holder, best)


def without_open_tag(rest: str) -> str:
    """``rest``, the unread end of a page, without the tag in which a page that was cut off may end."""
    tag = rest.rfind("<")
    return rest[:tag] if tag >= 0 and ">" not in rest[tag:] and re.match(r"<[a-zA-Z/!?]", rest[tag:]) else rest


def main_text(html: str | None) -> str:
    """The article of a page, one line per block; empty if there is none."""
    tree = _Tree()
    tree.feed(html or "")
    tree.rawdata = without_open_tag(tree.rawdata)
    tree.close()
    tree.end_block()
    _measure(tree.elements, tree.blocks)
    _set_apart(tree.elements)
    blocks = [b for b in tree.blocks if not b.element.apart]
    if not blocks:
        return ""
    _measure(tree.elements, blocks)
    _keep_article(tree.elements)
    return "\n".join(b.text for b in blocks if b.element.best or b.element.kept and 2 * b.linked <= len(b.text))


def extract(html: Column | str) -> Column:
    """Main text of ``html``, whole and with character references decoded; null gives an empty text.

    White space inside a block becomes one space, and blocks are joined by line breaks. Pages that
    are cut off or do not close their elements are read as browsers do.
    """
    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return text(html)
