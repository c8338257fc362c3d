"""Main text of web pages by scoring the tree of their elements.

Every block of text gives points to the elements around it: one for being
there, one per comma and one per 100 characters up to three. The parent gets
all of them, the grandparent half. An element's score is discounted by the
share of its text that lies in links. The best element and those siblings that
score or read like it are the main text.

Scripts, menus, form controls and the like never hold it and are left out
before. Forms, and elements whose class, id or role names a side part (an
advert, a cookie notice, comments by readers), only lower the points of their
text. They are dropped where they stand inside the best element, unless they
hold most of its text, and kept where they stand around it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame

from .words import per_text, utf8

#: Elements without any text of the article.
_LEFT_OUT = frozenset(
    "script style noscript template svg math iframe object canvas head title nav footer aside button select "
    "textarea dialog menu".split()
)
#: Names (class, id or role) of side parts; a name counts only as a whole.
_SIDE_NAMES = re.compile(
    r"(?:(?:site|page|main|top|left|right|global)[-_]?)?(?:header|footer|nav|navbar|navigation|menu|sidebar|side-bar|toolbar)|"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|newsletter|subscribe|share|social|"
    r"comments?|disqus|replies|respond|login|signup|search)(?:[-_](?:box|bar|banner|list|area|section|form|links|notice|thread|\d+))*|"
    r"breadcrumbs?|masthead|related|recommended|pagination|pager|complementary|contentinfo"
)
_BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr "
    "html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe".split())
#: Open elements that an opening tag closes, and the elements beyond which it doesn't look.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPE = frozenset("ul ol dl table div section article body".split())

# A quote begins a value only right after "=", as in browsers.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:!|\?)[^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)(?:>|\Z)", re.S
)
_ATTRIBUTE = re.compile(r"(?:^|[\s\"'])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")


# Share of its points that text in a side part gives.
SIDE_POINTS = 0.2


class _Element:
    """``out``: without text of the article; ``side``: a side part; ``aside``:
    in one; ``block``: the nearest element around that holds a block of text."""

    __slots__ = ("name", "parent", "out", "side", "aside", "block", "in_article", "score", "chars", "link_chars", "kept")

    def __init__(self, name: str, parent: _Element | None, out: bool = False, side: bool = False) -> None:
        self.name, self.parent, self.out, self.side = name, parent, out, side
        self.aside = side or parent is not None and parent.aside
        self.block = self if parent is None or name in _BLOCKS else parent.block
        self.in_article = name in ("article", "main") or parent is not None and parent.in_article
        self.score = 0.0
        self.chars = self.link_chars = 0
        self.kept = False

    def value(self) -> float:
        return self.score * (1 - self.link_chars / self.chars) if self.chars else 0.0


def _opened(name: str, attributes: str, parent: _Element) -> _Element:
    out = parent.out or name in _LEFT_OUT or name == "header" and not parent.in_article
    named = attributes and name not in ("html", "body", "article", "main") and any(
        _SIDE_NAMES.fullmatch(word) for found in _ATTRIBUTE.findall(attributes) for word in " ".join(found).lower().split()
    )
    return _Element(name, parent, out, name == "form" or bool(named))


def text_blocks(page: str) -> tuple[list[_Element], list[tuple[_Element, str, int]]]:
    """All elements, parents first, and ``(element, text, characters in links)``
    of every block in page order."""
    root = at = _Element("", None)
    elements, open_names = [root], Counter()
    blocks: list[tuple[_Element, str, int]] = []
    parts: list[str] = []
    linked, links, position = 0, 0, 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw and not at.out:
            parts.append(raw)
            linked += len(raw) if links else 0

    def finish() -> None:
        nonlocal linked
        if parts:
            text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
            if text:
                blocks.append((at.block, text, min(linked, len(text))))
            parts.clear()
        linked = 0

    def close(names: set[str] | frozenset[str], scope: frozenset[str]) -> None:
        nonlocal at
        if not any(open_names[name] for name in names):
            return
        node = at
        while node.parent is not None and node.name not in names:
            if node.name in scope:
                return
            node = node.parent
        while node.parent is not None and at is not node.parent:
            open_names[at.name] -= 1
            at = at.parent

    while tag := _TAG.search(page, position):
        add(page[position : tag.start()])
        position = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name in _BLOCKS:
            finish()
        elif name == "br":
            add(" ")
        if name == "a":
            links = 0 if tag[1] else 1
        if tag[1]:
            close({name}, frozenset() if name in _BLOCKS else _BLOCKS)
        elif name not in _VOID:
            if name in _BLOCKS:
                close({"p"}, _SCOPE)
                if name in _CLOSES:
                    close(_CLOSES[name], _SCOPE - {name})
            at = _opened(name, tag[3], at)
            elements.append(at)
            open_names[name] += 1
            if name in _RAW:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, position)
                position = end.end() if end else len(page)
                open_names[name] -= 1
                at = at.parent or root
    add(page[position:])
    finish()
    return elements, blocks


def _points(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def main_text(page: str) -> str:
    """The blocks of the best element and its like siblings, one per line."""
    elements, blocks = text_blocks(page)
    if not blocks:
        return ""
    for holder, text, linked in blocks:
        # A paragraph's points go to what contains it; other blocks may be the container themselves.
        contains = holder.parent is None or holder.name in ("div", "section", "article", "main", "body", "td", "form")
        first = holder if contains else holder.parent
        points = _points(text) * (SIDE_POINTS if holder.aside else 1)
        first.score += points
        if first.parent is not None:
            first.parent.score += points / 2
        holder.chars += len(text)
        holder.link_chars += linked
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
    scored = [e for e in elements if e.score]
    best = max([e for e in scored if e.name in ("article", "main")] or scored, key=_Element.value)
    best.kept = True
    for element in elements[1:]:
        if element is not best and element.parent is best.parent:
            element.kept = _like(element, best)
        elif element is not best and element.parent.kept:
            element.kept = not element.side or 2 * element.chars > best.chars
    return "\n".join(text for holder, text, _ in blocks if holder.kept)


def _like(sibling: _Element, best: _Element) -> bool:
    """Whether a sibling of ``best`` scores a fifth of it or more, or is a
    plain paragraph beside it."""
    if sibling.side or best.name in ("article", "main") and sibling.name != best.name:
        return False
    few_links = sibling.link_chars <= 0.25 * sibling.chars
    return few_links and (sibling.value() >= 0.2 * best.value() or sibling.name == "p" and sibling.chars >= 80)


def _extract() -> Callable[[bytes], tuple[str, int]]:
    def one(page: bytes) -> tuple[str, int]:
        text = main_text(page.decode("utf-8", "replace"))
        return text, len(text)

    return one


def extract_pages(pages: DataFrame) -> DataFrame:
    """A row per page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    White space inside a block becomes one space. Null and empty pages, and
    pages of nothing but menus, have an empty text. Repeated pages are
    extracted each; other columns are ignored.
    """
    extracted = per_text(_extract, "text string, n_chars bigint")
    return pages.select("page_id", "url", extracted(utf8("html")).alias("main")).select("page_id", "url", "main.*")
