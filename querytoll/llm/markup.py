"""Convert HTML to lines of text, removing markup and boilerplate."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# Tags grouped by their effect on the text: void (no content), line-level, or containers of lines.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_LINE_TAGS = frozenset(
    "address blockquote br caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary "
    "td th tr ul".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header main menu nav section table".split()
)
# Tags treated as layout columns rather than running text when they contain multiple lines.
_COLUMN_TAGS = frozenset(["div", "td"])
_CLOSED_BY_SIBLING = frozenset("dd dt li option td th tr".split())

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav select svg template video".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Class names such as has-sidebar or tag-cookies describe the page, not the element.
_PAGE_MODIFIER = re.compile(r"(?:^|[-_])(?:has|no|with|without|tag|category)[-_]")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LETTER = re.compile(r"\w")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Context bit flags for the enclosing elements. The last two are ordered by how specifically they mark main content.
_LINK, _FORM, _FURNITURE, _MAIN, _ARTICLE = (1 << bit for bit in range(5))
_MENU_LINES = 3


class Line(NamedTuple):
    """A block of `text` with its non-link length (`weight`), main-content flag (`marked`) and link-only flag."""

    text: str = ""
    weight: int = 0
    marked: int = 0
    is_link: bool = False


def strip_markup(markup: str, gap: int) -> list[Line]:
    """Return one unescaped, whitespace-normalized line per text block, and an empty line per container boundary.

    Scripts, styles, forms, elements marked as boilerplate, and runs of link-only lines are removed.
    If the page marks text as article or main content, all other lines are blanked, and containers inside that section
    add no empty lines. The section, and each layout column outside one, is delimited by `gap` empty lines.
    """
    page, position = _PageState(), 0
    for match in _MARKUP.finditer(markup):
        if match.start() > position:
            page.add_text(markup[position : match.start()])
        position = match.end()
        if match["closing"]:
            page.close(match["tag"].lower())
        elif match["tag"]:
            page.open(match["tag"].lower(), match["attributes"])
    page.add_text(markup[position:])

    runs = (
        (is_link, list(run))
        for is_link, run in groupby(page.finish(gap), lambda line: line.is_link)
    )
    lines = [
        line
        for is_link, run in runs
        if not is_link or len(run) < _MENU_LINES
        for line in run
    ]
    strongest_flag = max((line.marked for line in lines if not line.is_link), default=0)
    return [line if line.marked >= strongest_flag else Line() for line in lines]


def _child_context(parent_context: int, tag: str, attributes: str) -> int:
    """Return the context flags for an element's content, given those of its parent."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    if tag == "main" or attrs.get("role") == "main":
        return parent_context & _ARTICLE | _MAIN
    if tag in _BOILERPLATE_TAGS or (tag == "header" and not parent_context & _ARTICLE):
        return parent_context | _FURNITURE
    if (
        attrs
        and tag not in ("html", "body")
        and _has_boilerplate_name(attrs, by_id=tag not in _LINE_TAGS or tag[0] != "h")
    ):
        return parent_context | _FURNITURE
    if tag == "article" or attrs.get("itemprop") == "articleBody":
        return parent_context & ~_FORM | _ARTICLE
    return parent_context | (
        _FORM if tag == "form" else _LINK if tag == "a" and "href" in attrs else 0
    )


def _has_boilerplate_name(attrs: dict[str, str], by_id: bool) -> bool:
    """Return whether the element is hidden or has a boilerplate keyword in its class, role or id.

    Disable `by_id` for headings, whose id just repeats their text.
    """
    names = " ".join(
        [
            attrs.get("class", ""),
            attrs.get("role", ""),
            attrs.get("id", "") if by_id else "",
        ]
    ).split()
    parts = (
        part.lower()
        for name in names
        if not _PAGE_MODIFIER.search(name)
        for part in _NAME_PART.findall(name)
    )
    is_hidden = (
        "hidden" in attrs or _INVISIBLE.search(attrs.get("style", "")) is not None
    )
    return is_hidden or not _BOILERPLATE_NAMES.isdisjoint(parts)


class _Element(NamedTuple):
    """An open element, its parent context, and the counts of all lines and non-empty lines that precede it."""

    tag: str
    outer: int
    lines_before: int
    texts_before: int


class _PageState:
    """Parser state: the lines emitted so far, the indices at which to insert gaps, and the stack of open elements."""

    def __init__(self) -> None:
        self._lines: list[Line] = []
        self._texts = 0
        self._gaps: set[int] = set()
        self._open: list[_Element] = []
        self._times_open: Counter[str] = Counter()
        self._place = 0
        self._pieces: list[tuple[str, int]] = []

    def add_text(self, text: str) -> None:
        if not self._place & (_FURNITURE | _FORM):
            self._pieces.append((html.unescape(text), self._place))

    def open(self, tag: str, attributes: str) -> None:
        if (
            self._times_open["p"]
            and tag != "br"
            and (tag in _LINE_TAGS or tag in _CONTAINER_TAGS)
        ):
            self.close("p")
        if tag in _CLOSED_BY_SIBLING and self._open and self._open[-1].tag == tag:
            self.close(tag)
        parent_context = self._place
        has_content = tag not in _VOID_TAGS and not (
            attributes.endswith("/") and attributes[-2:-1] in " \"'"
        )
        if has_content:
            self._place = _child_context(parent_context, tag, attributes)
        self._pass_edge(tag, parent_context)
        if has_content:
            self._open.append(
                _Element(tag, parent_context, len(self._lines), self._texts)
            )
            self._times_open[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open `tag`, if any, along with any unclosed elements inside it."""
        remaining = max(self._times_open[tag] - 1, 0)
        while self._times_open[tag] > remaining:
            self._close_innermost()
        if tag in _LINE_TAGS or tag in _CONTAINER_TAGS:
            self._end_line()

    def finish(self, gap: int) -> Iterator[Line]:
        while self._open:
            self._close_innermost()
        self._end_line()
        for index, line in enumerate(self._lines):
            yield from [Line()] * gap if index in self._gaps else ()
            yield line

    def _close_innermost(self) -> None:
        element, context = self._open.pop(), self._place
        self._times_open[element.tag] -= 1
        self._place = element.outer
        self._pass_edge(element.tag, context)
        if (
            element.tag in _COLUMN_TAGS
            and self._texts - element.texts_before > 1
            and not context & (_MAIN | _ARTICLE)
        ):
            self._gaps |= {element.lines_before, len(self._lines)}

    def _pass_edge(self, tag: str, previous_context: int) -> None:
        if tag in _LINE_TAGS or tag in _CONTAINER_TAGS:
            self._end_line()
        if tag in _CONTAINER_TAGS and not previous_context & self._place & (
            _FURNITURE | _FORM
        ):
            if (previous_context ^ self._place) & (_MAIN | _ARTICLE):
                self._gaps.add(len(self._lines))
            elif not previous_context & (_MAIN | _ARTICLE):
                self._lines.append(Line())

    def _end_line(self) -> None:
        if self._pieces and (
            text := " ".join("".join(chunk for chunk, _ in self._pieces).split())
        ):
            link_chars = sum(
                len(" ".join(chunk.split()))
                for chunk, ctx in self._pieces
                if ctx & _LINK
            )
            context = max(ctx for _, ctx in self._pieces)
            is_link = link_chars > 0 and not any(
                _LETTER.search(chunk) for chunk, ctx in self._pieces if not ctx & _LINK
            )
            self._lines.append(
                Line(
                    text,
                    max(len(text) - link_chars, 1),
                    context & _ARTICLE or context & _MAIN,
                    is_link,
                )
            )
            self._texts += 1
        self._pieces = []
