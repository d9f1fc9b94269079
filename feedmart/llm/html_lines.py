"""Extract text lines from an HTML page, independent of the line breaks in its source.

Each block element produces one line. Boilerplate and link lists become a blank line, and layout
box boundaries are padded with blank lines, much like stripping tags from one-tag-per-line HTML.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Every alternative can also terminate at end of input, so malformed markup parses in linear time.
MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>])
        (?:[^>]*/>|.*?(?:</(?P=raw)\s*>|\Z))
    |<(?P<closing>/?)(?P<name>[a-z][^\s/>]*)
        (?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
    |<[!?][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
FORM_TAG_PATTERN = re.compile(r"</?form[\s>]|\Z", re.IGNORECASE)
ARTICLE_TAG_PATTERN = re.compile(r"<(?:article|h1)[\s>]", re.IGNORECASE)

# HTML tags grouped by role.
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
LAYOUT_TAGS = set("article body center div main td".split())
BLOCK_TAGS = LAYOUT_TAGS | set(
    """address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hr li menu nav ol p pre section summary table th tr ul""".split()
)
BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"blockquote", "p"}
CONTAINER_TAGS = (LAYOUT_TAGS | {"section"}) - {"body"}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_NAMES = set(
    """ad adbox ads adsense adslot advert advertisement advertising adverts alert aside banner
    breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie
    cookies copyright dialog disclaimer discussion disqus foot footer gdpr header login masthead
    menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo rail
    recommended related replies reply respond share sharing side sidebar signup social sponsor
    sponsored subscribe toolbar topbar trending widget""".split()
)
# Names such as "has-sidebar" and "tag-cookies" describe content and do not indicate boilerplate.
MODIFIER_WORDS = {"category", "has", "no", "tag", "with", "without"}

# How strongly the markup identifies text as main content, from weakest to strongest.
UNMARKED, IN_MAIN, IN_ARTICLE = range(3)
MAX_LINK_DENSITY = 0.6


class Line(NamedTuple):
    """A block's text, its content marking, and the CSS class of its enclosing layout box.

    ``depth`` counts its ancestor containers, and ``shared`` those shared with the previous text.
    """

    text: str = ""
    marking: int = UNMARKED
    box: str = ""
    is_headline: bool = False
    is_heading: bool = False
    is_prose: bool = False
    depth: int = 0
    shared: int = 0


class _Element(NamedTuple):
    name: str = ""
    hidden: bool = False
    linked: bool = False
    prose: bool = False
    is_box: bool = False
    marking: int = UNMARKED
    box: str = ""
    depth: int = 0
    first_line: int = 0
    texts_before: int = 0


def parse_page_lines(page: str, gap: int) -> list[Line]:
    """Parse a page into lines, inserting ``gap`` blank lines at each layout box boundary."""
    parser, position = _HtmlLineParser(), 0
    for tag in MARKUP_PATTERN.finditer(page):
        parser.add_text(page[position : tag.start()])
        position = tag.end()
        if tag["closing"]:
            parser.close(tag["name"].lower())
        elif tag["name"] and not _wraps_page(tag):
            parser.open(tag["name"].lower(), tag["attributes"])
    parser.add_text(page[position:])
    return parser.finish(gap)


def _wraps_page(tag: re.Match) -> bool:
    """Check for a form wrapping most of the page and its article, as some web frameworks emit."""
    if tag["name"].lower() != "form":
        return False
    page, start = tag.string, tag.end()
    end = FORM_TAG_PATTERN.search(page, start).start()
    return 2 * (end - start) > len(page) and bool(
        ARTICLE_TAG_PATTERN.search(page, start, end)
    )


class _HtmlLineParser:
    """Tracks the stack of open elements, tolerating missing and unmatched end tags."""

    def __init__(self):
        self._stack, self._open = [_Element()], Counter()
        self._lines = []
        self._borders = set()
        self._texts = 0
        self._pieces = []
        self._linked = 0
        self._shared = 0

    def add_text(self, source: str) -> None:
        if source and not self._stack[-1].hidden:
            self._pieces.append(_unescape(source))
            if self._stack[-1].linked:
                self._linked += len(self._pieces[-1].strip())

    def open(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self.close("p")
        if name == self._stack[-1].name and name in ("a", "dd", "dt", "li", "td", "th"):
            self.close(name)
        if name == "br":
            self.add_text(" ")
        if (
            name not in VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self._stack.append(self._element(name, attributes))
            self._open[name] += 1

    def close(self, name: str) -> None:
        if name in BLOCK_TAGS:
            self._end_line()
        while self._open[name] and self._pop() != name:
            pass

    def finish(self, gap: int) -> list[Line]:
        self._end_line()
        while len(self._stack) > 1:
            self._pop()
        padded_lines = []
        for index, line in enumerate(self._lines):
            padded_lines += [Line()] * gap * (index in self._borders) + [line]
        return padded_lines

    def _element(self, name: str, attributes: str) -> _Element:
        parent = self._stack[-1]
        attrs = {
            key.lower(): "".join(value)
            for key, *value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        is_main = name == "main" or attrs.get("role") == "main"
        marking = IN_ARTICLE if name == "article" else IN_MAIN if is_main else UNMARKED
        # A section with attributes is treated as layout; a bare one only subdivides the text.
        is_box = name in LAYOUT_TAGS or (name == "section" and bool(attrs))
        return _Element(
            name=name,
            hidden=not is_main
            and (parent.hidden or _is_boilerplate(name, attrs, parent.marking)),
            linked=parent.linked or (name == "a" and "href" in attrs),
            prose=name in PROSE_TAGS if name in BLOCK_TAGS else parent.prose,
            marking=max(marking, parent.marking),
            is_box=is_box,
            box=attrs.get("class", "") if is_box else parent.box,
            depth=parent.depth + (name in CONTAINER_TAGS),
            first_line=len(self._lines),
            texts_before=self._texts,
        )

    def _pop(self) -> str:
        if self._stack[-1].name in BLOCK_TAGS:
            self._end_line()
        element = self._stack.pop()
        self._open[element.name] -= 1
        self._shared = min(self._shared, self._stack[-1].depth)
        parent_marking = self._stack[-1].marking
        if element.hidden and element.name in BLOCK_TAGS:
            self._leave_empty_line()
        elif element.is_box and (
            parent_marking != IN_ARTICLE or element.name == "article"
        ):
            # A layout box that wraps a single block is effectively just a paragraph.
            if (
                element.marking > parent_marking
                or self._texts - element.texts_before > 1
            ):
                self._borders.update((element.first_line, len(self._lines)))
        return element.name

    def _end_line(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        element = self._stack[-1]
        is_content = element.prose and element.marking == IN_ARTICLE
        if self._linked > MAX_LINK_DENSITY * len(text) and not is_content:
            self._leave_empty_line()
        elif text:
            line = Line(
                text,
                element.marking,
                element.box,
                is_headline=self._open["h1"] > 0,
                is_heading=any(map(self._open.get, HEADING_TAGS)),
                is_prose=element.prose,
                depth=element.depth,
                shared=self._shared,
            )
            self._lines.append(line)
            self._texts, self._shared = self._texts + 1, element.depth
        self._pieces, self._linked = [], 0

    def _leave_empty_line(self) -> None:
        if self._lines and self._lines[-1].text:
            self._lines.append(Line())


def _is_boilerplate(name: str, attributes: dict[str, str], marking: int) -> bool:
    # Keep headers inside the content: they hold the headline rather than the site name.
    allowed = {"header"} if marking != UNMARKED else set()
    if name in BOILERPLATE_TAGS and name not in allowed:
        return True
    if not attributes or name in ("html", "body"):
        return False
    if "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    ):
        return True
    for label in " ".join(
        attributes.get(key, "") for key in ("class", "id", "role")
    ).split():
        parts = [part.lower() for part in NAME_PART_PATTERN.findall(label)]
        if parts and MODIFIER_WORDS.isdisjoint(parts):
            if ({parts[0], parts[-1]} - allowed) & BOILERPLATE_NAMES:
                return True
    return False


def _unescape(source: str) -> str:
    if "&" not in source:
        return source
    # Truncate numeric character references, as Python rejects integers with thousands of digits.
    # Eight digits are already outside the Unicode range.
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", source))
