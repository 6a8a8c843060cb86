"""Extract one line of text per HTML block, skipping elements marked as boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple


def _parse_names(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML elements grouped by their role in text extraction.
VOID_TAGS = _parse_names(
    "area base br col embed hr img input link meta param source track wbr"
)
INLINE_TAGS = _parse_names(
    """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s
    samp script small span strike strong style sub sup time tt u var wbr"""
)
PROSE_TAGS = _parse_names(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th"
)
NON_TEXT_TAGS = _parse_names(
    "audio canvas iframe noscript object script style svg template title video"
)
BOILERPLATE_TAGS = _parse_names(
    "aside button dialog footer form menu nav select textarea"
)
PARAGRAPH_CONTENT_TAGS = (
    INLINE_TAGS | NON_TEXT_TAGS | _parse_names("button select textarea")
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": _parse_names("li"),
    "dd": _parse_names("dd dt"),
    "dt": _parse_names("dd dt"),
    "td": _parse_names("td th"),
    "th": _parse_names("td th"),
    "tr": _parse_names("td th tr"),
}

# ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_ROLES = _parse_names(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search"
)
BOILERPLATE_KEYWORDS = _parse_names(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related
    share sidebar social sponsor sponsored subscribe"""
)
# These words prevent false positives: a "has-sidebar" element is not itself a sidebar.
MODIFIER_KEYWORDS = _parse_names("category has layout no tag with without")

# As in a browser, unterminated markup extends to the end of the page. The standard library's
# parser instead retries at every subsequent bracket, which takes hours on some malformed pages.
MARKUP_PATTERN = re.compile(
    r"""<!-- .*? (?: --> | \Z )
    | <(?P<code> script | style ) (?=[\s/>]) .*? (?: </(?P=code) [^>]*+ >? | \Z )
    | <(?P<end> /? ) (?P<tag> [a-z][^\s/>]*+ )
        (?P<attributes> (?: [^>=]++ | =\s*+ (?: "[^"]*+" | '[^']*+' )? )*+ ) >?
    | <[!?/] [^>]*+ >?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")


class Line(NamedTuple):
    """The text of one HTML block."""

    text: str
    is_prose: bool  # true for paragraphs, headings, list items, etc.
    claim: int  # content priority: 2 in an article, 1 elsewhere in the main element, otherwise 0


class _Element(NamedTuple):
    tag: str
    block: str = ""  # tag of the innermost non-inline element
    is_unseen: bool = False
    is_furniture: bool = False
    is_prose: bool = False
    claim: int = 0

    def child(self, tag: str, attributes: dict[str, str]) -> _Element:
        role = attributes.get("role")
        is_main = "main" in (tag, role)
        is_article = (
            "article" in (tag, role) or attributes.get("itemprop") == "articleBody"
        )
        is_boilerplate = (
            tag in BOILERPLATE_TAGS
            or (tag == "header" and not self.claim)
            or role in BOILERPLATE_ROLES
            or (tag not in ("html", "body") and _has_boilerplate_name(attributes))
        )
        return _Element(
            tag,
            self.block if tag in INLINE_TAGS else tag,
            self.is_unseen or tag in NON_TEXT_TAGS or _is_hidden(attributes),
            (self.is_furniture or is_boilerplate) and not is_main,
            self.is_prose or tag in PROSE_TAGS,
            max(self.claim, 2 * is_article, is_main),
        )


def extract_lines(html: str) -> list[Line]:
    """Return candidate main-text lines, limited to the article if the page has a non-empty one.

    Character references are decoded and whitespace is collapsed. Common cases of malformed markup
    are handled as in a browser: unclosed elements end with their parent.
    """
    parser, offset = _LineParser(), 0
    for markup in MARKUP_PATTERN.finditer(html):
        parser.add_text(html[offset : markup.start()])
        offset = markup.end()
        if markup["end"]:
            parser.end_element(markup["tag"].lower())
        elif markup["tag"]:
            parser.start_element(markup["tag"].lower(), markup["attributes"])
    parser.add_text(html[offset:])
    parser.end_line()
    max_priority = max((line.claim for line in parser.lines), default=0)
    return [line for line in parser.lines if line.claim == max_priority]


def _has_boilerplate_name(attributes: dict[str, str]) -> bool:
    for (
        name
    ) in f"{attributes.get('class', '')} {attributes.get('id', '')}".lower().split():
        words = re.findall("[a-z]+", name)
        if MODIFIER_KEYWORDS.isdisjoint(words) and not BOILERPLATE_KEYWORDS.isdisjoint(
            words
        ):
            return True
    return False


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return "hidden" in attributes or "display:none" in style


class _LineParser:
    """Tracks open elements and collects the text between block boundaries."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [_Element("")]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._line_element = self._open[0]

    def start_element(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS:
            self._break_line()
        if tag in VOID_TAGS or attributes.endswith("/"):
            return
        if tag not in PARAGRAPH_CONTENT_TAGS:
            while (
                block := self._open[-1].block
            ) == "p" or block in IMPLIED_END_TAGS.get(tag, ()):
                self._close(block)
        parsed_attributes = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(attributes)
        }
        self._open.append(self._open[-1].child(tag, parsed_attributes))
        self._open_tags[tag] += 1

    def end_element(self, tag: str) -> None:
        self._close(tag)
        if tag not in INLINE_TAGS:
            self._break_line()

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if text and not (element.is_unseen or element.is_furniture):
            # Python rejects ints with thousands of digits; browsers show a replacement character.
            self._pieces.append(unescape(re.sub("&#[0-9]{100,}", "&#65533", text)))
            self._line_element = element

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, self._line_element.is_prose, self._line_element.claim)
            )
        self._pieces.clear()

    def _break_line(self) -> None:
        if self._pieces and not self._open[-1].is_unseen:
            self.end_line()

    def _close(self, tag: str) -> None:
        closed_tag = None if self._open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
