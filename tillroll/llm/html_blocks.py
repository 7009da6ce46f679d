"""Parse a web page into text blocks, each annotated with its tag path."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

from tillroll.llm.html_layout import (
    HEADINGS,
    NON_CONTENT_TAGS,
    Element,
    TextFragments,
    get_content_passages,
)

# Elements grouped by their role in the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search
    section summary table tbody td tfoot th thead tr ul""".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style
    svg template textarea title video""".split()
)
_BOILERPLATE_TAGS = NON_CONTENT_TAGS | {"form"}
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "tr": {"tr", "tbody", "tfoot"},
}
# Words in class names and IDs that commonly indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    byline comment comments consent cookie cookies copyright disqus footer gdpr header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply share
    sharing sidebar signup social sponsor sponsored subscribe widget""".split()
)
# Names with these prefixes describe a state or topic, so they do not indicate boilerplate.
_QUALIFIERS = frozenset("category has is no tag with without".split())
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# A character reference far outside the Unicode range, which Python may fail to parse as an integer.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Block:
    """Text between two block-level tags, with whitespace collapsed."""

    text: str
    path: int
    link_chars: int
    in_main: bool
    # Path ID of the nearest enclosing article, or 0 if there is none.
    article: int
    tag: str

    @property
    def heading(self) -> bool:
        """Whether the block is a heading of any level."""
        return self.tag in HEADINGS

    @property
    def paragraph(self) -> bool:
        """Whether the block is a paragraph-like element rather than text directly in a container."""
        return self.heading or self.tag in ("p", "pre", "blockquote", "li", "dt", "dd")


@dataclass
class Page:
    """A page's blocks in document order and the parent of each path. Path 0 is the body."""

    blocks: list[Block] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [0])


def parse_page(html: str) -> Page:
    """Parse a page into visible text blocks, excluding those marked up as boilerplate."""
    parser = _PageParser()
    # Browsers treat marked sections as comments, whereas HTMLParser would raise on unknown ones.
    parser.feed(_OVERLONG_CHAR_REF.sub("\ufffd", html.replace("<![", "<! [")))
    parser.close()
    return parser.page


class _PageParser(HTMLParser):
    """Builds tag paths without recursion, tolerating missing and unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._current = Element("body")
        self._current.block = self._current
        self._open: dict[str, int] = {}
        self._paths: dict[tuple[int, str, str, bool], int] = {}
        self._elements: list[Element] = []
        self._wrappers: set[Element] = set()
        self._blocks: list[TextFragments] = [[]]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.block.tag, ()):
                self.handle_endtag(self._current.block.tag)
            self._end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        # As in browsers, an unmatched </p> still splits the text.
        if tag == "p" and not self._open.get(tag):
            self._end_block()
        while self._open.get(tag):
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            self._current.prose += closed.prose
            if closed.tag in _BLOCK_TAGS:
                self._end_block()
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._current.hidden:
            return
        self._blocks[-1].append((data, self._current))
        if not (self._current.link or self._current.block.tag in HEADINGS):
            self._current.prose += len(data.strip())

    def close(self) -> None:
        super().close()
        while self._current.parent:
            self.handle_endtag(self._current.tag)
        passages = get_content_passages(self._current, self._elements, self._blocks)
        for element in self._elements:
            element.path = (
                self._path(element) if element.block is element else element.parent.path
            )
        for text, link_chars, block in passages:
            context = (
                block.in_main,
                block.article.path if block.article else 0,
                block.tag,
            )
            self.page.blocks.append(Block(text, block.path, link_chars, *context))

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._current
        is_main = tag == "main" or attributes.get("role") == "main"
        in_code = self._open.get("pre") or self._open.get("code")
        markers = (
            set() if is_main or in_code else _get_boilerplate_markers(tag, attributes)
        )
        element = Element(
            tag,
            parent,
            " ".join(
                _NAME_WORDS.findall(attributes.get("class") or attributes.get("id", ""))
            ),
            furniture=bool(markers),
            header=markers == {"header"},
            hidden=parent.hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes),
            link=parent.link or (tag == "a" and "href" in attributes),
            in_main=parent.in_main or is_main or tag == "article",
            article=parent.article,
            block=parent.block,
        )
        if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS:
            element.block = element
        if tag == "article":
            element.article = element
        if is_main or (tag == "h1" and parent.in_main):
            self._acquit_wrappers(parent)
        if parent.last_child:
            parent.last_child.next_sibling = element
        self._open[tag] = self._open.get(tag, 0) + 1
        self._elements.append(element)
        self._current = parent.last_child = element

    def _path(self, element: Element) -> int:
        """Get or assign a path ID by parent, tag and name. The main content area gets its own IDs."""
        path_key = (element.parent.path, element.tag, element.name, element.in_main)
        if path_key not in self._paths:
            self._paths[path_key] = len(self.page.parents)
            self.page.parents.append(element.parent.path)
        return self._paths[path_key]

    def _acquit_wrappers(self, element: Element | None) -> None:
        """Treat ancestors of the main content or an article title as layout, ignoring class and ID."""
        while element and element not in self._wrappers:
            self._wrappers.add(element)
            element.furniture = element.tag in ("aside", "footer", "nav")
            element.byline = element.tag == "header" and element.in_main
            element = element.parent

    def _end_block(self) -> None:
        if self._blocks[-1] and not self._current.hidden:
            self._blocks.append([])


def _get_boilerplate_markers(tag: str, attributes: dict[str, str]) -> set[str]:
    """Return the tag, ARIA markers and class or ID words that identify an element as boilerplate."""
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes:
        markers |= {attributes.get("role")} & _BOILERPLATE_ROLES
    if attributes.get("aria-hidden") == "true":
        markers.add("aria-hidden")
    if attributes and tag not in HEADINGS:
        for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
            words = [word.lower() for word in _NAME_WORDS.findall(name)]
            if words and words[0] not in _QUALIFIERS:
                markers |= _BOILERPLATE_WORDS.intersection(words)
    return markers


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
