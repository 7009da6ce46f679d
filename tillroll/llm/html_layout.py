"""DOM-based heuristics for separating a page's article content from boilerplate."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that the HTML standard defines as separate from the main text flow.
NON_CONTENT_TAGS = frozenset("aside dialog footer header menu nav search".split())

# A site header with a tagline, or a form with labels, has fewer characters than this.
_MIN_LAYOUT_TEXT_LENGTH = 300
# Comment thread detection: minimum comment count, and maximum length of each opening byline.
_MIN_COMMENTS = 3
_MAX_BYLINE_LENGTH = 60
# Class name keywords that commonly identify the article.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Headings that commonly start the sections after an article.
_TRAILING_SECTION_HEADING = re.compile(
    r"(\d+ |readers?'? |user )?(comments?|responses|replies)( \(\d+\))?:?"
    r"|leave a (comment|reply)|related (articles|posts|stories)",
    re.IGNORECASE,
)


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element. Inline elements share the ``path`` of their enclosing block."""

    tag: str
    parent: "Element | None" = None
    # Words from the class attribute, falling back to the id.
    name: str = ""
    path: int = 0
    # Whether the element or an ancestor is flagged as boilerplate (menu, advert, etc.).
    furniture: bool = False
    # Whether it is flagged only as a header, in which case it may be the article header.
    header: bool = False
    # Whether it is non-title content in an article header.
    byline: bool = False
    hidden: bool = False
    link: bool = False
    in_main: bool = False
    # The nearest enclosing article and block, either of which may be the element itself.
    article: "Element | None" = None
    block: "Element | None" = None
    last_child: "Element | None" = None
    next_sibling: "Element | None" = None
    # Visible character count outside links and headings. Includes descendants once it is closed.
    prose: int = 0

    @property
    def is_content(self) -> bool:
        """Whether the element may hold article text, i.e. is neither boilerplate nor a byline."""
        return not (self.furniture or self.byline)

    def ancestry(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, up to the body."""
        element = self
        while element:
            yield element
            element = element.parent


class Passage(NamedTuple):
    """Text between two block-level tags, with its link character count and block element."""

    text: str
    link_chars: int
    block: Element


TextFragments = list[tuple[str, Element]]


def get_content_passages(
    body: Element, elements: list[Element], texts: list[TextFragments]
) -> list[Passage]:
    """Return non-boilerplate passages. ``elements`` are the body's descendants in document order."""
    has_no_main = not any(element.in_main for element in elements)
    if has_no_main:
        _unflag_layout_wrappers(elements, body.prose)
    _unflag_article_headers(elements)
    passages = _filter_boilerplate(elements, texts)
    boilerplate = [
        *_find_trailing_sections(passages),
        *_find_secondary_articles(passages),
        *_find_comment_threads(elements, passages),
    ]
    for element in boilerplate:
        element.furniture = True
    if boilerplate:
        passages = _filter_boilerplate(elements, texts)
    if has_no_main:
        _mark_main_content(elements, passages)
    return passages


def _filter_boilerplate(
    elements: list[Element], texts: list[TextFragments]
) -> list[Passage]:
    for element in elements:
        parent = element.parent
        element.furniture |= parent.furniture
        element.byline = (
            element.byline or parent.byline
        ) and element.tag not in HEADINGS
    passages = []
    for fragments in texts:
        fragments = [
            (data, element) for data, element in fragments if element.is_content
        ]
        if text := _collapse_whitespace(data for data, _ in fragments):
            link_chars = len(
                _collapse_whitespace(
                    data for data, element in fragments if element.link
                )
            )
            passages.append(Passage(text, link_chars, fragments[0][1].block))
    return passages


def _collapse_whitespace(fragments: Iterable[str]) -> str:
    return " ".join("".join(fragments).split())


def _unflag_layout_wrappers(elements: list[Element], total_prose_chars: int) -> None:
    """Clear the boilerplate flag on layout wrappers, for pages with no marked main content.

    A wrapper contains most of the prose and every ``h1``. On a page with no ``h1``, only a form
    qualifies, since some sites wrap the entire page in one.
    """
    h1_counts = Counter(element for element in elements if element.tag == "h1")
    total_h1s = len(h1_counts)
    for element in reversed(elements):
        h1_counts[element.parent] += h1_counts[element]
        is_candidate = h1_counts[element] == total_h1s and (
            total_h1s or element.tag == "form"
        )
        if is_candidate and element.prose > max(
            total_prose_chars / 2, _MIN_LAYOUT_TEXT_LENGTH
        ):
            element.furniture &= element.tag in NON_CONTENT_TAGS


def _unflag_article_headers(elements: list[Element]) -> None:
    """Keep a header's headings if it is in an article, is named like one, or precedes a paragraph."""
    for header in (element for element in elements if element.header):
        sibling = header.next_sibling
        precedes_text = header.parent.parent and sibling and sibling.tag == "p"
        if (
            header.article
            or precedes_text
            or _ARTICLE_WORDS.intersection(header.name.lower().split())
        ):
            header.furniture, header.byline = False, True


def _find_trailing_sections(passages: list[Passage]) -> Iterator[Element]:
    """Yield headings such as "3 comments" and the sibling elements in their sections.

    A section ends at the next heading of equal or higher rank. Inside an article, a matching
    heading followed by a paragraph is skipped because it may start a regular section.
    """
    for text, _, heading in passages:
        if (
            heading.tag in HEADINGS
            and heading.tag != "h1"
            and _TRAILING_SECTION_HEADING.fullmatch(text)
        ):
            sibling = heading.next_sibling
            if heading.article and sibling and sibling.tag == "p":
                continue
            yield heading
            while sibling and not (
                sibling.tag in HEADINGS and sibling.tag <= heading.tag
            ):
                yield sibling
                sibling = sibling.next_sibling


def _find_secondary_articles(passages: list[Passage]) -> set[Element]:
    """Return articles shorter than the main one, which are treated as comments or teasers.

    Applies only when exactly one article has an ``h1`` and that article also has body text.
    """
    with_title = {block.article for _, _, block in passages if block.tag == "h1"} - {
        None
    }
    with_text = {block.article for _, _, block in passages if block.tag not in HEADINGS}
    if len(with_title) != 1 or not with_title <= with_text:
        return set()
    articles = {block.article for _, _, block in passages} - {None}
    main_article = with_title.pop()
    return {article for article in articles if article.prose < main_article.prose}


def _find_comment_threads(
    elements: list[Element], passages: list[Passage]
) -> Iterator[Element]:
    """Yield repeated sibling containers outside the article that start with a linked byline."""
    title = next((block for _, _, block in passages if block.tag == "h1"), None)
    article_root = title and next(
        (element for element in title.ancestry() if element.prose), None
    )
    if not article_root:
        return
    article_elements = {article_root}
    for element in elements:
        if element.parent in article_elements:
            article_elements.add(element)
    sibling_groups = defaultdict(set)
    for (text, link_chars, block), next_passage in pairwise(passages):
        is_byline = (
            link_chars and len(text) <= _MAX_BYLINE_LENGTH and block.tag not in HEADINGS
        )
        container = next_passage.block.parent
        if (
            is_byline
            and container
            and container in (block, block.parent)
            and not container.article
        ):
            sibling_groups[container.parent, container.tag, container.name].add(
                container
            )
    for containers in sibling_groups.values():
        if len(containers) >= _MIN_COMMENTS and containers.isdisjoint(article_elements):
            yield from containers


def _mark_main_content(elements: list[Element], passages: list[Passage]) -> None:
    """Mark the smallest subtree with an ``h1`` and over two thirds of the prose as main content."""
    prose_chars, h1_counts = Counter(), Counter()
    for text, link_chars, block in passages:
        h1_counts[block] += block.tag == "h1"
        prose_chars[block] += 0 if block.tag in HEADINGS else len(text) - link_chars
    total_prose_chars = prose_chars.total()
    for element in reversed(elements):
        if h1_counts[element] and 3 * prose_chars[element] > 2 * total_prose_chars:
            element.in_main = True
            break
        h1_counts[element.parent] += h1_counts[element]
        prose_chars[element.parent] += prose_chars[element]
    for element in elements:
        element.in_main |= element.parent.in_main
