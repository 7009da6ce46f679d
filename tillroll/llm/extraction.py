"""Extract article text from web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

The paragraphs of an article share a tag path from the root, and that path has high text and
punctuation density per block. The paths of menus and captions score low on both.
"""

import math
from collections import defaultdict

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tillroll.llm.html_blocks import Block, Page, parse_page
from tillroll.llm.tasks import ColumnArrays, with_computed_columns

# A path counts as content if it reaches this fraction of the page's highest path score.
CONTENT_THRESHOLD = 0.5
# Score multipliers for paths outside an article, and for those also outside the main content area.
_OUTSIDE_ARTICLE_WEIGHT = 0.3
_OUTSIDE_MAIN_WEIGHT = 0.1
# Decay per nesting level when a path inherits the best score of an enclosing container.
_SMOOTHING = 0.9
# Pseudocount added to every path, so that paths without punctuation are ranked by text length.
_MIN_PUNCTUATION = 0.1
_MAX_LINK_DENSITY = 0.7
_PUNCTUATION = regex.compile(r"[\p{Sentence_Terminal}\p{Terminal_Punctuation}]")
_COPYRIGHT = regex.compile(
    r"©|(\(c\)|copyright) \d{4}|all rights reserved", regex.IGNORECASE
)
_MAX_NOTICE_LENGTH = 120


def extract_articles(
    pages: DataFrame, threshold: float = CONTENT_THRESHOLD
) -> DataFrame:
    """Add a ``text`` column by applying :func:`extract_main_text` to each full ``html`` page.

    Null pages, empty pages and pages without an article produce an empty string. All rows are
    kept, and any existing ``text`` column is replaced. No shuffle is required.
    """

    def extract_batch(html_batch: pa.Array) -> ColumnArrays:
        return [
            [
                extract_main_text(html or "", threshold)
                for html in html_batch.to_pylist()
            ]
        ]

    return with_computed_columns(pages, "html", extract_batch, "text string")


def extract_main_text(html: str, threshold: float = CONTENT_THRESHOLD) -> str:
    """Return the text of the page's content blocks and their headings, separated by blank lines."""
    page = parse_page(html)
    blocks_by_path = defaultdict(list)
    for block in page.blocks:
        blocks_by_path[block.path].append(block)
    menu_paths = {
        path
        for path, path_blocks in blocks_by_path.items()
        if _is_mostly_links(path_blocks)
    }
    blocks = [
        candidate
        for candidate in page.blocks
        if not (candidate.path in menu_paths and _is_mostly_links([candidate]))
    ]
    candidate_paths = {block.path: blocks_by_path[block.path] for block in blocks}

    scores = _smooth_scores(
        {
            path: _fused_ratio(path_blocks)
            for path, path_blocks in candidate_paths.items()
        },
        page,
    )
    min_score = threshold * max(scores.values(), default=0)
    content_indices, next_is_content = [], False
    for index, block in reversed(list(enumerate(blocks))):
        next_is_content = scores[block.path] >= min_score or (
            block.heading and next_is_content
        )
        if next_is_content and (content_indices or not _is_edge_boilerplate(block)):
            content_indices.append(index)
    while content_indices and _is_edge_boilerplate(blocks[content_indices[-1]]):
        content_indices.pop()
    intro_blocks = (
        _find_title_and_lead(blocks, content_indices[-1]) if content_indices else []
    )
    return "\n\n".join(
        block.text
        for block in intro_blocks + [blocks[i] for i in reversed(content_indices)]
    )


def _is_edge_boilerplate(block: Block) -> bool:
    """Check whether a leading or trailing block on a content path is a menu or copyright notice."""
    if block.article or block.heading:
        return False
    return _is_mostly_links([block]) or (
        len(block.text) <= _MAX_NOTICE_LENGTH and bool(_COPYRIGHT.search(block.text))
    )


def _find_title_and_lead(blocks: list[Block], start_index: int) -> list[Block]:
    """Return the title and lead paragraphs preceding content that does not start with a heading."""
    first_block = blocks[start_index]
    preceding_blocks = [
        block for block in blocks[:start_index] if block.in_main == first_block.in_main
    ]
    title_indices = [
        index for index, block in enumerate(preceding_blocks) if block.tag == "h1"
    ]
    if first_block.heading or not title_indices:
        return []
    title, *lead_candidates = preceding_blocks[title_indices[-1] :]
    return [
        title,
        *(
            candidate
            for candidate in lead_candidates
            if candidate.tag == "p" and _PUNCTUATION.match(candidate.text[-1])
        ),
    ]


def _fused_ratio(blocks: list[Block]) -> float:
    """Score a path by the geometric mean of its total and per-block text and punctuation counts."""
    text_length = sum(len(block.text) - block.link_chars for block in blocks)
    punctuation_count = len(
        _PUNCTUATION.findall("".join(block.text for block in blocks))
    )
    ratio = math.sqrt(
        text_length * (punctuation_count + _MIN_PUNCTUATION) / len(blocks)
    )
    if blocks[0].article:
        return ratio
    return ratio * (
        _OUTSIDE_ARTICLE_WEIGHT if blocks[0].in_main else _OUTSIDE_MAIN_WEIGHT
    )


def _is_mostly_links(blocks: list[Block]) -> bool:
    """Check for high link density, ignoring links in article headings, which are often permalinks."""
    link_chars = sum(
        block.link_chars for block in blocks if not (block.heading and block.article)
    )
    return link_chars > _MAX_LINK_DENSITY * sum(len(block.text) for block in blocks)


def _smooth_scores(scores: dict[int, float], page: Page) -> dict[int, float]:
    """Propagate scores through the path tree to the headings, lists and tables among paragraphs.

    A path's score propagates to all descendants of its text's container and of its article.
    """
    container_scores = [0.0] * len(page.parents)
    for path, block in {block.path: block for block in page.blocks}.items():
        nearest_container = page.parents[path] if block.paragraph else path
        for container in (nearest_container, block.article or nearest_container):
            container_scores[container] = max(
                container_scores[container], scores.get(path, 0.0)
            )
    # Parents have lower path IDs than their children, so one pass propagates scores to any depth.
    smoothed = [max(scores.get(0, 0.0), _SMOOTHING * container_scores[0])]
    for path, parent in enumerate(page.parents[1:], 1):
        inherited_score = max(
            container_scores[path], container_scores[parent], smoothed[parent]
        )
        smoothed.append(max(scores.get(path, 0.0), _SMOOTHING * inherited_score))
    return {path: smoothed[path] for path in scores}
